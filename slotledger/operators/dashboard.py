"""Reports over the gold tables: SQL reports, dashboard filters, KPIs and leaderboards.

Every sort appends the group key, so ties are ordered the same way on every run.
Dashboard roll-ups use only cost-per-booking rows that have bookings ("matched
rows"); spend of days without bookings is reported by the quality checks instead.
Leads are summed over rows, so one person counts once per row they appear in.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotledger.functions.money import cents, ratio_cents, total

NO_CHANNEL = "N/A"


@dataclass(frozen=True)
class Selection:
    """A dashboard selection: an inclusive date range and a channel list.

    The range applies only when both ends are given. ``channels=None`` keeps every
    channel; an empty list keeps none.
    """

    start_date: dt.date | None = None
    end_date: dt.date | None = None
    channels: Sequence[str] | None = None


# A saved dashboard view: the paid-social channels in April 2026.
APRIL_PAID_SOCIAL = Selection(dt.date(2026, 4, 1), dt.date(2026, 4, 30), ("facebook_paid_ads", "tiktok_paid_ads"))


def filter_date_range(df: DataFrame, column: str, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Inclusive range on ``column``; NULL dates drop out. No filter unless both ends are given."""
    if start is None or end is None:
        return df
    return df.filter(F.col(column).between(F.lit(start), F.lit(end)))


def filter_channels(df: DataFrame, channels: Sequence[str] | None) -> DataFrame:
    """Keep the chosen channels; ``None`` keeps all, an empty choice keeps none."""
    if channels is None:
        return df
    if len(channels) == 0:
        return df.filter(F.lit(False))
    return df.filter(F.col("channel").isin(list(channels)))


def select_rows(df: DataFrame, date_column: str | None, selection: Selection) -> DataFrame:
    """Apply a dashboard selection (date range on ``date_column`` if given, then channels)."""
    if date_column is not None:
        df = filter_date_range(df, date_column, selection.start_date, selection.end_date)
    return filter_channels(df, selection.channels)


def matched_rows(cpb: DataFrame) -> DataFrame:
    """Cost-per-booking rows with bookings, with or without spend."""
    return cpb.filter(F.col("total_bookings") > 0)


# ---- SQL reports ---------------------------------------------------------------

def booking_count(silver: DataFrame) -> DataFrame:
    return silver.agg(F.count(F.lit(1)).alias("total_events"))


def bookings_by_channel(silver: DataFrame) -> DataFrame:
    return (silver.groupBy("channel").agg(F.count(F.lit(1)).alias("total_bookings"))
                  .orderBy(F.desc("total_bookings"), "channel"))


def spend_by_channel(spend: DataFrame) -> DataFrame:
    """Rounded total spend per channel string, including days without bookings."""
    return (spend.groupBy("channel").agg(cents(total("spend")).alias("total_spend"))
                 .orderBy(F.desc("total_spend"), "channel"))


def total_bookings(daily: DataFrame) -> DataFrame:
    """Sum of daily bookings; NULL on an empty table."""
    return daily.agg(F.sum("total_bookings").cast("bigint").alias("total_bookings"))


def channel_booking_totals(daily: DataFrame) -> DataFrame:
    return (daily.groupBy("channel").agg(F.sum("total_bookings").cast("bigint").alias("total_bookings"))
                 .orderBy(F.desc("total_bookings"), "channel"))


def channel_cpb(cpb: DataFrame) -> DataFrame:
    """Per channel over matched rows: bookings, rounded spend and cpb as a ratio of sums."""
    spend = total("total_spend")
    return (matched_rows(cpb).groupBy("channel")
            .agg(F.sum("total_bookings").cast("bigint").alias("total_bookings"), spend.alias("_spend"))
            .select("channel", "total_bookings", cents(F.col("_spend")).alias("total_spend"),
                    ratio_cents(F.col("_spend"), F.col("total_bookings")).alias("cpb"))
            .orderBy("cpb", "channel"))


def daily_booking_trend(daily: DataFrame) -> DataFrame:
    """Bookings per (booking_date, channel) in date order; the NULL date is its own row."""
    return (daily.groupBy("booking_date", "channel")
                 .agg(F.sum("total_bookings").cast("bigint").alias("total_bookings"))
                 .orderBy("booking_date", "channel"))


def bookings_by_hour(slots: DataFrame) -> DataFrame:
    return (slots.groupBy("meeting_hour").agg(F.sum("total_bookings").cast("bigint").alias("total_bookings"))
                 .orderBy("meeting_hour"))


def bookings_by_weekday(slots: DataFrame) -> DataFrame:
    return (slots.groupBy("meeting_day_of_week")
                 .agg(F.sum("total_bookings").cast("bigint").alias("total_bookings"))
                 .orderBy("meeting_day_of_week"))


def employee_totals(load: DataFrame) -> DataFrame:
    """Per (name, email): summed meetings and summed per-row leads; NULL keys kept."""
    return (load.groupBy("employee_name", "employee_email")
                .agg(F.sum("total_meetings").cast("bigint").alias("total_meetings"),
                     F.sum("unique_leads").cast("bigint").alias("unique_leads"))
                .orderBy(F.desc("total_meetings"), "employee_name", "employee_email"))


# ---- dashboard ------------------------------------------------------------------

def available_channels(cpb: DataFrame) -> DataFrame:
    return cpb.select("channel").where(F.col("channel").isNotNull()).distinct().orderBy("channel")


def report_date_bounds(cpb: DataFrame) -> DataFrame:
    return cpb.agg(F.min("report_date").alias("min_date"), F.max("report_date").alias("max_date"))


def _per_channel(matched: DataFrame) -> DataFrame:
    return matched.groupBy("channel").agg(
        F.sum("total_bookings").cast("bigint").alias("total_bookings"),
        F.sum("unique_leads").cast("bigint").alias("unique_leads"),
        total("total_spend").alias("_spend"),
    )


def _headline(per_channel: DataFrame) -> DataFrame:
    """One row from per-channel sums: bookings, leads, spend, avg cpb and top channel."""
    top = F.min(F.struct((-F.col("total_bookings")).alias("_neg"), F.col("channel")))
    agg = per_channel.agg(
        F.coalesce(F.sum("total_bookings"), F.lit(0)).cast("bigint").alias("total_bookings"),
        F.coalesce(F.sum("unique_leads"), F.lit(0)).cast("bigint").alias("unique_leads"),
        F.round(F.coalesce(F.try_sum("_spend"), F.lit(0)), 2).alias("_spend"),
        top.getField("channel").alias("_top"),
    )
    return agg.select(
        "total_bookings", "unique_leads",
        F.col("_spend").cast("double").alias("total_spend"),
        F.when(F.col("total_bookings") == 0, F.lit(0.0))
         .otherwise(ratio_cents(F.col("_spend"), F.col("total_bookings"))).alias("avg_cpb"),
        F.coalesce(F.col("_top"), F.lit(NO_CHANNEL)).alias("top_channel"),
    )


def headline_kpis(cpb: DataFrame) -> DataFrame:
    """Bookings, summed leads, matched spend and average cost per booking; zeros when empty."""
    return _headline(_per_channel(matched_rows(cpb))).drop("top_channel")


def top_channel(cpb: DataFrame) -> DataFrame:
    """The channel with most matched bookings (ties: first in binary order), or ``N/A``."""
    return _headline(_per_channel(matched_rows(cpb))).select("top_channel")


def dashboard_kpis(cpb: DataFrame, selection: Selection = Selection()) -> DataFrame:
    """Headline KPIs and top channel for a selection, in one row."""
    return _headline(_per_channel(matched_rows(select_rows(cpb, "report_date", selection))))


def channel_leaderboard(cpb: DataFrame) -> DataFrame:
    """Per channel over matched rows; cheapest first, then busiest, then by name."""
    return (_per_channel(matched_rows(cpb))
            .select("channel", "total_bookings", "unique_leads",
                    F.col("_spend").cast("double").alias("total_spend"),
                    ratio_cents(F.col("_spend"), F.col("total_bookings")).alias("cpb"))
            .orderBy("cpb", F.desc("total_bookings"), "channel"))


def meeting_trend(slots: DataFrame) -> DataFrame:
    return (slots.where(F.col("meeting_date").isNotNull())
                 .groupBy("meeting_date", "channel")
                 .agg(F.sum("total_bookings").cast("bigint").alias("total_bookings"))
                 .orderBy("meeting_date", "channel"))


def hourly_by_channel(slots: DataFrame) -> DataFrame:
    return (slots.where(F.col("meeting_hour").isNotNull())
                 .groupBy("meeting_hour", "channel")
                 .agg(F.sum("total_bookings").cast("bigint").alias("total_bookings"))
                 .orderBy("meeting_hour", "channel"))


def weekday_hour_heatmap(slots: DataFrame) -> DataFrame:
    """Long-form heatmap cells; empty cells are absent, not zero."""
    return (slots.where(F.col("meeting_day_of_week").isNotNull() & F.col("meeting_hour").isNotNull())
                 .groupBy("meeting_day_of_week", "meeting_hour")
                 .agg(F.sum("total_bookings").cast("bigint").alias("total_bookings"))
                 .orderBy("meeting_day_of_week", "meeting_hour"))


def default_view_slots(slots: DataFrame, cpb: DataFrame) -> DataFrame:
    """Time slots as the dashboard shows them by default.

    Meeting dates are limited to the report date bounds (when known) and channels to
    the available channels. The bounds enter as one scalar subquery and the channels
    as a semi join, so nothing is collected.
    """
    bounds = report_date_bounds(cpb).select(F.struct("min_date", "max_date")).scalar()
    lo, hi = bounds.getField("min_date"), bounds.getField("max_date")
    dated = slots.filter(lo.isNull() | hi.isNull() | F.col("meeting_date").between(lo, hi))
    return dated.join(available_channels(cpb), "channel", "left_semi")


def employee_summary(load: DataFrame) -> DataFrame:
    """``employee_totals`` over named hosts only (NULL name or email left out)."""
    named = load.where(F.col("employee_name").isNotNull() & F.col("employee_email").isNotNull())
    return employee_totals(named)


def employee_load_kpis(summary: DataFrame) -> DataFrame:
    """Total, largest and smallest meeting load; NULLs when there are no hosts."""
    return summary.agg(
        F.sum("total_meetings").cast("bigint").alias("total_meetings"),
        F.max("total_meetings").cast("bigint").alias("max_meetings"),
        F.min("total_meetings").cast("bigint").alias("min_meetings"),
    )


DASHBOARD_COLUMNS = {
    "section": "string", "day": "date", "weekday": "int", "hour": "int", "channel": "string",
    "employee_name": "string", "employee_email": "string", "bookings": "bigint", "leads": "bigint",
    "spend": "double", "cpb": "double",
}
_DASHBOARD_NAMES = {
    "booking_date": "day", "meeting_date": "day", "meeting_day_of_week": "weekday", "meeting_hour": "hour",
    "top_channel": "channel", "total_bookings": "bookings", "total_meetings": "bookings", "unique_leads": "leads",
    "total_spend": "spend", "avg_cpb": "cpb",
}


def whole_dashboard(daily: DataFrame, slots: DataFrame, load: DataFrame, cpb: DataFrame) -> DataFrame:
    """Every dashboard report as it opens, in one table: all report days and all channels.

    Each report is a ``section``; columns that it lacks are NULL. Rows without a date drop out,
    except host load, which has none.
    """
    opened = cpb.where("report_date IS NOT NULL AND channel IS NOT NULL")
    shown_slots = default_view_slots(slots, cpb).where("meeting_date IS NOT NULL")
    shown_days = default_view_slots(daily.withColumnRenamed("booking_date", "meeting_date"), cpb)
    sections = {
        "headline": dashboard_kpis(opened),
        "leaderboard": channel_leaderboard(opened),
        "booking_trend": daily_booking_trend(shown_days.withColumnRenamed("meeting_date", "booking_date")
                                                       .where("booking_date IS NOT NULL")),
        "meeting_trend": meeting_trend(shown_slots),
        "hours": hourly_by_channel(shown_slots),
        "heatmap": weekday_hour_heatmap(shown_slots),
        "hosts": employee_summary(load.join(available_channels(cpb), "channel", "left_semi")),
    }

    def as_section(name: str, report: DataFrame) -> DataFrame:
        named = report.withColumnsRenamed(_DASHBOARD_NAMES).withColumn("section", F.lit(name))
        return named.select(*[(F.col(c) if c in named.columns else F.lit(None)).cast(t).alias(c)
                              for c, t in DASHBOARD_COLUMNS.items()])

    return reduce(DataFrame.unionByName, [as_section(*item) for item in sections.items()])


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """A handful of rows for a quick look; an order key makes the choice repeatable."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
