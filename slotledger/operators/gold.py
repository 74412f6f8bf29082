"""Silver tables to the gold reporting tables.

Every aggregate groups NULL keys together (a booking with an unparseable time forms
its own group). Distinct lead counts compare emails exactly, ignoring NULL. Money is
summed as exact decimals and rounded half-up to cents only at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotledger.functions.money import as_amount, cents, ratio_cents, total

#: The columns of silver bookings that gold tables are computed from.
BOOKING_COLUMNS = [
    "event_id", "invitee_email", "booking_created_at", "booking_date", "meeting_start_time", "meeting_date",
    "meeting_hour", "meeting_day_of_week", "employee_id", "employee_name", "employee_email", "channel",
]


def daily_calls_by_source(bookings: DataFrame) -> DataFrame:
    """Per (booking_date, channel): bookings, distinct leads, distinct events, first/last creation.

    Silver holds one row per event id, so the distinct event count is a plain count
    of event ids; this keeps a single distinct aggregate in the plan.
    """
    return bookings.groupBy("booking_date", "channel").agg(
        F.count(F.lit(1)).alias("total_bookings"),
        F.count_distinct("invitee_email").alias("unique_leads"),
        F.count("event_id").alias("unique_events"),
        F.min("booking_created_at").alias("first_booking_time"),
        F.max("booking_created_at").alias("last_booking_time"),
    )


def booking_time_slot(bookings: DataFrame) -> DataFrame:
    """Per (meeting_date, weekday, hour, channel): bookings and distinct leads (UTC)."""
    return bookings.groupBy("meeting_date", "meeting_day_of_week", "meeting_hour", "channel").agg(
        F.count(F.lit(1)).alias("total_bookings"),
        F.count_distinct("invitee_email").alias("unique_leads"),
    )


def _host_load(bookings: DataFrame, keys: list[str]) -> DataFrame:
    return bookings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_meetings"),
        F.count_distinct("invitee_email").alias("unique_leads"),
        F.min("meeting_start_time").alias("first_meeting_time"),
        F.max("meeting_start_time").alias("last_meeting_time"),
    )


def employee_meeting_load(bookings: DataFrame) -> DataFrame:
    """Per primary host id, name, email and channel. Two invitees of one meeting count twice."""
    return _host_load(bookings, ["employee_id", "employee_name", "employee_email", "channel"])


def employee_performance(bookings: DataFrame) -> DataFrame:
    """Per host name, email and channel, merging one person's several host ids.

    Computed from silver, because distinct lead counts of the per-id table do not add.
    """
    return _host_load(bookings, ["employee_name", "employee_email", "channel"])


def daily_spend_amounts(spend: DataFrame) -> DataFrame:
    """Exact decimal ``total_spend`` per (spend_date, channel), over every file."""
    return spend.groupBy("spend_date", "channel").agg(total("spend").alias("total_spend"))


def daily_spend(spend: DataFrame) -> DataFrame:
    """Unrounded total spend per (spend_date, channel) across files, as DOUBLE."""
    return daily_spend_amounts(spend).withColumn("total_spend", F.col("total_spend").cast("double"))


def cpb_by_channel(daily: DataFrame, spend_totals: DataFrame) -> DataFrame:
    """Cost per booking per day and channel: full outer match of bookings and spend.

    Keys come from whichever side has them; the NULL booking date never matches.
    Counts and spend are zero-filled; cpb is NULL without bookings, else unrounded
    spend over bookings rounded half-up to cents. Both inputs are already one row per
    (date, channel), so the join is between two small aggregates.
    """
    d = daily.select(F.col("booking_date").alias("report_date"), "channel",
                     "total_bookings", "unique_leads", "unique_events")
    s = spend_totals.select(F.col("spend_date").alias("report_date"), "channel",
                            as_amount("total_spend").alias("_spend"), F.lit(True).alias("_spent"))
    j = d.join(s, ["report_date", "channel"], "full_outer")
    bookings = F.coalesce(F.col("total_bookings"), F.lit(0).cast("bigint"))
    spend = F.when(F.col("_spent"), F.col("_spend")).otherwise(as_amount(F.lit(0)))
    return j.select(
        "report_date", "channel",
        bookings.alias("total_bookings"),
        F.coalesce(F.col("unique_leads"), F.lit(0).cast("bigint")).alias("unique_leads"),
        F.coalesce(F.col("unique_events"), F.lit(0).cast("bigint")).alias("unique_events"),
        cents(spend).alias("total_spend"),
        F.when(bookings == 0, F.lit(None).cast("double"))
         .otherwise(ratio_cents(spend, bookings)).alias("cpb"),
    )
