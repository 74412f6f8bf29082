"""What bookings led to: new leads, cancellations, campaign results and calendar clashes.

A lead is a person, known by the invitee email in lower case without outer spaces. A booking
is canceled when any ``invitee.canceled`` webhook names its invitee URI, whenever it arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotledger.functions.money import as_amount, cents, ratio_cents
from slotledger.functions.timeparse import utc_date
from slotledger.operators.bookings import keep_first

CANCELED_EVENT = "invitee.canceled"


def first_bookings(bookings: DataFrame) -> DataFrame:
    """The booking that brought each lead: the earliest created, then the lowest event id.

    Bookings without an email or a creation time bring no lead.
    """
    lead = F.lower(F.btrim("invitee_email", F.lit(" ")))
    known = bookings.withColumn("lead", lead).where("lead <> '' AND booking_created_at IS NOT NULL")
    return keep_first(known, ["lead"], ["booking_created_at", "event_id"])


def canceled_invitees(bronze: DataFrame) -> DataFrame:
    """Invitee URIs with a cancellation, once each."""
    return bronze.where((F.col("event_name") == CANCELED_EVENT) & F.col("invitee_uri").isNotNull()) \
                 .select("invitee_uri").distinct()


def mark_canceled(bookings: DataFrame, bronze: DataFrame) -> DataFrame:
    """``bookings`` with a boolean ``canceled``."""
    canceled = canceled_invitees(bronze).withColumn("canceled", F.lit(True))
    return (bookings.join(canceled, "invitee_uri", "left")
                    .withColumn("canceled", F.coalesce("canceled", F.lit(False))))


def _with_spend(counts: DataFrame, spend_totals: DataFrame) -> DataFrame:
    """Counts per (report_date, channel) matched with that day's exact spend; absent counts are 0.

    Both sides are aggregates by day and channel. A NULL date matches no spend.
    """
    spend = spend_totals.select(F.col("spend_date").alias("report_date"), "channel",
                                as_amount("total_spend").alias("_spend"), F.lit(True).alias("_spent"))
    zeros = {c: 0 for c in counts.columns if c not in ("report_date", "channel")}
    return counts.join(spend, ["report_date", "channel"], "full_outer").fillna(zeros)


def _spend_columns(count: str, cost_name: str) -> list[Column]:
    spend = F.when(F.col("_spent"), F.col("_spend")).otherwise(as_amount(F.lit(0)))
    return [cents(spend).alias("total_spend"), ratio_cents(spend, F.col(count)).alias(cost_name)]


def cost_per_new_lead(bookings: DataFrame, spend_totals: DataFrame) -> DataFrame:
    """Per day and channel: leads that booked for the first time, spend, and spend per such lead."""
    new = (first_bookings(bookings).groupBy(F.col("booking_date").alias("report_date"), "channel")
                                   .agg(F.count(F.lit(1)).alias("new_leads")))
    return _with_spend(new, spend_totals).select("report_date", "channel", "new_leads",
                                                 *_spend_columns("new_leads", "cost_per_lead"))


def cost_per_kept_booking(by_invitee: DataFrame, bronze: DataFrame, spend_totals: DataFrame) -> DataFrame:
    """Per booking day and channel: bookings, those canceled later, and spend per booking kept."""
    counts = (mark_canceled(by_invitee, bronze)
              .groupBy(F.col("booking_date").alias("report_date"), "channel")
              .agg(F.count(F.lit(1)).alias("total_bookings"), F.count_if("canceled").alias("canceled_bookings"))
              .withColumn("kept_bookings", F.col("total_bookings") - F.col("canceled_bookings")))
    return _with_spend(counts, spend_totals).select(
        "report_date", "channel", "total_bookings", "canceled_bookings", "kept_bookings",
        *_spend_columns("kept_bookings", "cost_per_kept"))


def campaign_results(by_invitee: DataFrame, bookings: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per channel and campaign: bookings, cancellations and leads whose first booking it brought.

    ``by_invitee`` has one row per booking; its campaign is read from ``bookings``, which has one
    row per event id. A booking without a campaign counts under NULL, apart from empty text.
    """
    tagged = by_invitee.join(bookings.select("event_id", "utm_campaign"), "event_id")
    keys = ["channel", "utm_campaign"]
    booked = mark_canceled(tagged, bronze).select(*keys, F.lit(1).alias("booked"), F.col("canceled").cast("int"),
                                                  F.lit(0).alias("new"))
    new = first_bookings(tagged).select(*keys, F.lit(0).alias("booked"), F.lit(0).alias("canceled"),
                                        F.lit(1).alias("new"))
    return booked.unionByName(new).groupBy(*keys).agg(
        F.sum("booked").alias("total_bookings"), F.sum("canceled").alias("canceled_bookings"),
        F.sum("new").alias("new_leads"))


def meetings_of(bookings: DataFrame, bronze: DataFrame) -> DataFrame:
    """Meetings that take place, once each however many invitees: host, start and end.

    The earliest ingested booking that was not canceled gives host and times. Meetings without
    a host, a start or an end after the start are left out.
    """
    standing = bookings.join(canceled_invitees(bronze), "invitee_uri", "left_anti").where("meeting_id IS NOT NULL")
    return (keep_first(standing, ["meeting_id"], ["ingestion_timestamp", "event_id"])
            .where("employee_id IS NOT NULL AND meeting_end_time > meeting_start_time")
            .select("employee_id", F.col("meeting_start_time").alias("start"), F.col("meeting_end_time").alias("end")))


def host_calendar_clashes(meetings: DataFrame) -> DataFrame:
    """Per host and start day: meetings, those overlapping another, and the most at one time.

    Starts and ends go on one timeline per host, where a running sum counts the meetings in
    progress. A meeting clashes if others run at its start or the next one starts before its
    end. The timeline is cut into days, so that no task sorts a busy host's whole history; a
    second window over one row per day carries the count and the next start across midnight.
    """
    starts = meetings.select("employee_id", F.col("start").alias("at"), F.lit(1).alias("change"), "start", "end")
    no_time = F.lit(None).cast("timestamp")
    ends = meetings.select("employee_id", F.col("end").alias("at"), F.lit(-1).alias("change"),
                           no_time.alias("start"), no_time.alias("end"))
    timeline = starts.unionByName(ends).withColumn("day", utc_date("at"))

    host, host_day = Window.partitionBy("employee_id"), Window.partitionBy("employee_id", "day")
    past, rest = Window.unboundedPreceding, -1
    days = timeline.groupBy("employee_id", "day").agg(F.sum("change").alias("net"), F.min("start").alias("first_start"))
    carried = days.select(
        "employee_id", "day",
        F.coalesce(F.sum("net").over(host.orderBy("day").rowsBetween(past, rest)), F.lit(0)).alias("running_before"),
        F.last("first_start", ignorenulls=True).over(host.orderBy(F.desc("day")).rowsBetween(past, rest))
         .alias("start_after_day"))

    # Ordered by time alone, a sum takes in everything at the same instant: meetings that end
    # there no longer run, and those that start together run at once.
    running = F.sum("change").over(host_day.orderBy("at"))
    following = F.last("start", ignorenulls=True).over(host_day.orderBy(F.desc("at")).rowsBetween(past, rest))
    placed = (timeline.withColumn("running", running).withColumn("next_start", following)
                      .where("change = 1").join(carried, ["employee_id", "day"]))
    parallel = F.col("running") + F.col("running_before")
    clashes = (parallel > 1) | (F.coalesce("next_start", "start_after_day") < F.col("end"))
    return placed.groupBy("employee_id", F.col("day").alias("meeting_date")).agg(
        F.count(F.lit(1)).alias("meetings"), F.count_if(clashes).alias("clashing_meetings"),
        F.max(parallel).alias("max_parallel"))
