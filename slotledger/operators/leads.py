"""People behind bookings: how many were reached, and which bookings ad platforms hear of.

A person is known by the invitee email in lower case without outer spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotledger.operators.outcomes import mark_canceled

#: Sketches with 2**14 registers are off by under 1% as a rule; small sets are counted exactly.
SKETCH_BITS = 14


def person(email: Column | str) -> Column:
    """The email that tells people apart; NULL for none."""
    return F.nullif(F.lower(F.btrim(email, F.lit(" "))), F.lit(""))


def daily_leads(bookings: DataFrame) -> DataFrame:
    """Per booking day and channel: bookings, distinct emails, and a sketch of the people who booked.

    Sketches of any days and channels can be merged, so people are counted once over all of them.
    """
    return bookings.where("booking_date IS NOT NULL").groupBy("booking_date", "channel").agg(
        F.count(F.lit(1)).alias("total_bookings"), F.count_distinct("invitee_email").alias("unique_leads"),
        F.hll_sketch_agg(person("invitee_email"), F.lit(SKETCH_BITS)).alias("people"))


def lead_reach(daily: DataFrame, days: int = 28) -> DataFrame:
    """Different people who booked in the ``days`` up to each day, per channel and (NULL) over all.

    ``daily`` is the stored table of ``daily_leads``; bookings are not read again. summed_leads adds
    up the daily counts, in which a person counts once per day and channel.
    """
    later = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    spread = daily.withColumn("later", later).select(F.date_add("booking_date", F.col("later")).alias("report_date"), "*")
    all_channels = F.lit(None).cast("string")
    groups = spread.withColumn("of", F.explode(F.array("channel", all_channels)))
    asked = daily.select(F.col("booking_date").alias("report_date"), F.explode(F.array("channel", all_channels)).alias("of")).distinct()
    same = (groups["report_date"] == asked["report_date"]) & groups["of"].eqNullSafe(asked["of"])
    return (groups.join(asked, same, "left_semi").groupBy("report_date", F.col("of").alias("channel"))
            .agg(F.sum("total_bookings").alias("total_bookings"), F.sum("unique_leads").alias("summed_leads"),
                 F.hll_sketch_estimate(F.hll_union_agg("people", F.lit(False))).alias("distinct_leads")))


def ad_conversions(by_invitee: DataFrame, bookings: DataFrame, bronze: DataFrame) -> DataFrame:
    """Bookings to report to the ad platforms: no cancellations, and hashed emails instead of plain ones.

    ``by_invitee`` has one row per booking; its campaign is read from ``bookings``, which has one
    row per event id. Bookings without an email or a creation time are left out.
    """
    kept = mark_canceled(by_invitee, bronze).where(
        ~F.col("canceled") & person("invitee_email").isNotNull() & F.col("booking_created_at").isNotNull())
    return kept.join(bookings.select("event_id", "utm_campaign"), "event_id", "left").select(
        F.col("event_id").alias("conversion_id"), "channel", F.col("booking_created_at").alias("conversion_time"),
        F.sha2(person("invitee_email"), 256).alias("hashed_email"), "utm_campaign")
