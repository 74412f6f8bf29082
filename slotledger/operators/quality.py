"""Data-quality checks over bronze, silver and gold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotledger.functions.money import cents, parse_amount, total
from slotledger.operators import spend_files as SF
from slotledger.operators.bookings import CREATED_EVENT


def null_channel_count(silver: DataFrame) -> DataFrame:
    """Silver rows without a channel; always 0 for a correct silver build."""
    return silver.agg(F.count_if(F.col("channel").isNull()).cast("bigint").alias("null_channel_count"))


def duplicate_bookings(bronze: DataFrame) -> DataFrame:
    """``invitee.created`` event ids seen more than once, with their count."""
    return (bronze.filter(F.col("event_name") == CREATED_EVENT)
                  .groupBy("event_id").agg(F.count(F.lit(1)).alias("duplicate_count"))
                  .filter(F.col("duplicate_count") > 1)
                  .orderBy(F.desc("duplicate_count"), "event_id"))


def missing_spend_count(normalized: DataFrame) -> DataFrame:
    """Normalized spend records whose amount is missing or unreadable."""
    return normalized.agg(F.count_if(F.col("spend").isNull()).cast("bigint").alias("missing_spend_count"))


def spend_without_bookings(cpb: DataFrame) -> DataFrame:
    """Days and channels with spend but no attributed booking."""
    return (cpb.filter((F.col("total_spend") > 0) & (F.col("total_bookings") == 0))
               .orderBy("report_date", "channel"))


def duplicate_invitee_bookings(silver: DataFrame) -> DataFrame:
    """Invitees with more than one silver row (re-sent or twice-landed webhooks)."""
    return (silver.where(F.col("invitee_uri").isNotNull())
                  .groupBy("invitee_uri").agg(F.count(F.lit(1)).alias("booking_rows"))
                  .filter(F.col("booking_rows") > 1)
                  .orderBy(F.desc("booking_rows"), "invitee_uri"))


def gold_reconciliation(silver: DataFrame, daily: DataFrame, slots: DataFrame,
                        load: DataFrame, cpb: DataFrame) -> DataFrame:
    """Booking totals of silver and each gold table side by side; all five should agree.

    Each table contributes one partial total in long form, then a single aggregate
    turns them into one row, so no table is joined to another.
    """
    parts = [
        silver.agg(F.count(F.lit(1)).cast("bigint").alias("n")).withColumn("k", F.lit("silver_rows")),
        daily.agg(F.sum("total_bookings").cast("bigint").alias("n")).withColumn("k", F.lit("daily_total")),
        slots.agg(F.sum("total_bookings").cast("bigint").alias("n")).withColumn("k", F.lit("slot_total")),
        load.agg(F.sum("total_meetings").cast("bigint").alias("n")).withColumn("k", F.lit("employee_total")),
        cpb.agg(F.sum("total_bookings").cast("bigint").alias("n")).withColumn("k", F.lit("cpb_total")),
    ]
    long = reduce(DataFrame.unionByName, parts)
    names = ["silver_rows", "daily_total", "slot_total", "employee_total", "cpb_total"]
    return long.agg(*[
        F.coalesce(F.sum(F.when(F.col("k") == n, F.col("n"))), F.lit(0)).cast("bigint").alias(n) for n in names
    ])


def unmapped_event_types(bookings: DataFrame, mapping: DataFrame) -> DataFrame:
    """Event types of created bookings that the channel map lacks, with booking counts.

    ``bookings`` are flattened created bookings before channel attribution. A booking
    without an event type counts under a NULL type. Anti join against the map, then
    distinct event ids per type.
    """
    missing = bookings.join(mapping.select("event_type_uri"), "event_type_uri", "left_anti")
    return (missing.groupBy("event_type_uri")
                   .agg(F.count_distinct("event_id").alias("unattributed_bookings"))
                   .orderBy(F.desc("unattributed_bookings"), "event_type_uri"))


def spend_restatements(files: DataFrame, silver: DataFrame) -> DataFrame:
    """Spend files delivered under one name more than once, one row per delivery.

    Gives the delivery's record count, its total of readable amounts (half-up cents) and
    ``kept_records``: how many (date, channel) amounts of silver spend come from its day. A
    record that the newer version dropped is still kept from the older one. Deliveries of one
    day share that day's count.
    """
    records = SF.ingest_spend_records(files).groupBy("source_file_name", "ingestion_timestamp", "ingestion_date").agg(
        F.count(F.lit(1)).alias("records"),
        cents(total(parse_amount("spend"))).alias("total_spend"))
    restated = records.groupBy("source_file_name").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    kept = silver.groupBy("source_file_name", "ingestion_date").agg(F.count(F.lit(1)).alias("kept_records"))
    return (records.join(restated, "source_file_name", "left_semi")
                   .join(kept, ["source_file_name", "ingestion_date"], "left")
                   .select("source_file_name", F.col("ingestion_timestamp").alias("landed_at"), "records",
                           "total_spend", F.coalesce("kept_records", F.lit(0)).alias("kept_records"))
                   .orderBy("source_file_name", "landed_at"))


def booking_landing_delay(silver: DataFrame, late_after_hours: int = 1) -> DataFrame:
    """How late bookings land: per (booking_date, channel), bookings, late bookings and the longest delay.

    A booking is late when its first landing came more than ``late_after_hours`` after
    its creation. The longest delay (hours, 2 decimals) shows how far back a refresh
    window must reach to absorb late webhooks. Bookings without a creation time are
    counted but never late.
    """
    delay_s = F.unix_micros("ingestion_timestamp") - F.unix_micros("booking_created_at")
    return (silver.groupBy("booking_date", "channel")
                  .agg(F.count(F.lit(1)).alias("bookings"),
                       F.count_if(delay_s > late_after_hours * 3_600_000_000).cast("bigint").alias("late_bookings"),
                       F.round(F.max(delay_s) / F.lit(3_600_000_000.0), 2).alias("max_delay_hours"))
                  .orderBy("booking_date", "channel"))
