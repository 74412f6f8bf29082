"""Bronze spend records to the silver spend table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotledger.functions.money import parse_amount

SILVER_COLUMNS = ["spend_date", "channel", "spend", "source_file_name", "source_system", "ingestion_date"]


def normalize_spend(bronze: DataFrame) -> DataFrame:
    """Typed spend rows.

    spend_date reads ``YYYY-MM-DD`` only. channel is lower-cased with leading and
    trailing spaces (U+0020) removed; tabs and no-break spaces stay, so a channel
    name never silently merges with another. Text that is not a plain decimal number
    gives a NULL amount.
    """
    return bronze.select(
        F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("spend_date"),
        F.lower(F.btrim(F.col("channel"), F.lit(" "))).alias("channel"),
        parse_amount(F.col("spend")).alias("spend"),
        "source_file_name", "source_system", "ingestion_date",
    )


def drop_incomplete_spend(spend: DataFrame) -> DataFrame:
    """Require a date, a channel and an amount; zero, negative and empty-channel rows stay."""
    return spend.filter(F.col("spend_date").isNotNull() & F.col("channel").isNotNull()
                        & F.col("spend").isNotNull())


def dedupe_spend(spend: DataFrame) -> DataFrame:
    """One row per (spend_date, channel, source_file_name): latest ingestion_date, then highest spend.

    Grouped ``max`` of a struct, combined on the map side before the shuffle.
    """
    keys = ["spend_date", "channel", "source_file_name"]
    return (spend.groupBy(*keys)
                 .agg(F.max(F.struct("ingestion_date", "spend", "source_system")).alias("_w"))
                 .select(*keys, F.col("_w.spend").alias("spend"),
                         F.col("_w.source_system").alias("source_system"),
                         F.col("_w.ingestion_date").alias("ingestion_date"))
                 .select(*SILVER_COLUMNS))
