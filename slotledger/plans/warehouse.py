"""Stored bronze, silver and gold tables and the jobs that refresh them.

The refresh reads all bronze with declared schemas and replaces each silver and gold
table whole, in order, stopping at the first failure: every step is a Spark action
whose error propagates before the next step starts. Because it rereads all bronze,
late rows are absorbed, and a rerun on unchanged bronze rewrites identical tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from slotledger.functions.timeparse import utc_date
from slotledger.operators import dashboard as D
from slotledger.operators import gold as G
from slotledger.operators import landing as L
from slotledger.operators import spend_files as SF
from slotledger.plans import medallion as M
from slotledger.sources import schemas, storage
from slotledger.sources.catalog import TableLocation, register_tables
from slotledger.sources.spend_store import SpendStore

SILVER_BOOKINGS = "silver_booking_events_clean"
SILVER_SPEND = "silver_marketing_spend_clean"
GOLD_DAILY = "gold_daily_calls_by_source"
GOLD_SLOTS = "gold_booking_time_slot"
GOLD_LOAD = "gold_employee_meeting_load"
GOLD_CPB = "gold_cpb_by_channel"
GOLD_TABLES = [GOLD_DAILY, GOLD_SLOTS, GOLD_LOAD, GOLD_CPB]
ALL_TABLES = [SILVER_BOOKINGS, SILVER_SPEND, *GOLD_TABLES]

TABLE_SCHEMAS = {
    SILVER_BOOKINGS: schemas.SILVER_BOOKINGS,
    SILVER_SPEND: schemas.SILVER_SPEND,
    GOLD_DAILY: schemas.DAILY_CALLS,
    GOLD_SLOTS: schemas.TIME_SLOTS,
    GOLD_LOAD: schemas.EMPLOYEE_LOAD,
    GOLD_CPB: schemas.CPB,
}
PARTITIONS = {SILVER_SPEND: ("ingestion_date",)}
REPORT_DATABASE = "booking_reports"


@dataclass(frozen=True)
class Warehouse:
    """Table locations under one root folder."""

    root: str
    fmt: str = "parquet"

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    @property
    def landing(self) -> str:
        return self.path("bronze/landing")

    @property
    def bronze_webhooks(self) -> str:
        return f"{self.landing}/{L.DISPOSITION}={L.LANDED}"

    @property
    def dead_letters(self) -> str:
        return f"{self.landing}/{L.DISPOSITION}={L.DEAD}"

    @property
    def bronze_spend(self) -> str:
        return self.path("bronze/spend")

    @property
    def rejected_spend(self) -> str:
        return self.path("bronze/rejected_spend")

    @property
    def spend_fetch_errors(self) -> str:
        return self.path("bronze/spend_fetch_errors")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return storage.read_table(spark, self.path(table), self.fmt, TABLE_SCHEMAS[table])

    def locations(self) -> dict[str, TableLocation]:
        return {t: TableLocation(self.path(t), TABLE_SCHEMAS[t], PARTITIONS.get(t, ())) for t in ALL_TABLES}


# ---- landing -----------------------------------------------------------------------

def land_webhook_messages(messages: DataFrame, landing_root: str, fmt: str = "parquet") -> None:
    """Land deliveries in one pass: bronze envelopes and dead letters, both by ingestion_date.

    Bronze lands under ``landing_root/disposition=landed`` and dead letters, with their
    bodies intact, under ``landing_root/disposition=dead``. Each body is parsed once
    and nothing is cached, so the job scales with the input like a plain scan.
    """
    storage.write_landing(L.landing_rows(messages), landing_root, fmt)


def read_dead_letters(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Dead letters stored by the landing job, with their original columns."""
    schema = StructType([*schemas.WEBHOOK_MESSAGES.fields, StructField("ingestion_date", DateType(), True)])
    return storage.read_or_empty(spark, path, schema, fmt).select(*L.MESSAGE_COLUMNS)


def replay_dead_letters(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Add the dead letters that can still be used to webhook bronze; returns what was added.

    A message that bronze already holds is left out, so a second run adds nothing. Every run
    first stores what it adds in a folder of its own. The dead letters stay where they are.
    """
    landed = read_bronze_webhooks(spark, [wh.bronze_webhooks], wh.fmt).select("event_id")
    added = L.replayable_envelopes(read_dead_letters(spark, wh.dead_letters, wh.fmt)).join(landed, "event_id", "left_anti")
    run = wh.path(f"bronze/replayed/{uuid.uuid4().hex}")
    storage.overwrite_table(added.select(*L.ENVELOPE_COLUMNS), run, wh.fmt)
    stored = storage.read_table(spark, run, wh.fmt, schemas.BRONZE_WEBHOOKS)
    stored.write.format(wh.fmt).mode("append").partitionBy("ingestion_date").save(wh.bronze_webhooks)
    return stored


def read_bronze_webhooks(spark: SparkSession, paths: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """All bronze envelope tables under ``paths`` as one DataFrame; a missing one is an error."""
    frames = [storage.read_table(spark, p, fmt, schemas.BRONZE_WEBHOOKS).select(*L.ENVELOPE_COLUMNS) for p in paths]
    return reduce(DataFrame.unionByName, frames)


def ingest_spend_files(files: DataFrame, bronze_path: str, rejected_path: str, fmt: str = "parquet",
                       merged: bool = False) -> None:
    """Every accepted delivery's records to bronze spend; other deliveries to quarantine, by landing day.

    ``merged`` stores whole days instead of a partition per day and file; it suits loads of many files.
    """
    _store_spend(SF.stored_records(files), SpendStore(bronze_path, fmt), merged)
    storage.replace_days(SF.rejected_spend_files(files), "landed_at", rejected_path, fmt)


def _store_spend(records: DataFrame, store: SpendStore, merged: bool) -> None:
    if merged:
        store.write_merged(records)
    else:
        store.write(records)


def ingest_daily_spend(indexes: DataFrame, files: DataFrame, bronze_path: str, errors_path: str,
                       fmt: str = "parquet", merged: bool = False) -> None:
    """From each index fetch, load the latest listed file into bronze spend.

    A later fetch of the same file on the same day replaces the earlier rows; other
    days add copies. Fetches that load nothing are written as error records by fetch day, and
    replace all that an earlier run wrote for the days of ``indexes``. ``merged`` is as in ``ingest_spend_files``.
    """
    winners, problems = SF.pick_daily_deliveries(SF.latest_spend_file(indexes), files)
    _store_spend(SF.daily_spend_records(winners), SpendStore(bronze_path, fmt), merged)
    # A row without a fetch stands for a day, so that a day without errors is replaced too.
    days = indexes.groupBy(utc_date("fetched_at")).agg(F.min("fetched_at").alias("fetched_at")).select("fetched_at")
    storage.replace_days(problems.unionByName(days, allowMissingColumns=True), "fetched_at", errors_path, fmt)


def read_spend_fetch_errors(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stored error records of the daily spend load."""
    stored = storage.read_or_empty(spark, path, schemas.SPEND_FETCH_ERRORS, fmt)
    return stored.where("fetch_id IS NOT NULL")


def backfill_missed_spend(indexes: DataFrame, files: DataFrame, bronze_path: str, outcome_path: str,
                          fmt: str = "parquet", merged: bool = False) -> None:
    """Add listed spend files that bronze spend does not hold yet, however late they landed.

    ``outcome_path`` is replaced by the files this run looked for (source_file_name,
    delivery_id); those without a delivery are still missing. A second run finds nothing to add.
    ``merged`` is as in ``ingest_spend_files``.
    """
    spark = files.sparkSession
    loaded = SpendStore(bronze_path, fmt).read(spark).select("source_file_name").distinct()
    storage.overwrite_table(SF.missed_spend_files(indexes, files, loaded), outcome_path, fmt)
    found = read_backfill(spark, outcome_path, fmt).where("delivery_id IS NOT NULL")
    deliveries = files.join(found.select("delivery_id"), "delivery_id", "left_semi")
    _store_spend(SF.stored_records(deliveries), SpendStore(bronze_path, fmt), merged)


def read_backfill(spark: SparkSession, outcome_path: str, fmt: str = "parquet") -> DataFrame:
    """The files that the last backfill looked for."""
    return storage.read_table(spark, outcome_path, fmt, schemas.SPEND_BACKFILL)


def read_bronze_spend(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stored spend records, without the marks that empty files leave."""
    return SF.only_records(SpendStore(path, fmt).read(spark)).select(*SF.BRONZE_COLUMNS)


# ---- silver and gold ---------------------------------------------------------------

def _stored_counts(spark: SparkSession, wh: Warehouse, tables: Sequence[str]) -> DataFrame:
    parts = [wh.read(spark, t).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(t).alias("table_name"), "row_count") for t in tables]
    return reduce(DataFrame.unionByName, parts)


def build_silver_bookings(bronze: DataFrame, mapping: DataFrame, wh: Warehouse) -> None:
    storage.overwrite_table(M.silver_bookings(bronze, mapping), wh.path(SILVER_BOOKINGS), wh.fmt)


def build_silver_spend(bronze: DataFrame, wh: Warehouse) -> None:
    by = PARTITIONS[SILVER_SPEND]
    # Every task holds rows of most days, and would write a small file for each of them.
    storage.overwrite_partitioned(M.silver_spend(bronze).hint("rebalance", *by), wh.path(SILVER_SPEND), by, wh.fmt)


def refresh_gold(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Read stored silver and replace the four gold tables; returns stored row counts.

    The cost-per-booking table reads the stored daily table back instead of
    recomputing it.
    """
    bookings = wh.read(spark, SILVER_BOOKINGS)
    spend = wh.read(spark, SILVER_SPEND)
    storage.overwrite_table(G.daily_calls_by_source(bookings), wh.path(GOLD_DAILY), wh.fmt)
    storage.overwrite_table(G.booking_time_slot(bookings), wh.path(GOLD_SLOTS), wh.fmt)
    storage.overwrite_table(G.employee_meeting_load(bookings), wh.path(GOLD_LOAD), wh.fmt)
    cpb = G.cpb_by_channel(wh.read(spark, GOLD_DAILY), G.daily_spend_amounts(spend))
    storage.overwrite_table(cpb, wh.path(GOLD_CPB), wh.fmt)
    return _stored_counts(spark, wh, GOLD_TABLES)


def stored_dashboard(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Every dashboard report from the four stored gold tables; a missing one is an error."""
    return D.whole_dashboard(*[wh.read(spark, t) for t in GOLD_TABLES])


def full_refresh(spark: SparkSession, bronze_webhook_paths: Sequence[str], bronze_spend_path: str,
                 mapping: DataFrame, wh: Warehouse) -> DataFrame:
    """Rebuild silver bookings, silver spend and the gold tables from all bronze, in order."""
    bronze = read_bronze_webhooks(spark, bronze_webhook_paths, wh.fmt)
    build_silver_bookings(bronze, mapping, wh)
    build_silver_spend(read_bronze_spend(spark, bronze_spend_path, wh.fmt), wh)
    refresh_gold(spark, wh)
    return _stored_counts(spark, wh, ALL_TABLES)


def register_warehouse(spark: SparkSession, wh: Warehouse, database: str = REPORT_DATABASE) -> DataFrame:
    """Register the six tables in ``database``; returns row counts read through the catalog."""
    register_tables(spark, database, wh.locations(), wh.fmt)
    parts = [spark.table(f"{database}.{t}").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in ALL_TABLES]
    return reduce(DataFrame.unionByName, parts)
