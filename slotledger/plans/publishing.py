"""Publish stored tables as versions, so that readers see the old or the new ones and never a mix.

Every refresh builds its tables in a folder of their own. They become the current version when
one record of them is written, as the last step. A refresh that fails before leaves that record
unwritten, so its tables are never read and the version before stays current. Earlier versions
stay readable. One publisher at a time is assumed.
"""

from __future__ import annotations

import calendar
import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from slotledger.functions.timeparse import utc_date
from slotledger.plans import medallion as M
from slotledger.plans import warehouse as W
from slotledger.sources import schemas, storage
from slotledger.sources.inputs import Inputs

RECORD = StructType([StructField("version", IntegerType()), StructField("label", StringType()), StructField("folder", StringType())])


@dataclass(frozen=True)
class Published:
    """The versions of a warehouse under one root folder."""

    root: str
    fmt: str = "parquet"

    def _warehouse(self, folder: str) -> W.Warehouse:
        return W.Warehouse(f"{self.root.rstrip('/')}/versions/{folder}", self.fmt)

    def draft(self) -> W.Warehouse:
        """An empty warehouse to build the next version in."""
        return self._warehouse(uuid.uuid4().hex)

    def versions(self, spark: SparkSession) -> DataFrame:
        """Every published version, as (version, label, folder)."""
        return storage.read_or_empty(spark, f"{self.root.rstrip('/')}/published", RECORD, self.fmt)

    def publish(self, spark: SparkSession, draft: W.Warehouse, label: str = "") -> int:
        """Make a finished draft the current version; returns its number."""
        number = (self.versions(spark).agg(F.max("version")).first()[0] or 0) + 1
        record = spark.createDataFrame([(number, label, draft.root.rsplit("/", 1)[-1])], RECORD)
        record.coalesce(1).write.format(self.fmt).mode("append").save(f"{self.root.rstrip('/')}/published")
        return number

    def current(self, spark: SparkSession) -> W.Warehouse | None:
        """The tables of the last published version; None before the first."""
        last = self.versions(spark).orderBy(F.desc("version")).first()
        return last and self._warehouse(last["folder"])

    def labelled(self, spark: SparkSession) -> dict[str, W.Warehouse]:
        """The last version of each label, in order of labels."""
        rows = self.versions(spark).groupBy("label").agg(F.max_by("folder", "version").alias("folder")).orderBy("label").collect()
        return {r["label"]: self._warehouse(r["folder"]) for r in rows}


def publish_refresh(spark: SparkSession, bronze_webhook_paths: Sequence[str], bronze_spend_path: str,
                    mapping: DataFrame, published: Published) -> DataFrame:
    """``warehouse.full_refresh`` into a new version; returns the stored row counts."""
    draft = published.draft()
    counts = W.full_refresh(spark, bronze_webhook_paths, bronze_spend_path, mapping, draft)
    published.publish(spark, draft)
    return counts


# ---- month-end reports --------------------------------------------------------------

def _month(at: Column) -> Column:
    return F.trunc(utc_date(at), "month")


def arrival_months(inputs: Inputs) -> list[dt.date]:
    """Months (UTC) in which any webhook or spend file arrived, in order."""
    arrivals = [inputs.landed_webhooks.select(_month(F.col("ingestion_timestamp")).alias("month")),
                inputs.webhook_messages.select(_month(F.col("received_at")).alias("month")),
                inputs.spend_files.select(_month(F.col("landed_at")).alias("month"))]
    return [r["month"] for r in reduce(DataFrame.union, arrivals).where("month IS NOT NULL").distinct().orderBy("month").collect()]


def publish_months(inputs: Inputs, published: Published) -> None:
    """Publish the cost-per-booking table as of each month's end, one version per month.

    A month's version takes in what had arrived by then. Of an event's deliveries the first one
    counts, and later arrivals never change that, so webhooks are parsed and deduplicated once
    for all months. A month that is published already with the same rows is left as it is.
    """
    spark, arrived = inputs.spark, published.draft()
    bronze = M.bronze_webhooks(inputs.landed_webhooks, inputs.webhook_messages)
    storage.overwrite_table(M.silver_bookings(bronze, inputs.event_type_channels), arrived.path(W.SILVER_BOOKINGS), arrived.fmt)
    storage.overwrite_table(M.bronze_spend(inputs.spend_files).drop("raw_record"), arrived.bronze_spend, arrived.fmt)
    bookings, spend = arrived.read(spark, W.SILVER_BOOKINGS), spark.read.format(arrived.fmt).load(arrived.bronze_spend)
    known = published.labelled(spark)
    for month in arrival_months(inputs):
        end = F.lit(month + dt.timedelta(days=calendar.monthrange(month.year, month.month)[1]))
        by_then = utc_date("ingestion_timestamp") < end
        tables, draft = M.Gold(bookings.where(by_then), M.silver_spend(spend.where(by_then))), published.draft()
        storage.overwrite_table(tables.cpb, draft.path(W.GOLD_CPB), draft.fmt)
        before, now = known.get(month.isoformat()), draft.read(spark, W.GOLD_CPB)
        if before is None or not _same_rows(before.read(spark, W.GOLD_CPB), now):
            published.publish(spark, draft, month.isoformat())


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def changed_by_late_data(spark: SparkSession, published: Published) -> DataFrame:
    """What each month's version changed in the days before that month.

    One row per (published_month, report_date, channel) whose bookings, spend or cost per
    booking differ from the version before; a side without the row has NULLs.
    """
    values = {"total_bookings": "bookings", "total_spend": "spend", "cpb": "cpb"}
    versions = published.labelled(spark)
    months = spark.createDataFrame([(i, dt.date.fromisoformat(m)) for i, m in enumerate(versions)], "nth int, published_month date")
    tables = [spark.createDataFrame([], schemas.CPB), *[wh.read(spark, W.GOLD_CPB) for wh in versions.values()]]
    rows = reduce(DataFrame.union, [t.select(F.lit(i - 1).alias("nth"), "report_date", "channel", *values) for i, t in enumerate(tables)])
    # Every row stands in its own version as new and in the next one as old.
    sides = rows.select("nth", "report_date", "channel", F.lit(True).alias("is_new"), *values).union(
        rows.select(F.col("nth") + 1, "report_date", "channel", F.lit(False), *values))
    side = lambda name, new: F.max(F.when(F.col("is_new") == F.lit(new), F.col(name)))
    met = sides.groupBy("nth", "report_date", "channel").agg(
        F.count_distinct("is_new").alias("sides"),
        *[side(name, new).alias(f"{'new' if new else 'old'}_{short}") for name, short in values.items() for new in (False, True)])
    differs = reduce(Column.__or__, [~F.col(f"old_{s}").eqNullSafe(F.col(f"new_{s}")) for s in values.values()], F.col("sides") == 1)
    return (met.where(differs & (F.col("nth") > 0)).join(F.broadcast(months), "nth").where("report_date < published_month")
            .select("published_month", "report_date", "channel", "old_bookings", "new_bookings", "old_spend", "new_spend", "old_cpb", "new_cpb"))
