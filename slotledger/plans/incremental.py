"""Silver bookings kept up to date from new bronze files alone.

The store remembers which bronze files it has used. A refresh parses only the others. Of an
event's deliveries the earliest counts, so most new rows are either new events or change
nothing; only a late delivery with an earlier time replaces a stored row. The days that gain or
lose rows are written anew as a further revision, and all other days stay as they are. One log
entry, written last, makes a revision count, so a refresh that fails changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from slotledger.operators import bookings as B
from slotledger.plans import medallion as M
from slotledger.sources import schemas, storage

#: A row per day that a revision wrote (file is NULL) and per bronze file that it used.
LOG = StructType([StructField("revision", IntegerType()), StructField("day", DateType()), StructField("file", StringType())])
_STORED = StructType([*schemas.SILVER_BOOKINGS.fields, StructField("revision", IntegerType())])


@dataclass(frozen=True)
class SilverStore:
    """Silver bookings by ingestion date and revision, and their log, under one folder."""

    root: str
    fmt: str = "parquet"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def log(self, spark: SparkSession) -> DataFrame:
        return storage.read_or_empty(spark, self.path("log"), LOG, self.fmt)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current silver bookings: of each day its last revision."""
        last = (self.log(spark).where("file IS NULL").groupBy(F.col("day").alias("of"))
                .agg(F.max("revision").alias("current")))
        rows = storage.read_or_empty(spark, self.path("bookings"), _STORED, self.fmt)
        same = rows["ingestion_date"].eqNullSafe(last["of"]) & (rows["revision"] == last["current"])
        return rows.join(last, same, "left_semi").select(*B.SILVER_COLUMNS)


def unused_bronze(spark: SparkSession, paths: Sequence[str], used: set[str], fmt: str) -> tuple[DataFrame | None, list[str]]:
    """Bronze rows of the files under ``paths`` that are not ``used``, and those files."""
    frames, names = [], []
    for path in paths:
        found = [f for f in storage.read_table(spark, path, fmt, schemas.BRONZE_WEBHOOKS).inputFiles() if f not in used]
        if not found:
            continue
        reader = spark.read.format(fmt).schema(schemas.BRONZE_WEBHOOKS)
        if not unquote(found[0]).endswith(path.rstrip("/").rsplit("/", 1)[-1]):
            reader = reader.option("basePath", path)  # a folder, whose partitions are named below it
        frames.append(reader.load([unquote(f) for f in found]))
        names += found
    return (reduce(DataFrame.unionByName, frames) if frames else None), names


def refresh_silver(spark: SparkSession, bronze_paths: Sequence[str], mapping: DataFrame, store: SilverStore) -> int:
    """Take in the bronze files that are new under ``bronze_paths``; returns how many there were.

    The result equals silver built from all bronze. A change of the channel map only applies to
    events that arrive after it; for older ones start a new store.
    """
    log = store.log(spark)
    used = {r["file"] for r in log.where("file IS NOT NULL").select("file").distinct().collect()}
    bronze, files = unused_bronze(spark, bronze_paths, used, store.fmt)
    if bronze is None:
        return 0

    def work(df: DataFrame) -> DataFrame:
        path = store.path(f"work/{uuid.uuid4().hex}")
        storage.overwrite_table(df, path, store.fmt)
        return storage.read_table(spark, path, store.fmt, df.schema)

    arrived, known = work(M.silver_bookings(bronze, mapping)), store.read(spark)
    stored = known.select(F.col("event_id").alias("known"), F.col("ingestion_timestamp").alias("known_at"),
                          F.col("ingestion_date").alias("known_day"))
    earlier = F.col("known").isNull() | (F.col("ingestion_timestamp") < F.col("known_at"))
    taken = work(arrived.join(stored, F.col("event_id") == F.col("known"), "left").where(earlier))

    days = [r[0] for r in taken.select("ingestion_date").union(taken.where("known IS NOT NULL").select("known_day")).distinct().collect()]
    touched = F.col("ingestion_date").isin([d for d in days if d is not None])
    if None in days:
        touched = touched | F.col("ingestion_date").isNull()
    revision = (log.agg(F.max("revision")).first()[0] or 0) + 1
    rows = (known.where(touched).join(taken.select("event_id"), "event_id", "left_anti").select(*B.SILVER_COLUMNS)
            .unionByName(taken.select(*B.SILVER_COLUMNS)).withColumn("revision", F.lit(revision)))
    # Every task holds rows of most days, and would write a small file for each of them.
    (rows.hint("rebalance", "ingestion_date").write.format(store.fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("ingestion_date", "revision").save(store.path("bookings")))
    entries = [(revision, d, None) for d in days] + [(revision, None, f) for f in files]
    spark.createDataFrame(entries, LOG).coalesce(1).write.format(store.fmt).mode("append").save(store.path("log"))
    return len(files)
