"""Daily bookings per channel, kept current while webhook deliveries arrive.

The stream's state knows of every event the delivery that counts and the days that any of its
deliveries named. A micro-batch hands on the events that changed. They are added to a log by
day: the event in its own day, and a removal in the other days it may have stood in. Then only
the days touched are read from the log and counted again. So a batch costs what its days hold,
not the whole history, and no delivery is too late. A replayed batch replaces its own entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from slotledger.operators import gold as G
from slotledger.operators.landing import land_messages
from slotledger.plans.medallion import attributed_bookings
from slotledger.sources import schemas, storage

BATCH_COLUMN = "landing_batch"
#: The folder of a booking day; bookings without one have a folder too.
DAY, NO_DAY = "day", "none"
_KEPT = ["booking_date", "channel", "invitee_email", "booking_created_at"]
_BATCH = StructField(BATCH_COLUMN, IntegerType(), True)
_LOG = StructType([schemas.SILVER_BOOKINGS["event_id"], *[schemas.SILVER_BOOKINGS[c] for c in _KEPT],
                   StructField(DAY, StringType(), True), _BATCH])
_COUNTED = StructType([*schemas.DAILY_CALLS.fields, StructField(DAY, StringType(), True), _BATCH])


def current_bookings(messages: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per event the delivery that counts, the earliest one, and every day that its deliveries named."""
    rows = attributed_bookings(land_messages(messages), mapping)
    day = F.coalesce(F.col("booking_date").cast("string"), F.lit(NO_DAY))
    return rows.groupBy("event_id").agg(F.min(F.struct("ingestion_timestamp", *_KEPT)).alias("booking"), F.collect_set(day).alias("days"))


def _replace_batch(rows: DataFrame, batch_id: int, path: str, fmt: str, *by: str) -> None:
    (rows.withColumn(BATCH_COLUMN, F.lit(batch_id)).write.format(fmt).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*by, BATCH_COLUMN).save(path))


def update_days(changed: DataFrame, batch_id: int, log_path: str, daily_path: str, fmt: str = "parquet") -> None:
    """Log the changed events of a micro-batch, then count again the days they touch."""
    spark = changed.sparkSession
    entries = changed.select("event_id", "booking.*", F.explode("days").alias(DAY))
    stands = F.coalesce(F.col("booking_date").cast("string"), F.lit(NO_DAY)) == F.col(DAY)
    # An entry without a channel takes the event out of that day.
    logged = entries.select("event_id", *[F.when(stands, F.col(c)).alias(c) for c in _KEPT], DAY)
    _replace_batch(logged, batch_id, log_path, fmt, DAY)

    log = storage.read_or_empty(spark, log_path, _LOG, fmt)
    days = [r[DAY] for r in log.where(F.col(BATCH_COLUMN) == batch_id).select(DAY).distinct().collect()]
    latest = F.row_number().over(Window.partitionBy(DAY, "event_id").orderBy(F.desc(BATCH_COLUMN)))
    standing = log.where(F.col(DAY).isin(days)).withColumn("nth", latest).where("nth = 1 AND channel IS NOT NULL")
    counts = G.daily_calls_by_source(standing).withColumn(DAY, F.coalesce(F.col("booking_date").cast("string"), F.lit(NO_DAY)))
    # A row without a channel marks the day as counted, also where nothing is left in it.
    marks = spark.createDataFrame([(d,) for d in days], f"{DAY} string")
    _replace_batch(counts.unionByName(marks, allowMissingColumns=True), batch_id, daily_path, fmt)


def stream_daily_calls(spark: SparkSession, source_dir: str, mapping: DataFrame, log_path: str, daily_path: str,
                       checkpoint: str, *, max_files_per_trigger: int | None = None, available_now: bool = True,
                       fmt: str = "parquet") -> StreamingQuery:
    """Update the daily table from every delivery file that appears under ``source_dir``."""
    reader = spark.readStream.schema(schemas.WEBHOOK_MESSAGES).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (current_bookings(reader.parquet(source_dir), mapping).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: update_days(df, bid, log_path, daily_path, fmt)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_calls(spark: SparkSession, daily_path: str, fmt: str = "parquet") -> DataFrame:
    """The daily table: of each day the rows that were counted last; empty before the first delivery."""
    stored = storage.read_or_empty(spark, daily_path, _COUNTED, fmt)
    last = F.max(BATCH_COLUMN).over(Window.partitionBy(DAY))
    return (stored.withColumn("last", last).where((F.col("last") == F.col(BATCH_COLUMN)) & F.col("channel").isNotNull())
                  .select(*schemas.DAILY_CALLS.fieldNames()))
