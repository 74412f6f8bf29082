"""Continuous landing of webhook deliveries into bronze, with a dead-letter sink.

The job keeps no state across rows. Each micro-batch is classified and written once
under ``landing_root``: envelopes to ``disposition=landed`` and dead letters to
``disposition=dead``, each by ingestion date and micro-batch id, with a dynamic
partition overwrite. A batch replayed after a failure replaces exactly what its first
attempt wrote, so restarts from the checkpoint neither lose nor repeat a delivery.
Late rows land like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from slotledger.operators import landing as L
from slotledger.sources import schemas, storage

BATCH_COLUMN = "landing_batch"


def land_micro_batch(batch: DataFrame, batch_id: int, landing_root: str, fmt: str = "parquet") -> None:
    """Land one micro-batch in a single idempotent write."""
    rows = L.landing_rows(batch).withColumn(BATCH_COLUMN, F.lit(batch_id))
    storage.write_landing(rows, landing_root, fmt, batch_column=BATCH_COLUMN)


def stream_webhooks(spark: SparkSession, source_dir: str, landing_root: str, checkpoint: str,
                    *, path_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                    available_now: bool = True, fmt: str = "parquet") -> StreamingQuery:
    """Start landing delivery files that appear under ``source_dir``.

    With ``available_now`` the query takes every unseen file, in one or more
    micro-batches, and stops; otherwise it keeps running.
    """
    reader = (spark.readStream.schema(schemas.WEBHOOK_MESSAGES)
              .option("pathGlobFilter", path_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source_dir).writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: land_micro_batch(df, bid, landing_root, fmt)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _with_partitions(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("ingestion_date", DateType(), True),
                       StructField(BATCH_COLUMN, IntegerType(), True)])


def read_landed(spark: SparkSession, landing_root: str, fmt: str = "parquet") -> DataFrame:
    """Bronze envelopes written by the stream."""
    path = f"{landing_root}/{L.DISPOSITION}={L.LANDED}"
    fields = [f for f in schemas.BRONZE_WEBHOOKS.fields if f.name != "ingestion_date"]
    return storage.read_or_empty(spark, path, _with_partitions(StructType(fields)), fmt).select(*L.ENVELOPE_COLUMNS)


def read_dead_letters(spark: SparkSession, landing_root: str, fmt: str = "parquet") -> DataFrame:
    """Dead letters written by the stream, with their original columns."""
    path = f"{landing_root}/{L.DISPOSITION}={L.DEAD}"
    return storage.read_or_empty(spark, path, _with_partitions(schemas.WEBHOOK_MESSAGES), fmt).select(
        *L.MESSAGE_COLUMNS)
