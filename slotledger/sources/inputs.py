"""Readers for the raw input tables, one Parquet dataset per table under a folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from slotledger.sources import schemas

INPUT_SCHEMAS = {
    "webhook_messages": schemas.WEBHOOK_MESSAGES,
    "landed_webhooks": schemas.BRONZE_WEBHOOKS,
    "spend_files": schemas.SPEND_FILES,
    "spend_indexes": schemas.SPEND_INDEXES,
    "event_type_channels": schemas.EVENT_TYPE_CHANNELS,
}


def read_input(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``{base_dir}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """The five raw tables of one environment, read lazily."""

    spark: SparkSession
    base_dir: str

    @property
    def webhook_messages(self) -> DataFrame:
        return read_input(self.spark, self.base_dir, "webhook_messages")

    @property
    def landed_webhooks(self) -> DataFrame:
        return read_input(self.spark, self.base_dir, "landed_webhooks")

    @property
    def spend_files(self) -> DataFrame:
        return read_input(self.spark, self.base_dir, "spend_files")

    @property
    def spend_indexes(self) -> DataFrame:
        return read_input(self.spark, self.base_dir, "spend_indexes")

    @property
    def event_type_channels(self) -> DataFrame:
        return read_input(self.spark, self.base_dir, "event_type_channels")
