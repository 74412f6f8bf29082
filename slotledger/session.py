"""A Spark session configured for these jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# partition counts at run time, splits skewed shuffle partitions, and timestamps
# are shown in UTC (results do not depend on it; every calendar field is UTC).
# State of streams is kept on disk instead of in the executors' memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "slotledger", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``RECOMMENDED_CONF`` plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
