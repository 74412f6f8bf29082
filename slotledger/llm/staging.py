"""Intermediate tables in the shared folder of the session.

A staged table cuts the lineage: it is read back from storage that every executor sees,
so a lost executor never forces the steps before it to run again. The planner also knows
its size, and broadcasts it only below ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotledger.sources.workspace import fresh_run_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared root and read it back."""
    path = fresh_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_below(table: DataFrame, row_bytes: int, limit: int = 48 << 20) -> DataFrame:
    """Ask for a broadcast of a staged table if its rows take at most ``limit`` bytes.

    Beyond that the join shuffles both sides. Worth it where the other side carries texts.
    """
    return F.broadcast(table) if table.count() * row_bytes <= limit else table
