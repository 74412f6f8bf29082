"""Register stored tables in Spark's catalog and query them with SQL."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableLocation:
    path: str
    schema: StructType
    partition_by: Sequence[str] = field(default_factory=tuple)


def _ddl_columns(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _location_of(spark: SparkSession, qualified: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def _same_path(a: str | None, b: str) -> bool:
    if a is None:
        return False
    return _plain(a) == _plain(b)


def _plain(path: str) -> str:
    return path.removeprefix("file:").rstrip("/")


def register_tables(spark: SparkSession, database: str, tables: Mapping[str, TableLocation],
                    fmt: str = "parquet") -> DataFrame:
    """Create ``database`` if missing and register each table over its stored location.

    Registering again with the same locations makes the catalog see what was stored since:
    new, changed and removed partitions and files. A table registered over
    another location is dropped from the catalog and registered again (the tables are
    external, so no data is deleted); this also forgets partitions of the old location.
    Partitions of partitioned tables are discovered from the folders. Returns the
    catalog's listing of the database.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, loc in tables.items():
        qualified = f"`{database}`.`{name}`"
        if spark.catalog.tableExists(f"{database}.{name}"):
            if _same_path(_location_of(spark, qualified), loc.path):
                spark.catalog.refreshTable(qualified)
                if loc.partition_by:
                    spark.sql(f"MSCK REPAIR TABLE {qualified} SYNC PARTITIONS")
                continue
            spark.sql(f"DROP TABLE {qualified}")
        parts = f" PARTITIONED BY ({', '.join(loc.partition_by)})" if loc.partition_by else ""
        spark.sql(f"CREATE TABLE {qualified} ({_ddl_columns(loc.schema)}) USING {fmt}{parts} "
                  f"LOCATION '{loc.path}'")
        if loc.partition_by:
            spark.catalog.recoverPartitions(f"{database}.{name}")
    return spark.sql(f"SHOW TABLES IN `{database}`")


def qualify(sql: str, database: str, tables: Sequence[str]) -> str:
    """``sql`` with each bare table name in ``tables`` prefixed by ``database``.

    String literals, quoted names and comments stay as they are.
    """
    names = "|".join(re.escape(t) for t in sorted(tables, key=len, reverse=True))
    untouched = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/"""
    return re.sub(rf"{untouched}|(?<![\w.`])({names})\b",
                  lambda m: f"`{database}`.{m[1]}" if m[1] else m[0], sql, flags=re.DOTALL)


def query_tables(spark: SparkSession, sql: str, database: str | None = None,
                 tables: Sequence[str] = ()) -> DataFrame:
    """Run SQL over registered tables.

    With ``database`` and ``tables``, the bare table names in the SQL are qualified with
    the database, so the session's current database is left alone.
    """
    if database is not None and tables:
        sql = qualify(sql, database, tables)
    return spark.sql(sql)
