"""Helpers to compare Spark results with DuckDB reference results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from slotledger.sources.inputs import INPUT_SCHEMAS

JSON_COLUMNS = {"raw_payload", "raw_record", "row"}


def duckdb_over(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in INPUT_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm(value, column: str):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return int(value.timestamp() * 1_000_000)
    if column in JSON_COLUMNS and isinstance(value, str):
        return json.dumps(json.loads(value), sort_keys=True)
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows with timestamps as epoch microseconds (independent of any time zone)."""
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
            for f in df.schema.fields]
    out = df.select(*cols)
    names = out.columns
    return [tuple(_norm(v, n) for v, n in zip(r, names)) for r in out.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, [tuple(_norm(v, n) for v, n in zip(r, names)) for r in rel.fetchall()]


def as_multiset(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
