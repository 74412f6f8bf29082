"""Readers and writers for bronze, silver and gold tables.

The storage format is an argument (Parquet by default; ``delta`` passes straight
through when its package is on the classpath). Writes never collect data: every
write is a distributed Spark job, many rows per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotledger.functions import jsonshape as J
from slotledger.functions.timeparse import utc_date
from slotledger.sources import schemas

# Spark writes JSON times to the millisecond unless told otherwise; Parquet ignores the option.
_WHOLE_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_landing(rows: DataFrame, root: str, fmt: str = "parquet", batch_column: str | None = None) -> None:
    """Write landing rows under ``root/disposition=landed|dead/ingestion_date=.../``.

    Without ``batch_column`` rows are appended. With it (a streaming micro-batch id)
    the batch's partitions are overwritten dynamically, so a replayed batch rewrites
    exactly what its first attempt wrote.
    """
    by = ["disposition", "ingestion_date"]
    if batch_column is None:
        rows.write.format(fmt).mode("append").partitionBy(*by).save(root)
    else:
        (rows.write.format(fmt).mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy(*by, batch_column)
             .save(root))


def read_if_stored(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame | None:
    """Read a table; None when its folder is missing."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.format(fmt).schema(schema).load(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_or_empty(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table that may have had no rows to store; only a missing folder reads as empty."""
    found = read_if_stored(spark, path, schema, fmt)
    return spark.createDataFrame([], schema) if found is None else found


def write_bronze_spend(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Store spend records per (ingestion_date, source_file_name).

    Only the partitions present in ``df`` are replaced, so a rerun of the same file on
    the same day replaces its rows, while the same file on a later day adds a copy.
    Each partition is a small file of its own, and opening it costs more than its rows, so
    the partitions are dealt over all cores, each to one task.
    """
    by = ["ingestion_date", "source_file_name"]
    (df.repartition(df.sparkSession.sparkContext.defaultParallelism, *by).write.format(fmt).mode("overwrite").options(**_WHOLE_TIMES)
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*by)
       .save(path))


def replace_days(df: DataFrame, time_column: str, path: str, fmt: str = "parquet") -> None:
    """Store rows by the UTC date of ``time_column`` as ``ingestion_date``; days in ``df`` are replaced."""
    (df.withColumn("ingestion_date", utc_date(time_column))
       .write.format(fmt).mode("overwrite").options(**_WHOLE_TIMES)
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy("ingestion_date")
       .save(path))


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a whole table."""
    df.write.format(fmt).mode("overwrite").save(path)


def overwrite_partitioned(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet") -> None:
    """Replace a whole table (every partition), written partitioned by ``by``."""
    (df.write.format(fmt).mode("overwrite")
       .option("partitionOverwriteMode", "static")
       .partitionBy(*by)
       .save(path))


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """Scan a stored table; partition folders are discovered."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_webhook_json(envelopes: DataFrame, path: str) -> None:
    """Store bronze envelopes by ingestion date, one JSON object per line.

    ``raw_payload`` is nested as the JSON it holds, unchanged but for line breaks between its
    values. Text that is not JSON is stored as a JSON string. Days in ``envelopes`` are replaced.
    """
    raw = F.col("raw_payload")
    listed = F.to_json(F.array(raw))
    as_string = F.substr(listed, F.lit(2), F.length(listed) - 2)
    nested = F.when(J.is_one_value(raw), F.translate(raw, "\r\n", "  ")).otherwise(as_string)
    plain = [f.name for f in schemas.BRONZE_WEBHOOKS.fields if f.name not in ("raw_payload", "ingestion_date")]
    others = F.to_json(F.struct(*plain), {**_WHOLE_TIMES, "ignoreNullFields": "false"})
    line = F.concat(F.lit('{"raw_payload":'), nested, F.lit(","), F.substr(others, F.lit(2)))
    (envelopes.select(line.alias("value"), "ingestion_date")
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("ingestion_date").text(path))


def read_webhook_json(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Scan bronze envelopes kept as JSON, with ``ingestion_date`` from the folder names.

    ``raw_payload`` is declared as STRING, so the nested object is kept as JSON text. With
    ``multi_line`` each file holds one pretty-printed object or array, else one object per line.
    """
    return spark.read.schema(schemas.BRONZE_WEBHOOKS).option("multiLine", multi_line).json(path)


def read_spend_json(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Scan bronze spend kept as JSON: an array per file with ``multi_line``, else one object per line."""
    return spark.read.schema(schemas.BRONZE_SPEND).option("multiLine", multi_line).json(path)


def write_receipt(spark: SparkSession, path: str, fmt: str = "parquet", partition: str | None = None) -> DataFrame:
    """Records stored per output file of a written table (optionally one partition folder).

    Reads only file metadata columns, so the receipt costs one pass over row counts.
    """
    source = path if partition is None else f"{path.rstrip('/')}/{partition}"
    return (spark.read.format(fmt).load(source)
                 .groupBy(F.col("_metadata.file_path").alias("output_file"))
                 .agg(F.count(F.lit(1)).alias("records_loaded"))
                 .orderBy("output_file"))


def export_csv(df: DataFrame, path: str) -> None:
    """Save a result as CSV with a header line and every field quoted; NULL is empty."""
    (df.write.mode("overwrite")
       .option("header", True)
       .option("quoteAll", True)
       .option("nullValue", "")
       .csv(path))


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read an exported CSV back with every column as text."""
    schema = StructType.fromJson({"type": "struct", "fields": [
        {"name": c, "type": "string", "nullable": True, "metadata": {}} for c in columns]})
    return spark.read.schema(schema).option("header", True).csv(path)
