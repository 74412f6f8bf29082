"""Jobs over tables stored as several files, run again after new data, and in any time zone."""

import datetime as dt

from pyspark.sql import functions as F

from slotledger.functions.timeparse import parse_iso_utc, utc_date, utc_hour, utc_weekday
from slotledger.plans import views
from slotledger.sources.catalog import TableLocation, qualify, register_tables
from slotledger.sources.inputs import INPUT_SCHEMAS, read_input
from slotledger.sources.workspace import fresh_run_dir
from tests.compare import as_multiset, spark_rows


def test_streams_read_tables_of_several_files(spark, data_root):
    base = fresh_run_dir(spark, "folder-tables")
    for name in INPUT_SCHEMAS:
        read_input(spark, f"{data_root}/odd", name).repartition(3).write.parquet(f"{base}/{name}.parquet")
    landed = spark_rows(views.stream_webhook_landing(spark, base))
    assert landed and as_multiset(landed) == as_multiset(spark_rows(views.land_webhook_messages(spark, base)))
    assert views.stream_spend_files(spark, base).count() == views.stream_spend_files(spark, f"{data_root}/odd").count() > 0


def test_registering_again_shows_new_partitions(spark):
    path = fresh_run_dir(spark, "grown-table")
    days = spark.range(4).select("id", F.col("id").cast("int").alias("day"))
    table = {"grown": TableLocation(path, days.schema, ["day"])}
    for n in (2, 4):
        days.where(F.col("day") < n).write.mode("overwrite").partitionBy("day").parquet(path)
        register_tables(spark, "repeated_runs", table)
        assert spark.table("repeated_runs.grown").count() == n
    spark.sql("DROP DATABASE repeated_runs CASCADE")


def test_qualified_sql_keeps_literals():
    sql = "SELECT 'daily' AS source, \"daily\" FROM daily -- daily"
    assert qualify(sql, "d", ["daily"]) == "SELECT 'daily' AS source, \"daily\" FROM `d`.daily -- daily"


def test_utc_fields_do_not_follow_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = ["2026-03-08T02:30:00Z", "2026-05-24", "1969-12-31T23:00:00-05:00", "2026-03-01T10:00:00.5", "bad", None]
        at = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").withColumn("at", parse_iso_utc("t"))
        got = [tuple(r) for r in at.orderBy("i").select(utc_date("at"), utc_hour("at"), utc_weekday("at")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [(dt.date(2026, 3, 8), 2, 1), (dt.date(2026, 5, 24), 0, 1), (dt.date(1970, 1, 1), 4, 5),
                   (dt.date(2026, 3, 1), 10, 1), (None, None, None), (None, None, None)]
