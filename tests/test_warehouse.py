"""Stored tables: full refresh, idempotent reruns, catalog registration and CSV export."""

from __future__ import annotations

import os
import tempfile

import pytest

from slotledger.operators import dashboard as D
from slotledger.plans import warehouse as W
from slotledger.plans.report_sql import REPORT_SQL
from slotledger.sources import storage
from slotledger.sources.inputs import Inputs
from tests.compare import as_multiset, spark_rows


@pytest.fixture(scope="module")
def refreshed(spark, data_root):
    base = f"{data_root}/odd"
    inputs = Inputs(spark, base)
    wh = W.Warehouse(tempfile.mkdtemp(prefix="slotledger-wh-"))
    W.land_webhook_messages(inputs.webhook_messages, wh.landing)
    W.ingest_spend_files(inputs.spend_files, wh.bronze_spend, wh.rejected_spend)
    paths = [f"{base}/landed_webhooks.parquet", wh.bronze_webhooks]
    counts = {r.table_name: r.row_count for r in
              W.full_refresh(spark, paths, wh.bronze_spend, inputs.event_type_channels, wh).collect()}
    return wh, paths, inputs, counts


def test_full_refresh_stores_all_six_tables(spark, refreshed):
    from slotledger.plans import views

    wh, _, _, counts = refreshed
    assert set(counts) == set(W.ALL_TABLES)
    base = os.path.dirname(refreshed[2].base_dir + "/")
    assert counts[W.SILVER_BOOKINGS] == views.booking_count(spark, base).first()[0]
    assert counts[W.GOLD_CPB] == views.cpb_by_channel(spark, base).count()


def test_rerun_changes_no_table(spark, refreshed):
    wh, paths, inputs, counts = refreshed
    before = {t: as_multiset(spark_rows(wh.read(spark, t))) for t in W.ALL_TABLES}
    again = {r.table_name: r.row_count for r in
             W.full_refresh(spark, paths, wh.bronze_spend, inputs.event_type_channels, wh).collect()}
    assert again == counts
    assert {t: as_multiset(spark_rows(wh.read(spark, t))) for t in W.ALL_TABLES} == before


def test_silver_spend_is_partitioned_by_ingestion_date(refreshed):
    wh = refreshed[0]
    assert all(n.startswith("ingestion_date=") for n in os.listdir(wh.path(W.SILVER_SPEND)) if not n.startswith(("_", ".")))


def test_a_day_of_silver_spend_gets_one_file_however_many_tasks_hold_its_rows(spark, refreshed, many_tasks):
    from slotledger.plans import views

    stored = views.silver_spend(spark, refreshed[2].base_dir)
    assert len(stored.inputFiles()) == stored.select("ingestion_date").distinct().count() > 1


def test_register_twice_and_query_reports(spark, refreshed):
    wh, _, _, counts = refreshed
    first = {r.table_name: r.row_count for r in W.register_warehouse(spark, wh, "slotledger_test").collect()}
    second = {r.table_name: r.row_count for r in W.register_warehouse(spark, wh, "slotledger_test").collect()}
    assert first == second == counts
    from slotledger.operators import gold as G
    from slotledger.operators import quality as Q
    from slotledger.sources.catalog import query_tables

    def run(name):
        return query_tables(spark, REPORT_SQL[name], "slotledger_test", W.ALL_TABLES)

    for name in REPORT_SQL:
        run(name).collect()
    assert run("null_channel_count").first()[0] == 0
    assert run("duplicate_bookings").count() == 0
    silver, spend = wh.read(spark, W.SILVER_BOOKINGS), wh.read(spark, W.SILVER_SPEND)
    daily, slots = wh.read(spark, W.GOLD_DAILY), wh.read(spark, W.GOLD_SLOTS)
    load, cpb = wh.read(spark, W.GOLD_LOAD), wh.read(spark, W.GOLD_CPB)
    same_as = {
        "booking_count": D.booking_count(silver),
        "bookings_by_channel": D.bookings_by_channel(silver),
        "spend_by_channel": D.spend_by_channel(spend),
        "total_bookings": D.total_bookings(daily),
        "channel_booking_totals": D.channel_booking_totals(daily),
        "channel_cpb": D.channel_cpb(cpb),
        "daily_booking_trend": D.daily_booking_trend(daily),
        "bookings_by_hour": D.bookings_by_hour(slots),
        "bookings_by_weekday": D.bookings_by_weekday(slots),
        "employee_totals": D.employee_totals(load),
        "spend_without_bookings": Q.spend_without_bookings(cpb),
        "null_channel_count": Q.null_channel_count(silver),
    }
    for name, want in same_as.items():
        assert [tuple(r) for r in run(name).collect()] == [tuple(r) for r in want.collect()], name
    assert G.daily_calls_by_source(silver).count() == daily.count()
    assert spark.catalog.currentDatabase() == "default"


def test_csv_export_quotes_every_field(spark, refreshed):
    wh = refreshed[0]
    report = D.channel_cpb(wh.read(spark, W.GOLD_CPB))
    out = os.path.join(tempfile.mkdtemp(prefix="slotledger-csv-"), "report")
    storage.export_csv(report, out)
    lines = []
    for name in sorted(os.listdir(out)):
        if name.endswith(".csv"):
            with open(os.path.join(out, name)) as fh:
                lines += fh.read().splitlines()
    header = '"channel","total_bookings","total_spend","cpb"'
    assert header in lines
    data = [ln for ln in lines if ln != header]
    assert len(data) == report.count()
    assert all(ln.startswith('"') and ln.endswith('"') for ln in data)
    back = {r.channel: r for r in storage.read_csv_text(spark, out, report.columns).collect()}
    for row in report.collect():
        text = back[row.channel]
        assert int(text.total_bookings) == row.total_bookings
        assert float(text.total_spend) == row.total_spend
        assert (None if text.cpb in (None, "") else float(text.cpb)) == row.cpb


def test_write_receipt_counts_records_per_file(spark, refreshed):
    wh = refreshed[0]
    receipt = storage.write_receipt(spark, wh.bronze_webhooks).collect()
    assert sum(r.records_loaded for r in receipt) == spark.read.parquet(wh.bronze_webhooks).count()
    assert all("ingestion_date=" in r.output_file for r in receipt)


def test_landing_splits_into_two_sinks(spark, refreshed):
    from slotledger.operators import landing as L

    wh, _, inputs, _ = refreshed
    accepted, dead = L.split_dead_letters(inputs.webhook_messages)
    assert as_multiset(spark_rows(W.read_bronze_webhooks(spark, [wh.bronze_webhooks]))) == as_multiset(
        spark_rows(accepted))
    assert as_multiset(spark_rows(W.read_dead_letters(spark, wh.dead_letters))) == as_multiset(spark_rows(dead))


def test_register_over_a_new_location_follows_it(spark, refreshed, data_root):
    wh, _, _, counts = refreshed
    assert {r.table_name: r.row_count for r in W.register_warehouse(spark, wh, "slotledger_moving").collect()} == counts

    base = f"{data_root}/sf0.001"
    inputs = Inputs(spark, base)
    other = W.Warehouse(tempfile.mkdtemp(prefix="slotledger-wh2-"))
    W.land_webhook_messages(inputs.webhook_messages, other.landing)
    W.ingest_spend_files(inputs.spend_files, other.bronze_spend, other.rejected_spend)
    other_counts = {r.table_name: r.row_count for r in W.full_refresh(
        spark, [f"{base}/landed_webhooks.parquet", other.bronze_webhooks], other.bronze_spend,
        inputs.event_type_channels, other).collect()}
    moved = {r.table_name: r.row_count for r in W.register_warehouse(spark, other, "slotledger_moving").collect()}
    assert moved == other_counts != counts


def test_preview_shows_a_few_rows_of_each_table(spark, data_root):
    import json

    from slotledger.plans import views

    rows = views.preview_tables(spark, f"{data_root}/sf0.001").collect()
    per_table = {}
    for r in rows:
        per_table.setdefault(r.table_name, []).append(json.loads(r.row))
    assert set(per_table) == set(W.ALL_TABLES)
    for table, previews in per_table.items():
        assert 1 <= len(previews) <= 10
        columns = set(spark.table(f"{W.REPORT_DATABASE}.{table}").columns)
        assert all(set(p) <= columns for p in previews), table
