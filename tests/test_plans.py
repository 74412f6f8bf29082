"""Physical-plan guards: pushdown, pruning, a single parse per body, no cross joins, no Python UDFs."""

from __future__ import annotations

import inspect

import pytest

from slotledger.operators import landing as L
from slotledger.plans import medallion as M
from slotledger.plans import views
from slotledger.sources.inputs import Inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# Reports that only read (no stored tables): their plans can be inspected without side effects.
PURE = [name for name, fn in inspect.getmembers(views, inspect.isfunction)
        if fn.__module__ == views.__name__ and not name.startswith("_")
        and name not in {"land_webhook_messages", "dead_letter_messages", "ingest_spend_records",
                         "ingest_daily_spend", "silver_bookings", "silver_spend", "full_refresh", "refresh_gold",
                         "register_report_tables", "preview_tables", "sql_reports_over_catalog",
                         "export_report_csv", "stream_webhook_landing", "stream_spend_files"}]


@pytest.mark.parametrize("name", PURE)
def test_no_cross_join_and_no_python_udf(spark, data_root, name):
    plan = _plan(getattr(views, name)(spark, f"{data_root}/sf0.001"))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, (name, node)


def test_each_body_is_parsed_once(spark, data_root):
    msgs = Inputs(spark, f"{data_root}/sf0.001").webhook_messages
    accepted, _ = L.split_dead_letters(msgs)
    plan = _plan(accepted.filter("event_name = 'invitee.created'"))
    assert plan.count("parseJson") == 1


def test_parsed_bodies_are_read_in_place(spark, data_root):
    """Taking the whole body out of the parsed text would build it a second time."""
    plan = _plan(L.land_messages(Inputs(spark, f"{data_root}/sf0.001").webhook_messages))
    assert "$[0].payload.uri, StringType" in plan and "$[0], VariantType" not in plan


def test_event_filter_reaches_the_bronze_scan_and_map_is_broadcast(spark, data_root):
    inputs = Inputs(spark, f"{data_root}/sf0.001")
    silver = M.silver_bookings(M.bronze_webhooks(inputs.landed_webhooks), inputs.event_type_channels)
    plan = _plan(silver)
    assert "EqualTo(event_name,invitee.created)" in plan
    assert "BroadcastHashJoin" in plan


def test_spend_scans_read_only_needed_columns(spark, data_root):
    base = f"{data_root}/sf0.001"
    assert "ReadSchema: struct<content:string>" in _plan(views.missing_spend_count(spark, base))
    by_channel = _plan(views.spend_by_channel(spark, base))
    assert "ReadSchema: struct<source_file_name:string,content:string,landed_at:timestamp>" in by_channel


def test_bookings_do_not_read_unused_bronze_columns(spark, data_root):
    plan = _plan(views.booking_count(spark, f"{data_root}/sf0.001"))
    landed_scans = [line for line in plan.splitlines() if "landed_webhooks.parquet" in line]
    assert landed_scans and all("source_system" not in line for line in landed_scans)


def test_deduplication_shuffles_only_needed_columns(spark, data_root):
    plan = _plan(views.daily_calls_by_source(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan
    shuffled = next(line for line in plan.splitlines() if "event_id" in line and "Project [" in line)
    assert not any(x in shuffled for x in ("utm_", "host", "employee"))
