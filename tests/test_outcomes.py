"""Stored dashboards, JSON bronze and the live daily table agree with the lazy reports."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from slotledger.plans import medallion as M
from slotledger.plans import views
from slotledger.plans import warehouse as W
from slotledger.sources.inputs import Inputs
from slotledger.streaming import daily_calls as S
from tests import builders as b
from tests.compare import as_multiset, spark_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_daily_stream_equals_batch_in_any_order_and_split(spark, data_root, scale):
    base, run = f"{data_root}/{scale}", tempfile.mkdtemp(prefix="slotledger-daily-")
    inputs = Inputs(spark, base)
    table = pq.read_table(f"{base}/webhook_messages.parquet").sort_by([("received_at", "descending")])
    half = table.num_rows // 2
    os.makedirs(f"{run}/in")
    for i, part in enumerate([table.slice(0, half), table.slice(half), table.slice(0, half)]):
        pq.write_table(part, f"{run}/in/{i}.parquet")
        S.stream_daily_calls(spark, f"{run}/in", inputs.event_type_channels, f"{run}/bookings", f"{run}/daily",
                             f"{run}/ckpt").awaitTermination()
    want = M.Gold(M.silver_bookings(M.bronze_webhooks(b.no_landed(spark), inputs.webhook_messages),
                                    inputs.event_type_channels), None).daily
    assert as_multiset(spark_rows(S.read_daily_calls(spark, f"{run}/daily"))) == as_multiset(spark_rows(want))


def test_stored_dashboard_equals_its_reports(spark, data_root):
    base = f"{data_root}/sf0.001"
    shown = views.dashboard_from_stored_gold(spark, base).toPandas()
    totals = shown.groupby("section")["bookings"].sum()
    assert totals["headline"] == totals["leaderboard"] == totals["booking_trend"]
    assert totals["meeting_trend"] == totals["hours"] == totals["heatmap"]
    heat = shown[shown.section == "heatmap"][["weekday", "hour", "bookings"]].astype(int).values.tolist()
    assert sorted(heat) == sorted(list(r) for r in views.heatmap_default_view(spark, base).collect())


def test_a_second_backfill_adds_nothing(spark, data_root):
    inputs, root = Inputs(spark, f"{data_root}/sf0.01"), tempfile.mkdtemp(prefix="slotledger-backfill-")
    W.ingest_daily_spend(inputs.spend_indexes, inputs.spend_files, f"{root}/bronze", f"{root}/errors")
    counts = []
    for _ in range(2):
        W.backfill_missed_spend(inputs.spend_indexes, inputs.spend_files, f"{root}/bronze", f"{root}/outcome")
        counts.append((W.read_bronze_spend(spark, f"{root}/bronze").count(),
                       W.read_backfill(spark, f"{root}/outcome").where("delivery_id IS NOT NULL").count()))
    assert counts[0][1] > 0
    assert counts[1] == (counts[0][0], 0)
