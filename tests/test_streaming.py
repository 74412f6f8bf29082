"""Streaming landing equals batch landing, across restarts and replayed micro-batches."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from slotledger.operators import gold as G
from slotledger.operators import landing as L
from slotledger.plans import medallion as M
from slotledger.sources.inputs import read_input
from slotledger.streaming import webhooks as SW
from tests.compare import as_multiset, spark_rows


def _split_by_time(src: str, column: str, parts: int, out_dir: str) -> list[str]:
    """Write the table as ``parts`` files in time order; returns their paths."""
    table = pq.read_table(src).sort_by(column)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="slotledger-stream-")


def test_webhook_stream_equals_batch_after_restart(spark, data_root, run_dir):
    src = f"{data_root}/odd/webhook_messages.parquet"
    staged = os.path.join(run_dir, "staged")
    os.makedirs(staged)
    parts = _split_by_time(src, "received_at", 4, staged)
    landing = os.path.join(run_dir, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(run_dir, "out"), os.path.join(run_dir, "ckpt")

    for p in parts[:2]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    SW.stream_webhooks(spark, landing, out, ckpt, max_files_per_trigger=1).awaitTermination()
    for p in parts[2:]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    SW.stream_webhooks(spark, landing, out, ckpt, max_files_per_trigger=1).awaitTermination()

    msgs = read_input(spark, f"{data_root}/odd", "webhook_messages")
    accepted, dead_batch = L.split_dead_letters(msgs)
    assert as_multiset(spark_rows(SW.read_landed(spark, out))) == as_multiset(spark_rows(accepted))
    assert as_multiset(spark_rows(SW.read_dead_letters(spark, out))) == as_multiset(spark_rows(dead_batch))


def test_replayed_micro_batch_is_idempotent(spark, data_root, run_dir):
    msgs = read_input(spark, f"{data_root}/odd", "webhook_messages")
    out = os.path.join(run_dir, "out")
    SW.land_micro_batch(msgs, 7, out)
    SW.land_micro_batch(msgs, 7, out)
    assert SW.read_landed(spark, out).count() == L.land_messages(msgs).count()
    assert SW.read_dead_letters(spark, out).count() == L.dead_letters(msgs).count()


def test_daily_calls_follow_deliveries_that_differ(spark, run_dir):
    """An earlier delivery that is read later moves its booking to another day, or to none."""
    from slotledger.sources import schemas
    from slotledger.streaming import daily_calls as S
    from tests import builders as b

    made = lambda day, channel="facebook": b.body(invitee="i", email=f"{day}@x.test", created=day, start="2026-05-25T10:00:00Z", channel=channel)
    at = lambda n: b.ts(f"2026-05-0{n} 10:00")
    batches = [[("m1", made("2026-05-01"), at(5)), ("m2", made("2026-05-01"), at(5)), ("m3", made("2026-05-02"), at(5))],
               [("m1", made("2026-05-03"), at(4)), ("m2", made("2026-05-04"), at(6))],
               [("m3", made("no date"), at(1)), ("m1", made("2026-05-03", "youtube"), at(3)), ("m1", made("2026-05-03"), at(4))]]
    mapping = b.mapping(spark)
    source, log, daily, ckpt = (os.path.join(run_dir, n) for n in ("in", "log", "daily", "ckpt"))
    seen = []
    for batch in batches:
        b.messages(spark, batch).coalesce(1).write.mode("append").parquet(source)
        S.stream_daily_calls(spark, source, mapping, log, daily, ckpt).awaitTermination()
        seen += batch
        want = G.daily_calls_by_source(M.silver_bookings(L.land_messages(b.messages(spark, seen)), mapping))
        got = S.read_daily_calls(spark, daily)
        assert got.columns == schemas.DAILY_CALLS.fieldNames()
        assert as_multiset(spark_rows(got)) == as_multiset(spark_rows(want))
    # The last batch changed no event of May 4, so that day was not counted again.
    assert spark.read.parquet(daily).where("day = '2026-05-04'").agg({"landing_batch": "max"}).first()[0] < 2
