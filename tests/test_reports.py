"""Report order, empty inputs, ties, hot keys and the legacy JSON bronze readers."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from slotledger.operators import dashboard as D
from slotledger.plans import medallion as M
from slotledger.plans import views
from slotledger.sources import schemas, storage
from tests import builders as b


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_busiest_first_orders(spark, base):
    for fn in (views.bookings_by_channel, views.channel_booking_totals):
        rows = _rows(fn(spark, base))
        assert rows == sorted(rows, key=lambda r: (-r[1], r[0]))
    emp = _rows(views.employee_totals(spark, base))
    assert [r[2] for r in emp] == sorted((r[2] for r in emp), reverse=True)


def test_cheapest_first_orders(spark, base):
    cpb = _rows(views.channel_cpb(spark, base))
    assert cpb == sorted(cpb, key=lambda r: (r[3], r[0]))
    board = _rows(views.channel_leaderboard(spark, base))
    assert board == sorted(board, key=lambda r: (r[4], -r[1], r[0]))


def test_date_and_hour_orders(spark, base):
    trend = _rows(views.daily_booking_trend(spark, base))
    keyed = [((r[0] is not None, r[0]), r[1]) for r in trend]
    assert keyed == sorted(keyed)
    hours = [r[0] for r in _rows(views.bookings_by_hour(spark, base))]
    assert hours == sorted(hours, key=lambda h: (h is not None, h))
    days = [r[0] for r in _rows(views.bookings_by_weekday(spark, base)) if r[0] is not None]
    assert days == sorted(days) and set(days) <= set(range(1, 8))


def test_sums_agree_across_reports(spark, base):
    total = views.total_bookings(spark, base).first()[0]
    assert views.booking_count(spark, base).first()[0] == total
    assert sum(r[1] for r in _rows(views.bookings_by_channel(spark, base))) == total
    assert _rows(views.bookings_by_channel(spark, base)) == _rows(views.channel_booking_totals(spark, base))
    assert sum(r[1] for r in _rows(views.bookings_by_hour(spark, base))) == total
    reconciliation = views.gold_reconciliation(spark, base).first()
    assert len(set(reconciliation)) == 1 and reconciliation[0] == total


def test_empty_inputs(spark):
    bronze = M.bronze_webhooks(b.no_landed(spark), b.messages(spark, []))
    gold = M.Gold(M.silver_bookings(bronze, b.mapping(spark)),
                  M.silver_spend(M.bronze_spend(b.spend_files(spark, []))))
    assert D.booking_count(gold.bookings).first()[0] == 0
    assert D.total_bookings(gold.daily).first()[0] is None
    assert tuple(D.headline_kpis(gold.cpb).first()) == (0, 0, 0.0, 0.0)
    assert D.top_channel(gold.cpb).first()[0] == "N/A"
    assert tuple(D.employee_load_kpis(D.employee_summary(gold.load)).first()) == (None, None, None)
    assert tuple(D.report_date_bounds(gold.cpb).first()) == (None, None)
    from slotledger.operators.quality import gold_reconciliation

    assert tuple(gold_reconciliation(gold.bookings, gold.daily, gold.slots, gold.load, gold.cpb).first()) == (0,) * 5


def _reconciled(spark, folder, deliveries, spend=()):
    """Store made-up deliveries and spend files as input tables; returns their reconciliation."""
    tables = {"webhook_messages": b.messages(spark, deliveries), "landed_webhooks": b.no_landed(spark),
              "event_type_channels": b.mapping(spark), "spend_files": b.spend_files(spark, list(spend))}
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return views.gold_reconciliation(spark, str(folder))


def test_reconciliation_counts_odd_bookings_once_and_reads_webhooks_once(spark, tmp_path):
    at, day = b.ts("2026-04-01 09:00"), "2026-04-01T08:00:00Z"
    usual = ("m1", b.body(invitee="1", email="a@x.test", created=day, start=day, hosts=[("h", "h@x.test", "Host")]), at)
    deliveries = [
        usual, usual, ("m1", usual[1], b.ts("2026-04-02 09:00")),
        ("m2", b.body(invitee="2", email=None, created="soon", start="", channel="youtube"), at),
        ("m3", b.body(invitee="3", email="a@x.test", created=day, start=day, event_type="urn:unknown"), at),
        ("m4", b.body("invitee.canceled", invitee="1", email="a@x.test", created=day, start=day), at),
        ("m5", None, at), ("m6", "{bad", at), ("m7", "[]", at),
    ]
    spend = [(1, *b.spend_file("2026-04-01", [{"date": "2026-04-01", "channel": "tiktok_paid_ads", "spend": 5}]), at)]
    result = _reconciled(spark, tmp_path, deliveries, spend)
    assert tuple(result.first()) == (2,) * 5
    assert "webhook_messages.parquet" not in result._jdf.queryExecution().executedPlan().toString()


def test_reconciliation_without_bookings(spark, tmp_path):
    assert tuple(_reconciled(spark, tmp_path, []).first()) == (0,) * 5


def test_top_channel_tie_goes_to_first_name(spark):
    cpb = spark.createDataFrame([
        (None, "youtube_paid_ads", 2, 1, 2, 0.0, 0.0),
        (None, "facebook_paid_ads", 2, 1, 2, 0.0, 0.0),
        (None, "tiktok_paid_ads", 1, 1, 1, 0.0, 0.0),
    ], schemas.CPB)
    assert D.top_channel(cpb).first()[0] == "facebook_paid_ads"


def test_hot_message_is_one_booking_and_nothing_is_dropped(spark):
    t = b.ts("2026-05-24 10:00")
    hot = b.body(invitee="hot", email="h@x.test", created="2026-05-24T09:00:00Z", start="2026-05-25T10:00:00Z")
    others = [(f"o{i}", b.body(invitee=f"o{i}", email=f"o{i}@x.test", created="2026-05-24T09:00:00Z",
                                start="2026-05-25T10:00:00Z"), t) for i in range(200)]
    copies = [("hot-id", hot, b.ts(f"2026-05-24 10:{i % 60:02d}")) for i in range(100)]
    bronze = M.bronze_webhooks(b.no_landed(spark), b.messages(spark, others + copies).repartition(8))
    silver = M.silver_bookings(bronze, b.mapping(spark))
    assert silver.count() == 201
    hot_row = silver.filter("invitee_uri = 'urn:invitee:hot'").first()
    assert hot_row.ingestion_timestamp.minute == 0


def test_legacy_json_bronze_readers(spark):
    root = tempfile.mkdtemp(prefix="slotledger-json-")
    day = os.path.join(root, "webhooks", "ingestion_date=2026-05-24")
    os.makedirs(day)
    payload = {"event": "invitee.created", "payload": {"uri": "urn:invitee:1", "email": "a@x.test"}}
    envelope = {"event_id": "e1", "event_name": "invitee.created", "invitee_uri": "urn:invitee:1",
                "scheduled_event_uri": None, "raw_payload": payload,
                "ingestion_timestamp": "2026-05-24T10:00:00Z", "source_system": "scheduler_webhook"}
    with open(os.path.join(day, "e1.json"), "w") as fh:
        json.dump(envelope, fh, indent=2)
    rows = storage.read_webhook_json(spark, os.path.join(root, "webhooks")).collect()
    assert len(rows) == 1 and str(rows[0].ingestion_date) == "2026-05-24"
    assert json.loads(rows[0].raw_payload) == payload

    spend_day = os.path.join(root, "spend", "ingestion_date=2026-05-25")
    os.makedirs(spend_day)
    records = [{"date": "2026-05-24", "channel": "facebook_paid_ads", "spend": 12.5,
                "source_file_name": "spend_data_2026-05-24.json", "source_system": "public_s3_marketing_spend"},
               {"date": "2026-05-24", "channel": "tiktok_paid_ads", "spend": "n/a",
                "source_file_name": "spend_data_2026-05-24.json", "source_system": "public_s3_marketing_spend"}]
    with open(os.path.join(spend_day, "spend_data_2026-05-24.json"), "w") as fh:
        json.dump(records, fh, indent=2)
    spend = storage.read_spend_json(spark, os.path.join(root, "spend")).collect()
    assert sorted(r.spend for r in spend) == ["12.5", "n/a"]
    assert {str(r.ingestion_date) for r in spend} == {"2026-05-25"}
