"""Lead reach, ad conversions, field census and replayed dead letters against plain Python."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import Counter, defaultdict

from slotledger.operators import landing as L
from slotledger.plans import views
from slotledger.plans import warehouse as W
from slotledger.sources.inputs import Inputs
from slotledger.sources.workspace import fresh_run_dir
from tests import builders as b
from tests.compare import spark_rows


def test_lead_reach_counts_each_person_once(spark, data_root):
    base = f"{data_root}/odd"
    silver = views.silver_bookings(spark, base).select("booking_date", "channel", "invitee_email").collect()
    silver = [r for r in silver if r.booking_date is not None]
    daily, people = defaultdict(lambda: [0, set()]), lambda e: (e or "").lower().strip(" ")
    for r in silver:
        daily[r.booking_date, r.channel][0] += 1
        daily[r.booking_date, r.channel][1].add(r.invitee_email)
    want = {}
    for day in {d for d, _ in daily}:
        for channel in {c for d, c in daily if d == day} | {None}:
            span = [(d, c) for d, c in daily if dt.timedelta(0) <= day - d < dt.timedelta(28) and channel in (None, c)]
            met = {people(r.invitee_email) for r in silver if (r.booking_date, r.channel) in set(span)} - {""}
            want[day, channel] = (sum(daily[k][0] for k in span), sum(len(daily[k][1] - {None}) for k in span), len(met))
    got = {(r[0], r[1]): r[2:] for r in spark_rows(views.lead_reach(spark, base))}
    assert got.keys() == want.keys()
    for key, (bookings, summed, distinct) in want.items():
        assert got[key][:2] == (bookings, summed) and abs(got[key][2] - distinct) <= max(2, 0.05 * distinct)


def test_ad_conversions_hash_emails_and_leave_out_cancellations(spark, data_root):
    base = f"{data_root}/odd"
    inputs = Inputs(spark, base)
    bronze = L.land_messages(inputs.webhook_messages).select("event_name", "invitee_uri").union(
        inputs.landed_webhooks.select("event_name", "invitee_uri")).collect()
    canceled = {r.invitee_uri for r in bronze if r.event_name == "invitee.canceled"} - {None}
    campaign = {r.event_id: r.utm_campaign for r in views.silver_bookings(spark, base).select("event_id", "utm_campaign").collect()}
    want = set()
    for r in views.silver_bookings_by_invitee(spark, base).collect():
        email = (r.invitee_email or "").strip(" ").lower()
        if email and r.booking_created_at is not None and r.invitee_uri not in canceled:
            want.add((r.event_id, r.channel, r.booking_created_at, hashlib.sha256(email.encode()).hexdigest(), campaign[r.event_id]))
    got = views.ad_conversion_upload(spark, base).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want) > 0


def test_usable_dead_letters_land_once(spark):
    t = [b.ts(f"2026-04-0{d} 10:00") for d in range(1, 6)]
    rows = [("m1", '{"event": "x", "payload": null}', t[1]), ("m1", '{"event": "y", "payload": [1]}', t[0]), ("m1", '{"event": "y", "payload": [1]}', t[0]),
            ("m2", '{"payload": {"uri": "u", "scheduled_event": "s"}}', t[2]), ("m3", "[1]", t[0]), ("m4", "null", t[0]),
            ("m5", '{"payload": "p"}', t[3]), ("m5", '{"payload": {}}', t[4]), ("m6", '{"event": null, "payload": 1, "payload": 2}', t[0])]
    wh = W.Warehouse(fresh_run_dir(spark, "replay"))
    W.land_webhook_messages(b.messages(spark, rows), wh.landing)
    landed = W.read_bronze_webhooks(spark, [wh.bronze_webhooks]).count()
    got = {r.event_id: (r.event_name, r.invitee_uri, r.raw_payload, r.ingestion_timestamp) for r in W.replay_dead_letters(spark, wh).collect()}
    name = lambda m: hashlib.sha256(m.encode()).hexdigest()
    assert {k: v[:3] for k, v in got.items()} == {
        name("m1"): ("y", None, rows[1][1]), name("m2"): ("unknown_event", "u", rows[3][1]), name("m6"): (None, None, rows[8][1])}
    assert W.replay_dead_letters(spark, wh).count() == 0
    assert W.read_bronze_webhooks(spark, [wh.bronze_webhooks]).count() == landed + 3
    assert Counter(r.body for r in W.read_dead_letters(spark, wh.dead_letters).collect()) == Counter(r[1] for i, r in enumerate(rows) if i != 7)
