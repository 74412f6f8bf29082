"""Landing webhook deliveries: malformed bodies, wrong shapes, ids and event names."""

from __future__ import annotations

import hashlib
import json

from slotledger.operators import landing as L
from tests import builders as b

T = b.ts("2026-05-24 10:00")


def _land(spark, bodies):
    msgs = b.messages(spark, [(f"m{i}", body, T) for i, body in enumerate(bodies)])
    accepted, dead = L.split_dead_letters(msgs)
    return {r.event_id: r for r in accepted.collect()}, dead.collect()


def _id(i: int) -> str:
    return hashlib.sha256(f"m{i}".encode()).hexdigest()


def test_unparseable_and_empty_bodies_land_with_parse_error(spark):
    env, dead = _land(spark, ["{bad", ""])
    assert dead == []
    for i, raw in enumerate(["{bad", ""]):
        row = env[_id(i)]
        assert row.event_name == "unknown_event"
        assert json.loads(row.raw_payload) == {"raw_body": raw, "parse_error": True}


def test_null_and_empty_object_land_as_unknown_events(spark):
    env, dead = _land(spark, [None, "{}"])
    assert dead == []
    assert [(env[_id(i)].event_name, json.loads(env[_id(i)].raw_payload)) for i in (0, 1)] == [
        ("unknown_event", {}), ("unknown_event", {})]


def test_explicit_null_event_stays_null(spark):
    env, _ = _land(spark, ['{"event": null, "payload": {"uri": "u"}}'])
    row = env[_id(0)]
    assert row.event_name is None and row.invitee_uri == "u"


def test_wrong_shapes_are_dead_letters(spark):
    wrong = ["[1]", "null", '"text"', "12", '{"payload": null}', '{"payload": "x"}',
             '{"payload": {"scheduled_event": null}}', '{"payload": {"scheduled_event": [1]}}']
    fine = ['{"payload": {}}', '{"event": "invitee.created"}', '{"payload": {"scheduled_event": {}}}']
    env, dead = _land(spark, wrong + fine)
    assert sorted(r.body for r in dead) == sorted(wrong)
    assert len(env) == len(fine)


def test_envelope_fields_and_ids(spark):
    text = b.body(invitee="i1", email="a@x.test", created="2026-05-24T09:00:00Z", start="2026-05-25T10:00:00Z")
    env, _ = _land(spark, [text])
    row = env[_id(0)]
    assert row.event_id == hashlib.sha256(b"m0").hexdigest()
    assert (row.event_name, row.invitee_uri, row.scheduled_event_uri) == (
        "invitee.created", "urn:invitee:i1", "urn:meeting:i1")
    assert row.raw_payload == text and row.source_system == "scheduler_webhook"
    assert str(row.ingestion_date) == "2026-05-24"


def test_ingestion_date_is_the_utc_day(spark):
    late = b.ts("2026-05-24 23:30")
    env = L.land_messages(b.messages(spark, [("m", "{}", late)])).first()
    assert str(env.ingestion_date) == "2026-05-24"


def test_accepted_plus_dead_equals_received(spark, data_root):
    from slotledger.sources.inputs import read_input

    msgs = read_input(spark, f"{data_root}/odd", "webhook_messages")
    accepted, dead = L.split_dead_letters(msgs)
    assert accepted.count() + dead.count() == msgs.count()


def test_repeated_rows_stay_repeated(spark):
    msgs = b.messages(spark, [("m", "[1]", T), ("m", "[1]", T), ("n", "{}", T), ("n", "{}", T)])
    accepted, dead = L.split_dead_letters(msgs)
    assert dead.count() == 2 and accepted.count() == 2


def test_objects_that_repeat_a_key_are_valid_and_the_last_value_counts(spark):
    fine = ['{"event": "x", "event": "invitee.created", "payload": {"uri": "u1", "uri": "u2", "scheduled_event": {"uri": "m"}}}',
            '{"payload": {"uri": "u", "scheduled_event": {"a": 1, "a": 2}}}', '{"a": 1, "a": {"payload": null}}',
            '{"payload": null, "event": null, "payload": {}}']
    wrong = ['{"payload": {}, "payload": null}', '{"a": 1, "a": 2, "payload": {"scheduled_event": [1]}}', '[{"a": 1, "a": 2}]']
    env, dead = _land(spark, fine + wrong)
    assert sorted(r.body for r in dead) == sorted(wrong)
    assert [(env[_id(i)].event_name, env[_id(i)].invitee_uri, env[_id(i)].scheduled_event_uri) for i in range(4)] == [
        ("invitee.created", "u2", "m"), ("unknown_event", "u", None), ("unknown_event", None, None), (None, None, None)]
    assert env[_id(0)].raw_payload == fine[0]
