"""Silver bookings: filters, parsing, channel attribution, host credit and deduplication."""

from __future__ import annotations

import datetime as dt

from slotledger.plans import medallion as M
from tests import builders as b

T = b.ts("2026-05-24 10:00")


def _silver(spark, rows, by_invitee=False):
    bronze = M.bronze_webhooks(b.no_landed(spark), b.messages(spark, rows))
    build = M.silver_bookings_by_invitee if by_invitee else M.silver_bookings
    return build(bronze, b.mapping(spark))


def _booking(invitee="i1", **kw):
    args = dict(invitee=invitee, email="a@x.test", created="2026-05-24T09:00:00Z", start="2026-05-25T10:00:00Z")
    args.update(kw)
    return b.body(**args)


def test_redelivery_collapses_but_resend_does_not(spark):
    text = _booking()
    rows = [("m1", text, T), ("m1", text, b.ts("2026-05-24 10:02")), ("r-m1", text, b.ts("2026-05-24 10:10"))]
    silver = _silver(spark, rows).collect()
    assert len(silver) == 2
    first = [r for r in silver if r.ingestion_timestamp.replace(tzinfo=None) <= dt.datetime(2026, 5, 24, 10, 1)]
    assert len(first) == 1
    assert _silver(spark, rows, by_invitee=True).count() == 1


def test_missing_or_unknown_event_type_is_dropped(spark):
    rows = [("m1", _booking(channel=None), T), ("m2", _booking(event_type="https://sched.test/other"), T),
            ("m3", _booking(), T)]
    assert _silver(spark, rows).count() == 1


def test_cancellation_is_not_a_booking(spark):
    rows = [("m1", _booking(), T), ("m2", _booking(event="invitee.canceled"), b.ts("2026-05-24 12:00"))]
    assert _silver(spark, rows).count() == 1


def test_primary_host_only(spark):
    two = [("u1", "one@x.test", "One"), ("u2", "two@x.test", "Two")]
    rows = [("m1", _booking("i1", hosts=two), T), ("m2", _booking("i2", hosts=[]), T)]
    got = {r.invitee_uri: (r.employee_id, r.employee_email, r.employee_name) for r in _silver(spark, rows).collect()}
    assert got == {"urn:invitee:i1": ("u1", "one@x.test", "One"), "urn:invitee:i2": (None, None, None)}


def test_times_parse_to_utc_fields(spark):
    rows = [("m1", _booking("i1", start="2026-05-24T23:30:00-05:00", created="2026-05-24T09:00:00"), T),
            ("m2", _booking("i2", created="not-a-date", start="nope"), T)]
    got = {r.invitee_uri: r for r in _silver(spark, rows).collect()}
    offset = got["urn:invitee:i1"]
    assert (str(offset.meeting_date), offset.meeting_hour, offset.meeting_day_of_week) == ("2026-05-25", 4, 2)
    assert str(offset.booking_date) == "2026-05-24"
    bad = got["urn:invitee:i2"]
    assert bad.booking_created_at is None and bad.booking_date is None and bad.meeting_hour is None


def test_text_fields_are_verbatim(spark):
    rows = [("m1", _booking(email="  Mixed@Case.test "), T)]
    assert _silver(spark, rows).first().invitee_email == "  Mixed@Case.test "


def test_one_person_under_two_host_ids(spark):
    from slotledger.operators import gold as G

    rows = [("m1", _booking("i1", hosts=[("u1", "p@x.test", "P")]), T),
            ("m2", _booking("i2", hosts=[("u2", "p@x.test", "P")]), T)]
    silver = _silver(spark, rows)
    assert G.employee_meeting_load(silver).count() == 2
    perf = G.employee_performance(silver).collect()
    assert len(perf) == 1 and perf[0].total_meetings == 2 and perf[0].unique_leads == 1


def test_unmatched_bookings_can_be_kept_as_unknown(spark):
    from slotledger.operators import bookings as B

    rows = [("m1", _booking(channel=None), T), ("m2", _booking("i2", event_type="https://sched.test/other"), T),
            ("m3", _booking("i3"), T)]
    bronze = M.bronze_webhooks(b.no_landed(spark), b.messages(spark, rows))
    flat = B.primary_host(B.flatten_bookings(B.created_events(bronze)))
    kept = B.attribute_channel(flat, b.mapping(spark), keep_unmatched=True)
    assert sorted(r.channel for r in kept.collect()) == ["facebook_paid_ads", "unknown", "unknown"]
    assert [r.channel for r in B.drop_unattributed(kept).collect()] == ["facebook_paid_ads"]
