"""Property tests: Spark results against brute-force Python on generated inputs."""

from __future__ import annotations

import datetime as dt
import decimal
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slotledger.functions.money import parse_amount, ratio_cents
from slotledger.functions.timeparse import parse_iso_utc, utc_date, utc_hour, utc_weekday
from slotledger.operators import landing as L
from tests import builders as b

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

_scalar = st.one_of(st.none(), st.booleans(), st.integers(-5, 5), st.text(max_size=5))
_object_or_not = st.one_of(_scalar, st.lists(_scalar, max_size=2), st.dictionaries(st.sampled_from(["uri", "x"]), _scalar))
_scheduled = st.one_of(_object_or_not, st.fixed_dictionaries({"uri": st.text(max_size=4)}))
_payload = st.one_of(
    _object_or_not,
    st.fixed_dictionaries({"uri": st.text(max_size=4)}, optional={"scheduled_event": _scheduled}),
)
_body_value = st.one_of(
    _object_or_not,
    st.fixed_dictionaries({}, optional={"event": st.one_of(st.none(), st.text(max_size=6)), "payload": _payload}),
)
def _without_number_names(text: str) -> bool:
    """False for texts with NaN or Infinity, which Python reads as numbers and Spark rejects."""
    return "NaN" not in text and "Infinity" not in text


_trailing = st.tuples(_body_value.map(json.dumps), st.sampled_from([" x", ",1", "]", "}", " {}", "] , ["])).map("".join)
_body = st.one_of(st.none(), _body_value.map(json.dumps), st.text(max_size=8).filter(_without_number_names), _trailing)


def _expected(body):
    """(dead, event_name) by the landing rules, with Python's own JSON parser."""
    if body is None:
        return False, "unknown_event"
    try:
        value = json.loads(body)
    except ValueError:
        return False, "unknown_event"
    if not isinstance(value, dict):
        return True, None
    payload = value.get("payload", {})
    if "payload" in value and not isinstance(payload, dict):
        return True, None
    if "scheduled_event" in payload and not isinstance(payload["scheduled_event"], dict):
        return True, None
    return False, value["event"] if "event" in value else "unknown_event"


@SETTINGS
@given(st.lists(_body, min_size=1, max_size=40))
def test_landing_classification_matches_python(spark, bodies):
    # Random bodies, made up for the test.
    t = b.ts("2026-05-24 10:00")
    msgs = b.messages(spark, [(f"m{i}", body, t) for i, body in enumerate(bodies)])
    got = {r.message_id: (r[L.DEAD_FLAG], r.event_name) for r in L.classify_messages(msgs).collect()}
    for i, body in enumerate(bodies):
        dead, event = _expected(body)
        assert got[f"m{i}"][0] == dead, body
        if not dead:
            assert got[f"m{i}"][1] == event, body


_amount = st.decimals(min_value=-100000, max_value=100000, places=6, allow_nan=False, allow_infinity=False)


@SETTINGS
@given(st.lists(st.tuples(_amount, st.integers(0, 500)), min_size=1, max_size=40))
def test_half_up_cents_matches_decimal(spark, pairs):
    rows = [(str(a), n) for a, n in pairs]
    df = spark.createDataFrame(rows, "amount string, n long")
    got = [r[0] for r in df.select(ratio_cents(parse_amount("amount"), F.col("n"))).collect()]
    for (a, n), value in zip(pairs, got):
        if n == 0:
            assert value is None
        else:
            want = (a / n).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
            assert value == float(want), (a, n)


_instant = st.datetimes(min_value=dt.datetime(2025, 1, 1), max_value=dt.datetime(2027, 12, 31),
                        timezones=st.just(dt.timezone.utc))
_offset = st.integers(-12 * 60, 14 * 60).map(lambda m: dt.timedelta(minutes=m // 15 * 15))


def _iso(instant: dt.datetime, offset: dt.timedelta, style: int) -> str:
    local = instant.astimezone(dt.timezone(offset))
    if style == 0:
        return instant.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    if style == 1:
        return instant.strftime("%Y-%m-%dT%H:%M:%S")
    return local.isoformat()


@SETTINGS
@given(st.lists(st.tuples(_instant, _offset, st.integers(0, 2)), min_size=1, max_size=40))
def test_iso_times_give_utc_calendar_fields(spark, items):
    texts = [_iso(i, o, s) for i, o, s in items]
    df = spark.createDataFrame([(t,) for t in texts], "s string").select(parse_iso_utc("s").alias("ts"))
    got = df.select(F.unix_micros("ts"), utc_date("ts"), utc_hour("ts"), utc_weekday("ts")).collect()
    for (instant, _, style), row in zip(items, got):
        want = instant.replace(microsecond=instant.microsecond if style == 0 else 0)
        if style == 2:
            want = want.replace(microsecond=instant.microsecond)
        assert row[0] == int(want.timestamp()) * 1_000_000 + want.microsecond
        assert row[1] == want.date()
        assert row[2] == want.hour
        assert row[3] == want.isoweekday() % 7 + 1


def test_times_need_a_date_and_amounts_end_with_the_text(spark):
    times = spark.createDataFrame([("10:00:00",), ("T10:00:00Z",), (" 2026-04-01T10:00:00",)], "t string")
    assert [r[0] is None for r in times.select(parse_iso_utc("t")).collect()] == [True, True, False]
    amounts = spark.createDataFrame([("12\n",), ("12",), ("1e2",)], "a string")
    assert [r[0] for r in amounts.select(parse_amount("a")).collect()] == [None, 12.0, 100.0]
