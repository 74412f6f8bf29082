"""A five-booking example worked out by hand, through silver, gold and every report."""

from __future__ import annotations

import datetime as dt

import pytest

from slotledger.operators import dashboard as D
from slotledger.plans import medallion as M
from tests import builders as b

H1 = ("urn:host:1", "h1@example.test", "Host One")
H2 = ("urn:host:2", "h2@example.test", "Host Two")
D24, D25 = dt.date(2026, 5, 24), dt.date(2026, 5, 25)


@pytest.fixture(scope="module")
def gold(spark):
    rows = [
        ("m1", b.body(invitee="e1", email="a@x.test", created="2026-05-24T18:30:00Z", start="2026-05-25T15:00:00Z",
                      hosts=[H1]), b.ts("2026-05-24 18:31")),
        ("m2", b.body(invitee="e2", email="a@x.test", created="2026-05-24T19:00:00Z", start="2026-05-25T15:30:00Z",
                      hosts=[H1]), b.ts("2026-05-24 19:01")),
        ("m3", b.body(invitee="e3", email=None, created="2026-05-24T20:00:00Z", start="2026-05-31T09:00:00Z"),
         b.ts("2026-05-24 20:01")),
        ("m4", b.body(invitee="e4", email="a@x.test", created="2026-05-25T08:00:00Z", start="2026-05-26T15:00:00Z",
                      channel="youtube", hosts=[H1]), b.ts("2026-05-25 08:01")),
        ("m5", b.body(invitee="e5", email="b@x.test", created="2026-05-25T09:00:00Z", start="2026-05-25T15:00:00Z",
                      hosts=[H2]), b.ts("2026-05-25 09:01")),
    ]
    bronze = M.bronze_webhooks(b.no_landed(spark), b.messages(spark, rows))
    silver = M.silver_bookings(bronze, b.mapping(spark))
    f24 = b.spend_file("2026-05-24", [{"date": "2026-05-24", "channel": "facebook_paid_ads", "spend": "100.00"},
                                      {"date": "2026-05-24", "channel": "tiktok_paid_ads", "spend": 50}])
    f25 = b.spend_file("2026-05-25", [{"date": "2026-05-25", "channel": "Facebook_Paid_Ads ", "spend": "20.00"}])
    files = b.spend_files(spark, [(1, *f24, b.ts("2026-05-25 06:00")), (2, *f25, b.ts("2026-05-26 06:00"))])
    return M.Gold(silver, M.silver_spend(M.bronze_spend(files)))


def test_cost_per_booking(gold):
    got = sorted(tuple(r) for r in gold.cpb.collect())
    assert got == [
        (D24, "facebook_paid_ads", 3, 1, 3, 100.0, 33.33),
        (D24, "tiktok_paid_ads", 0, 0, 0, 50.0, None),
        (D25, "facebook_paid_ads", 1, 1, 1, 20.0, 20.0),
        (D25, "youtube_paid_ads", 1, 1, 1, 0.0, 0.0),
    ]


def test_headline_and_top_channel(gold):
    assert tuple(D.headline_kpis(gold.cpb).first()) == (5, 3, 120.0, 24.0)
    assert D.top_channel(gold.cpb).first()[0] == "facebook_paid_ads"


def test_leaderboard_order(gold):
    rows = [(r.channel, r.cpb) for r in D.channel_leaderboard(gold.cpb).collect()]
    assert rows == [("youtube_paid_ads", 0.0), ("facebook_paid_ads", 30.0)]


def test_employee_reports(gold):
    totals = [(r.employee_name, r.total_meetings, r.unique_leads) for r in D.employee_totals(gold.load).collect()]
    assert totals == [("Host One", 3, 2), (None, 1, 0), ("Host Two", 1, 1)]
    summary = D.employee_summary(gold.load)
    assert [r.employee_name for r in summary.collect()] == ["Host One", "Host Two"]
    assert tuple(D.employee_load_kpis(summary).first()) == (4, 3, 1)


def test_heatmap_and_default_view(gold):
    cells = {(r[0], r[1]): r[2] for r in D.weekday_hour_heatmap(gold.slots).collect()}
    assert cells == {(1, 9): 1, (2, 15): 3, (3, 15): 1}
    default = D.weekday_hour_heatmap(D.default_view_slots(gold.slots, gold.cpb)).collect()
    assert [tuple(r) for r in default] == [(2, 15, 3)]


def test_totals_reconcile(gold):
    from slotledger.operators.quality import gold_reconciliation

    assert tuple(gold_reconciliation(gold.bookings, gold.daily, gold.slots, gold.load, gold.cpb).first()) == (5,) * 5


def test_selection_of_nothing_gives_zeros(gold):
    row = D.dashboard_kpis(gold.cpb, D.Selection(channels=[])).first()
    assert tuple(row) == (0, 0, 0.0, 0.0, "N/A")


def test_selection_by_range_and_channel(gold):
    sel = D.Selection(D24, D24, ["facebook_paid_ads", "tiktok_paid_ads"])
    assert tuple(D.dashboard_kpis(gold.cpb, sel).first()) == (3, 1, 100.0, 33.33, "facebook_paid_ads")


def test_very_large_amounts_leave_other_days_alone(spark):
    from slotledger.operators import dashboard as D
    from slotledger.operators import gold as G
    from slotledger.sources import schemas

    day = lambda n: dt.date(2026, 4, n)
    spend = spark.createDataFrame([(day(1), "a", 1e15 + 0.5), (day(1), "a", 1e15), (day(2), "a", 1e300), (day(2), "a", 1.0),
                                   (day(3), "a", 2.01)], "spend_date date, channel string, spend double")
    daily = spark.createDataFrame([(day(n), "a", 2, 2, 2, None, None) for n in (1, 2, 3, 4)], schemas.DAILY_CALLS)
    cpb = G.cpb_by_channel(daily, G.daily_spend_amounts(spend)).cache()
    assert {r.report_date.day: (r.total_spend, r.cpb) for r in cpb.collect()} == {
        1: (2e15 + 0.5, 1e15 + 0.25), 2: (None, None), 3: (2.01, 1.01), 4: (0.0, 0.0)}
    assert D.channel_cpb(cpb).first().total_bookings == 8
