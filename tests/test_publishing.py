"""Published versions: failed refreshes, month-end reports and what late data changes."""

from __future__ import annotations

import calendar
import datetime as dt

import pytest

from slotledger.functions.timeparse import utc_date
from slotledger.operators import gold as G
from slotledger.plans import medallion as M
from slotledger.plans import publishing as P
from slotledger.plans import views
from slotledger.plans import warehouse as W
from slotledger.sources.inputs import Inputs
from slotledger.sources.workspace import fresh_run_dir
from tests.compare import as_multiset, spark_rows


def test_a_refresh_that_fails_midway_leaves_the_last_version_readable(spark, data_root, monkeypatch):
    inputs, base = Inputs(spark, f"{data_root}/odd"), W.Warehouse(fresh_run_dir(spark, "landing"))
    W.land_webhook_messages(inputs.webhook_messages, base.landing)
    W.ingest_spend_files(inputs.spend_files, base.bronze_spend, base.rejected_spend)
    published = P.Published(fresh_run_dir(spark, "published"))
    assert published.current(spark) is None
    refresh = lambda: P.publish_refresh(spark, [base.bronze_webhooks], base.bronze_spend, inputs.event_type_channels, published)
    refresh()
    first = published.current(spark)
    before = {t: as_multiset(spark_rows(first.read(spark, t))) for t in W.ALL_TABLES}

    def fail(_):
        raise RuntimeError("killed midway")

    with monkeypatch.context() as m:
        m.setattr(G, "employee_meeting_load", fail)  # two gold tables are written by then
        with pytest.raises(RuntimeError, match="killed midway"):
            refresh()
    assert published.current(spark) == first
    assert {t: as_multiset(spark_rows(first.read(spark, t))) for t in W.ALL_TABLES} == before
    refresh()
    assert published.current(spark) != first and published.versions(spark).count() == 2
    assert as_multiset(spark_rows(first.read(spark, W.GOLD_CPB))) == before[W.GOLD_CPB]


def test_monthly_versions_equal_reports_over_what_had_arrived(spark, data_root):
    inputs = Inputs(spark, f"{data_root}/odd")
    published = P.Published(fresh_run_dir(spark, "monthly"))
    P.publish_months(inputs, published)
    changes = spark_rows(P.changed_by_late_data(spark, published))

    want, before = set(), None
    for month in P.arrival_months(inputs):
        end = month + dt.timedelta(days=calendar.monthrange(month.year, month.month)[1])
        by_then = lambda df, at: df.where(utc_date(at) < end)
        bronze = M.bronze_webhooks(by_then(inputs.landed_webhooks, "ingestion_timestamp"), by_then(inputs.webhook_messages, "received_at"))
        spend = M.silver_spend(M.bronze_spend(by_then(inputs.spend_files, "landed_at")))
        cpb = M.Gold(M.silver_bookings(bronze, inputs.event_type_channels), spend).cpb
        now = {(r[0], r[1]): (r[2], r[5], r[6]) for r in spark_rows(cpb) if r[0] is not None}
        for key in (now.keys() | before.keys() if before is not None else ()):
            old, new = before.get(key, (None,) * 3), now.get(key, (None,) * 3)
            if key[0] < month and old != new:
                want.add((month, *key, *[v for pair in zip(old, new) for v in pair]))
        before = now
    assert set(changes) == want and len(changes) == len(want) > 0

    last = list(published.labelled(spark).values())[-1]
    assert as_multiset(spark_rows(last.read(spark, W.GOLD_CPB))) == as_multiset(spark_rows(views.cpb_by_channel(spark, f"{data_root}/odd")))
    versions = published.versions(spark).count()
    P.publish_months(inputs, published)
    assert published.versions(spark).count() == versions
