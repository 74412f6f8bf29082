"""Silver built from new bronze files alone equals silver built from all bronze."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from slotledger.plans import medallion as M
from slotledger.plans import warehouse as W
from slotledger.plans.incremental import SilverStore, refresh_silver
from slotledger.sources import storage
from slotledger.sources.inputs import Inputs
from slotledger.sources.workspace import fresh_run_dir
from tests.compare import as_multiset, spark_rows


def fail(*_, **__):
    raise RuntimeError("killed")


def test_increments_equal_a_full_build_in_any_order(spark, data_root, monkeypatch):
    base = f"{data_root}/odd"
    inputs, landing, store = Inputs(spark, base), fresh_run_dir(spark, "landing"), SilverStore(fresh_run_dir(spark, "silver"))
    mapping, paths = inputs.event_type_channels, [f"{base}/landed_webhooks.parquet", f"{landing}/disposition=landed"]
    # The later deliveries come first, so that some stored rows are replaced by earlier ones.
    ordered = inputs.webhook_messages.withColumn("part", F.ntile(3).over(Window.orderBy(F.desc("received_at"))))
    seen = None
    for part in (1, 2, 3):
        messages = ordered.where(F.col("part") == part).drop("part")
        W.land_webhook_messages(messages, landing)
        seen = messages if seen is None else seen.union(messages)
        if part == 2:
            before = as_multiset(spark_rows(store.read(spark)))
            with monkeypatch.context() as m:
                m.setattr(type(spark), "createDataFrame", fail)  # first used for the log entry, after all rows are written
                with pytest.raises(RuntimeError, match="killed"):
                    refresh_silver(spark, paths, mapping, store)
            assert as_multiset(spark_rows(store.read(spark))) == before
        assert refresh_silver(spark, paths, mapping, store) > 0
        want = M.silver_bookings(M.bronze_webhooks(inputs.landed_webhooks, seen), mapping)
        assert as_multiset(spark_rows(store.read(spark))) == as_multiset(spark_rows(want))
    assert refresh_silver(spark, paths, mapping, store) == 0


def test_a_new_day_leaves_other_days_as_they_are(spark, data_root):
    inputs, landing = Inputs(spark, f"{data_root}/sf0.001"), fresh_run_dir(spark, "landing")
    store, day = SilverStore(fresh_run_dir(spark, "silver")), F.to_date(F.lit("2026-05-20"))
    for new in (F.col("received_at") < day, F.col("received_at").between(day, F.date_add(day, 1))):
        W.land_webhook_messages(inputs.webhook_messages.where(new), landing)
        refresh_silver(spark, [f"{landing}/disposition=landed"], inputs.event_type_channels, store)
    written = storage.read_table(spark, store.path("log")).where("file IS NULL").groupBy("revision").count().orderBy("revision").collect()
    assert written[0]["count"] > 30 and written[1]["count"] <= 3


def test_a_day_gets_one_file_however_many_tasks_hold_its_bookings(spark, data_root, many_tasks):
    inputs, landing = Inputs(spark, f"{data_root}/sf0.001"), fresh_run_dir(spark, "landing")
    store = SilverStore(fresh_run_dir(spark, "silver"))
    W.land_webhook_messages(inputs.webhook_messages, landing)
    refresh_silver(spark, [f"{landing}/disposition=landed"], inputs.event_type_channels, store)
    stored = storage.read_table(spark, store.path("bookings"))
    assert len(stored.inputFiles()) == stored.select("ingestion_date").distinct().count() > 30
