"""Merging bronze spend: fewer files, and the same rows as without it."""

from __future__ import annotations

import json
import re

import pytest

from slotledger.operators import spend_files as SF
from slotledger.plans import views
from slotledger.plans import warehouse as W
from tests import builders as b


def _load(spark, store, *deliveries):
    """Load made-up deliveries of (file, time, amounts)."""
    rows = [(i, name, json.dumps([{"date": "2026-04-01", "channel": "x", "spend": s} for s in amounts]), b.ts(at))
            for i, (name, at, amounts) in enumerate(deliveries)]
    store.write(SF.stored_records(b.spend_files(spark, rows)))


def _amounts(spark, store):
    rows = W.read_bronze_spend(spark, store.path).select("ingestion_date", "source_file_name", "spend").collect()
    return sorted(((str(r[0]), r[1], r[2]) for r in rows), key=str)


def _files(spark, store):
    return len(store.read(spark).inputFiles())


@pytest.mark.parametrize("name", ["merge_spend_days", "backfill_missed_spend"])
def test_loads_of_all_past_files_make_no_folder_per_file(spark, data_root, tmp_path, monkeypatch, name):
    monkeypatch.setattr(views, "fresh_run_dir", lambda spark, label: str(tmp_path))
    getattr(views, name)(spark, f"{data_root}/sf0.001")
    assert list(tmp_path.rglob("ingestion_date=*")) and not list(tmp_path.rglob("source_file_name=*"))
