"""The command line runs reports and a full refresh in its own Spark application."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args: str) -> str:
    env = {**os.environ, "PYTHONPATH": ROOT}
    done = subprocess.run([sys.executable, "-m", "slotledger", "--master", "local[2]", *args],
                          capture_output=True, text=True, timeout=600, env=env, cwd=ROOT)
    assert done.returncode == 0, done.stderr[-2000:]
    return done.stdout


def test_report_and_refresh(data_root):
    base = f"{data_root}/sf0.001"
    assert "total_events" in _run("report", "booking_count", "--inputs", base)
    out = _run("refresh", "--inputs", base, "--warehouse", tempfile.mkdtemp(prefix="slotledger-cli-"), "--register")
    for table in ("silver_booking_events_clean", "silver_marketing_spend_clean", "gold_cpb_by_channel"):
        assert table in out


def test_schedule_refresh_from_its_json_and_dashboard(data_root):
    base, wh = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="slotledger-cli-")
    assert "report_date" in _run("schedule", "--inputs", base, "--warehouse", wh)
    other = tempfile.mkdtemp(prefix="slotledger-cli-")
    counts = _run("refresh-json", "--webhooks", f"{wh}/bronze/webhooks", "--spend", f"{wh}/bronze/spend",
                  "--channels", f"{base}/event_type_channels.parquet", "--warehouse", other)
    assert "gold_cpb_by_channel" in counts
    assert _run("dashboard", "--warehouse", wh) == _run("dashboard", "--warehouse", other)


def test_spend_load_with_backfill(data_root):
    wh = tempfile.mkdtemp(prefix="slotledger-cli-")
    assert "spend records stored" in _run("load-spend", "--inputs", f"{data_root}/sf0.001", "--warehouse", wh, "--backfill")
