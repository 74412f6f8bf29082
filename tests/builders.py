"""Small input builders for unit tests. Every value built here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from slotledger.sources import schemas

UTC = dt.timezone.utc
TYPE_URI = {
    "facebook": "https://sched.test/event_types/fb",
    "youtube": "https://sched.test/event_types/yt",
    "tiktok": "https://sched.test/event_types/tt",
}


def ts(text: str) -> dt.datetime:
    """An aware UTC datetime from 'YYYY-MM-DD HH:MM[:SS]'."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=UTC)


def body(event: str = "invitee.created", *, invitee: str, email: str | None, created: str, start: str,
         channel: str | None = "facebook", hosts: list[tuple[str, str, str]] | None = None,
         meeting: str | None = None, event_type: str | None = None) -> str:
    """A webhook body; times are ISO-8601 texts, hosts are (id, email, name)."""
    memberships = [{"user": h[0], "user_email": h[1], "user_name": h[2]} for h in (hosts or [])]
    scheduled = {
        "uri": meeting or f"urn:meeting:{invitee}",
        "name": "Intro call",
        "start_time": start,
        "end_time": start,
        "event_memberships": memberships,
    }
    if event_type is not None:
        scheduled["event_type"] = event_type
    elif channel is not None:
        scheduled["event_type"] = TYPE_URI[channel]
    return json.dumps({
        "event": event,
        "created_at": created,
        "payload": {
            "uri": f"urn:invitee:{invitee}", "created_at": created, "email": email, "name": f"Lead {invitee}",
            "status": "active", "timezone": "UTC", "scheduled_event": scheduled,
            "tracking": {"utm_source": channel, "utm_campaign": "spring"},
        },
    })


def messages(spark: SparkSession, rows: list[tuple[str, str | None, dt.datetime]]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.WEBHOOK_MESSAGES)


def no_landed(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.BRONZE_WEBHOOKS)


def mapping(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(uri, f"{name}_paid_ads") for name, uri in TYPE_URI.items()],
                                 schemas.EVENT_TYPE_CHANNELS)


def spend_files(spark: SparkSession, rows: list[tuple[int, str, str, dt.datetime]]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.SPEND_FILES)


def spend_file(day: str, records: list[dict]) -> tuple[str, str]:
    return f"spend_data_{day}_acct1.json", json.dumps(records, indent=2)
