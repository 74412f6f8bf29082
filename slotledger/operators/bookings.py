"""Bronze webhook envelopes to silver booking rows.

The steps run in this order: keep ``invitee.created`` envelopes, flatten the payload,
credit the primary host, attribute a channel, add UTC calendar fields, and keep one
row per event id. Cancellations are filtered out, never subtracted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotledger.functions.evaluation import project_once
from slotledger.functions.timeparse import parse_iso_utc, utc_date, utc_hour, utc_weekday
from slotledger.sources import schemas

CREATED_EVENT = "invitee.created"
SILVER_COLUMNS = [f.name for f in schemas.SILVER_BOOKINGS.fields]


def created_events(bronze: DataFrame) -> DataFrame:
    """Envelopes whose event name is exactly ``invitee.created``."""
    return bronze.filter(F.col("event_name") == CREATED_EVENT)


def flatten_bookings(bronze: DataFrame) -> DataFrame:
    """Lift invitee, meeting, host list and tracking fields out of ``raw_payload``.

    The payload is parsed once, with a declared schema, so absent fields are NULL.
    Time fields stay text here and are parsed by ``add_calendar_fields``.
    """
    keep = ["event_id", "event_name", "invitee_uri", "scheduled_event_uri", "ingestion_timestamp", "ingestion_date"]
    parsed = bronze.select(*keep, F.from_json(F.col("raw_payload"), schemas.WEBHOOK_BODY).alias("_body"))
    p = F.col("_body").getField("payload")
    s = p.getField("scheduled_event")
    t = p.getField("tracking")
    return project_once(
        parsed,
        F.col("event_id").alias("booking_id"),
        F.col("scheduled_event_uri").alias("meeting_id"),
        p.getField("email").alias("invitee_email"),
        p.getField("name").alias("invitee_name"),
        p.getField("status").alias("invitee_status"),
        p.getField("timezone").alias("invitee_timezone"),
        p.getField("created_at").alias("_created_at_text"),
        s.getField("start_time").alias("_start_time_text"),
        s.getField("end_time").alias("_end_time_text"),
        s.getField("name").alias("meeting_name"),
        s.getField("event_type").alias("event_type_uri"),
        s.getField("event_memberships").alias("_hosts"),
        t.getField("utm_source").alias("utm_source"),
        t.getField("utm_campaign").alias("utm_campaign"),
        keep=keep,
    )


def primary_host(bookings: DataFrame) -> DataFrame:
    """Credit the first listed host; NULL employee fields when there is none."""
    h = F.get(F.col("_hosts"), 0)
    return (bookings
            .withColumn("employee_id", h.getField("user"))
            .withColumn("employee_email", h.getField("user_email"))
            .withColumn("employee_name", h.getField("user_name"))
            .drop("_hosts"))


UNATTRIBUTED = "unknown"


def attribute_channel(bookings: DataFrame, mapping: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """Channel from an exact match of ``event_type_uri`` in the channel map.

    Unmatched rows (NULL event type included) are dropped, or kept under the channel
    ``unknown`` when ``keep_unmatched`` (to inspect them before ``drop_unattributed``).
    The map must have one row per URI.
    """
    m = mapping.select("event_type_uri", "channel")
    if not keep_unmatched:
        return bookings.join(m, "event_type_uri", "inner")
    return (bookings.join(m, "event_type_uri", "left")
                    .withColumn("channel", F.coalesce(F.col("channel"), F.lit(UNATTRIBUTED))))


def drop_unattributed(bookings: DataFrame) -> DataFrame:
    """Remove bookings without a channel or kept as ``unknown``."""
    return bookings.filter(F.col("channel").isNotNull() & (F.col("channel") != UNATTRIBUTED))


def add_calendar_fields(bookings: DataFrame) -> DataFrame:
    """Parse creation, start and end times; derive UTC booking and meeting calendar fields."""
    created = parse_iso_utc(F.col("_created_at_text"))
    start = parse_iso_utc(F.col("_start_time_text"))
    return (bookings
            .withColumn("booking_created_at", created)
            .withColumn("meeting_start_time", start)
            .withColumn("meeting_end_time", parse_iso_utc(F.col("_end_time_text")))
            .withColumn("booking_date", utc_date("booking_created_at"))
            .withColumn("meeting_date", utc_date("meeting_start_time"))
            .withColumn("meeting_hour", utc_hour("meeting_start_time"))
            .withColumn("meeting_day_of_week", utc_weekday("meeting_start_time"))
            .drop("_created_at_text", "_start_time_text", "_end_time_text"))


def keep_first(df: DataFrame, keys: Sequence[str | Column], order: Sequence[str]) -> DataFrame:
    """One row per key: the first by ``order``; rows that are equal there are copies.

    Only the first row number is kept, so Spark drops the others of each task before the
    shuffle and a very hot key stays small. Columns that nothing reads later are pruned.
    """
    nth = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_nth", nth).where("_nth = 1").drop("_nth")


def dedupe_bookings(bookings: DataFrame, keys: Sequence[str] = ("event_id",)) -> DataFrame:
    """One row per ``keys``: the earliest ingested, then the lowest event id."""
    return keep_first(bookings, list(keys), ["ingestion_timestamp", "event_id"])


def dedupe_by_invitee(bookings: DataFrame) -> DataFrame:
    """One row per non-NULL invitee_uri; rows without an invitee URI stay one per event id."""
    key = F.struct(F.col("invitee_uri"), F.when(F.col("invitee_uri").isNull(), F.col("event_id")))
    return keep_first(bookings, [key], ["ingestion_timestamp", "event_id"])


def to_silver(bookings: DataFrame) -> DataFrame:
    return bookings.select(*SILVER_COLUMNS)
