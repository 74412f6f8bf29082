"""Webhook deliveries to bronze envelopes, with dead letters set aside.

A delivery is a dead letter when its body is valid JSON of the wrong shape: the root
is not an object, or ``payload`` is present but not an object, or
``payload.scheduled_event`` is present but not an object (JSON null counts as not an
object in both places). Such a message can never be landed, so it is routed aside
with its body intact for replay. Everything else lands:

* a NULL body counts as ``{}``;
* a body that is not valid JSON (empty text included) lands as
  ``{"raw_body": <body>, "parse_error": true}`` under the event name ``unknown_event``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotledger.functions import jsonshape as J
from slotledger.functions.evaluation import project_once
from slotledger.functions.timeparse import utc_date
from slotledger.operators.bookings import keep_first

SOURCE_SYSTEM = "scheduler_webhook"
UNKNOWN_EVENT = "unknown_event"
ENVELOPE_COLUMNS = [
    "event_id", "event_name", "invitee_uri", "scheduled_event_uri", "raw_payload",
    "ingestion_timestamp", "ingestion_date", "source_system",
]
MESSAGE_COLUMNS = ["message_id", "body", "received_at"]

DEAD_FLAG = "_dead_letter"


_MARKED, _MARKS = "_body_marks", ("is_object", "dead", "event_name", "invitee_uri", "scheduled_event_uri")


def _marks(*values: Column) -> Column:
    return F.struct(*[c.alias(n) for c, n in zip(values, _MARKS, strict=True)])


def _parsed_marks(v: Column, root: str) -> Column:
    """What the parsed body at ``root`` says: whether it is an object and a dead letter, its event name and URIs."""
    payload, meeting = f"{root}.payload", f"{root}.payload.scheduled_event"
    dead = ~J.is_object(v, root) | J.present_but_not_object(v, payload) | J.present_but_not_object(v, meeting)
    meeting_uri = J.text_at(v, f"{meeting}.uri")
    # Only objects within objects have a meeting's URI, which most bodies do.
    usual = meeting_uri.isNotNull()
    return _marks(usual | J.is_object(v, root), ~usual & dead, _event_name(v, f"{root}.event"),
                  J.text_at(v, f"{payload}.uri"), meeting_uri)


def _repeated_key_marks(body: Column) -> Column:
    """The same for a valid body in which an object repeats a key; the last value counts."""
    value = lambda entry: entry.getField("value")
    root = J.members(body)
    payload = J.last_member(root, "payload")
    inner = J.members(value(payload))
    meeting, event = J.last_member(inner, "scheduled_event"), J.last_member(root, "event")
    slot = J.members(value(meeting))
    wrong = root.isNull() | (payload.isNotNull() & inner.isNull()) | (meeting.isNotNull() & slot.isNull())
    return _marks(root.isNotNull(), wrong, F.when(event.isNull(), F.lit(UNKNOWN_EVENT)).otherwise(value(event)),
                  value(J.last_member(inner, "uri")), value(J.last_member(slot, "uri")))


def _marked(messages: DataFrame) -> DataFrame:
    """Each delivery with what its body says; NULL where the body is no JSON."""
    body = F.col("body")
    repeated = F.when(J.is_one_value(body), _repeated_key_marks(body))
    marks = F.coalesce(J.read_parsed(body, _parsed_marks), repeated)
    return project_once(messages, marks.alias(_MARKED), keep=MESSAGE_COLUMNS)


def classify_messages(messages: DataFrame, source_system: str = SOURCE_SYSTEM) -> DataFrame:
    """Each delivery with its dead-letter flag and its bronze envelope columns.

    The body is parsed once per row; the flag and every envelope column read that
    one parsed value. Only bodies that this parse rejects are looked at again.
    """
    flag = F.coalesce(F.col(_MARKED).getField("dead"), F.lit(False)).alias(DEAD_FLAG)
    return project_once(_marked(messages), flag, *envelope_columns(source_system), keep=MESSAGE_COLUMNS)


def raw_payload_text() -> Column:
    """raw_payload text: the body itself, ``{}`` for NULL, or the parse-error object."""
    body = F.col("body")
    marker = F.to_json(F.struct(body.alias("raw_body"), F.lit(True).alias("parse_error")))
    return F.when(body.isNull(), F.lit("{}")).when(F.col(_MARKED).isNull(), marker).otherwise(body)


def _event_name(v: Column, path: str) -> Column:
    return F.coalesce(J.text_at(v, path), F.when(J.field(v, path).isNull(), F.lit(UNKNOWN_EVENT)))


def envelope_columns(source_system: str = SOURCE_SYSTEM) -> list[Column]:
    """Bronze envelope columns, computed from a classified message row.

    event_id is the SHA-256 of the queue message id, so a redelivered message keeps
    its id and collapses in silver, while a re-sent webhook (new message id) does not.
    """
    marks = F.col(_MARKED)
    return [
        F.sha2(F.col("message_id"), 256).alias("event_id"),
        F.when(marks.isNull(), F.lit(UNKNOWN_EVENT)).otherwise(marks.getField("event_name")).alias("event_name"),
        marks.getField("invitee_uri").alias("invitee_uri"),
        marks.getField("scheduled_event_uri").alias("scheduled_event_uri"),
        raw_payload_text().alias("raw_payload"),
        F.col("received_at").alias("ingestion_timestamp"),
        utc_date("received_at").alias("ingestion_date"),
        F.lit(source_system).alias("source_system"),
    ]


def split_dead_letters(messages: DataFrame, source_system: str = SOURCE_SYSTEM) -> tuple[DataFrame, DataFrame]:
    """(bronze envelopes of landable deliveries, dead letters with their original columns)."""
    classified = classify_messages(messages, source_system)
    accepted = classified.filter(~F.col(DEAD_FLAG)).select(*ENVELOPE_COLUMNS)
    dead = classified.filter(F.col(DEAD_FLAG)).select(*MESSAGE_COLUMNS)
    return accepted, dead


def land_messages(messages: DataFrame, source_system: str = SOURCE_SYSTEM) -> DataFrame:
    """Bronze envelopes for every delivery that is not a dead letter."""
    return split_dead_letters(messages, source_system)[0]


def dead_letters(messages: DataFrame) -> DataFrame:
    """Deliveries that can never be landed, unchanged."""
    return split_dead_letters(messages)[1]


def replayable_envelopes(dead: DataFrame, source_system: str = SOURCE_SYSTEM) -> DataFrame:
    """Bronze envelopes of the dead letters that can still be used, one per message.

    Those are the bodies that are objects. A ``payload`` or ``scheduled_event`` of another kind
    counts as absent, and the body is kept as it came. Of a message's deliveries the first counts.
    """
    usable = _marked(dead).where(F.col(_MARKED).getField("is_object"))
    return keep_first(usable, ["message_id"], ["received_at", "body"]).select(*envelope_columns(source_system))


DISPOSITION = "disposition"
LANDED, DEAD = "landed", "dead"


def landing_rows(messages: DataFrame, source_system: str = SOURCE_SYSTEM) -> DataFrame:
    """Every delivery as one row for a single write that feeds both sinks.

    Landed deliveries carry their envelope columns, dead letters their original
    message columns (the other side's columns are NULL); ``disposition`` says which
    (``landed`` or ``dead``) and ``ingestion_date`` is set for both. Writing this
    frame partitioned by ``disposition`` puts bronze and dead letters in two sibling
    folders in one pass, without caching or re-parsing the input.
    """
    c = classify_messages(messages, source_system)
    dead = F.col(DEAD_FLAG)
    landed_only = [F.when(~dead, F.col(x)).alias(x) for x in ENVELOPE_COLUMNS if x != "ingestion_date"]
    dead_only = [F.when(dead, F.col(x)).alias(x) for x in MESSAGE_COLUMNS]
    return c.select(*landed_only, *dead_only, "ingestion_date",
                    F.when(dead, F.lit(DEAD)).otherwise(F.lit(LANDED)).alias(DISPOSITION))


def landing_receipt(bronze: DataFrame) -> DataFrame:
    """Envelope rows landed per ingestion date."""
    return (bronze.groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("records_loaded"))
                  .orderBy("ingestion_date"))
