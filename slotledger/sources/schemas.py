"""Every schema is declared; nothing is inferred from the data."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, TS, D, L, I, DBL = StringType(), TimestampType(), DateType(), LongType(), IntegerType(), DoubleType()

# Raw inputs.
WEBHOOK_MESSAGES = _struct(("message_id", S), ("body", S), ("received_at", TS))
SPEND_FILES = _struct(("delivery_id", L), ("source_file_name", S), ("content", S), ("landed_at", TS))
SPEND_INDEXES = _struct(("fetch_id", L), ("account_id", S), ("fetched_at", TS), ("content", S))
EVENT_TYPE_CHANNELS = _struct(("event_type_uri", S), ("channel", S))

# Bronze.
BRONZE_WEBHOOKS = _struct(
    ("event_id", S), ("event_name", S), ("invitee_uri", S), ("scheduled_event_uri", S),
    ("raw_payload", S), ("ingestion_timestamp", TS), ("ingestion_date", D), ("source_system", S),
)
BRONZE_SPEND = _struct(
    ("date", S), ("channel", S), ("spend", S), ("raw_record", S), ("source_file_name", S),
    ("ingestion_timestamp", TS), ("ingestion_date", D), ("source_system", S),
)
SPEND_FETCH_ERRORS = _struct(
    ("fetch_id", L), ("account_id", S), ("fetched_at", TS), ("latest_file", S), ("error", S), ("ingestion_date", D),
)
SPEND_BACKFILL = _struct(("source_file_name", S), ("delivery_id", L))

# The parts of a webhook body that silver reads. Absent fields parse as NULL.
HOST = _struct(("user", S), ("user_email", S), ("user_name", S))
WEBHOOK_BODY = _struct(
    ("event", S),
    ("payload", _struct(
        ("uri", S), ("created_at", S), ("email", S), ("name", S), ("status", S), ("timezone", S),
        ("scheduled_event", _struct(
            ("uri", S), ("name", S), ("event_type", S), ("start_time", S), ("end_time", S),
            ("event_memberships", ArrayType(HOST)),
        )),
        ("tracking", _struct(("utm_source", S), ("utm_campaign", S))),
    )),
)

# Silver.
SILVER_BOOKINGS = _struct(
    ("event_id", S), ("booking_id", S), ("event_name", S), ("invitee_uri", S), ("scheduled_event_uri", S),
    ("meeting_id", S), ("invitee_email", S), ("invitee_name", S), ("invitee_status", S),
    ("invitee_timezone", S), ("booking_created_at", TS), ("booking_date", D), ("meeting_start_time", TS),
    ("meeting_end_time", TS), ("meeting_date", D), ("meeting_hour", I), ("meeting_day_of_week", I),
    ("meeting_name", S), ("event_type_uri", S), ("employee_id", S), ("employee_email", S),
    ("employee_name", S), ("utm_source", S), ("utm_campaign", S), ("channel", S),
    ("ingestion_timestamp", TS), ("ingestion_date", D),
)
SILVER_SPEND = _struct(
    ("spend_date", D), ("channel", S), ("spend", DBL), ("source_file_name", S),
    ("source_system", S), ("ingestion_date", D),
)

# Gold.
DAILY_CALLS = _struct(
    ("booking_date", D), ("channel", S), ("total_bookings", L), ("unique_leads", L),
    ("unique_events", L), ("first_booking_time", TS), ("last_booking_time", TS),
)
TIME_SLOTS = _struct(
    ("meeting_date", D), ("meeting_day_of_week", I), ("meeting_hour", I), ("channel", S),
    ("total_bookings", L), ("unique_leads", L),
)
AD_CONVERSIONS = _struct(
    ("conversion_id", S), ("channel", S), ("conversion_time", TS), ("hashed_email", S), ("utm_campaign", S),
)
EMPLOYEE_LOAD = _struct(
    ("employee_id", S), ("employee_name", S), ("employee_email", S), ("channel", S),
    ("total_meetings", L), ("unique_leads", L), ("first_meeting_time", TS), ("last_meeting_time", TS),
)
CPB = _struct(
    ("report_date", D), ("channel", S), ("total_bookings", L), ("unique_leads", L),
    ("unique_events", L), ("total_spend", DBL), ("cpb", DBL),
)
