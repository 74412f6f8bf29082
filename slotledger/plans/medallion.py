"""Bronze -> silver -> gold wiring, as lazy DataFrame plans.

Nothing here reads or writes storage: the functions take DataFrames and return
DataFrames, so the same wiring serves the stored-table jobs and ad-hoc reports.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from slotledger.operators import bookings as B
from slotledger.operators import gold as G
from slotledger.operators import spend as SP
from slotledger.operators.landing import ENVELOPE_COLUMNS, land_messages
from slotledger.operators.spend_files import ingest_spend_records


def bronze_webhooks(landed: DataFrame, messages: DataFrame | None = None) -> DataFrame:
    """All bronze envelopes: already-landed rows plus newly landed queue deliveries."""
    bronze = landed.select(*ENVELOPE_COLUMNS)
    if messages is not None:
        bronze = bronze.unionByName(land_messages(messages))
    return bronze


def attributed_bookings(bronze: DataFrame, mapping: DataFrame) -> DataFrame:
    """Created bookings, flattened, primary host credited, channel attributed, UTC fields added."""
    rows = B.primary_host(B.flatten_bookings(B.created_events(bronze)))
    rows = B.attribute_channel(rows, mapping)
    return B.add_calendar_fields(rows)


def silver_bookings(bronze: DataFrame, mapping: DataFrame) -> DataFrame:
    """Silver bookings: one row per event id, earliest ingested."""
    return B.to_silver(B.dedupe_bookings(attributed_bookings(bronze, mapping)))


SILVER_BY_INVITEE_COLUMNS = [
    "event_id", "invitee_uri", "invitee_email", "booking_created_at", "booking_date",
    "meeting_start_time", "employee_id", "channel", "ingestion_timestamp",
]


def silver_bookings_by_invitee(bronze: DataFrame, mapping: DataFrame) -> DataFrame:
    """Silver bookings keyed on the invitee, so re-sent and twice-landed webhooks count once."""
    return one_per_invitee(attributed_bookings(bronze, mapping))


def one_per_invitee(attributed: DataFrame) -> DataFrame:
    """The bookings of ``attributed_bookings`` that count by invitee."""
    return B.dedupe_by_invitee(attributed.select(*SILVER_BY_INVITEE_COLUMNS))


def bronze_spend(files: DataFrame) -> DataFrame:
    return ingest_spend_records(files)


def normalized_spend(bronze: DataFrame) -> DataFrame:
    return SP.normalize_spend(bronze)


def silver_spend(bronze: DataFrame) -> DataFrame:
    """Silver spend: typed, complete, one row per (date, channel, file)."""
    return SP.dedupe_spend(SP.drop_incomplete_spend(SP.normalize_spend(bronze)))


@dataclass
class Gold:
    """The gold tables over two silver frames, each built lazily once."""

    bookings: DataFrame
    spend: DataFrame

    @cached_property
    def daily(self) -> DataFrame:
        return G.daily_calls_by_source(self.bookings)

    @cached_property
    def slots(self) -> DataFrame:
        return G.booking_time_slot(self.bookings)

    @cached_property
    def load(self) -> DataFrame:
        return G.employee_meeting_load(self.bookings)

    @cached_property
    def performance(self) -> DataFrame:
        return G.employee_performance(self.bookings)

    @cached_property
    def spend_totals(self) -> DataFrame:
        return G.daily_spend_amounts(self.spend)

    @cached_property
    def cpb(self) -> DataFrame:
        return G.cpb_by_channel(self.daily, self.spend_totals)
