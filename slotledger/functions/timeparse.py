"""ISO-8601 text to UTC instants and UTC calendar fields.

All calendar fields are computed on the UTC wall clock, whatever the session time
zone is, so results do not depend on where the job runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trailing zone designator: Z, or a +hh, +hhmm or +hh:mm offset.
_HAS_ZONE = r"(?i)(z|:\d{2}(\.\d+)?\s*[+-]\d{2}(:?\d{2})?)$"
# Spark reads a time without a date as a time of today.
_DATED = r"^\s*\d{4}"
_DATE_ONLY = r"^\s*\d{4}(-\d{1,2}){0,2}\s*$"
_DAY, _HOUR = 86_400_000_000, 3_600_000_000


def parse_iso_utc(text: Column | str) -> Column:
    """Instant of an ISO-8601 text; offsets applied, no offset means UTC; NULL for bad text or no date."""
    s = F.col(text) if isinstance(text, str) else text
    midnight = F.concat(F.trim(s), F.lit("T00:00:00Z"))
    with_zone = F.when(s.rlike(_HAS_ZONE), s).when(s.rlike(_DATE_ONLY), midnight).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(_DATED), F.try_to_timestamp(with_zone))


def _micros(ts: Column | str) -> Column:
    """Microseconds since 1970, so that no clock change of the session's zone takes part."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def utc_date(ts: Column | str) -> Column:
    micros = _micros(ts)
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(_DAY))) / _DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    return F.floor(F.pmod(_micros(ts), F.lit(_DAY)) / _HOUR).cast("int")


def utc_weekday(ts: Column | str) -> Column:
    """1 = Sunday to 7 = Saturday."""
    return F.dayofweek(utc_date(ts))
