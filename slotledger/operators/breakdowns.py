"""Counts of bookings by every breakdown that the reports use, in one pass over the bookings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = ["booking_date", "meeting_date", "meeting_day_of_week", "meeting_hour", "channel", "employee_name", "employee_email"]

#: Name of each breakdown, and the columns it counts by.
BREAKDOWNS = {
    "total": [],
    "channel": ["channel"],
    "booking_day": ["booking_date", "channel"],
    "meeting_day": ["meeting_date", "channel"],
    "weekday": ["meeting_day_of_week"],
    "hour": ["meeting_hour"],
    "hour_by_channel": ["meeting_hour", "channel"],
    "weekday_and_hour": ["meeting_day_of_week", "meeting_hour"],
    "host": ["employee_name", "employee_email"],
}


def _named(grouping: Column) -> Column:
    """The breakdown's name from ``grouping_id``, which has a bit per key that is not grouped by, the first key highest."""
    def left_out(columns: list[str]) -> int:
        return sum(1 << i for i, key in enumerate(reversed(KEYS)) if key not in columns)

    return reduce(lambda found, item: found.when(grouping == left_out(item[1]), F.lit(item[0])),
                  BREAKDOWNS.items(), F.when(F.lit(False), F.lit("")))


def booking_breakdowns(bookings: DataFrame) -> DataFrame:
    """Bookings by each of ``BREAKDOWNS``: its name, the keys, and ``total_bookings``.

    Keys that a breakdown does not use are NULL. A key without a value forms a group of its own,
    also NULL. The counts are summed up within each task first, so only one row per group and task
    is shuffled. An empty table has no rows, also no total.
    """
    sets = [[F.col(key) for key in columns] for columns in BREAKDOWNS.values()]
    return (bookings.groupingSets(sets, *KEYS)
                    .agg(F.count(F.lit(1)).alias("total_bookings"), F.grouping_id().alias("_grouping"))
                    .select(_named(F.col("_grouping")).alias("breakdown"), *KEYS, "total_bookings"))
