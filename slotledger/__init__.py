"""slotledger: booking and ad-spend analytics on Spark.

Scheduling webhooks and daily ad-spend files are landed as bronze rows, cleaned
into silver tables, aggregated into gold reporting tables and rolled up into the
reports a marketing dashboard shows (cost per booking, channel leaderboard,
booking trends, time-slot demand, host meeting load and data-quality checks).

Layout:

* ``functions``  column expressions: JSON shape tests, ISO-8601 parsing, money.
* ``sources``    declared schemas, input readers, table storage and catalog.
* ``operators``  ``DataFrame -> DataFrame`` steps (landing, silver, gold, reports).
* ``plans``      whole jobs wired from stored or raw tables.
* ``streaming``  Structured Streaming landing jobs.
"""

__version__ = "0.1.0"
