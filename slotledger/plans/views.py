"""Named jobs and reports over one folder of raw input tables.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds the five input
tables as ``<name>.parquet`` (see ``slotledger.sources.inputs``), and returns a
DataFrame. Reports are lazy plans that recompute bronze, silver and gold from the
raw tables; jobs that must store tables write them to a new folder under the
session's shared folder (``spark.checkpoint.dir``) and return what they stored.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotledger.operators import bookings as B
from slotledger.operators import dashboard as D
from slotledger.operators import breakdowns, field_census
from slotledger.operators import gold as G
from slotledger.operators import landing as L
from slotledger.operators import leads as P
from slotledger.operators import outcomes as O
from slotledger.operators import quality as Q
from slotledger.operators import spend_files as SF
from slotledger.plans import medallion as M
from slotledger.plans import warehouse as W
from slotledger.plans.incremental import SilverStore, refresh_silver
from slotledger.plans.publishing import Published, changed_by_late_data, publish_months
from slotledger.plans.report_sql import REPORT_SQL
from slotledger.plans.schedule import run_schedule
from slotledger.sources import schemas, storage
from slotledger.sources.catalog import query_tables
from slotledger.sources.inputs import Inputs
from slotledger.sources.spend_store import SpendStore
from slotledger.sources.workspace import fresh_run_dir

DEFAULT_VIEW = D.APRIL_PAID_SOCIAL


class Tables:
    """Bronze, silver and gold derived lazily from one input folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self.inputs = Inputs(spark, base_dir)

    @cached_property
    def bronze(self) -> DataFrame:
        return M.bronze_webhooks(self.inputs.landed_webhooks, self.inputs.webhook_messages)

    @cached_property
    def silver(self) -> DataFrame:
        return M.silver_bookings(self.bronze, self.inputs.event_type_channels)

    @cached_property
    def bronze_spend(self) -> DataFrame:
        return M.bronze_spend(self.inputs.spend_files)

    @cached_property
    def silver_spend(self) -> DataFrame:
        return M.silver_spend(self.bronze_spend)

    @cached_property
    def gold(self) -> M.Gold:
        return M.Gold(self.silver, self.silver_spend)


# ---- landing and ingestion -----------------------------------------------------------

def _landed(spark: SparkSession, base_dir: str) -> W.Warehouse:
    wh = W.Warehouse(fresh_run_dir(spark, "landing"))
    W.land_webhook_messages(Inputs(spark, base_dir).webhook_messages, wh.landing)
    return wh


def land_webhook_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land every queue delivery as a bronze envelope; returns the stored bronze rows."""
    wh = _landed(spark, base_dir)
    return W.read_bronze_webhooks(spark, [wh.bronze_webhooks])


def dead_letter_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries set aside as dead letters by the landing job, read from their sink."""
    wh = _landed(spark, base_dir)
    return W.read_dead_letters(spark, wh.dead_letters)


def replay_dead_letters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land all deliveries, then add the dead letters that can still be used; returns those."""
    return W.replay_dead_letters(spark, _landed(spark, base_dir))


def webhook_landing_receipt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Envelopes landed per ingestion date."""
    return L.landing_receipt(L.land_messages(Inputs(spark, base_dir).webhook_messages))


def latest_spend_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per index fetch, the latest listed spend file, or why none can be picked."""
    return SF.latest_spend_file(Inputs(spark, base_dir).spend_indexes)


def ingest_spend_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every accepted spend delivery stored as bronze records; returns the stored rows."""
    wh = W.Warehouse(fresh_run_dir(spark, "spend"))
    W.ingest_spend_files(Inputs(spark, base_dir).spend_files, wh.bronze_spend, wh.rejected_spend)
    return W.read_bronze_spend(spark, wh.bronze_spend)


def rejected_spend_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend deliveries quarantined because their content is not a JSON array."""
    return SF.rejected_spend_files(Inputs(spark, base_dir).spend_files)


def spend_ingestion_receipt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per accepted spend delivery: records loaded, file name and ingestion date."""
    return SF.spend_ingestion_receipt(Inputs(spark, base_dir).spend_files)


def ingest_daily_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily index-driven spend load; returns the stored bronze spend."""
    inputs = Inputs(spark, base_dir)
    wh = W.Warehouse(fresh_run_dir(spark, "daily-spend"))
    W.ingest_daily_spend(inputs.spend_indexes, inputs.spend_files, wh.bronze_spend, wh.spend_fetch_errors)
    return W.read_bronze_spend(spark, wh.bronze_spend)


def backfill_missed_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed spend files that the daily load never loaded, added to bronze; returns their records."""
    inputs = Inputs(spark, base_dir)
    wh = W.Warehouse(fresh_run_dir(spark, "spend-backfill"))
    # Both loads take every file of the past at once.
    W.ingest_daily_spend(inputs.spend_indexes, inputs.spend_files, wh.bronze_spend, wh.spend_fetch_errors, merged=True)
    outcome = wh.path("bronze/spend_backfill")
    W.backfill_missed_spend(inputs.spend_indexes, inputs.spend_files, wh.bronze_spend, outcome, merged=True)
    added = W.read_backfill(spark, outcome).where("delivery_id IS NOT NULL")
    return (W.read_bronze_spend(spark, wh.bronze_spend).join(added, "source_file_name", "left_semi")
             .select("date", "channel", "spend", "raw_record", "source_file_name", "source_system"))


# ---- silver ---------------------------------------------------------------------------

def silver_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and store silver bookings from all bronze; returns the stored table."""
    t = Tables(spark, base_dir)
    wh = W.Warehouse(fresh_run_dir(spark, "silver"))
    W.build_silver_bookings(t.bronze, t.inputs.event_type_channels, wh)
    return wh.read(spark, W.SILVER_BOOKINGS)


def silver_bookings_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build silver from the legacy envelopes, then add the queue deliveries alone; returns the stored table."""
    legacy, landing = f"{base_dir.rstrip('/')}/landed_webhooks.parquet", _landed(spark, base_dir)
    store, mapping = SilverStore(fresh_run_dir(spark, "silver")), Inputs(spark, base_dir).event_type_channels
    refresh_silver(spark, [legacy], mapping, store)
    refresh_silver(spark, [legacy, landing.bronze_webhooks], mapping, store)
    return store.read(spark)


def silver_bookings_by_invitee(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver bookings with one row per invitee, so re-sent webhooks count once."""
    t = Tables(spark, base_dir)
    return M.silver_bookings_by_invitee(t.bronze, t.inputs.event_type_channels)


def silver_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and store silver spend (partitioned by ingestion_date); returns the stored table."""
    t = Tables(spark, base_dir)
    wh = W.Warehouse(fresh_run_dir(spark, "silver"))
    W.build_silver_spend(t.bronze_spend, wh)
    return wh.read(spark, W.SILVER_SPEND)


# ---- gold -----------------------------------------------------------------------------

def daily_calls_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings, distinct leads and events, first and last creation per booking day and channel."""
    return Tables(spark, base_dir).gold.daily


def booking_time_slot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings and distinct leads per meeting day, weekday, hour and channel (UTC)."""
    return Tables(spark, base_dir).gold.slots


def employee_meeting_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Meetings, distinct leads and first/last start per primary host id and channel."""
    return Tables(spark, base_dir).gold.load


def employee_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host load per person (name and email), merging one person's several host ids."""
    return Tables(spark, base_dir).gold.performance


def daily_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unrounded ad spend per spend day and channel, summed over every file."""
    return G.daily_spend(Tables(spark, base_dir).silver_spend)


def cpb_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost per booking per day and channel; days with only bookings or only spend stay."""
    return Tables(spark, base_dir).gold.cpb


def cost_per_new_lead(spark: SparkSession, base_dir: str) -> DataFrame:
    """New leads per day and channel, each person counted once, and what each one cost."""
    t = Tables(spark, base_dir)
    return O.cost_per_new_lead(t.silver, t.gold.spend_totals)


def cost_per_kept_booking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings per day and channel, those canceled later, and the cost of each one kept."""
    t = Tables(spark, base_dir)
    return O.cost_per_kept_booking(silver_bookings_by_invitee(spark, base_dir), t.bronze, t.gold.spend_totals)


def _both_ways(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Bookings with one row per invitee, and with one per event, from payloads parsed once and stored."""
    path = f"{fresh_run_dir(t.spark, 'attributed')}/bookings"
    storage.overwrite_table(B.to_silver(M.attributed_bookings(t.bronze, t.inputs.event_type_channels)), path)
    stored = storage.read_table(t.spark, path, schema=schemas.SILVER_BOOKINGS)
    return M.one_per_invitee(stored), B.dedupe_bookings(stored)


def lead_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Different people who booked in the 28 days up to each day, counted from a stored daily table."""
    path = f"{fresh_run_dir(spark, 'daily-leads')}/daily_leads"
    storage.overwrite_table(P.daily_leads(Tables(spark, base_dir).silver), path)
    return P.lead_reach(storage.read_table(spark, path))


def ad_conversion_upload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the bookings that each ad platform brought to files per channel; returns their rows."""
    t, path = Tables(spark, base_dir), f"{fresh_run_dir(spark, 'conversions')}/conversions"
    rows = P.ad_conversions(*_both_ways(t), t.bronze)
    storage.overwrite_partitioned(rows, path, ["channel"])
    return storage.read_table(spark, path, schema=schemas.AD_CONVERSIONS).select(*schemas.AD_CONVERSIONS.fieldNames())


def webhook_field_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields and value types that webhooks carry, with their messages and first and last arrival."""
    return field_census.webhook_field_census(Tables(spark, base_dir).bronze)


def campaign_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings, cancellations and new leads of each channel's campaigns."""
    t = Tables(spark, base_dir)
    return O.campaign_results(*_both_ways(t), t.bronze)


def host_calendar_clashes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Meetings per host and day, those that overlap another, and the most at one time."""
    t = Tables(spark, base_dir)
    return O.host_calendar_clashes(O.meetings_of(t.silver, t.bronze))


# ---- stored tables, catalog and exports --------------------------------------------------

def _refreshed(spark: SparkSession, base_dir: str) -> tuple[W.Warehouse, DataFrame]:
    inputs = Inputs(spark, base_dir)
    wh = W.Warehouse(fresh_run_dir(spark, "warehouse"))
    W.land_webhook_messages(inputs.webhook_messages, wh.landing)
    W.ingest_spend_files(inputs.spend_files, wh.bronze_spend, wh.rejected_spend, merged=True)
    legacy = f"{base_dir.rstrip('/')}/landed_webhooks.parquet"
    counts = W.full_refresh(spark, [legacy, wh.bronze_webhooks], wh.bronze_spend, inputs.event_type_channels, wh)
    return wh, counts


def full_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land all inputs, then rebuild silver and gold; one row per stored table."""
    return _refreshed(spark, base_dir)[1]


def refresh_gold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store both silver tables, then rebuild the four gold tables from them."""
    t = Tables(spark, base_dir)
    wh = W.Warehouse(fresh_run_dir(spark, "warehouse"))
    W.build_silver_bookings(t.bronze, t.inputs.event_type_channels, wh)
    W.build_silver_spend(t.bronze_spend, wh)
    return W.refresh_gold(spark, wh)


def dashboard_from_stored_gold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the gold tables, then compute every dashboard report from them alone."""
    t = Tables(spark, base_dir)
    wh = W.Warehouse(fresh_run_dir(spark, "warehouse"))
    W.build_silver_bookings(t.bronze, t.inputs.event_type_channels, wh)
    W.build_silver_spend(t.bronze_spend, wh)
    W.refresh_gold(spark, wh)
    return W.stored_dashboard(spark, wh)


def publish_monthly_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish cost per booking as of each month's end; returns what late data changed in earlier months."""
    published = Published(fresh_run_dir(spark, "monthly"))
    publish_months(Inputs(spark, base_dir), published)
    return changed_by_late_data(spark, published)


def scheduled_run_on_json_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily schedule over JSON bronze; returns the stored cost per booking."""
    return run_schedule(spark, Inputs(spark, base_dir), W.Warehouse(fresh_run_dir(spark, "schedule")))


def register_report_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh the stored tables and register them in the report database."""
    wh, _ = _refreshed(spark, base_dir)
    return W.register_warehouse(spark, wh)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def preview_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten rows of each registered table, as (table_name, row as JSON)."""
    wh, _ = _refreshed(spark, base_dir)
    W.register_warehouse(spark, wh)
    return _union_all([
        D.preview(spark.table(f"{W.REPORT_DATABASE}.{t}"), 10)
         .select(F.lit(t).alias("table_name"), F.to_json(F.struct("*")).alias("row"))
        for t in W.ALL_TABLES
    ])


def sql_reports_over_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every report and quality SQL statement run over the registered tables."""
    wh, _ = _refreshed(spark, base_dir)
    W.register_warehouse(spark, wh)
    return _union_all([
        query_tables(spark, sql, W.REPORT_DATABASE, W.ALL_TABLES)
        .select(F.lit(name).alias("report_name"), F.to_json(F.struct("*")).alias("row"))
        for name, sql in REPORT_SQL.items()
    ])


def export_report_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The channel cost-per-booking report saved as quoted CSV and read back as text."""
    report = D.channel_cpb(Tables(spark, base_dir).gold.cpb)
    path = f"{fresh_run_dir(spark, 'export')}/channel_cpb.csv"
    storage.export_csv(report, path)
    return storage.read_csv_text(spark, path, report.columns)


# ---- reports --------------------------------------------------------------------------

def booking_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of silver bookings."""
    return D.booking_count(Tables(spark, base_dir).silver)


def bookings_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver bookings per channel, busiest first (checks the channel map)."""
    return D.bookings_by_channel(Tables(spark, base_dir).silver)


def booking_breakdowns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings by every breakdown that the reports use, from webhooks parsed once."""
    return breakdowns.booking_breakdowns(Tables(spark, base_dir).silver)


def spend_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounded total spend per channel over all days, with or without bookings."""
    return D.spend_by_channel(Tables(spark, base_dir).silver_spend)


def total_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grand total of daily bookings; NULL when there are none."""
    return D.total_bookings(Tables(spark, base_dir).gold.daily)


def channel_booking_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily-table bookings per channel, busiest first."""
    return D.channel_booking_totals(Tables(spark, base_dir).gold.daily)


def channel_cpb(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost per booking per channel over days with bookings, as a ratio of sums."""
    return D.channel_cpb(Tables(spark, base_dir).gold.cpb)


def daily_booking_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings per booking day and channel, in date order."""
    return D.daily_booking_trend(Tables(spark, base_dir).gold.daily)


def bookings_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings per meeting start hour (UTC)."""
    return D.bookings_by_hour(Tables(spark, base_dir).gold.slots)


def bookings_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings per meeting weekday, Sunday first."""
    return D.bookings_by_weekday(Tables(spark, base_dir).gold.slots)


def employee_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Meetings and summed leads per host name and email, busiest first."""
    return D.employee_totals(Tables(spark, base_dir).gold.load)


def available_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's channel choices: channels of the cost-per-booking table."""
    return D.available_channels(Tables(spark, base_dir).gold.cpb)


def report_date_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest report day: the dashboard's default range."""
    return D.report_date_bounds(Tables(spark, base_dir).gold.cpb)


def matched_cpb_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost-per-booking rows that have bookings."""
    return D.matched_rows(Tables(spark, base_dir).gold.cpb)


def headline_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard headline: bookings, leads, matched spend and average cost per booking."""
    return D.headline_kpis(Tables(spark, base_dir).gold.cpb)


def top_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The channel with most matched bookings, or N/A."""
    return D.top_channel(Tables(spark, base_dir).gold.cpb)


def channel_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel bookings, leads, spend and cost per booking, cheapest first."""
    return D.channel_leaderboard(Tables(spark, base_dir).gold.cpb)


def meeting_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings per meeting day and channel, in date order."""
    return D.meeting_trend(Tables(spark, base_dir).gold.slots)


def hourly_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings per meeting hour and channel, in hour order."""
    return D.hourly_by_channel(Tables(spark, base_dir).gold.slots)


def weekday_hour_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings per weekday and hour, long form."""
    return D.weekday_hour_heatmap(Tables(spark, base_dir).gold.slots)


def employee_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Meeting load per named host, busiest first."""
    return D.employee_summary(Tables(spark, base_dir).gold.load)


def employee_load_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total, largest and smallest meeting load over named hosts."""
    return D.employee_load_kpis(D.employee_summary(Tables(spark, base_dir).gold.load))


# ---- dashboard views with a selection ----------------------------------------------------

def dashboard_kpis_filtered(spark: SparkSession, base_dir: str, selection: D.Selection = DEFAULT_VIEW) -> DataFrame:
    """Headline KPIs and top channel for a dashboard selection."""
    return D.dashboard_kpis(Tables(spark, base_dir).gold.cpb, selection)


def channel_leaderboard_filtered(spark: SparkSession, base_dir: str,
                                 selection: D.Selection = DEFAULT_VIEW) -> DataFrame:
    """Channel leaderboard for a dashboard selection."""
    cpb = D.select_rows(Tables(spark, base_dir).gold.cpb, "report_date", selection)
    return D.channel_leaderboard(cpb)


def booking_trend_filtered(spark: SparkSession, base_dir: str, selection: D.Selection = DEFAULT_VIEW) -> DataFrame:
    """Daily bookings per channel for a dashboard selection."""
    daily = D.select_rows(Tables(spark, base_dir).gold.daily, "booking_date", selection)
    return D.daily_booking_trend(daily)


def meeting_trend_filtered(spark: SparkSession, base_dir: str, selection: D.Selection = DEFAULT_VIEW) -> DataFrame:
    """Bookings per meeting day and channel for a selection (range on meeting day)."""
    return D.meeting_trend(D.select_rows(Tables(spark, base_dir).gold.slots, "meeting_date", selection))


def hourly_by_channel_filtered(spark: SparkSession, base_dir: str,
                               selection: D.Selection = DEFAULT_VIEW) -> DataFrame:
    """Bookings per meeting hour and channel for a selection (range on meeting day)."""
    return D.hourly_by_channel(D.select_rows(Tables(spark, base_dir).gold.slots, "meeting_date", selection))


def cpb_detail_filtered(spark: SparkSession, base_dir: str, selection: D.Selection = DEFAULT_VIEW) -> DataFrame:
    """The cost-per-booking rows of a dashboard selection, unchanged."""
    return (D.select_rows(Tables(spark, base_dir).gold.cpb, "report_date", selection)
             .orderBy("report_date", "channel"))


def employee_summary_filtered(spark: SparkSession, base_dir: str,
                              selection: D.Selection = DEFAULT_VIEW) -> DataFrame:
    """Host load for the selection's channels; the dashboard applies no date range here."""
    return D.employee_summary(D.select_rows(Tables(spark, base_dir).gold.load, None, selection))


def heatmap_default_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The heatmap as the dashboard first shows it: all channels, report-day bounds."""
    gold = Tables(spark, base_dir).gold
    return D.weekday_hour_heatmap(D.default_view_slots(gold.slots, gold.cpb))


# ---- data quality --------------------------------------------------------------------

def null_channel_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver bookings without a channel (0 for a correct build)."""
    return Q.null_channel_count(Tables(spark, base_dir).silver)


def duplicate_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booking event ids landed more than once in bronze."""
    return Q.duplicate_bookings(Tables(spark, base_dir).bronze)


def missing_spend_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend records whose amount is missing or unreadable."""
    return Q.missing_spend_count(M.normalized_spend(Tables(spark, base_dir).bronze_spend))


def spend_without_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days and channels with spend but no attributed booking."""
    return Q.spend_without_bookings(Tables(spark, base_dir).gold.cpb)


def duplicate_invitee_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invitees with more than one silver booking."""
    return Q.duplicate_invitee_bookings(Tables(spark, base_dir).silver)


def unmapped_event_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event types seen on created bookings that the channel map does not list."""
    t = Tables(spark, base_dir)
    created = B.flatten_bookings(B.created_events(t.bronze))
    return Q.unmapped_event_types(created, t.inputs.event_type_channels)


def spend_fetch_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index fetches that load nothing in the daily spend load, with the reason."""
    inputs = Inputs(spark, base_dir)
    return SF.pick_daily_deliveries(SF.latest_spend_file(inputs.spend_indexes), inputs.spend_files)[1]


def spend_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend files delivered again under the same name, one row per delivery, with what silver keeps."""
    t = Tables(spark, base_dir)
    return Q.spend_restatements(t.inputs.spend_files, t.silver_spend)


def booking_landing_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per booking day and channel: how many bookings landed over an hour late, and the longest delay."""
    return Q.booking_landing_delay(Tables(spark, base_dir).silver)


def gold_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booking totals of silver and each gold table side by side, from bookings built once and stored."""
    t, path = Tables(spark, base_dir), f"{fresh_run_dir(spark, 'reconciled')}/bookings"
    bookings = t.silver.select(*G.BOOKING_COLUMNS)
    storage.overwrite_table(bookings, path)
    g = M.Gold(storage.read_table(spark, path, schema=bookings.schema), t.silver_spend)
    return Q.gold_reconciliation(g.bookings, g.daily, g.slots, g.load, g.cpb)


# ---- streaming ---------------------------------------------------------------------

def _stream_source(base_dir: str, table: str) -> str:
    """A pattern for the table's path: a stream takes a single file only through a pattern."""
    return f"{base_dir.rstrip('/')}/{table}.parque[t]"


def stream_webhook_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the delivery table through the streaming job; returns the bronze it wrote."""
    from slotledger.streaming import webhooks as S

    run = fresh_run_dir(spark, "webhook-stream")
    q = S.stream_webhooks(spark, _stream_source(base_dir, "webhook_messages"), f"{run}/landing", f"{run}/_checkpoint")
    q.awaitTermination()
    return S.read_landed(spark, f"{run}/landing")


def stream_spend_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the spend deliveries through the incremental job; returns the stored bronze."""
    from slotledger.streaming import spend_files as S

    run = fresh_run_dir(spark, "spend-stream")
    q = S.stream_spend_files(spark, _stream_source(base_dir, "spend_files"), f"{run}/bronze", f"{run}/quarantine",
                             f"{run}/_checkpoint")
    q.awaitTermination()
    return S.read_bronze(spark, f"{run}/bronze")


def merge_spend_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the earlier half of the spend deliveries, merge the stored days, then load and merge the rest.

    Returns the stored rows: the last delivery of each file and day, as without merging.
    """
    from slotledger.streaming import spend_files as S

    run, files = fresh_run_dir(spark, "merged-spend"), Inputs(spark, base_dir).spend_files
    middle = files.select(F.timestamp_micros(F.avg(F.unix_micros("landed_at")).cast("bigint"))).scalar()
    late = F.coalesce(F.col("landed_at") > middle, F.lit(False))
    for batch_id, batch in enumerate([files.where(~late), files.where(late)]):
        S.load_micro_batch(batch, batch_id, f"{run}/bronze", f"{run}/quarantine", large=True)
        SpendStore(f"{run}/bronze").merge_days(spark)
    return S.read_bronze(spark, f"{run}/bronze")


def stream_daily_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep daily bookings per channel current from the delivery stream; returns the stored table."""
    from slotledger.streaming import daily_calls as S

    run = fresh_run_dir(spark, "daily-calls-stream")
    q = S.stream_daily_calls(spark, _stream_source(base_dir, "webhook_messages"),
                             Inputs(spark, base_dir).event_type_channels, f"{run}/bookings", f"{run}/daily",
                             f"{run}/_checkpoint")
    q.awaitTermination()
    return S.read_daily_calls(spark, f"{run}/daily")
