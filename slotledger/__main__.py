"""Command line: scheduled refresh, reports and streaming landing.

    python -m slotledger refresh  --inputs DIR --warehouse DIR
    python -m slotledger report   NAME --inputs DIR [--limit N]
    python -m slotledger load-spend   --inputs DIR --warehouse DIR [--backfill]
    python -m slotledger merge-spend  --warehouse DIR
    python -m slotledger schedule     --inputs DIR --warehouse DIR
    python -m slotledger refresh-json --webhooks DIR --spend DIR --channels FILE --warehouse DIR [--multi-line]
    python -m slotledger dashboard    --warehouse DIR
    python -m slotledger replay           --warehouse DIR
    python -m slotledger publish-months   --inputs DIR --warehouse DIR
    python -m slotledger stream-webhooks --source DIR --landing DIR --checkpoint DIR [--continuous]
    python -m slotledger stream-spend    --source DIR --bronze DIR --quarantine DIR --checkpoint DIR
"""

from __future__ import annotations

import argparse
import sys


def _refresh(spark, args) -> None:
    from slotledger.plans import warehouse as W
    from slotledger.plans.publishing import Published, publish_refresh
    from slotledger.sources.inputs import Inputs

    inputs, published = Inputs(spark, args.inputs), Published(args.warehouse, args.format)
    wh = W.Warehouse(args.warehouse, args.format)
    W.land_webhook_messages(inputs.webhook_messages, wh.landing, wh.fmt)
    W.ingest_spend_files(inputs.spend_files, wh.bronze_spend, wh.rejected_spend, wh.fmt)
    bronze = [f"{args.inputs.rstrip('/')}/landed_webhooks.parquet", wh.bronze_webhooks]
    publish_refresh(spark, bronze, wh.bronze_spend, inputs.event_type_channels, published).show(truncate=False)
    if args.register:
        W.register_warehouse(spark, published.current(spark)).show(truncate=False)


def _report(spark, args) -> None:
    from slotledger.plans import views

    fn = getattr(views, args.name, None)
    if fn is None or args.name.startswith("_"):
        raise SystemExit(f"unknown report: {args.name}")
    fn(spark, args.inputs).show(args.limit, truncate=False)


def _load_spend(spark, args) -> None:
    from slotledger.plans import warehouse as W
    from slotledger.sources.inputs import Inputs

    inputs, wh = Inputs(spark, args.inputs), W.Warehouse(args.warehouse)
    W.ingest_daily_spend(inputs.spend_indexes, inputs.spend_files, wh.bronze_spend, wh.spend_fetch_errors)
    if args.backfill:
        outcome = wh.path("bronze/spend_backfill")
        W.backfill_missed_spend(inputs.spend_indexes, inputs.spend_files, wh.bronze_spend, outcome)
        W.read_backfill(spark, outcome).where("delivery_id IS NULL").show(truncate=False)
    print(f"spend records stored: {W.read_bronze_spend(spark, wh.bronze_spend).count()}")


def _merge_spend(spark, args) -> None:
    from slotledger.plans.warehouse import Warehouse
    from slotledger.sources.spend_store import SpendStore

    print(f"days merged: {SpendStore(Warehouse(args.warehouse).bronze_spend).merge_days(spark)}")


def _schedule(spark, args) -> None:
    from slotledger.plans.publishing import Published
    from slotledger.plans.schedule import run_schedule
    from slotledger.plans.warehouse import Warehouse
    from slotledger.sources.inputs import Inputs

    published = Published(args.warehouse)
    draft = published.draft()
    run_schedule(spark, Inputs(spark, args.inputs), Warehouse(args.warehouse), draft).show(truncate=False)
    published.publish(spark, draft)


def _refresh_json(spark, args) -> None:
    from slotledger.plans.publishing import Published
    from slotledger.plans.schedule import refresh_from_json
    from slotledger.sources import schemas

    channels = spark.read.schema(schemas.EVENT_TYPE_CHANNELS).parquet(args.channels)
    published = Published(args.warehouse)
    draft = published.draft()
    refresh_from_json(spark, args.webhooks, args.spend, channels, draft, args.multi_line).show(truncate=False)
    published.publish(spark, draft)


def _dashboard(spark, args) -> None:
    from slotledger.plans.publishing import Published
    from slotledger.plans.warehouse import stored_dashboard

    tables = Published(args.warehouse).current(spark)
    if tables is None:
        raise SystemExit(f"nothing is published under {args.warehouse}")
    stored_dashboard(spark, tables).show(args.limit, truncate=False)


def _replay(spark, args) -> None:
    from slotledger.plans.warehouse import Warehouse, replay_dead_letters

    replay_dead_letters(spark, Warehouse(args.warehouse)).groupBy("event_name").count().show(truncate=False)


def _publish_months(spark, args) -> None:
    from slotledger.plans.publishing import Published, changed_by_late_data, publish_months
    from slotledger.sources.inputs import Inputs

    published = Published(f"{args.warehouse.rstrip('/')}/monthly")
    publish_months(Inputs(spark, args.inputs), published)
    changed_by_late_data(spark, published).orderBy("published_month", "report_date", "channel").show(args.limit, truncate=False)


def _stream_webhooks(spark, args) -> None:
    from slotledger.streaming.webhooks import stream_webhooks

    q = stream_webhooks(spark, args.source, args.landing, args.checkpoint, available_now=not args.continuous)
    q.awaitTermination()


def _stream_spend(spark, args) -> None:
    from slotledger.streaming.spend_files import stream_spend_files

    stream_spend_files(spark, args.source, args.bronze, args.quarantine, args.checkpoint).awaitTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="slotledger")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("refresh", help="land inputs, rebuild silver and gold")
    p.add_argument("--inputs", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--format", default="parquet")
    p.add_argument("--register", action="store_true")
    p.set_defaults(run=_refresh)

    p = sub.add_parser("report", help="show a named report over an input folder")
    p.add_argument("name")
    p.add_argument("--inputs", required=True)
    p.add_argument("--limit", type=int, default=50)
    p.set_defaults(run=_report)

    p = sub.add_parser("load-spend", help="load the spend files that the indexes list")
    p.add_argument("--inputs", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--backfill", action="store_true", help="also load listed files that earlier runs missed")
    p.set_defaults(run=_load_spend)

    p = sub.add_parser("merge-spend", help="merge the small files of bronze spend into whole days")
    p.add_argument("--warehouse", required=True)
    p.set_defaults(run=_merge_spend)

    p = sub.add_parser("schedule", help="load spend, land webhooks and rebuild all tables over JSON bronze")
    p.add_argument("--inputs", required=True)
    p.add_argument("--warehouse", required=True)
    p.set_defaults(run=_schedule)

    p = sub.add_parser("refresh-json", help="rebuild silver and gold from existing JSON bronze")
    for opt in ("--webhooks", "--spend", "--channels", "--warehouse"):
        p.add_argument(opt, required=True)
    p.add_argument("--multi-line", action="store_true", help="files hold pretty-printed objects or arrays")
    p.set_defaults(run=_refresh_json)

    p = sub.add_parser("dashboard", help="show every dashboard report of the stored gold tables")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--limit", type=int, default=1000)
    p.set_defaults(run=_dashboard)

    p = sub.add_parser("replay", help="land the dead letters that can still be used")
    p.add_argument("--warehouse", required=True)
    p.set_defaults(run=_replay)

    p = sub.add_parser("publish-months", help="publish cost per booking as of each month's end, and show what late data changed")
    p.add_argument("--inputs", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--limit", type=int, default=1000)
    p.set_defaults(run=_publish_months)

    p = sub.add_parser("stream-webhooks", help="land delivery files as they arrive")
    for opt in ("--source", "--landing", "--checkpoint"):
        p.add_argument(opt, required=True)
    p.add_argument("--continuous", action="store_true")
    p.set_defaults(run=_stream_webhooks)

    p = sub.add_parser("stream-spend", help="load newly delivered spend files")
    for opt in ("--source", "--bronze", "--quarantine", "--checkpoint"):
        p.add_argument(opt, required=True)
    p.set_defaults(run=_stream_spend)

    args = parser.parse_args(argv)
    from slotledger.session import build_session

    spark = build_session(master=args.master)
    try:
        args.run(spark, args)
    finally:
        spark.stop()


if __name__ == "__main__":
    main(sys.argv[1:])
