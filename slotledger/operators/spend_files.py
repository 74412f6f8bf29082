"""Spend file indexes and spend file deliveries to bronze spend records.

A delivery is accepted when its whole content is a JSON array; every element becomes
one bronze record, whatever its keys. Other content is quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotledger.functions import jsonshape as J
from slotledger.functions.evaluation import project_once
from slotledger.functions.timeparse import utc_date

SOURCE_SYSTEM = "public_s3_marketing_spend"
FILE_PREFIX, FILE_SUFFIX = "spend_data_", ".json"
BRONZE_COLUMNS = [
    "date", "channel", "spend", "raw_record", "source_file_name",
    "ingestion_timestamp", "ingestion_date", "source_system",
]

_V, _VALID, RECORD_COUNT = "_content_json", "_is_json", "_record_count"
_TAGGED_FIELDS = "struct<Sdate:string,Schannel:string,Sspend:string>"


def inspect_deliveries(files: DataFrame) -> DataFrame:
    """Classify each delivery, of any size: ``_record_count`` is NULL when it is not a JSON array."""
    content = F.col("content")
    checked = files.withColumn(_VALID, F.coalesce(J.is_one_value(content), F.lit(False)))
    count = F.when(F.col(_VALID), F.json_array_length(content))
    return project_once(checked, F.col(_VALID), count.alias(RECORD_COUNT), keep=files.columns)


def rejected_of(inspected: DataFrame) -> DataFrame:
    """Inspected deliveries that are not a JSON array: reason ``not_json`` or ``not_array``."""
    reason = F.when(F.col(_VALID), F.lit("not_array")).otherwise(F.lit("not_json"))
    return (inspected.filter(F.col(RECORD_COUNT).isNull())
                     .select("delivery_id", "source_file_name", "landed_at", reason.alias("reason")))


def rejected_spend_files(files: DataFrame) -> DataFrame:
    """Deliveries that are not a JSON array: reason ``not_json`` or ``not_array``."""
    return rejected_of(inspect_deliveries(files))


def stored_records(files: DataFrame, ingested_at: str = "landed_at",
                   source_system: str = SOURCE_SYSTEM) -> DataFrame:
    """The rows to store for each accepted delivery: one per array element.

    The element's ``date``, ``channel`` and ``spend`` are kept as text (a number as it is
    written, JSON null or absent as NULL), the whole element as JSON text in ``raw_record``.
    The lineage fields win over same-named keys of the element.

    An empty array gives one row without a ``raw_record``. It makes the delivery replace
    what an earlier one of its file stored that day; ``only_records`` leaves it out.
    """
    accepted = inspect_deliveries(files).filter(F.col(RECORD_COUNT).isNotNull())
    # A JSON null reads as NULL, so it is spelled out before the empty array adds its own NULL.
    elements = F.transform(F.from_json(J.tag_scalars(F.col("content")), "array<string>"),
                           lambda e: F.coalesce(e, F.lit("null")))
    rows = accepted.select("source_file_name", F.col(ingested_at).alias("ingestion_timestamp"),
                           F.explode_outer(elements).alias("_element"))
    element = F.col("_element")
    fields = F.when(element.startswith("{"), F.from_json(element, _TAGGED_FIELDS))
    # A string or number that is itself an element comes without its quotes.
    bare_string = F.to_json(F.array(F.substr(element, F.lit(2))))
    record = (F.when(element.startswith("S"), F.substr(bare_string, F.lit(2), F.length(bare_string) - 2))
               .when(element.startswith("N"), F.substr(element, F.lit(2)))
               .otherwise(J.untagged(element)))
    return rows.withColumn("_fields", fields).select(
        *[J.scalar_text(F.col("_fields").getField(f"S{name}")).alias(name) for name in ("date", "channel", "spend")],
        record.alias("raw_record"),
        "source_file_name",
        "ingestion_timestamp",
        utc_date("ingestion_timestamp").alias("ingestion_date"),
        F.lit(source_system).alias("source_system"),
    )


def only_records(stored: DataFrame) -> DataFrame:
    """Stored spend rows without the marks of empty files."""
    return stored.filter(F.col("raw_record").isNotNull())


def ingest_spend_records(files: DataFrame, ingested_at: str = "landed_at") -> DataFrame:
    """Bronze spend records of every accepted delivery; a file delivered twice counts twice."""
    return only_records(stored_records(files, ingested_at))


def spend_ingestion_receipt(files: DataFrame) -> DataFrame:
    """Per accepted delivery: records loaded, file name and ingestion date."""
    d = inspect_deliveries(files)
    return (d.filter(F.col(RECORD_COUNT).isNotNull())
             .select("delivery_id", "source_file_name", utc_date("landed_at").alias("ingestion_date"),
                     F.col(RECORD_COUNT).cast("bigint").alias("records_loaded")))


def _listed_names(v: Column) -> Column:
    """The spend file names that a parsed index lists, as an array; NULL when it has no list."""
    listed = F.when(J.is_object(v), F.try_variant_get(v, "$.files", "array<variant>")).otherwise(J.as_array(v))
    names = F.transform(F.filter(listed, J.is_json_string), lambda x: J.text_at(x, "$"))
    return F.filter(names, lambda n: n.startswith(FILE_PREFIX) & n.endswith(FILE_SUFFIX))


def listed_spend_files(indexes: DataFrame) -> DataFrame:
    """Every spend file name that any index fetch lists, once."""
    parsed = indexes.select(J.parse(F.col("content")).alias(_V))
    return parsed.select(F.explode(_listed_names(F.col(_V))).alias("source_file_name")).distinct()


def latest_spend_file(indexes: DataFrame) -> DataFrame:
    """For each index fetch, the greatest listed ``spend_data_*.json`` name.

    The list is the object's ``files`` array or a bare array; entries that are not
    strings are ignored. Names compare in binary order. status is ``ok``,
    ``no_match`` (nothing to pick) or ``unreadable`` (content is not JSON).
    """
    parsed = indexes.select("fetch_id", "account_id", "fetched_at", J.parse(F.col("content")).alias(_V))
    v = F.col(_V)
    latest = F.array_max(_listed_names(v))
    status = (F.when(v.isNull(), F.lit("unreadable"))
               .when(latest.isNull(), F.lit("no_match"))
               .otherwise(F.lit("ok")))
    return project_once(parsed, F.when(v.isNotNull(), latest).alias("latest_file"), status.alias("status"),
                        keep=["fetch_id", "account_id", "fetched_at"])


def latest_delivery_asof(fetches: DataFrame, files: DataFrame) -> DataFrame:
    """For each fetch, the delivery of its file with the greatest ``landed_at`` not after ``fetched_at``.

    Deliveries and fetch times of a file name go on one timeline, and a running ``last``
    carries the latest delivery to each fetch time. The timeline is cut into UTC days, so
    that a name which every account uses is not sorted in one task; a second window over one
    row per day carries the last delivery of earlier days forward.
    Returns ``fetch_id`` and ``delivery_id`` (NULL when nothing had landed).
    """
    # Copies at one instant collapse before the sort: the greatest delivery id per
    # (file, landed_at), and one timeline point per (file, fetched_at).
    delivered = (files.select(F.col("source_file_name").alias("_file"), F.col("landed_at").alias("_t"), "delivery_id")
                      .groupBy("_file", "_t").agg(F.max("delivery_id").alias("delivery_id"))
                      .withColumn("_kind", F.lit(0)))
    asked = fetches.select(F.col("latest_file").alias("_file"), F.col("fetched_at").alias("_t")).distinct()
    points = asked.select("_file", "_t", F.lit(None).cast("bigint").alias("delivery_id"), F.lit(1).alias("_kind"))
    timeline = delivered.unionByName(points).withColumn("_day", utc_date("_t"))

    in_day = Window.partitionBy("_file", "_day").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("_file").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (timeline.groupBy("_file", "_day").agg(F.max_by("delivery_id", F.when(F.col("_kind") == 0, F.col("_t")))
                                                      .alias("_day_last"))
                       .select("_file", "_day", F.last("_day_last", ignorenulls=True).over(before).alias("_carried")))
    answers = (timeline.withColumn("_last", F.last("delivery_id", ignorenulls=True).over(in_day))
                       .filter(F.col("_kind") == 1)
                       .join(carried, ["_file", "_day"])
                       .select("_file", "_t", F.coalesce("_last", "_carried").alias("delivery_id")))
    keyed = fetches.select("fetch_id", F.col("latest_file").alias("_file"), F.col("fetched_at").alias("_t"))
    return keyed.join(answers, ["_file", "_t"], "left").select("fetch_id", "delivery_id")


def pick_daily_deliveries(latest: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolve each ``ok`` fetch to the delivery it loads.

    A fetch loads the delivery of its latest file with the greatest ``landed_at`` not
    after ``fetched_at`` (``latest_delivery_asof``). Of the fetches of one file on one
    UTC day, only the last one whose delivery is a JSON array is kept: it replaces the
    earlier ones. Every join is on a unique id (fetch or delivery), and each delivery's
    content is parsed once.

    Returns ``(winners, problems)``: winning fetches with the delivery's content, and
    one error row per fetch that loads nothing (``unreadable``, ``no_match``,
    ``missing_file``, or ``rejected_file`` when the delivery is not a JSON array).
    """
    ok = latest.filter(F.col("status") == "ok")
    resolved = ok.join(latest_delivery_asof(ok, files), "fetch_id")
    error_columns = ["fetch_id", "account_id", "fetched_at", "latest_file"]
    missing = resolved.filter(F.col("delivery_id").isNull()).select(
        *error_columns, F.lit("missing_file").alias("error"))
    shape = inspect_deliveries(files).select("delivery_id", F.col(RECORD_COUNT).isNotNull().alias("_is_array"))
    loaded = resolved.join(shape, "delivery_id")
    rejected = loaded.filter(~F.col("_is_array")).select(*error_columns, F.lit("rejected_file").alias("error"))
    problems = (latest.filter(F.col("status") != "ok")
                      .select(*error_columns, F.col("status").alias("error"))
                      .unionByName(missing).unionByName(rejected))
    keys = (loaded.filter(F.col("_is_array"))
                  .groupBy(utc_date("fetched_at").alias("_day"), F.col("latest_file").alias("source_file_name"))
                  .agg(F.max(F.struct("fetched_at", "fetch_id", "delivery_id")).alias("w"))
                  .select("source_file_name", "w.*"))
    winners = keys.join(files.select("delivery_id", "content"), "delivery_id")
    return winners, problems


def missed_spend_files(indexes: DataFrame, files: DataFrame, loaded: DataFrame) -> DataFrame:
    """Listed spend files that are not among ``loaded`` (source_file_name), with the delivery to load.

    That is the last landed delivery which is a JSON array, whenever it came; ``delivery_id``
    is NULL for a file that is still missing.
    """
    missed = listed_spend_files(indexes).join(loaded, "source_file_name", "left_anti")
    usable = (inspect_deliveries(files).filter(F.col(RECORD_COUNT).isNotNull())
              .groupBy("source_file_name").agg(F.max(F.struct("landed_at", "delivery_id")).alias("_d"))
              .select("source_file_name", F.col("_d.delivery_id").alias("delivery_id")))
    return missed.join(usable, "source_file_name", "left")


def daily_spend_records(winners: DataFrame) -> DataFrame:
    """Rows to store for the winning fetches, stamped with the fetch time.

    Winners are one row per (day, file); they are dealt into parts of even size before their
    records are expanded, so each file's records stay together in one task.
    """
    return stored_records(winners.hint("rebalance"), ingested_at="fetched_at")
