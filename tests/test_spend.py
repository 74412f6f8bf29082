"""Spend files and indexes: acceptance, normalization, deduplication and exact money."""

from __future__ import annotations

import json

from slotledger.functions.money import ratio_cents
from slotledger.operators import spend_files as SF
from slotledger.plans import medallion as M
from tests import builders as b

T = b.ts("2026-05-25 06:00")


def _files(spark, contents):
    return b.spend_files(spark, [(i, f"spend_data_2026-05-24_acct{i}.json", c, T) for i, c in enumerate(contents)])


def test_only_json_arrays_are_accepted(spark):
    files = _files(spark, ['[{"date": "2026-05-24"}]', "[]", '{"date": "x"}', '[{"date"', "", "null"])
    assert SF.ingest_spend_records(files).count() == 1
    reasons = {r.delivery_id: r.reason for r in SF.rejected_spend_files(files).collect()}
    assert reasons == {2: "not_array", 3: "not_json", 4: "not_json", 5: "not_array"}
    receipt = {r.delivery_id: r.records_loaded for r in SF.spend_ingestion_receipt(files).collect()}
    assert receipt == {0: 1, 1: 0}


def test_record_values_are_kept_as_text(spark):
    content = json.dumps([{"date": "2026-05-24", "channel": " Facebook ", "spend": 466.0, "x": 1},
                          {"spend": None}, {"channel": "tiktok_paid_ads", "spend": "1,234.50"}])
    rows = SF.ingest_spend_records(_files(spark, [content])).collect()
    assert [(r.date, r.channel, r.spend) for r in rows] == [
        ("2026-05-24", " Facebook ", "466.0"), (None, None, None), (None, "tiktok_paid_ads", "1,234.50")]
    assert json.loads(rows[0].raw_record) == {"date": "2026-05-24", "channel": " Facebook ", "spend": 466.0, "x": 1}
    assert {r.source_system for r in rows} == {"public_s3_marketing_spend"}


def test_normalization_and_dropped_records(spark):
    recs = [
        {"date": "2026-05-24", "channel": "  Facebook_Paid_Ads ", "spend": "10.50"},
        {"date": "2026-05-24", "channel": "\ttiktok_paid_ads", "spend": "1"},
        {"date": "2026-05-24", "channel": "", "spend": "0"},
        {"date": "2026-05-24", "channel": "youtube_paid_ads", "spend": "-3.25"},
        {"date": "2026-05-24", "channel": "youtube_paid_ads", "spend": "n/a"},
        {"date": "2026-05-24", "channel": "search_paid_ads", "spend": "NaN"},
        {"date": "2026-05-24", "channel": "search_paid_ads", "spend": "$12.00"},
        {"date": "05/24/2026", "channel": "search_paid_ads", "spend": "1"},
        {"channel": "search_paid_ads", "spend": "1"},
        {"date": "2026-05-24", "spend": "1"},
    ]
    silver = M.silver_spend(M.bronze_spend(_files(spark, [json.dumps(recs)])))
    got = sorted((r.channel, r.spend) for r in silver.collect())
    assert got == [("", 0.0), ("\ttiktok_paid_ads", 1.0), ("facebook_paid_ads", 10.5), ("youtube_paid_ads", -3.25)]
    from slotledger.operators.quality import missing_spend_count

    assert missing_spend_count(M.normalized_spend(M.bronze_spend(_files(spark, [json.dumps(recs)])))).first()[0] == 3


def test_two_files_sum_and_duplicate_delivery_counts_once(spark):
    from slotledger.operators.gold import daily_spend

    rec = json.dumps([{"date": "2026-05-24", "channel": "facebook_paid_ads", "spend": "2.01"}])
    files = b.spend_files(spark, [(1, "spend_data_2026-05-24_a.json", rec, T),
                                  (2, "spend_data_2026-05-24_a.json", rec, b.ts("2026-05-25 07:00")),
                                  (3, "spend_data_2026-05-24_b.json", rec, T)])
    silver = M.silver_spend(M.bronze_spend(files))
    assert silver.count() == 2
    assert daily_spend(silver).first().total_spend == 4.02


def test_same_key_twice_in_one_file_keeps_highest_spend(spark):
    rec = json.dumps([{"date": "2026-05-24", "channel": "facebook_paid_ads", "spend": "2"},
                      {"date": "2026-05-24", "channel": "facebook_paid_ads", "spend": "5"}])
    assert M.silver_spend(M.bronze_spend(_files(spark, [rec]))).first().spend == 5.0


def test_half_up_cents(spark):
    df = spark.createDataFrame([(2.01, 2), (1.005, 1), (-0.125, 1), (10.0, 3), (1.0, 0)], "amount double, n long")
    from pyspark.sql import functions as F

    got = [r[0] for r in df.select(ratio_cents(F.col("amount").cast("decimal(28,9)"), F.col("n"))).collect()]
    assert got == [1.01, 1.01, -0.13, 3.33, None]


def test_latest_spend_file(spark):
    from slotledger.sources import schemas

    rows = [
        (1, "a", T, '{"files": ["spend_data_2026-05-01_a.json", 7, null, {"n": 1}, "README.md",'
                    ' "spend_data_2026-05-03_a.json", "spend_data_2026-05-03_a.json"]}'),
        (2, "a", T, '["spend_data_2026-05-02_a.json", "spend_data_latest.json"]'),
        (3, "a", T, '{"files": []}'),
        (4, "a", T, '{"items": ["spend_data_2026-05-02_a.json"]}'),
        (5, "a", T, "<html>unavailable</html>"),
        (6, "a", T, '["Spend_Data_2026-05-02_a.json", "spend_data_2026-05-02_a.JSON"]'),
    ]
    idx = spark.createDataFrame(rows, schemas.SPEND_INDEXES)
    got = {r.fetch_id: (r.latest_file, r.status) for r in SF.latest_spend_file(idx).collect()}
    assert got == {
        1: ("spend_data_2026-05-03_a.json", "ok"), 2: ("spend_data_latest.json", "ok"), 3: (None, "no_match"),
        4: (None, "no_match"), 5: (None, "unreadable"), 6: (None, "no_match"),
    }


def test_daily_ingestion_replaces_same_day_refetch(spark):
    from slotledger.sources import schemas

    name = "spend_data_2026-05-24_a.json"
    old = json.dumps([{"date": "2026-05-24", "channel": "facebook_paid_ads", "spend": "1"}])
    new = json.dumps([{"date": "2026-05-24", "channel": "facebook_paid_ads", "spend": "2"}])
    newer = json.dumps([{"date": "2026-05-24", "channel": "facebook_paid_ads", "spend": "3"}])
    files = b.spend_files(spark, [(1, name, old, b.ts("2026-05-25 06:00")), (2, name, new, b.ts("2026-05-25 10:30")),
                                  (3, name, "{oops", b.ts("2026-05-25 11:30")),
                                  (4, name, newer, b.ts("2026-05-26 10:00"))])
    idx = spark.createDataFrame([
        (10, "a", b.ts("2026-05-25 10:00"), json.dumps([name])),
        (11, "a", b.ts("2026-05-25 11:00"), json.dumps([name])),
        (12, "a", b.ts("2026-05-25 12:00"), json.dumps([name])),
        (13, "a", b.ts("2026-05-26 11:00"), json.dumps([name])),
        (14, "a", b.ts("2026-05-26 11:00"), json.dumps(["spend_data_2026-05-30_a.json"])),
    ], schemas.SPEND_INDEXES)
    winners, problems = SF.pick_daily_deliveries(SF.latest_spend_file(idx), files)
    recs = SF.daily_spend_records(winners).collect()
    by_day = sorted((str(r.ingestion_date), r.spend) for r in recs)
    # Day 25: fetch 12 finds the unparseable file, so fetch 11's records stand. Day 26 adds a copy.
    assert by_day == [("2026-05-25", "2"), ("2026-05-26", "3")]
    assert {(r.fetch_id, r.error) for r in problems.collect()} == {(12, "rejected_file"), (14, "missing_file")}


def test_asof_delivery_matches_brute_force(spark):
    import random

    from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

    rng = random.Random(7)
    base = b.ts("2026-05-01 00:00")
    minute = __import__("datetime").timedelta(minutes=1)
    names = ["spend_data_a.json", "spend_data_b.json", "spend_data_latest.json"]
    deliveries = [(i, rng.choice(names), "[]", base + rng.randint(0, 60) * minute) for i in range(1, 120)]
    fetches = [(1000 + i, rng.choice(names), base + rng.randint(0, 60) * minute) for i in range(80)]
    fetch_df = spark.createDataFrame(fetches, StructType([
        StructField("fetch_id", LongType()), StructField("latest_file", StringType()),
        StructField("fetched_at", TimestampType())]))
    got = {r.fetch_id: r.delivery_id for r in SF.latest_delivery_asof(fetch_df, b.spend_files(spark, deliveries)).collect()}
    for fid, name, at in fetches:
        cands = [(landed, did) for did, n, _, landed in deliveries if n == name and landed <= at]
        assert got[fid] == (max(cands)[1] if cands else None), fid


def test_very_large_and_very_small_amounts_stay(spark):
    from slotledger.functions.money import parse_amount

    texts = ["1e20", "1e-10", "1e999", "12.5", "$1"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_amount("t")).collect()] == [1e20, 1e-10, None, 12.5, None]


def test_elements_keep_their_json_text(spark):
    # Made-up elements of every JSON kind, with numbers that doubles cannot hold.
    elements = ['{"spend": 1234567890123456.789, "n": [1, -2.50, "N1"], "q": "say \\"N1\\" \\\\"}', '"x"', "null",
                "0.00001", "true", '"{\\"spend\\": 3}"', '{"spend": 0.00001, "channel": "a\\"N1"}', '{"spend": {"a": 1.10}}']
    rows = SF.ingest_spend_records(_files(spark, ["[" + ", ".join(elements) + "]"])).collect()
    assert [json.loads(r.raw_record, parse_float=str) for r in rows] == [json.loads(e, parse_float=str) for e in elements]
    assert [r.spend for r in rows] == ["1234567890123456.789", None, None, None, None, None, "0.00001", '{"a":1.10}']
    assert rows[6].channel == 'a"N1'


def test_text_after_the_value_and_single_quotes_are_not_json(spark):
    contents = ["[] tail", "[1] x", "['a']", "[NaN]", '["it\'s"]', '[{"a": 1, "a": 2}]']
    reasons = {r.delivery_id: r.reason for r in SF.rejected_spend_files(_files(spark, contents)).collect()}
    assert reasons == dict.fromkeys(range(4), "not_json")


def test_a_file_above_128_mib_is_loaded(spark):
    from pyspark.sql import functions as F

    record = json.dumps({"date": "2026-05-24", "channel": "facebook_paid_ads", "spend": 12.5, "note": "x" * 100_000})
    array = F.concat(F.lit("["), F.array_join(F.array_repeat(F.lit(record), F.col("n")), ","), F.lit("]"))
    files = _files(spark, ["[]"]).withColumn("n", F.lit(1400) + F.col("delivery_id").cast("int"))
    rows = SF.ingest_spend_records(files.withColumn("content", array).drop("n"))
    assert [tuple(r) for r in rows.groupBy("spend").count().collect()] == [("12.5", 1400)]


def test_an_empty_redelivery_replaces_the_stored_rows(spark):
    import tempfile

    from slotledger.plans.warehouse import ingest_spend_files, read_bronze_spend

    root = tempfile.mkdtemp(prefix="slotledger-empty-")
    for content in ('[{"spend": 1}]', "[]"):
        ingest_spend_files(_files(spark, [content]), f"{root}/bronze", f"{root}/rejected")
    assert read_bronze_spend(spark, f"{root}/bronze").count() == 0


def test_a_record_dropped_from_the_newer_version_is_kept_from_the_older(spark):
    from slotledger.operators.quality import spend_restatements

    name = "spend_data_2026-05-24_a.json"
    facebook, tiktok = ({"date": "2026-05-24", "channel": c, "spend": 2} for c in ("facebook_paid_ads", "tiktok_paid_ads"))
    files = b.spend_files(spark, [(1, name, json.dumps([facebook, tiktok]), T),
                                  (2, name, json.dumps([facebook]), b.ts("2026-05-26 06:00")),
                                  (3, "spend_data_2026-05-24_b.json", json.dumps([tiktok]), T)])
    rows = spend_restatements(files, M.silver_spend(M.bronze_spend(files))).collect()
    assert [(r.records, r.total_spend, r.kept_records) for r in rows] == [(2, 4.0, 1), (1, 2.0, 1)]


def test_reruns_replace_quarantine_and_errors(spark):
    from slotledger.plans import warehouse as W
    from slotledger.sources import schemas
    from slotledger.sources.workspace import fresh_run_dir

    wh = W.Warehouse(fresh_run_dir(spark, "reruns"))
    name, at = "spend_data_2026-04-01_a.json", b.ts("2026-04-02 06:00")
    fetch = spark.createDataFrame([(1, "a", b.ts("2026-04-02 11:00"), f'["{name}"]')], schemas.SPEND_INDEXES)
    for content, errors in (("{}", ["rejected_file"]), ("{}", ["rejected_file"]), ("[]", [])):
        files = b.spend_files(spark, [(1, name, content, at)])
        W.ingest_spend_files(files, wh.bronze_spend, wh.rejected_spend)
        W.ingest_daily_spend(fetch, files, wh.bronze_spend, wh.spend_fetch_errors)
        assert spark.read.parquet(wh.rejected_spend).count() == 1
        assert [r.error for r in W.read_spend_fetch_errors(spark, wh.spend_fetch_errors).collect()] == errors
