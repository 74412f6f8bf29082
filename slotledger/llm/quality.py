"""Rule features and a trusted-text likelihood test that keep or reject documents.

Word n-grams are hashed into buckets and counted once over all documents and once over
trusted ones. A document's score is the mean log-likelihood ratio of its n-grams between
the two, so it does not depend on length, and every document meets the same threshold.
All of it is Spark SQL expressions on one row at a time: texts are never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotledger.functions.evaluation import project_once
from slotledger.llm.staging import broadcast_below, staged

WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
SPACE, SYMBOL = r"[\x20\x09-\x0D]", r"[#*$%&|<>]"
WINDOW = 8
#: Hash buckets of the n-gram tables, and weights per nat (whole numbers add up alike in any order).
BUCKETS, SCALE = 1 << 14, 1000


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, SPACE + "+"))


def with_grams(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep`` plus words (hash per word) and grams (bucket per word and per word pair)."""
    hashed = project_once(docs, F.transform(_words(F.col("text")), lambda w: F.xxhash64(w)).alias("words"), keep=keep)
    bucket = lambda *h: F.pmod(F.xxhash64(*h), F.lit(BUCKETS)).cast("int")
    return hashed.withColumn("grams", F.concat(
        F.transform("words", lambda w: bucket(w)),
        F.zip_with(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))),
                   F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))), lambda a, b: bucket(a, b))))


def sorted_windows(windows: Column) -> Column:
    """(hash, position) in order, so equal windows are neighbours; null if none repeats."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), placed)


def repeated_words(placed: Column) -> Column:
    """Words covered by windows that occur at least twice, from their sorted (hash, position).

    Each repeated window covers its words up to the start of the next repeated one.
    """
    none = F.array(F.lit(None).cast("struct<h:bigint,i:int>"))
    shifted = F.arrays_zip(placed.alias("x"), F.concat(none, placed).alias("before"),
                           F.slice(placed, 2, F.size(placed)).alias("after"))
    same = lambda z, side: F.coalesce(z["x"]["h"] == z[side]["h"], F.lit(False))
    starts = F.sort_array(F.transform(F.filter(shifted, lambda z: same(z, "before") | same(z, "after")),
                                      lambda z: z["x"]["i"]))
    return F.aggregate(starts, F.struct(F.lit(0).cast("long").alias("words"), F.lit(-WINDOW).alias("last")),
                       lambda s, i: F.struct((s["words"] + F.least(i - s["last"], F.lit(WINDOW))).alias("words"),
                                             i.alias("last")), lambda s: s["words"])


def rule_features(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep`` plus n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and grams.

    A null text counts as one without words.
    """
    full = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(full, "\n", -1), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    duplicates = F.size(lines) - F.size(F.array_distinct(lines))
    first = docs.select(*keep, "text", (F.char_length(full) - F.regexp_count(full, F.lit(SPACE))).cast("long").alias("word_chars"),
                        F.regexp_count(full, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
                        duplicates.cast("long").alias("n_dup_lines"))
    grams = with_grams(first, *keep, "word_chars", "n_symbols", "n_dup_lines")
    at = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)])
    windows = F.when(F.size("words") < WINDOW, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW), at))
    windowed = project_once(grams, windows.alias("windows"), F.size("words").cast("long").alias("n_words"),
                        F.col("grams").alias("grams"), keep=[*keep, "word_chars", "n_symbols", "n_dup_lines"])
    held = project_once(windowed, sorted_windows(F.col("windows")).alias("placed"), F.col("grams").alias("grams"),
                        keep=[*keep, "n_words", "word_chars", "n_symbols", "n_dup_lines"])
    repeated = repeated_words(F.col("placed"))
    return held.select(*keep, "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       F.coalesce(repeated, F.lit(0)).cast("long").alias("n_repeat_words"), "grams")


def labelled_ids(labels: DataFrame, quality: int, held_out: bool) -> DataFrame:
    """All distinct labelled ids of one kind.

    One half of the good ids fits the model and the other sets the threshold: documents that
    the model has seen score higher than equally good ones that it has not.
    """
    half = (F.pmod(F.xxhash64(F.lit("held out"), "doc_id"), F.lit(2)) == 1) == held_out
    return (labels.where((F.col("quality") == quality) & F.col("doc_id").isNotNull() & (half | F.lit(quality == 0)))
            .select(F.col("doc_id").alias("labelled")).distinct())


def ratio_weights(docs: DataFrame, labels: DataFrame) -> Column:
    """An array column: per bucket, the scaled log ratio of its trusted to its corpus frequency.

    The n-grams of all documents and of the trusted ones are counted in the same pass, with
    partial sums per task; one row per bucket reaches the driver.
    """
    trusted = broadcast_below(staged(labelled_ids(labels, 1, held_out=False), "trusted"), 16)
    flagged = with_grams(docs.join(trusted, docs["doc_id"] == trusted["labelled"], "left"), "labelled")
    counts = (flagged.select(F.explode("grams").alias("gram"), F.col("labelled").isNotNull().cast("long").alias("hit"))
              .groupBy("gram").agg(F.count(F.lit(1)).alias("raw"), F.sum("hit").alias("target")))
    rows = {r["gram"]: (r["raw"], r["target"]) for r in counts.select("gram", "raw", "target").collect()}
    raw, target = (sum(x[i] for x in rows.values()) for i in (0, 1))
    weights = [0] * BUCKETS
    if target:
        for gram, (r, t) in rows.items():
            ratio = (t + 1) * (raw + BUCKETS) / ((r + 1) * (target + BUCKETS))
            weights[gram] = round(SCALE * math.log(ratio))
    # One folded literal: a text of small numbers is far cheaper to plan than thousands of literals.
    return F.split(F.lit(",".join(map(str, weights))), ",").cast("array<bigint>")


def separating_score(scored: DataFrame, labels: DataFrame) -> float | None:
    """The score that best separates labelled good from bad documents; null without both kinds.

    Counts per rounded score are compared, so the driver gets a bounded histogram. Errors on
    good documents weigh twice, because a clean document lost is worse than a bad one kept.
    """
    known = (labelled_ids(labels, 1, held_out=True).withColumn("good", F.lit(1))
             .unionByName(labelled_ids(labels, 0, held_out=True).withColumn("good", F.lit(0))))
    bins = (scored.where("not base_failed").join(known, scored["doc_id"] == known["labelled"])
            .groupBy(F.greatest(F.lit(-5 * SCALE), F.least(F.lit(5 * SCALE), F.floor("score"))).alias("bin"))
            .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")).orderBy("bin").collect())
    good, bad = sum(r["good"] for r in bins), sum(r["bad"] for r in bins)
    if not good or not bad:
        return None
    best, cut, lost, caught = 0.0, None, 0, 0
    for here, after in zip(bins, [*bins[1:], None], strict=True):
        lost, caught = lost + here["good"], caught + here["bad"]
        gain = caught / bad - 2 * lost / good
        if gain > best and after is not None:
            best, cut = gain, (here["bin"] + 1 + after["bin"]) / 2
    return cut


def judge_quality(docs: DataFrame, labels: DataFrame, min_words: int = 20, max_repeated_percent: int = 30) -> DataFrame:
    """Rule features, likelihood score and verdict of every document, one row per input row.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality (1 trusted, 0 poor); other
    columns are ignored. Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, score (mean log-likelihood ratio per n-gram, in thousandths)
    and kept. Null and empty texts have no words and fail the base rules. Without labels of
    both kinds every document that passes the base rules is kept.
    """
    weights = ratio_weights(docs.select("doc_id", "text"), labels)
    total = F.aggregate("grams", F.lit(0).cast("long"), lambda s, g: s + F.get(weights, g))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated_percent)
    scored = staged(rule_features(docs, "doc_id").withColumn("score", total / F.greatest(F.size("grams"), F.lit(1)))
                    .drop("grams").withColumn("base_failed", failed), "quality-scores")
    cut = separating_score(scored, labels)
    passed = F.lit(True) if cut is None else F.col("score") >= cut
    return scored.withColumn("kept", ~F.col("base_failed") & passed)
