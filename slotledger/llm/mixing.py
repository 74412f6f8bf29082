"""Mix the documents of many sources to target weights, without sorting them.

Every source gets a word budget. Whole repetitions of the source come first, and the rest
of the budget takes the documents whose id hash lies under a threshold. The threshold is
found on histograms of words by hash bucket: only the bucket that crosses the budget is
split further, so a source with a third of all rows costs a few sums and no sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotledger.llm.staging import staged

#: Words are runs of anything but space and the characters from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
#: Hash bits resolved by one histogram, and the number of nested histograms.
BUCKET_BITS, LEVELS = 12, 4


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Target words per source from (source, source_size), one row per source.

    Sources in code point order (null last) take the weights in turn and share the total
    size by weight. A target stops at ``max_repeats`` times its source, and what is over
    goes to the others by weight. That is a common level of words per weight, found by
    ordering the sources by the level at which each one stops.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    by_stop = Window.orderBy("stop", F.col("source").asc_nulls_last())
    upto = by_stop.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = by_stop.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(ordered) - 1) % len(weights) + 1).cast("int"))
    cap = (F.col("source_size") * max_repeats).cast("double")
    ranked = (sizes.withColumn("weight", weight).withColumn("cap", cap)
              .withColumn("stop", F.col("cap") / F.col("weight"))
              .withColumn("total", F.sum("source_size").over(everything).cast("double"))
              .withColumn("level", (F.col("total") - F.sum("cap").over(upto) + F.col("cap"))
                          / (F.sum("weight").over(everything) - F.sum("weight").over(upto) + F.col("weight")))
              # The first source that does not reach its stop fixes the level of all later ones.
              .withColumn("shared", F.first(F.when(F.col("level") <= F.col("stop"), F.col("level")), ignorenulls=True)
                          .over(everything)))
    return ranked.select("source", "source_size",
                         F.least(F.col("cap"), F.coalesce(F.col("shared"), F.col("stop")) * F.col("weight"))
                         .alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored. Returns
    one row per input row: doc_id, source, size (words), source_size, target (words wanted
    from its source), copies (times taken) and taken (size * copies). A null text has size
    0; a null source is a source of its own, last in order. Rows with equal ids are taken
    or left together. An empty table gives an empty result. Reruns agree.
    """
    position = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - BUCKET_BITS * LEVELS)
    sized = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               position.alias("position")), "mix-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = staged(source_targets(sizes, weights, max_repeats)
                     .withColumn("repeats", repeats.cast("long"))
                     .withColumn("rest", F.col("target") - F.col("repeats") * F.col("source_size")), "mix-targets")

    bound = targets.select(F.col("source").alias("at"), "rest", F.lit(0).cast("long").alias("prefix"))
    for level in range(LEVELS):
        shift = BUCKET_BITS * (LEVELS - 1 - level)
        bucket = F.shiftright("position", shift)
        sums = (sized.join(bound, F.col("source").eqNullSafe(F.col("at"))
                           & (F.shiftright("position", shift + BUCKET_BITS) == F.col("prefix")))
                .groupBy("at", "rest", bucket.alias("bucket")).agg(F.sum("size").alias("words")))
        upto = F.sum("words").over(Window.partitionBy("at").orderBy("bucket")
                                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        bound = staged(sums.withColumn("upto", upto)
                       .where((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("words") <= F.col("rest")))
                       .select("at", (F.col("rest") - F.col("upto") + F.col("words")).alias("rest"),
                               F.col("bucket").alias("prefix"), "words"), f"mix-bound-{level}")
    # The last bucket holds one document as a rule: it is taken if that brings the sum nearer.
    cut = bound.select("at", (F.col("prefix") + (F.col("rest") * 2 > F.col("words")).cast("long")).alias("cut"))
    plan = targets.join(cut, F.col("source").eqNullSafe(F.col("at")), "left").select(
        F.col("source").alias("of"), "source_size", "target", "repeats", F.coalesce("cut", F.lit(0)).alias("cut"))
    copies = F.col("repeats") + (F.col("position") < F.col("cut")).cast("long")
    return (sized.join(staged(plan, "mix-plan"), F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                    (F.col("size") * copies).alias("taken")))
