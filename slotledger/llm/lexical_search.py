"""Rank all documents for each of many query texts by term weights and frequencies.

A document's score depends on its length and on the frequencies of query terms in it, and on
nothing else. So every document is reduced to its bag: the query terms it has and how often.
Documents with equal bags and equal length factors form a class. Each class is scored once
for all queries, and its documents are filled in afterwards, smallest doc_id first.
"""

from __future__ import annotations

import bisect
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotledger.llm.staging import staged

#: Query text handled in one pass over the documents; more queries take more passes.
PASS_BYTES = 16 << 20
#: Classes scored together.
BLOCK = 128

#: Terms are runs of 0-9, a-z and all bytes of other alphabets; A-Z become a-z, the rest a space.
_TERM_BYTES = bytes(c if chr(c).isalnum() and c < 128 or c >= 128 else 32 for c in bytes(range(256)).lower())


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return (text or b"").translate(_TERM_BYTES).split()


def document_bags(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """(doc_id, n_terms, bag): all terms with repeats, and (term number, times) of those in the vocabulary."""
    numbers = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(vocabulary)})

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = numbers.value
        for batch in batches:
            sizes, bags = [], []
            for text in batch.column(1).to_pylist():
                found = terms(text)
                times = Counter(found)
                bag = sorted((known[t], times[t]) for t in known.keys() & times.keys())
                sizes.append(len(found))
                bags.append(np.array(bag, dtype="<u4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())],
                                             ["doc_id", "n_terms", "bag"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        reduce, "doc_id bigint, n_terms bigint, bag binary")


def term_weights(bags: DataFrame, size: int, n_docs: int) -> np.ndarray:
    """Weight of each vocabulary term: the rarer among the documents, the larger."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            pairs = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype="<u4").reshape(-1, 2)
            total += np.bincount(pairs[:, 0], minlength=size)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["term", "n"])

    held = np.zeros(size, dtype=np.int64)
    for r in bags.select("bag").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect():
        held[r["term"]] = r["n"]
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], dtype=np.int64)


def bag_classes(bags: DataFrame, top: int, n_docs: int, n_terms: int) -> DataFrame:
    """Documents with equal bags and length factor ``m`` as classes, of which the first ``top`` are kept.

    Classes are found by hash and told apart by the values themselves. No ranking needs more
    than ``top`` documents of a class. Every row has the class in ``first`` and ``code``.
    """
    m = F.lit(25) + F.expr(f"75 * n_terms * {n_docs}L div {max(n_terms, 1)}L")
    same = Window.partitionBy("code", "m", "bag").orderBy("doc_id")
    return (bags.where(F.octet_length("bag") > 0).select("doc_id", "bag", m.alias("m"))
            .withColumn("code", F.xxhash64("bag", "m")).withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= top)
            .withColumn("first", F.first("doc_id").over(same)))


def best_classes(classes: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, top: int) -> DataFrame:
    """(query, score, first, code): the ``top`` classes of each query that each task has seen."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int, int]]] = [[] for _ in queries]
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                bags = part.column("bag").to_pylist()
                pairs = np.frombuffer(b"".join(bags), dtype="<u4").reshape(-1, 2).astype(np.int64)
                column = np.repeat(np.arange(len(bags)), [len(b) // 8 for b in bags])
                m = part.column("m").to_numpy()[column]
                present, row = np.unique(pairs[:, 0], return_inverse=True)
                worth = np.zeros((len(present), len(bags)), dtype=np.int64)
                worth[row, column] = weights[pairs[:, 0]] * (1_000_000_000 * pairs[:, 1] // (1000 * pairs[:, 1] + 8 * m))
                place = np.full(len(weights), -1)
                place[present] = np.arange(len(present))
                names = list(zip(part.column("first").to_pylist(), part.column("code").to_pylist(), strict=True))
                for held, (numbers, times) in zip(best, queries, strict=True):
                    rows = place[numbers]
                    sums = times[rows >= 0] @ worth[rows[rows >= 0]]
                    for i in np.flatnonzero(sums >= (-held[-1][0] if len(held) == top else 1)).tolist():
                        bisect.insort(held, (-int(sums[i]), *names[i]))
                        del held[top:]
        rows = [(q, -minus, first, code) for q, held in enumerate(best) for minus, first, code in held]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                                             ["query", "score", "first", "code"])

    return classes.select("bag", "m", "first", "code").mapInArrow(score, "query bigint, score bigint, first bigint, code bigint")


def _ranked_pass(docs: DataFrame, texts: list[bytes], top: int) -> DataFrame:
    """(query, rank, doc_id, score) for the queries of one pass, numbered by position."""
    counted = [Counter(terms(t)) for t in texts]
    vocabulary = sorted(set().union(*counted))
    number = {t: i for i, t in enumerate(vocabulary)}
    queries = [(np.array([number[t] for t in c], dtype=np.int64), np.array(list(c.values()), dtype=np.int64)) for c in counted]
    bags = staged(document_bags(docs.where("doc_id is not null"), vocabulary), "bags")
    n_docs, n_terms = bags.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    classes = staged(bag_classes(bags, top, n_docs, n_terms), "bag-classes")
    weights = term_weights(bags, len(vocabulary), n_docs)
    place = lambda *by: F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), *by))
    best = (best_classes(classes.where("nth = 1"), queries, weights, top)
            .withColumn("rank", place("first", "code")).where(F.col("rank") <= top).drop("rank"))
    return (classes.select("doc_id", "first", "code").join(best, ["first", "code"])
            .withColumn("rank", place("doc_id")).where(F.col("rank") <= top).select("query", "rank", "doc_id", "score"))


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each item; equal scores by doc_id.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are ignored. Terms
    are runs of ASCII letters and digits and of all other non-ASCII characters, with A-Z
    lower-cased. Returns item_id, rank (from 1), doc_id and score. An item without terms, or whose
    terms no document has, has no rows. Each row of ``items`` is ranked by itself, also where ids
    repeat. Documents without an id are left out; rows with equal ids are separate documents. The
    driver holds the items' texts of one pass, ``PASS_BYTES`` or one longer text, and no document.
    """
    spark: SparkSession = docs.sparkSession
    asked = staged(items.select("item_id", F.col("text").cast("binary").alias("text")).where("text is not null"), "queries")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    found = None
    for i in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()
        ids = spark.createDataFrame([(n, r["item_id"]) for n, r in enumerate(rows)], f"query bigint, item_id {asked.dtypes[0][1]}")
        part = _ranked_pass(docs, [r["text"] for r in rows], top).join(F.broadcast(ids), "query").select(
            "item_id", "rank", "doc_id", "score")
        found = part if found is None else found.union(part)
    return found
