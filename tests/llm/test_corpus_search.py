"""Spelling variants, lexical search and shared lines against plain Python over the same rows."""

import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from slotledger.llm import spelling
from slotledger.llm.lexical_search import rank_documents
from slotledger.llm.line_dedup import drop_shared_lines
from slotledger.llm.spelling import group_spellings

LOWER = {c: c + 32 for c in range(65, 91)}


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def spelled(rows):
    n = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            n[run[:h % len(run)] + run[h % len(run) + 1:] if h % 31 == 0 else run] += 1
    words = {w: c for w, c in n.items() if len(w) >= 7 and c >= 2}
    around = {w: [v for v in words if near(w, v)] for w in words}
    form = {}
    for w, others in around.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), words[w], len(around[w]), words.get(form[w])) for w in words}


@pytest.mark.parametrize("cell", [spelling.CELL, 12])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, cell):
    # Small cells, so that words must meet across them.
    monkeypatch.setattr(spelling, "CELL", cell)
    rng, parts = random.Random(5), ["an", "er", "the", "in", "on", "é", "st"]
    common = ["".join(rng.choices(parts, k=rng.randint(3, 5))) for _ in range(40)]
    rows = [(i, " ".join(rng.choices(common, k=120))) for i in range(60)]
    rows += [(None, "Étrangère ÉTRANGÈRE étrangère"), (900, None), (901, ""), (902, "short"), (903, "x" * 9000 + " " + "x" * 9001 + " " + "x" * 9000),
             (904, "x" * 9001 + " naïveté-naïveté×naïveté"), (904, "x" * 9001 + " naïveté-naïveté×naïveté")]
    rows += [(1000 + i, "straightforward" if i % 11 else "straightforwarf straightforwarx") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("word", F.lit("x")).withColumn("n", F.lit(1))
    got = group_spellings(docs).collect()
    want = spelled(rows)
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert sum(w[1] is not None for w in want) > 20 and sum(w[4] for w in want) > 100
    assert group_spellings(docs.limit(0)).count() == 0


def ranked(docs, items, top=10):
    terms = lambda t: [x.translate(LOWER) for x in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    bags = [(i, Counter(terms(t))) for i, t in docs]
    sizes = [sum(b.values()) for _, b in bags]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    df, out = Counter(t for _, b in bags for t in b), set()
    for item_id, text in items:
        found = []
        for (doc_id, bag), size in zip(bags, sizes, strict=True):
            if size:
                m = 25 + 75 * size * n // total
                score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * bag[t] // (1000 * bag[t] + 8 * m))
                            for t in terms(text) if bag[t])
                found.append((-score, doc_id))
        out |= {(item_id, r + 1, d, -s) for r, (s, d) in enumerate(sorted(found)[:top]) if s < 0}
    return out


def test_ranking_equals_scoring_every_document(spark):
    rng, words = random.Random(3), ["apple", "Pear", "über", "x1", "plum", "fig", "日本", "kiwi", "nut", "oat"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(300)]
    docs += [(1000 + i, "apple PEAR; plum") for i in range(40)] + [(2000, None), (2001, ""), (2002, "-- \n"), (2003, "fig " * 30000)]
    items = [(1, "Apple pear apple"), (2, "日本 nut"), (3, "unknown"), (4, None), (5, ""), (6, "plum,plum fig kiwi oat x1")]
    frame = lambda rows, name: spark.createDataFrame(rows, f"{name} bigint, text string").withColumn("score", F.lit("x")).withColumn("rank", F.lit(0))
    got = rank_documents(frame(docs, "doc_id"), frame(items, "item_id")).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == ranked(docs, items)
    assert rank_documents(frame(docs, "doc_id").limit(0), frame(items, "item_id")).count() == 0
    assert rank_documents(frame(docs, "doc_id"), frame(items, "item_id").limit(0)).count() == 0


def test_shared_lines_stay_in_the_last_document_only(spark):
    rng = random.Random(9)
    lines = [f"Line number {i} of the shared ones" for i in range(30)] + ["short", "", " \t", "é" * 19, "É" * 20, "Subscribe to our news letter"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 12)) + [f"only document {i} has this line"])) for i in range(200)]
    rows += [(1000 + i, "\t Subscribe to our NEWS letter \r\nown\n\n") for i in range(3000)]
    rows += [(5000, None), (5001, ""), (5002, "twice in two documents only\n" * 3), (5003, "twice in two documents only"), (None, lines[0])]
    key = lambda x: x.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    order, holders = (lambda i: -1 if i is None else i), {}
    for i, t in rows:
        for k in set(map(key, (t or "").split("\n"))):
            holders.setdefault(k, set()).add(order(i))
    want = set()
    for i, t in rows:
        parts = (t or "").split("\n")
        kept = [x for x in parts if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == order(i)]
        want.add((i, len(parts), len(parts) - len(kept), "\n".join(kept)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("line", F.lit("x")).withColumn("keep", F.lit(0)).repartition(7)
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    for coalesce in ("true", "false"):  # without it, the most common line spans several tasks
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
        got = drop_shared_lines(docs).collect()
        assert len(got) == len(rows) and set(map(tuple, got)) == want
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    assert drop_shared_lines(docs.limit(0)).count() == 0
