"""Group documents whose word-shingle sets are nearly equal (exact Jaccard similarity).

Two sets with Jaccard similarity t or more share a token among the first few of each, under
any order of tokens that all documents use. So two orders are used: both put shingles that
many documents share last, and each breaks ties by a hash of its own. Documents can only
be similar if they share a first token under both, and only such candidates are compared.

* Equal sets are one set, whatever their number.
* Where few sets share a first token, they become candidate pairs. Where many do, they are
  grouped instead of paired, by both orders in turn, so the number of rows stays in proportion.
* Candidates that hang together form a family. A large family is dealt into blocks, and its texts are
  copied once per block. Every link is found, but only links that connect something new leave the task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotledger.llm.batches import sorted_groups
from slotledger.llm.components import connected_components
from slotledger.llm.staging import broadcast_below, staged
from slotledger.llm.words import mix64, shingle_sets

#: Rows of the table of common shingles (8 bytes each); rarer ones all rank first.
COMMON_SHINGLES = 400_000
#: Above so many sets, those that share a first token are grouped instead of paired.
MANY = 64
#: Sets compared at once.
BLOCK = 256
#: Shingles that a block of a family holds (8 bytes each). A task holds two blocks.
BLOCK_SHINGLES = 1 << 20


def common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Hashes of the shingles in most documents, the most common first.

    It only shapes the order of tokens: any table gives the same links.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: Counter[int] = Counter()
        for batch in batches:
            sets = shingle_sets(batch.column(0), width)
            tokens, n = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.zeros(0), np.zeros(0))
            kept.update(dict(zip(tokens[n > 1].astype(np.int64).tolist(), n[n > 1].tolist(), strict=True)))
        yield pa.RecordBatch.from_arrays([pa.array(list(kept), pa.int64()), pa.array(list(kept.values()), pa.int64())],
                                         ["token", "n"])

    rows = (docs.select("text").mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "token").limit(COMMON_SHINGLES).select("token").toArrow())
    return rows.column(0).to_numpy().astype(np.int64)


def set_features(docs: DataFrame, width: int, percent: int, common: np.ndarray) -> DataFrame:
    """Per document: size and digest of its shingle set, and its first tokens in two orders."""
    order = np.argsort(common.view(np.uint64))
    known, place = common.view(np.uint64)[order], (len(common) - order).astype(np.uint64)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, firsts, checks = [], [], [], []
            for tokens in shingle_sets(batch.column(1), width):
                n = len(tokens)
                sizes.append(n)
                digests.append(mix64(tokens).sum(dtype=np.uint64).tobytes()
                               + mix64(tokens ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).tobytes())
                first = n - -(-n * percent // 100) + 1 if n else 0
                late = np.zeros(n, dtype=np.uint64)
                if len(known) and n:
                    at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
                    late = np.where(known[at] == tokens, place[at], late)
                firsts.append(tokens[np.lexsort((tokens, late))[:first]].view(np.int64))
                other = mix64(tokens)
                checks.append((other[np.lexsort((other, late))[:first]] >> np.uint64(32)).astype(np.uint32).view(np.int32))
            lists = [pa.array(x, pa.list_(t)) for x, t in ((firsts, pa.int64()), (checks, pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()),
                                              pa.array(digests, pa.binary()), *lists],
                                             ["doc_id", "n_shingles", "digest", "firsts", "checks"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id bigint, n_shingles bigint, digest binary, firsts array<bigint>, checks array<int>")


def candidate_links(sets: DataFrame, percent: int) -> DataFrame:
    """(a, b) so that all sets that may be similar hang together, from (node, n, firsts, checks)."""
    tokens = sets.select("node", "n", F.explode("firsts").alias("token"))
    shared = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("m"), F.min("node").alias("low")).where("m > 1")
    met = staged(tokens.join(shared, "token"), "shared-tokens")
    crowded = met.where(F.col("m") > MANY).select(F.col("low").alias("a"), F.col("node").alias("b"))
    few = met.where(F.col("m") <= MANY)
    left, right = (few.select("token", F.col("node").alias(x), F.col("n").alias(f"n_{x}")) for x in "ab")
    close = (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent) & (F.col("a") < F.col("b"))
    pairs = left.join(right, "token").where(close).select("a", "b").distinct()
    check_a, check_b = (sets.select(F.col("node").alias(x), F.col("checks").alias(f"c_{x}")) for x in "ab")
    both = pairs.join(check_a, "a").join(check_b, "b").where(F.arrays_overlap("c_a", "c_b")).select("a", "b")
    return both.union(grouped_ties(connected_components(crowded), sets))


def grouped_ties(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b) tying sets of one group of the first order that also share a token of the second.

    ``groups`` has (node, component). Of the sets of a group that share a token, each is tied to
    the smallest, so similar sets still hang together, while those that only have a common
    passage under the first order come apart.
    """
    checks = staged(groups.join(sets.select("node", "checks"), "node")
                    .select("node", "component", F.explode("checks").alias("check")), "grouped-tokens")
    lows = checks.groupBy("component", "check").agg(F.min("node").alias("a"), F.max("node").alias("_last")).where("a < _last")
    return (checks.join(lows, ["component", "check"]).select("a", F.col("node").alias("b"))
            .where("a <> b").distinct())


def linked(sets_a: list[np.ndarray], sets_b: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all pairs with 100 * |intersection| >= percent * |union|."""
    size_a, size_b = (np.array([len(s) for s in x], dtype=np.int64) for x in (sets_a, sets_b))
    tokens_a, tokens_b = np.concatenate(sets_a), np.concatenate(sets_b)
    vocabulary = np.intersect1d(tokens_a, tokens_b)
    both = np.zeros((len(sets_a), len(sets_b)), dtype=np.float32)
    own_a, own_b = np.repeat(np.arange(len(sets_a)), size_a), np.repeat(np.arange(len(sets_b)), size_b)
    # Counts stay far below 2**24, so single precision is exact.
    for at in range(0, len(vocabulary), 8192):
        part = vocabulary[at:at + 8192]
        held = []
        for tokens, own, n in ((tokens_a, own_a, len(sets_a)), (tokens_b, own_b, len(sets_b))):
            i = np.minimum(np.searchsorted(part, tokens), len(part) - 1)
            hit = part[i] == tokens
            m = np.zeros((n, len(part)), dtype=np.float32)
            m[own[hit], i[hit]] = 1
            held.append(m)
        both += held[0] @ held[1].T
    shared = both.astype(np.int64)
    return np.nonzero(100 * shared >= percent * (size_a[:, None] + size_b[None, :] - shared))


def spanning(nodes: np.ndarray, i: np.ndarray, j: np.ndarray) -> list[tuple[int, int]]:
    """Links (by position) that connect something new, as pairs of ``nodes``."""
    root = list(range(len(nodes)))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    out = []
    for x, y in zip(i.tolist(), j.tolist(), strict=True):
        p, q = top(x), top(y)
        if p != q:
            root[max(p, q)] = min(p, q)
            out.append((int(nodes[x]), int(nodes[y])))
    return out


def links_between(nodes: np.ndarray, tokens: list[np.ndarray], first: np.ndarray, second: np.ndarray,
                  percent: int) -> list[tuple[int, int]]:
    """Links from the sets at positions ``first`` to those at ``second``, ``BLOCK`` by ``BLOCK``.

    Only links that connect something new, as pairs of ``nodes``. Both positions may be the same.
    """
    root, out = np.arange(len(nodes)), []
    same = np.array_equal(first, second)
    for at in range(0, len(first), BLOCK):
        for to in range(at if same else 0, len(second), BLOCK):
            x, y = first[at:at + BLOCK], second[to:to + BLOCK]
            if len(np.unique(root[np.concatenate([x, y])])) == 1:
                continue
            i, j = linked([tokens[k] for k in x], [tokens[k] for k in y], percent)
            joined = np.unique(np.stack([root[x[i]], root[y[j]]]), axis=1)
            for p, q in spanning(np.arange(len(nodes)), *joined):
                out.append((int(nodes[p]), int(nodes[q])))
                low, high = sorted((root[p], root[q]))
                root[root == high] = low
    return out


def blocks_of(families: DataFrame, size: int, weight: str | None = None) -> DataFrame:
    """Add block_a and block_b: each pair of blocks of a family, with all its members as rows.

    ``families`` has node and component. Members of a family are dealt into blocks by hash, so that
    a block has about ``size`` members, or members whose ``weight`` column sums to that.
    """
    sizes = families.groupBy("component").agg(F.sum(F.col(weight) if weight else F.lit(1)).alias("total"))
    n = F.ceil(F.col("total") / size).cast("int")
    dealt = (families.join(sizes, "component").withColumn("blocks", n)
             .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return dealt.select("node", "component", "own", F.least("own", "other").alias("block_a"),
                        F.greatest("own", "other").alias("block_b"))


def family_texts(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """(node, text) of the documents in ``placed``, each once.

    Their ids take far less room than ``placed``, so they are still broadcast where that table
    is too large for it, and the texts of all other documents are never shuffled.
    """
    members = broadcast_below(placed.select("node").distinct(), 16)
    return docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(members, "node", "left_semi")


def similar_documents(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """Shingle count and group of every document, one row per input row.

    ``docs`` needs a doc_id and text; other columns are ignored. Words are runs of non-space
    characters, with A-Z lower-cased. A text shorter than ``width`` words is one shingle; a
    null or empty one has none and is linked with nothing. Returns doc_id, n_shingles and
    component_id: the smallest doc_id reachable over links of at least ``percent`` percent
    similarity. Rows with equal ids count as one document. An empty table gives an empty result.
    """
    features = staged(set_features(docs, width, percent, common_shingles(docs, width)), "shingle-sets")
    equal = staged(features.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("node")),
                   "distinct-sets")
    sets = (features.join(equal.select("node", "digest", F.col("n_shingles").alias("n")), "digest")
            .where("doc_id = node and n_shingles = n").dropDuplicates(["node"]).select("node", "n", "firsts", "checks"))
    families = connected_components(candidate_links(sets, percent))
    shingles = equal.groupBy("node").agg(F.max("n_shingles").alias("shingles"))
    placed = staged(blocks_of(families.join(shingles, "node"), BLOCK_SHINGLES, "shingles"), "families")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "component", "block_a", "block_b"):
            nodes, own = group.column("node").to_numpy(), group.column("own").to_numpy()
            tokens = shingle_sets(group.column("text").combine_chunks(), width)
            first, second = np.flatnonzero(own == group["block_a"][0].as_py()), np.flatnonzero(own == group["block_b"][0].as_py())
            if not len(first) or not len(second):
                continue
            found = links_between(nodes, tokens, first, second, percent)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["a", "b"])

    # Texts are smaller than their shingles, and only those in families move.
    blocks = (family_texts(docs, placed).join(broadcast_below(placed, 40), "node").repartition("component", "block_a", "block_b")
              .sortWithinPartitions("component", "block_a", "block_b"))
    groups = connected_components(blocks.mapInArrow(compare, "a bigint, b bigint"))
    of_set = equal.join(groups, "node", "left").select(
        "digest", F.col("n_shingles").alias("n"), F.coalesce("component", "node").alias("component"))
    same = (features["digest"] == of_set["digest"]) & (features["n_shingles"] == of_set["n"])
    return features.join(of_set, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
