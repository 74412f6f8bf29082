"""Find near-duplicate vectors by refining a neighbour graph, and group them.

Every vector keeps a short list of its nearest neighbours. The lists start from blocks of
vectors that fall on the same sides of random planes. Then each round joins the neighbours
of a vector with one another (NN-descent) and keeps the nearest. Only neighbours that are
near at all are kept, so vectors without near-duplicates cost almost nothing. Equal vectors
take part as one, with their number, so that copies never crowd other neighbours out of a list.

Full lists drop links. So that no group comes apart by it, vectors that a comparison finds linked are
also tied to one another, whatever their lists keep. Where a list lacks members of its vector's group, it is enlarged to
the whole group: blocks of the group are compared, and links counted without writing them out. The number of
starting blocks grows with the table, so that lone pairs still meet. The recall of links is measured
against brute force on a sample, and more starting blocks are added while it is low.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotledger.llm.batches import sorted_groups
from slotledger.llm.components import connected_components
from slotledger.llm.shingle_join import blocks_of
from slotledger.llm.staging import staged

#: Neighbours kept per vector, and the vectors of one block.
LIST, BLOCK = 16, 512
#: Sets of random planes per pass of starting blocks.
TABLES = 12
#: Neighbours this much below the threshold are kept, because their neighbours may be nearer.
SLACK = 0.1
#: Vectors with few links that the recall audit looks for, the recall it asks for, and the
#: starts in a row that may bring no gain while it is missed.
AUDITED, RECALL, MAX_IDLE = 256, 0.98, 6

#: A row without a cosine ties two vectors that hang together over links.
EDGES = "a bigint, b bigint, cosine double"


def unit_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """(vec_id, unit, digest): vectors scaled to length one; unusable ones are left out."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    usable = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                                             & (F.abs(x.cast("double")) < F.lit(math.inf)))
    largest = F.array_max(F.transform("wide", lambda x: F.abs(x)))
    even = vectors.where(usable).select("vec_id", wide.alias("wide")).withColumn("largest", largest).where("largest > 0")

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for x in batch.column(1).to_pylist():
                v = np.array(x) / np.max(np.abs(x))
                out.append((v / np.linalg.norm(v) + 0.0).tobytes())  # -0.0 becomes 0.0
            digests = [hashlib.blake2b(x, digest_size=16).digest() for x in out]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary()), pa.array(digests, pa.binary())],
                                             ["vec_id", "unit", "digest"])

    return even.select("vec_id", "wide").mapInArrow(scale, "vec_id bigint, unit binary, digest binary")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of one width; vectors of another length get zeros, so they are near to none."""
    rows = [np.frombuffer(x, dtype=np.float64) for x in column.to_pylist()]
    width = max(map(len, rows))
    return np.stack([r if len(r) == width else np.zeros(width) for r in rows])


def _smallest_reached(near: np.ndarray) -> np.ndarray:
    """Per row of a symmetric boolean matrix, the smallest row that it can reach."""
    root = np.arange(len(near))
    while True:
        low = np.minimum(root, np.where(near, root[None, :], len(near)).min(axis=1, initial=len(near)))
        low = low[low]
        if np.array_equal(low, root):
            return root
        root = low


def _near(ids: np.ndarray, m: np.ndarray, floor: float, threshold: float) -> Iterator[pa.RecordBatch]:
    """The LIST nearest others of each row, at or above ``floor``, and ties for all links."""
    cosine = m @ m.T
    cosine[ids[:, None] == ids[None, :]] = -2
    k = min(LIST, len(ids) - 1)
    top = np.argpartition(-cosine, k - 1, axis=1)[:, :k] if k else np.zeros((len(ids), 0), dtype=np.int64)
    value = np.take_along_axis(cosine, top, axis=1)
    row, col = np.nonzero(value >= floor)
    yield pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(ids[top[row, col]]), pa.array(value[row, col])],
                                     ["a", "b", "cosine"])
    linked = np.flatnonzero((value >= threshold).any(axis=1))
    root = _smallest_reached(cosine[np.ix_(linked, linked)] >= threshold)
    tied = np.flatnonzero(root != np.arange(len(root)))
    yield pa.RecordBatch.from_arrays([pa.array(ids[linked[root[tied]]]), pa.array(ids[linked[tied]]),
                                      pa.nulls(len(tied), pa.float64())], ["a", "b", "cosine"])


def starting_edges(units: DataFrame, floor: float, threshold: float, seed: int, planes: int) -> DataFrame:
    """Nearest neighbours and ties within blocks of vectors on the same sides of random planes."""

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            m = _matrix(batch.column(1))
            for t in range(TABLES):
                normal = np.random.default_rng([seed, t]).standard_normal((m.shape[1], planes + 1))
                on = m @ normal
                bits = (on[:, :planes] > 0) @ (np.int64(1) << np.arange(planes))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(bits * TABLES + t), pa.array(on[:, planes])],
                    ["vec_id", "unit", "bucket", "along"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A full bucket is cut along one more direction, so near vectors mostly stay together.
        for group in sorted_groups(batches, "bucket"):
            for at in range(0, group.num_rows, BLOCK):
                part = group.slice(at, BLOCK)
                if part.num_rows > 1:
                    yield from _near(part.column("vec_id").to_numpy(), _matrix(part.column("unit")), floor, threshold)

    # Coarse ranges of "along" deal a bucket with very many equal vectors to several tasks.
    dealt = units.mapInArrow(sides, "vec_id bigint, unit binary, bucket bigint, along double")
    return (dealt.repartition("bucket", F.floor(F.col("along") * 4)).sortWithinPartitions("bucket", "along", "vec_id")
            .mapInArrow(compare, EDGES))


def nearest(edges: DataFrame) -> DataFrame:
    """The LIST nearest of every vector's candidates. Partial lists are cut before the shuffle.

    What is cut still counts: ties keep its group together, and ``link_counts`` compares whole groups.
    """
    best = F.expr(f"slice(sort_array(collect_set(struct(cosine, b)), false), 1, {LIST})")
    salted = edges.groupBy("a", F.pmod(F.xxhash64("b"), F.lit(16)).alias("salt")).agg(best.alias("best"))
    flat = salted.select("a", F.inline("best")).groupBy("a").agg(best.alias("best"))
    return flat.select("a", F.inline("best")).select("a", "b", "cosine")


def descended(edges: DataFrame, units: DataFrame, floor: float, threshold: float) -> DataFrame:
    """Neighbours and ties of one round: the neighbours of each vector, in both directions, meet one another."""
    back = edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine")
    around = nearest(back).union(edges).select(F.col("a").alias("centre"), F.col("b").alias("vec_id")).distinct()
    centres = around.select(F.col("centre").alias("vec_id")).distinct().withColumn("centre", F.col("vec_id"))
    met = around.select("centre", "vec_id").union(centres.select("centre", "vec_id")).join(units, "vec_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "centre"):
            if group.num_rows > 1:
                yield from _near(group.column("vec_id").to_numpy(), _matrix(group.column("unit")), floor, threshold)

    return met.repartition("centre").sortWithinPartitions("centre").mapInArrow(compare, EDGES)


def audited_recall(units: DataFrame, groups: DataFrame, threshold: float, passes: int = 1) -> float:
    """Mean share of a vector's true links that stay within its group, over a hashed sample.

    Vectors with at most LIST links and those with more are averaged apart and the lower mean
    counts, so large groups do not hide the loss of small ones. The sample grows until it has
    AUDITED vectors with few links, or costs as many comparisons as the starting blocks did.
    """
    placed = (units.join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
              .select("vec_id", "unit", F.coalesce("component", "vec_id").alias("component")))
    parts = max(1, math.ceil(units.count() / AUDITED))
    last = min(parts, passes * TABLES * BLOCK // AUDITED)
    part, lo, hi = F.pmod(F.xxhash64("vec_id"), F.lit(parts)), 0, 1
    few, many = np.zeros(0), np.zeros(0)
    while lo < last and len(few) < AUDITED:
        sample = placed.where((part >= lo) & (part < hi)).toArrow()
        lo, hi = hi, min(last, 4 * hi)
        if not sample.num_rows:
            continue
        ids, group, m = sample["vec_id"].to_numpy(), sample["component"].to_numpy(), _matrix(sample["unit"])

        def check(batches: Iterator[pa.RecordBatch], ids=ids, group=group, m=m) -> Iterator[pa.RecordBatch]:
            links, found = np.zeros(len(ids), dtype=np.int64), np.zeros(len(ids), dtype=np.int64)
            for batch in batches:
                for at in range(0, batch.num_rows, BLOCK):
                    others = batch.slice(at, BLOCK)
                    other = _matrix(others.column("unit"))
                    if other.shape[1] != m.shape[1]:
                        continue
                    x, y = np.nonzero(m @ other.T >= threshold)
                    new = ids[x] != others.column("vec_id").to_numpy()[y]
                    x, y = x[new], y[new]
                    links += np.bincount(x, minlength=len(ids))
                    found += np.bincount(x[group[x] == others.column("component").to_numpy()[y]], minlength=len(ids))
            at = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(links[at]), pa.array(found[at])], ["at", "links", "found"])

        sums = (placed.mapInArrow(check, "at bigint, links bigint, found bigint").groupBy("at")
                .agg(F.sum("links").alias("links"), F.sum("found").alias("found")).toArrow())
        links, found = sums["links"].to_numpy(), sums["found"].to_numpy()
        few = np.append(few, (found / links)[links <= LIST])
        many = np.append(many, (found / links)[links > LIST])
    return min((float(x.mean()) for x in (few, many) if len(x)), default=1.0)


def link_counts(units: DataFrame, copies: DataFrame, edges: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """(node, n_links): from the lists where they hold all of the group, else from whole groups.

    A link counts as often as ``copies`` (node, copies) has the vector at its other end.
    """
    listed = (edges.join(copies.withColumnRenamed("node", "b"), "b").groupBy("a")
              .agg(F.sum("copies").alias("n"), F.count(F.lit(1)).alias("listed")))
    members = groups.join(listed, groups["node"] == listed["a"], "left").select("node", "component", "n", "listed")
    lacking = (members.groupBy("component").agg(F.min(F.coalesce("listed", F.lit(0))).alias("least"), F.count(F.lit(1)).alias("members"))
               .where("least < members - 1").select("component"))
    wide = members.join(lacking, "component", "left_semi").select("node", "component")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "component", "block_a", "block_b"):
            ids, own, m = group.column("node").to_numpy(), group.column("own").to_numpy(), _matrix(group.column("unit"))
            times = group.column("copies").to_numpy()
            a, b = (np.flatnonzero(own == group[c][0].as_py()) for c in ("block_a", "block_b"))
            near = m[a] @ m[b].T >= threshold
            near[ids[a][:, None] == ids[b][None, :]] = False
            sums = [(ids[a], near @ times[b])]
            if group["block_a"][0].as_py() != group["block_b"][0].as_py():
                sums.append((ids[b], times[a] @ near))
            for who, n in sums:
                yield pa.RecordBatch.from_arrays([pa.array(who), pa.array(n.astype(np.int64))], ["node", "n"])

    blocks = (blocks_of(wide, BLOCK).join(units.withColumnRenamed("vec_id", "node"), "node").join(copies, "node")
              .repartition("component", "block_a", "block_b").sortWithinPartitions("component", "block_a", "block_b"))
    counted = blocks.mapInArrow(count, "node bigint, n bigint").groupBy("node").agg(F.sum("n").alias("n_links"))
    short = members.join(lacking, "component", "left_anti").select("node", F.col("n").alias("n_links"))
    return counted.union(short)


def _planes(units: DataFrame) -> int:
    """Planes that leave about half a block per bucket of evenly spread vectors."""
    return max(1, min(40, math.ceil(math.log2(max(2.0, units.count() / (BLOCK / 2))))))


def starting_passes(planes: int, threshold: float) -> int:
    """Passes of TABLES sets of planes after which a lone pair at the threshold has met, with a chance of RECALL."""
    together = (1 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi) ** planes
    return max(1, math.ceil(math.log(1 - RECALL) / math.log1p(-together) / TABLES)) if together < 1 else 1


def near_duplicates(vectors: DataFrame, vector: str = "embedding", threshold: float = 0.9, rounds: int = 2) -> DataFrame:
    """Links and group of every vector, one row per input row.

    ``vectors`` needs vec_id (unique) and an array column ``vector``; other columns are
    ignored. Two vectors link at a cosine of ``threshold`` or more. Returns vec_id, n_links
    (others linked directly), component_id (smallest vec_id reachable, itself included) and
    kept (the vector is that one). Null, empty and zero vectors, and those with null or
    non-finite components, link with nothing. An empty table gives an empty result. Raises
    RuntimeError if links are still missing when further starting blocks bring no gain.
    """
    ids = vectors.select(F.col("vec_id").cast("long"), vector)
    usable, floor = staged(unit_vectors(ids, vector), "unit-vectors"), threshold - SLACK
    equal = staged(usable.groupBy("digest").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")),
                   "distinct-vectors")
    units = staged(usable.join(equal, usable["vec_id"] == equal["node"], "left_semi").select("vec_id", "unit"), "distinct-units")
    planes, edges, ties = _planes(units), None, []

    def improved(edges: DataFrame | None, found: DataFrame) -> DataFrame:
        found = staged(found, "candidates")
        ties.append(found.where("cosine IS NULL").select("a", "b"))
        fresh = found.where("cosine IS NOT NULL")
        return staged(nearest(fresh if edges is None else edges.union(fresh)), "neighbours")

    passes, start, best, idle = starting_passes(planes, threshold), 0, -1.0, 0
    while True:
        for seed in range(start * passes, (start + 1) * passes):
            edges = improved(edges, starting_edges(units, floor, threshold, seed, planes))
        for _ in range(rounds):
            edges = improved(edges, descended(edges, units, floor, threshold))
        links = edges.where(F.col("cosine") >= threshold)
        groups = connected_components(reduce(DataFrame.union, ties, links.select("a", "b")))
        recall = audited_recall(units, groups, threshold, passes)
        if recall >= RECALL:
            break
        start, idle, best = start + 1, 0 if recall > best else idle + 1, max(best, recall)
        if idle == MAX_IDLE:
            raise RuntimeError(f"only {best:.1%} of the sampled links were found, and more starting blocks add none")
    # A link in one list only counts for both vectors.
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    counts = link_counts(units, equal.select("node", "copies"), both, groups, threshold)
    of_vector = (equal.join(groups, "node", "left").join(counts, "node", "left")
                 .select("digest", F.coalesce("component", "node").alias("component"),
                         (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    placed = usable.select("vec_id", "digest").join(of_vector, "digest").select("vec_id", "n_links", "component")
    component: Column = F.coalesce("component", "vec_id")
    return (ids.select("vec_id").join(placed, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    (component == F.col("vec_id")).alias("kept")))
