"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length decides the packing, and there are no more lengths
than the capacity. So the plan is made on that short histogram, and pieces find their
places by their rank among equals: no piece moves through the driver.

Pieces above a third of the capacity can share a sequence with one other such piece at
most. They are matched first, largest with the largest partner that fits. Shorter pieces
then go, longest first, to the sequence with the smallest gap that holds them.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotledger.llm.encoding import piece_encoder
from slotledger.llm.staging import staged

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """The pieces of every document: its ids and an end id, cut only where over capacity."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, step = piece_encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes(), 4 * capacity
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), []
            for doc_id, raw in zip(ids, encoder.encode(batch.column(1).to_pylist()), strict=True):
                raw += end
                for i, at in enumerate(range(0, len(raw), step)):
                    part = raw[at:at + step]
                    rows.append((doc_id, i, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go, from the number of pieces of each length.

    Rows are (length, first rank, first sequence, pieces per sequence, offset): from that
    rank on, pieces of that length fill consecutive sequences at that offset.
    """
    left, used, plan, sequences = dict(counts), dict.fromkeys(counts, 0), [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}  # free room -> (first sequence, number of sequences)

    def place(length: int, first: int, n: int, each: int, offset: int) -> None:
        plan.append((length, used[length], first, each, offset))
        used[length] += n
        left[length] -= n

    large = sorted(x for x in left if 3 * x > capacity)
    while large:
        a = large[-1]
        if not left[a]:
            large.pop()
            continue
        i = bisect.bisect_right(large, capacity - a) - 1
        while i >= 0 and left[large[i]] < 1 + (large[i] == a):
            i -= 1
        b = large[i] if i >= 0 else None
        n = left[a] if b is None else left[a] // 2 if b == a else min(left[a], left[b])
        place(a, sequences, n, 1, 0)
        if b is not None:
            place(b, sequences, n, 1, a)
        gaps.setdefault(capacity - a - (b or 0), []).append((sequences, n))
        sequences += n

    rooms = sorted(gaps)
    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            i = bisect.bisect_left(rooms, length)
            if i == len(rooms):
                n = -(-left[length] // (capacity // length))
                gaps[capacity] = [(sequences, n)]
                rooms.append(capacity)
                sequences += n
                continue
            room = rooms[i]
            first, n = gaps[room].pop()
            if not gaps[room]:
                del gaps[room], rooms[i]
            each = min(room // length, left[length])
            filled = min(n, left[length] // each)
            place(length, first, filled * each, each, capacity - room)
            for gap, rest in ((room - each * length, (first, filled)), (room, (first + filled, n - filled))):
                if rest[1] and gap:
                    if gap not in gaps:
                        bisect.insort(rooms, gap)
                    gaps.setdefault(gap, []).append(rest)
    return plan


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (with a stored ``length`` of 1 to capacity) plus sequence_id and offset."""
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = np.array(sorted(packing_plan(lengths, capacity)), dtype=np.int64).reshape(-1, 5)
    # Ranks among equal lengths come from salted groups, so one common length is no hot key.
    salts = 16 + sum(lengths.values()) // 200_000
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64(*pieces.columns), F.lit(salts)).cast("int"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("salt")) - F.col("n")
    bases = salted.groupBy("length", "salt").agg(F.count(F.lit(1)).alias("n")).select("length", "salt", before.alias("base"))
    place = F.row_number().over(Window.partitionBy("length", "salt").orderBy(*pieces.columns)) - 1
    ranked = (salted.withColumn("place", place).join(bases, ["length", "salt"])
              .select(*pieces.columns, (F.col("place") + F.col("base")).alias("rank")))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wide = np.int64(1) << np.int64(44)
        starts = plan[:, 0] * wide + plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            row = plan[np.searchsorted(starts, length * wide + rank, side="right") - 1]
            sequence, nth = np.divmod(rank - row[:, 1], row[:, 3])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(row[:, 2] + sequence), pa.array(row[:, 4] + nth * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    return ranked.mapInArrow(locate, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    ``docs`` needs doc_id and text; other columns are ignored. Returns per piece: doc_id,
    piece, start (ids of the document before it), length, ids_crc32, sequence_id and offset.
    A null or empty text is one piece that holds the end id. Repeated rows are packed as
    often as they occur. An empty table gives an empty result.
    """
    return pack_pieces(staged(token_pieces(docs, tokenizer, capacity, end_id), "token-pieces"), capacity)
