"""Find lines that many documents share, and keep each in one document only.

Lines travel as hashes with their document and position, never as text. The hashes are dealt
to ranges in order of hash and document, so a line that a third of all documents has is
spread over many tasks. Each task streams its range and knows a shared line once it has met
enough documents with it. A line whose documents lie in several ranges is settled by short
summaries of those ranges. The result is one compressed bitmap per document that loses lines.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotledger.llm.staging import broadcast_below, staged
from slotledger.llm.words import WHITE_SPACE

_LOWER = bytes(range(256)).lower()
#: Two halves of a 128-bit hash, the document (id and fingerprint of its text), the line's number.
LINES = ("high", "low", "doc_id", "body", "line")


def _rows(docs: DataFrame) -> DataFrame:
    """(doc_id, body, text): ``body`` tells rows with one id apart; no id counts as the least one."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"),
                       F.xxhash64("text").alias("body"), "text")


def line_hashes(docs: DataFrame, shortest: int) -> DataFrame:
    """A row per line of at least ``shortest`` code points, without the space around it."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, rows, numbers = [], [], []
            for row, text in enumerate(batch.column(2).to_pylist()):
                for number, line in enumerate((text or b"").translate(_LOWER).split(b"\n")):
                    key = line.strip(WHITE_SPACE)
                    if len(key) >= shortest and (key.isascii() or len(key.decode("utf-8", "replace")) >= shortest):
                        digests.append(hashlib.blake2b(key, digest_size=16).digest())
                        rows.append(row)
                        numbers.append(number)
            halves = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
            at = pa.array(rows, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch.column(0).take(at), batch.column(1).take(at),
                 pa.array(numbers, pa.int32())], LINES)

    return _rows(docs).select("doc_id", "body", F.col("text").cast("binary")).mapInArrow(
        hashed, "high bigint, low bigint, doc_id bigint, body bigint, line int")


def _streamed(least: int):
    """A function for ``mapInArrow`` over lines in order of hash, then document from the last one down.

    It returns the lines to drop. Lines of the first and last hash of a task carry their hash
    if they are undecided, and each of those hashes also gets a row with its number of documents.
    """
    names = (*LINES, "docs")

    def out(rows: np.ndarray, hashes: bool, docs: np.ndarray | None = None) -> pa.RecordBatch:
        unknown = np.ones(len(rows), dtype=bool)
        cols = [pa.array(rows[c], mask=None if hashes or c not in ("high", "low") else unknown) for c in LINES]
        return pa.RecordBatch.from_arrays([*cols, pa.array(np.zeros(len(rows), np.int64) if docs is None else docs,
                                                           mask=unknown if docs is None else None)], names)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.dtype([("high", "i8"), ("low", "i8"), ("doc_id", "i8"), ("body", "i8"), ("line", "i4"), ("fresh", "?")])
        first, first_docs, previous = None, 0, None
        held, met = np.zeros(0, kind), 0
        for batch in batches:
            if not batch.num_rows:
                continue
            new = np.zeros(batch.num_rows, kind)
            for c in LINES:
                new[c] = batch.column(c).to_numpy(zero_copy_only=False)
            new["fresh"] = True
            first = new[:1].copy() if first is None else first
            # Earlier tasks may hold later documents with this task's first hash, so it stays undecided.
            begun = int(np.count_nonzero((new["high"] == first["high"]) & (new["low"] == first["low"])))
            if begun:
                yield out(new[:begun], True)
                ids = new["doc_id"][:begun]
                first_docs += int(ids[0] != previous) + int(np.count_nonzero(ids[1:] != ids[:-1]))
                previous = ids[-1]
            rows = np.concatenate([held, new[begun:]])
            if not len(rows):
                continue
            next_hash = (rows["high"][1:] != rows["high"][:-1]) | (rows["low"][1:] != rows["low"][:-1])
            starts = np.concatenate([[0], np.flatnonzero(next_hash) + 1])
            group = np.concatenate([[0], np.cumsum(next_hash)])
            doc = np.concatenate([[0], np.cumsum(next_hash | (rows["doc_id"][1:] != rows["doc_id"][:-1]))])
            number = doc[np.append(starts[1:], len(rows)) - 1] - doc[starts] + 1
            shared = rows["fresh"] & (number >= least)[group] & (doc > doc[starts][group])
            yield out(rows[shared], False)
            # The last hash may go on in the next batch. What is held suffices to go on counting.
            held, met = rows[starts[-1]:].copy(), int(number[-1])
            if met >= least:
                held = held[np.unique(doc[starts[-1]:], return_index=True)[1][:least]]
                held["fresh"] = False
        if first is not None:
            yield out(first, True, np.array([first_docs]))
        if len(held):
            yield out(held[held["fresh"]], True)
            yield out(held[:1], True, np.array([met]))

    return stream


def dropped_lines(docs: DataFrame, shortest: int = 20, least: int = 3) -> DataFrame:
    """(doc_id, body, n_dropped, keep): a bitmap for each document that loses lines.

    ``keep`` is a zlib-compressed string of bits, the first line first. Lines beyond it stay.
    """
    lines = line_hashes(docs, shortest)
    order = [F.col("high"), F.col("low"), F.col("doc_id").desc()]
    found = staged(lines.repartitionByRange(*order).sortWithinPartitions(*order, "body", "line").mapInArrow(
        _streamed(least), "high bigint, low bigint, doc_id bigint, body bigint, line int, docs bigint"), "shared-lines")
    # At most two rows per task of the stream.
    split = (found.where("docs is not null").groupBy("high", "low")
             .agg(F.sum("docs").alias("met"), F.max("doc_id").alias("keeper")).where(F.col("met") >= least))
    undecided = found.where("docs is null and high is not null").join(F.broadcast(split), ["high", "low"])
    dropped = (found.where("docs is null and high is null").select("doc_id", "body", "line")
               .union(undecided.where("doc_id < keeper").select("doc_id", "body", "line")))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps, sizes = [], []
            for numbers in batch.column(2).to_pylist():
                bits = np.ones(max(numbers) // 8 * 8 + 8, dtype=np.uint8)  # whole bytes, so no bit is made up
                bits[numbers] = 0
                maps.append(zlib.compress(np.packbits(bits).tobytes()))
                sizes.append(len(numbers))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                                              pa.array(maps, pa.binary())], ["doc_id", "body", "n_dropped", "keep"])

    return dropped.groupBy("doc_id", "body").agg(F.collect_set("line").alias("numbers")).mapInArrow(
        packed, "doc_id bigint, body bigint, n_dropped bigint, keep binary")


def _kept_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, keep in zip(batch.column("text").to_pylist(), batch.column("keep").to_pylist(), strict=True):
            if keep is not None:
                lines = text.split(b"\n")
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), dtype=np.uint8)).tolist()[:len(lines)]
                texts.append(b"\n".join(x for x, bit in zip(lines, bits + [1] * (len(lines) - len(bits)), strict=True) if bit))
            else:
                texts.append(text)
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(texts, pa.binary())],
                                         ["doc_id", "n_lines", "n_dropped", "kept"])


def drop_shared_lines(docs: DataFrame, shortest: int = 20, least: int = 3) -> DataFrame:
    """Every document without the lines it shares, one row per input row.

    ``docs`` needs doc_id and text; other columns are ignored. Lines end at a line feed and are
    compared without the space around them and with A-Z lower-cased. A line of at least
    ``shortest`` code points that is in at least ``least`` documents stays in the one with the
    largest doc_id, as often as it is there. Returns doc_id, n_lines (before), n_dropped and
    text. A null or empty text is one empty line. Rows with equal ids count as one document, and so
    do all rows without an id, which rank below every other. An empty table gives an empty result.
    """
    bitmaps = staged(dropped_lines(docs, shortest, least), "line-bitmaps").select(
        F.col("doc_id").alias("at"), F.col("body").alias("of"), "n_dropped", "keep")
    text: Column = F.coalesce("text", F.lit(""))
    known = _rows(docs).select("doc_id", "body", text.cast("binary").alias("text"),
                               (F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1).cast("long").alias("n_lines"))
    met = known.join(broadcast_below(bitmaps, 80), (F.col("doc_id") == F.col("at")) & (F.col("body") == F.col("of")), "left")
    kept = met.select("doc_id", "n_lines", F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"), "text", "keep").mapInArrow(
        _kept_text, "doc_id bigint, n_lines bigint, n_dropped bigint, kept binary")
    return kept.select(F.nullif("doc_id", F.lit(-(1 << 63))).alias("doc_id"), "n_lines", "n_dropped",
                       F.col("kept").cast("string").alias("text"))
