"""Token files: the ids of a corpus in document order, Huffman-coded in blocks.

A folder holds two Parquet data sets. ``codebook`` has the code length of each id, which
defines the canonical code. ``blocks`` has rows of consecutive documents: their ids and
lengths, the coded bits, and the bit offset of every 256th token. A block needs only the
codebook to be decoded, from any of those offsets.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotledger.llm import huffman
from slotledger.llm.encoding import piece_encoder
from slotledger.llm.staging import staged

#: A block is closed at this many tokens; a longer document is a block of its own.
BLOCK_TOKENS = 1 << 18
BLOCKS = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("n", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                    ("offsets", pa.binary()), ("bits", pa.binary())])
BLOCK_COLUMNS = ("part int, start bigint, n bigint, doc_ids array<bigint>, lengths array<bigint>, "
                 "offsets binary, bits binary")


def id_type(tokenizer: str) -> str:
    """The narrowest unsigned type that holds every id of the vocabulary."""
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_file(tokenizer).get_vocab_size() <= 1 << 16 else "<u4"


def token_ids(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(doc_id, ids): the ids of each text and an end id, as integers of ``id_type``."""
    kind = id_type(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = piece_encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            raw = encoder.encode(batch.column(1).to_pylist())
            ids = [np.frombuffer(x + end, dtype="<u4").astype(kind).tobytes() for x in raw]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id bigint, ids binary")


def id_counts(ids: DataFrame, kind: str) -> np.ndarray:
    """How often each id occurs; every task sends one row per id it saw."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            seen = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=kind))
            if len(seen) > len(total):
                total, seen = seen.astype(np.int64), total
            total[:len(seen)] += seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])

    rows = ids.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r["id"] for r in rows), default=0) + 1, dtype=np.int64)
    for r in rows:
        counts[r["id"]] = r["n"]
    return counts


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> None:
    """Write the ids of all documents to ``folder`` in ascending doc_id order.

    ``docs`` needs doc_id and text; other columns are ignored. A null or empty text has the
    end id only. Rows with equal ids are all written, a null id first.
    """
    spark, kind = docs.sparkSession, id_type(tokenizer)
    ids = staged(token_ids(docs, tokenizer, end_id), "token-ids")
    lengths = huffman.code_lengths(id_counts(ids, kind))
    codes = huffman.canonical_codes(lengths)
    spark.createDataFrame([(i, n) for i, n in enumerate(lengths.tolist()) if n], "id int, bits int").coalesce(1) \
        .write.parquet(f"{folder}/codebook")

    def block(part: int, start: int, doc_ids: list, texts: list[bytes]) -> pa.RecordBatch:
        symbols = np.frombuffer(b"".join(texts), dtype=kind)
        bits, offsets = huffman.encode(symbols, codes, lengths)
        sizes = [len(t) // np.dtype(kind).itemsize for t in texts]
        return pa.RecordBatch.from_pylist([{
            "part": part, "start": start, "n": len(symbols), "doc_ids": doc_ids, "lengths": sizes,
            "offsets": offsets.astype("<u8").tobytes(), "bits": bits}], BLOCKS)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, size = TaskContext.get().partitionId(), 0, np.dtype(kind).itemsize
        doc_ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, raw in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and held + len(raw) > BLOCK_TOKENS * size:
                    yield block(part, start, doc_ids, texts)
                    start, doc_ids, texts, held = start + held // size, [], [], 0
                doc_ids.append(doc_id)
                texts.append(raw)
                held += len(raw)
        if held:
            yield block(part, start, doc_ids, texts)

    (ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("ids")).mapInArrow(encode, BLOCK_COLUMNS)
     .write.option("compression", "uncompressed").parquet(f"{folder}/blocks"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files: doc_id, start (ids before it), n_tokens, ids_crc32.

    The checksum is over all decoded ids as little-endian unsigned 32-bit integers.
    """
    book = {r["id"]: r["bits"] for r in spark.read.parquet(f"{folder}/codebook").collect()}
    lengths = np.zeros(max(book, default=0) + 1, dtype=np.uint8)
    lengths[list(book)] = list(book.values())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = huffman.decoding_table(lengths)
        for batch in batches:
            for b in batch.to_pylist():
                ids = huffman.decode(b["bits"], np.frombuffer(b["offsets"], dtype="<u8"), b["n"], table).astype("<u4")
                ends = np.cumsum(b["lengths"])
                starts = ends - b["lengths"]
                sums = [zlib.crc32(ids[x:y]) for x, y in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b["part"]] * len(sums), pa.int32()), pa.array(b["doc_ids"], pa.int64()),
                     pa.array(starts + b["start"]), pa.array(b["lengths"], pa.int64()), pa.array(sums, pa.int64())],
                    ["part", "doc_id", "at", "n_tokens", "ids_crc32"])

    blocks = spark.read.parquet(f"{folder}/blocks")
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    parts = staged(blocks.groupBy("part").agg(F.sum("n").alias("n")).select("part", before.alias("before")), "token-parts")
    found = blocks.mapInArrow(decode, "part int, doc_id bigint, at bigint, n_tokens bigint, ids_crc32 bigint")
    return found.join(parts, "part").select("doc_id", (F.col("before") + F.col("at")).alias("start"),
                                            "n_tokens", "ids_crc32")
