"""Count the SentencePiece tokens of documents without encoding them.

No piece of the vocabulary spans the boundary before a run of spaces or before a line feed.
So a text's token count is the sum over its parts between those boundaries, and each distinct
part is counted once. Counts of common parts travel to the documents as a table of bounded
size. All other parts are counted once per distinct part and joined back to the documents.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotledger.llm.staging import staged

#: Rows of the table of common parts, and the bytes of one: together at most 14 MB. Longer parts count as rare.
COMMON_PARTS, PART_BYTES = 300_000, 40
#: A space run with what follows it, or a line feed with what follows it.
_PART = re.compile(r"\n[^ \n]*| +[^ \n]*")
_SPACES = re.compile(r"  |▁| \n| \Z")


@functools.cache
def _model(path: str):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    if any("▁" in p.lstrip("▁") or "\n" in p for p in pieces):
        raise ValueError("this vocabulary has pieces that span words, so parts can't be counted apart")
    return model


def text_parts(text: str | None) -> list[str]:
    """The parts of a text; its start counts as a space, as the library adds one."""
    if not text:
        return []
    if _SPACES.search(text) or text[0] == " " or text[0] == "\n":
        return _PART.findall(" " + text.replace("▁", " "))
    # Without such runs, splitting at single spaces gives the same parts faster.
    return [w if w[0] == "\n" else " " + w for w in text.replace("\n", " \n").split(" ")]


def part_tokens(parts: list[str], model) -> list[int]:
    """Tokens per part. The library puts a space before each text it encodes."""
    found = model.encode([p[1:] if p[0] == " " else p for p in parts], num_threads=1)
    return [1 if p == " " else len(ids) - (p[0] == "\n") for p, ids in zip(parts, found, strict=True)]


def _counted(parts: DataFrame, model_path: str) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = part_tokens(batch.column(0).to_pylist(), _model(model_path))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64())], ["part", "n"])

    return parts.mapInArrow(count, "part string, n bigint")


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, one row per input row.

    ``docs`` needs doc_id and text; other columns are ignored. Returns doc_id, n_bytes
    (UTF-8), n_tokens (no begin or end token) and over_limit (more than ``limit`` tokens).
    A null text counts as empty, with 0 tokens. An empty table gives an empty result.
    """

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(text_parts(text))
            if len(seen) > 2_000_000:
                seen = Counter({p: n for p, n in seen.items() if n > 1})
        common = [(p, n) for p, n in seen.items() if n > 2 and len(p.encode()) <= PART_BYTES]
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in common], pa.string()),
                                          pa.array([n for _, n in common], pa.int64())], ["part", "seen"])

    common = (docs.select("text").mapInArrow(frequent, "part string, seen bigint").groupBy("part")
              .agg(F.sum("seen").alias("seen")).orderBy(F.desc("seen"), "part").limit(COMMON_PARTS).select("part"))
    table = _counted(common, model_path).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(
        dict(zip(table.column(0).to_pylist(), table.column(1).to_pylist(), strict=True)))

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in batches:
            sums, rare, times = [], [], []
            for text in batch.column("text").to_pylist():
                total, others = 0, Counter()
                for part in text_parts(text):
                    n = counts.get(part)
                    if n is None:
                        others[part] += 1
                    else:
                        total += n
                sums.append(total)
                rare.append(list(others))
                times.append(list(others.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), batch.column("n_bytes"), pa.array(sums, pa.int64()),
                 pa.array(rare, pa.list_(pa.string())), pa.array(times, pa.list_(pa.int32()))],
                ["row", "doc_id", "n_bytes", "common", "rare", "times"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text",
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    partial = staged(rows.mapInArrow(known, "row bigint, doc_id bigint, n_bytes bigint, common bigint, "
                                            "rare array<string>, times array<int>"), "token-parts")
    rest = partial.select("row", F.explode(F.arrays_zip("rare", "times")).alias("p")).select(
        "row", F.col("p.rare").alias("part"), F.col("p.times").alias("times"))
    counted = _counted(rest.select("part").distinct(), model_path)
    per_row = rest.join(counted, "part").groupBy("row").agg(F.sum(F.col("n") * F.col("times")).alias("others"))
    tokens = F.col("common") + F.coalesce("others", F.lit(0))
    return (partial.select("row", "doc_id", "n_bytes", "common").join(per_row, "row", "left")
            .select("doc_id", "n_bytes", tokens.alias("n_tokens"), (tokens > limit).alias("over_limit")))
