"""Group the spelling variants of a corpus: words that one edit turns into each other.

Words are points: how often each letter occurs in them. One inserted, deleted or replaced
letter moves a point by at most two in all, so the words near a word lie in a small box around
it. For each pair of word lengths, k-d trees find those points, and only for them is the
order of letters compared. A length with many words is first cut into cells by the letters
that halve it best. A word then also visits the cells that one edit can reach, so that no
pair is lost and no task needs all words of a length.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotledger.llm.batches import sorted_groups
from slotledger.llm.components import followed
from slotledger.llm.staging import staged

#: Words per cell, on average, and per leaf of a tree.
CELL, LEAF = 8192, 48
#: Distinct words that one task holds before it passes their counts on.
HELD = 500_000
#: In Latin-1, runs of A-Z, a-z and U+00C0 to U+00FF; A-Z become a-z, the rest a space.
_LETTERS = bytes(c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in bytes(range(256)).lower())
#: Letters count in 32 classes (their last five bits): fewer dimensions, and no larger distance.
CLASSES = 32


def heard_words(docs: DataFrame, every: int, shortest: int) -> DataFrame:
    """(word, n): words of at least ``shortest`` letters and how often they occur.

    Each document may spell a word in its own way: if ``every`` divides the checksum of
    document and word, the word lacks the letter that the checksum points at.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def flushed() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in seen]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for run, n in Counter((text or "").encode("latin-1", "replace").translate(_LETTERS).split()).items():
                    if len(run) < shortest:
                        continue
                    code = zlib.crc32(run if run.isascii() else run.decode("latin-1").encode(), start)
                    if code % every == 0:
                        at = code % len(run)
                        run = run[:at] + run[at + 1:]
                        if len(run) < shortest:
                            continue
                    seen[run] += n
                if len(seen) > HELD:
                    yield flushed()
                    seen.clear()
        yield flushed()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def letters_of(words: list[str]) -> np.ndarray:
    """Words of one length as rows of Latin-1 codes."""
    return np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each word has letters of each class; more than 127 count as 127."""
    at = np.arange(len(letters))[:, None] * CLASSES + (letters & 31)
    counts = np.bincount(at.ravel(), minlength=len(letters) * CLASSES).reshape(-1, CLASSES)
    return np.minimum(counts, 127).astype(np.int8)


def cell_cuts(words: DataFrame) -> dict[int, list[tuple[int, int]]]:
    """Per length of more than CELL words, the (class, count) cuts that halve it best.

    A word is on the upper side of a cut if it has more letters of the class than the count.
    """
    sizes = {r["size"]: r["count"] for r in words.groupBy(F.length("word").alias("size")).count().where(F.col("count") > CELL).collect()}

    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[tuple[int, int, int]] = Counter()
        for batch in batches:
            by_size: dict[int, list[str]] = {}
            for word in batch.column(0).to_pylist():
                by_size.setdefault(len(word), []).append(word)
            for size in by_size.keys() & sizes.keys():
                counts = letter_counts(letters_of(by_size[size]))
                for kind in range(CLASSES):
                    total.update({(size, kind, v): n for v, n in enumerate(np.bincount(counts[:, kind]).tolist()) if n})
        rows = [(*k, n) for k, n in total.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["size", "kind", "value", "n"])

    found: dict[tuple[int, int], dict[int, int]] = {}
    if sizes:
        rows = words.select("word").mapInArrow(histogram, "size bigint, kind bigint, value bigint, n bigint")
        for r in rows.groupBy("size", "kind", "value").agg(F.sum("n").alias("n")).collect():
            found.setdefault((r["size"], r["kind"]), {})[r["value"]] = r["n"]
    cuts: dict[int, list[tuple[float, int, int]]] = {}
    for (size, kind), values in found.items():
        upto = 0
        for value in range(max(values)):
            upto += values.get(value, 0)
            cuts.setdefault(size, []).append((abs(upto / sizes[size] - 0.5), kind, value))
    return {size: [(kind, value) for _, kind, value in sorted(found)[:math.ceil(math.log2(sizes[size] / CELL))]]
            for size, found in cuts.items()}


def dealt_words(words: DataFrame, cuts: Broadcast) -> DataFrame:
    """(size, cell, guest, word, n): each word in its own cell, and as a guest where an edit may lead.

    Two words of one length differ by one letter more and one less, so at most one cut is
    crossed upwards and one downwards. Of the two ways to bring such words together, one is used.
    Words also visit the cells of words that are one letter longer.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(w) for w in batch.column(0).to_pylist()], dtype=np.int64)
            for size in np.unique(lengths).tolist():
                part = batch.take(pa.array(np.flatnonzero(lengths == size)))
                counts = letter_counts(letters_of(part.column(0).to_pylist()))
                for longer in (0, 1):
                    sides = cuts.value.get(size + longer, [])
                    have = np.stack([counts[:, kind] - value for kind, value in sides], axis=1) if sides else np.zeros((len(counts), 0), np.int8)
                    own = (have > 0) @ (np.int64(1) << np.arange(len(sides)))
                    moves = [(np.arange(len(own)), own, bool(longer))]
                    for i in range(len(sides)):
                        up = have[:, i] == 0
                        moves.append((np.flatnonzero(up), own[up] + (1 << i), True))
                        for j in range(i + 1, len(sides) if not longer else 0):
                            both = up & (have[:, j] == 1)
                            moves.append((np.flatnonzero(both), own[both] + (1 << i) - (1 << j), True))
                    for rows, cell, guest in moves:
                        if len(rows):
                            found = part.take(pa.array(rows))
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.full(len(rows), size + longer)), pa.array(cell), pa.array(np.full(len(rows), guest)),
                                 *found.columns], ["size", "cell", "guest", "word", "n"])

    return words.select("word", "n").mapInArrow(deal, "size bigint, cell bigint, guest boolean, word string, n bigint")


def near_points(points: np.ndarray, asked: np.ndarray, more: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i in asked, j in points) of all pairs where one edit may lead from i to j.

    That is so if point j has at most one letter more, and at most ``more`` letters less. A k-d
    tree over the points is walked with all questions at once, and a branch keeps only those that
    are near its bounding box.
    """
    stack = [(np.arange(len(points)), np.arange(len(asked)))]
    while stack:
        held, questions = stack.pop()
        low, high = points[held].min(axis=0), points[held].max(axis=0)
        at = asked[questions]
        near = (np.maximum(low - at, 0).sum(axis=1) <= 1) & (np.maximum(at - high, 0).sum(axis=1) <= more)
        questions = questions[near]
        if not len(questions):
            continue
        widest = int(np.argmax(high - low))
        if len(held) > LEAF and high[widest] > low[widest]:
            values = points[held, widest]
            middle = min(int(np.median(values)), int(high[widest]) - 1)
            stack += [(held[values <= middle], questions), (held[values > middle], questions)]
            continue
        for begin in range(0, len(questions), 4096):
            part = questions[begin:begin + 4096]
            apart = points[held][None, :, :] - asked[part][:, None, :]
            i, j = np.nonzero((np.maximum(apart, 0).sum(axis=2) <= 1) & (np.maximum(-apart, 0).sum(axis=2) <= more))
            yield part[i], held[j]


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``b``, of the same length or one letter longer, is one edit from that of ``a``."""
    size = a.shape[1]
    if b.shape[1] == size:
        return (a != b).sum(axis=1) == 1
    other = np.ones((len(a), 1), dtype=bool)
    same_start = np.argmax(np.hstack([a != b[:, :size], other]), axis=1)
    same_end = np.argmax(np.hstack([(a != b[:, 1:])[:, ::-1], other]), axis=1)
    return same_start + same_end >= size


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form_n, form): how many words are near, and the most frequent of them."""
    cuts = words.sparkSession.sparkContext.broadcast(cell_cuts(words))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "size", "cell"):
            size, names, n = group["size"][0].as_py(), group["word"].to_pylist(), group["n"].to_numpy()
            lengths, guest = np.array([len(w) for w in names]), group["guest"].to_numpy()
            full = np.flatnonzero(lengths == size)
            own = full[~guest[full]]
            if not len(own):
                continue
            letters = letters_of([names[i] for i in own])
            points, pairs = letter_counts(letters), []
            for asked, more in ((full, 1), (np.flatnonzero(lengths < size), 0)):
                if len(asked):
                    other = letters if asked is own else letters_of([names[i] for i in asked])
                    for i, j in near_points(points, letter_counts(other), more):
                        # Two words of this cell meet twice; the first in code point order asks.
                        i, j = (x[guest[asked[i]] | (asked[i] < own[j])] for x in (i, j))
                        for at in range(0, len(i), 1 << 18):
                            a, b = i[at:at + (1 << 18)], j[at:at + (1 << 18)]
                            hit = one_edit(other[a], letters[b])
                            pairs.append((asked[a[hit]], own[b[hit]]))
            if not pairs:
                continue
            a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
            a, b = np.concatenate([a, b]), np.concatenate([b, a])
            order = np.lexsort((b, -n[b], a))  # rows are in code point order of words
            a, b = a[order], b[order]
            who, first, times = np.unique(a, return_index=True, return_counts=True)
            best = b[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array([names[i] for i in who], pa.string()), pa.array(times, pa.int64()), pa.array(n[best]),
                 pa.array([names[i] for i in best], pa.string())], ["word", "n_near", "form_n", "form"])

    dealt = dealt_words(words, cuts).repartition("size", "cell").sortWithinPartitions("size", "cell", "word")
    found = dealt.mapInArrow(search, "word string, n_near bigint, form_n bigint, form string")
    best: Column = F.min(F.struct((-F.col("form_n")).alias("minus"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.minus")).alias("form_n"), "best.form")


def group_spellings(docs: DataFrame, every: int = 31, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """The words of a corpus, each with the more usual word it is a variant of.

    ``docs`` needs doc_id and text; other columns are ignored. Words are runs of a-z, A-Z and
    U+00C0 to U+00FF, with A-Z lower-cased, of at least ``shortest`` letters that occur at least
    ``least`` times, spelled as ``heard_words`` says. Two words are near if one inserted, deleted
    or replaced letter makes them equal. Returns word, form (its most frequent near word, if that
    is ``ratio`` times as frequent; ties go to the first in code point order), root (where following
    forms ends; the word itself if it has none), n, n_near and form_n. Null texts have no words, a
    null doc_id counts as empty, and repeated rows count again. An empty table gives an empty result.
    """
    words = staged(heard_words(docs, every, shortest).where(F.col("n") >= least), "words")
    near = near_words(words)
    usual = F.col("form_n") >= F.col("n") * ratio
    known = staged(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("form_n")).alias("form_n")), "near-words")
    roots = followed(known.where("form is not null").select(F.col("word").alias("node"), F.col("form").alias("parent")))
    return (known.join(roots, known["word"] == roots["node"], "left")
            .select("word", "form", F.coalesce("parent", "word").alias("root"), "n", "n_near", "form_n"))
