"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than the six ASCII white-space characters. Texts are
hashed as one byte buffer, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space and the five control characters from tab to carriage return.
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: The same definition as a pattern for Spark's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Text hashed at once.
PART_BYTES = 1 << 21

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    z = values + _GOLDEN
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(WHITE_SPACE)] = False
_BYTE = mix64(np.arange(256, dtype=np.uint64)) | np.uint64(1)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, n + 1 offsets) of a string column; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word in order, n + 1 word offsets per text); A-Z count as a-z if lower."""
    data, offsets = text_bytes(texts)
    inside = _IS_WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = inside[heads]
    before = np.concatenate([[0], np.cumsum(first)])
    bounds = before[offsets]
    if bounds[-1] == 0:
        return np.zeros(0, dtype=np.uint64), bounds
    kept = np.flatnonzero(inside)
    starts = np.flatnonzero(first[kept])
    lengths = np.diff(np.append(starts, len(kept)))
    place = np.arange(len(kept)) - np.repeat(starts, lengths)
    by_place = mix64(np.arange(int(lengths.max()), dtype=np.uint64) + np.uint64(1 << 20))
    table = _BYTE_LOWER if lower else _BYTE
    return mix64(np.add.reduceat(table[data[kept]] * by_place[place], starts)), bounds


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its word shingles.

    A text with fewer words than the width has its whole word sequence as one shingle;
    a text without words has none.
    """
    out = []
    for part in _parts(texts):
        words, bounds = word_hashes(part)
        rolled = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for i in range(width):
            rolled = rolled * _STEP + words[i:len(words) - width + 1 + i]
        rolled = mix64(rolled)
        for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if hi - lo >= width:
                out.append(np.unique(rolled[lo:hi - width + 1]))
            elif hi > lo:
                short = np.array([hi - lo], dtype=np.uint64)
                for at in range(lo, hi):
                    short = mix64(short * _STEP + words[at:at + 1])
                out.append(short)
            else:
                out.append(np.zeros(0, dtype=np.uint64))
    return out


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of texts of about PART_BYTES, since hashing takes some 50 bytes per byte of text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + PART_BYTES, side="right")))
        yield texts.slice(at, to - at)
        at = to
