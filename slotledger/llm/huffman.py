"""Length-limited canonical Huffman codes over integer symbols, coded and decoded with numpy.

Codes are written most significant bit first. The bit offset of every ``STEP``-th symbol is
kept, so a decoder can start there; here all those stretches are decoded side by side.
"""

from __future__ import annotations

import numpy as np

#: Symbols between two stored bit offsets.
STEP = 256
#: Longest code; the decoding table has two to this power of entries.
MAX_BITS = 20


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Code length per symbol (0 where the count is 0), the best under the limit.

    Package-merge: at each level, coins of the symbols merge with pairs of the level below;
    a symbol's length is the number of levels whose cheapest coins include it.
    """
    lengths = np.zeros(len(counts), dtype=np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError("more symbols than codes of the limited length")
    order = used[np.argsort(counts[used], kind="stable")]
    coins = counts[order].astype(np.int64)
    pairs, levels = np.zeros(0, dtype=np.int64), []
    for _ in range(limit):
        merged = np.concatenate([coins, pairs])
        by_cost = np.argsort(merged, kind="stable")
        levels.append(by_cost < len(coins))
        merged = merged[by_cost][:len(merged) // 2 * 2]
        pairs = merged[0::2] + merged[1::2]
    need = 2 * len(used) - 2
    for is_coin in reversed(levels):
        own = int(np.count_nonzero(is_coin[:need]))
        lengths[order[:own]] += 1
        need = 2 * (need - own)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol: the lengths alone define them."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    top = MAX_BITS + 12
    width = np.int64(1) << (top - lengths[order].astype(np.int64))
    codes = np.zeros(len(lengths), dtype=np.uint64)
    codes[order] = ((np.cumsum(width) - width) >> (top - lengths[order].astype(np.int64))).astype(np.uint64)
    return codes


def encode(symbols: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """(code bits, bit offset of every STEP-th symbol)."""
    if not len(symbols):
        return b"", np.zeros(0, dtype=np.int64)
    size = lengths[symbols].astype(np.int64)
    ends = np.cumsum(size)
    at = ends - size
    words = at >> 5
    value = codes[symbols] << (64 - (at & 31) - size).astype(np.uint64)
    n = int(ends[-1] + 31 >> 5) + 1
    # Codes that meet in a 32-bit word share no bit, so their sum is exact in doubles.
    out = np.bincount(words, weights=(value >> np.uint64(32)).astype(np.float64), minlength=n)
    out += np.bincount(words + 1, weights=(value & np.uint64(0xFFFFFFFF)).astype(np.float64), minlength=n + 1)[:n]
    return out.astype(np.uint32).astype(">u4").tobytes()[:int(ends[-1] + 7 >> 3)], at[::STEP]


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """(symbol, length) by the next bits, and how many bits that is."""
    bits = max(1, int(lengths.max(initial=0)))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    repeat = 1 << (bits - lengths[order].astype(np.int64))
    symbol = np.zeros(1 << bits, dtype=np.uint32)
    size = np.ones(1 << bits, dtype=np.uint8)
    filled = int(repeat.sum())
    symbol[:filled], size[:filled] = np.repeat(order, repeat), np.repeat(lengths[order], repeat)
    return symbol, size, bits


def decode(data: bytes, offsets: np.ndarray, n: int, table: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """The ``n`` symbols of one block."""
    symbol, size, bits = table
    raw = np.frombuffer(data + bytes(8), dtype=np.uint8).astype(np.uint32)
    ahead = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
    out = np.zeros((len(offsets), STEP), dtype=np.uint32)
    at = offsets.astype(np.int64)
    last = n - STEP * (len(offsets) - 1) if len(offsets) else 0
    for i in range(min(STEP, n)):
        if i == last:
            at = at[:-1]
        found = (ahead[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - bits)
        out[:len(at), i] = symbol[found]
        at = at + size[found]
    return out.reshape(-1)[:n]
