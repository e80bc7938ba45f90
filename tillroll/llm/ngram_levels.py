"""N-gram counts in compact levels that tasks map into memory.

A trie of word pairs and triples, cut into shards. The ids of the words that follow
a context stand together in ascending order; monotone pointers in Elias-Fano form lead
from a context to them. Word ids are ranks of hashes, so followers are spread evenly
and a search starts where an id should stand in its context.

Probabilities are smoothed by absolute discounting and kept as quantised counts, from
which ``(count - DISCOUNT) / count of the context`` follows.
"""

from __future__ import annotations

import numpy as np

DISCOUNT = 0.75
ABSENT = np.uint32(0xFFFFFFFF)  # stands where a text has ended


def _grid(n: int, ratio: float) -> np.ndarray:
    """``n`` rising counts: each one at first, then each ``ratio`` times the last."""
    values = [1]
    while len(values) < n:
        values.append(max(values[-1] + 1, int(values[-1] * ratio)))
    return np.array(values, np.float64)


TRIPLE_COUNTS = _grid(256, 1.08)  # exact to 25, then within 4 %
PAIR_COUNTS = _grid(1 << 16, 1.0004)  # exact to 5000, then within 0.02 %


def quantise(count: np.ndarray, grid: np.ndarray) -> np.ndarray:
    """The code of the value of ``grid`` nearest to each count."""
    return np.searchsorted((grid[1:] + grid[:-1]) / 2, count).astype(np.uint8 if len(grid) == 256 else np.uint16)


class Pointers:
    """Ascending numbers from 0 on in Elias-Fano form.

    Successive pointers lie close, so no low bits are split off: number i is the
    place of the i-th one in the bits, less i. ``ranks`` counts the ones before
    each 64 bits.
    """

    def __init__(self, bits: np.ndarray, ranks: np.ndarray):
        self.bits, self.ranks = bits, ranks

    @staticmethod
    def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """bits and ranks of ``values``."""
        place = values.astype(np.int64) + np.arange(len(values))
        marks = np.zeros((place[-1] // 64 + 1) * 64, bool)
        marks[place] = True
        bits = np.packbits(marks, bitorder="little").view(np.uint64)
        ones = np.bitwise_count(bits)
        return bits, (np.cumsum(ones) - ones).astype(np.uint32)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ranks, i, "right") - 1
        left = i - self.ranks[word]
        bits = self.bits[word]
        place = word * 64 - i
        for half in (32, 16, 8, 4, 2, 1):
            ones = np.bitwise_count(bits & np.uint64((1 << half) - 1))
            on = left >= ones
            left = left - ones * on
            place += half * on
            bits = bits >> (on * np.uint64(half))
        return place


def find(values: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, top: int) -> np.ndarray:
    """Where ``wanted`` stands in the ascending ``values[low:high]``, or -1.

    The next look is where the number should stand, given the values at both ends of
    what is left; every third look halves it, which bounds the worst case.
    """
    found = np.full(len(wanted), -1)
    row = np.flatnonzero(low < high)
    low, high, wanted = low[row], high[row], wanted[row]
    least, most = np.full(len(row), -1.0), np.full(len(row), float(top))
    turn = 0
    while len(row):
        turn += 1
        share = 0.5 if turn % 3 == 0 else np.clip((wanted - least) / (most - least), 0, 1)
        at = np.minimum(low + ((high - low) * share).astype(np.int64), high - 1)
        value = values[at].astype(wanted.dtype)
        hit = value == wanted
        found[row[hit]] = at[hit]
        less = value < wanted
        low, high = np.where(less, at + 1, low), np.where(less, high, at)
        least, most = np.where(less, value, least), np.where(less, most, value)
        on = ~hit & (low < high)
        row, low, high, wanted, least, most = (x[on] for x in (row, low, high, wanted, least, most))
    return found


def pack(arrays: list[np.ndarray]) -> bytes:
    """The arrays as one file: their sizes in bytes, then each from a multiple of 8 on."""
    head = np.array([len(arrays), *(x.nbytes for x in arrays)], np.int64)
    return head.tobytes() + b"".join(x.tobytes() + bytes(-x.nbytes % 8) for x in arrays)


def unpack(data: np.ndarray, kinds: str) -> list[np.ndarray]:
    """The arrays of a packed file of bytes, without copying them."""
    sizes = data[8 : 8 + 8 * len(kinds.split())].view(np.int64)
    found, start = [], 8 + 8 * len(sizes)
    for kind, size in zip(kinds.split(), sizes.tolist()):
        found.append(data[start : start + size].view(kind))
        start += size + -size % 8
    return found


SHARD = "u8 u4 u4 u2 u8 u4 u4 u1"


def build_shard(pair: np.ndarray, third: np.ndarray, count: np.ndarray, words: int) -> tuple[bytes, dict]:
    """The levels of triples given as ``first * words + second``, ``third`` and their
    count, in any order and with repeats; and the ends of the shard: its first and
    last first words and how many words follow them in it."""
    order = np.lexsort((third, pair))
    pair, third, count = pair[order], third[order], count[order]
    fresh = np.ones(len(pair), bool)
    fresh[1:] = (pair[1:] != pair[:-1]) | (third[1:] != third[:-1])
    starts = np.flatnonzero(fresh)
    pair, third, count = pair[starts], third[starts], np.add.reduceat(count, starts)
    nodes = np.flatnonzero(np.concatenate(([True], pair[1:] != pair[:-1])))
    pair_count = np.add.reduceat(count, nodes)
    real = third != ABSENT
    children = np.concatenate(([0], np.cumsum(np.add.reduceat(real.astype(np.int64), nodes))))
    first, second = np.divmod(pair[nodes], np.uint64(words))
    low, high = int(first[0]), int(first[-1])
    heads = np.searchsorted(first, np.arange(low, high + 2))
    data = pack(
        [*Pointers.encode(heads), second.astype(np.uint32), quantise(pair_count, PAIR_COUNTS),
         *Pointers.encode(children), third[real].astype(np.uint32), quantise(count[real], TRIPLE_COUNTS)]
    )
    return data, {"low": low, "high": high, "low_degree": int(heads[1]), "high_degree": int(heads[-1] - heads[-2])}


class Shard:
    """Looks pairs and triples up in the bytes of a shard."""

    def __init__(self, data: np.ndarray, low: int, high: int, words: int):
        heads, ranks, self.second, self.pair_code, bits, more, self.third, self.code = unpack(data, SHARD)
        self.heads, self.children = Pointers(heads, ranks), Pointers(bits, more)
        self.low, self.high, self.words = low, high, words

    def look_up(self, a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, ...]:
        """For words a, b, c in a row (-1 where unknown): how many words follow a here,
        the count of (a, b), how many words follow (a, b), and the count of (a, b, c)."""
        degree, pairs, followers, triples = np.zeros((4, len(a)))
        here = np.flatnonzero((a >= self.low) & (a <= self.high))
        ends = self.heads[np.concatenate([a[here], a[here] + 1]) - self.low]
        start, end = ends[: len(here)], ends[len(here) :]
        degree[here] = end - start
        node = find(self.second, start, end, b[here], self.words)
        here, node = here[node >= 0], node[node >= 0]
        pairs[here] = PAIR_COUNTS[self.pair_code[node]]
        ends = self.children[np.concatenate([node, node + 1])]
        start, end = ends[: len(here)], ends[len(here) :]
        followers[here] = end - start
        at = find(self.third, start, end, c[here], self.words)
        triples[here[at >= 0]] = TRIPLE_COUNTS[self.code[at[at >= 0]]]
        return degree, pairs, followers, triples
