"""Whole Arrow batches of texts as numpy arrays: words, their hashes, shingles.

A word is a run of bytes other than space and the control characters 9 to 13,
with A to Z taken as lower case. Texts are worked on a few MB at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = np.arange(256, dtype=np.uint64)
_LETTER[65:91] += np.uint64(32)
_LETTER = mix(_LETTER + np.uint64(1))


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows of about ``CHUNK_BYTES``;
    a null text counts as empty, a longer text is a run of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + CHUNK_BYTES, "right")) - 1)
        yield row, data[ends[row] : ends[last]], ends[row : last + 1] - ends[row]
        row = last


def words(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word; ``apart`` marks the bytes between words."""
    if not len(data):
        none = np.empty(0, np.int64)
        return none, none, none
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    solid = np.concatenate(([False], ~apart[data], [False]))
    starts = np.flatnonzero(solid[1:-1] & (~solid[:-2] | edge[:-1]))
    ends = np.flatnonzero(solid[1:-1] & (~solid[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever the word stands."""
    powers = np.full(len(data) + 1, _STEP)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    back = np.full(len(data) + 1, _STEP_BACK)
    back[0] = 1
    np.cumprod(back, out=back)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * powers[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def hashed_words(column: pa.Array, apart: np.ndarray = SPACE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, hash) of all words in order, a few MB of text at a time; a long text is
    cut between words."""
    for row, data, offsets in text_chunks(column):
        start = 0
        while start < len(data):
            end = start + CHUNK_BYTES if len(data) - start > 2 * CHUNK_BYTES else len(data)
            while end < len(data):
                gap = apart[data[end : end + CHUNK_BYTES]]
                end += int(gap.argmax()) if gap.any() else len(gap)
                if gap.any():
                    break
            part = data[start:end]
            first, last, text = words(part, np.clip(offsets - start, 0, len(part)), apart)
            yield row + text, word_hashes(part, first, last)
            start = end


def shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, sorted within it, and the offsets
    of the texts in them. A shingle is ``width`` words in a row; a text with
    fewer words has all of them as its only one; one without words has none."""
    n_texts = len(offsets) - 1
    starts, ends, text = words(data, offsets)
    hashes = word_hashes(data, starts, ends)
    count = np.bincount(text, minlength=n_texts)
    first = np.concatenate(([0], np.cumsum(count)))
    n = len(hashes)
    total = np.zeros(n, np.uint64)
    left = first[text + 1] - np.arange(n)  # words from here to the end of the text
    for k in range(width):
        ahead = np.zeros(n, np.uint64)
        ahead[: n - k] = hashes[k:]
        total += np.where(left > k, mix(ahead + np.uint64(2 * k + 1)), np.uint64(0))
    whole = (left >= width) | ((count[text] < width) & (left == count[text]))
    found, text = mix(total[whole]), text[whole]
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    fresh = np.ones(len(found), bool)
    fresh[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    found, text = found[fresh], text[fresh]
    return found, np.concatenate(([0], np.cumsum(np.bincount(text, minlength=n_texts))))
