"""Text quality by a generalised additive model with pairwise interactions.

The score of a text is a sum of looked-up numbers: one for the bin of each feature
and one for the pair of bins of a few feature pairs. Boosting learns the tables: it
goes round the features again and again, each time fitting a tree of a few leaves to
what is still unexplained and adding a little of it to that feature's table. So every
table can be read, and scoring is adding up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.steps import sampled
from tillroll.llm.text_arrays import SPACE, text_chunks, word_hashes, words

SAMPLE_DOCS = 20_000  # labelled documents to learn from, at most
BINS = 32
ROUNDS, PAIR_ROUNDS, RATE = 300, 150, 0.1
PAIRS = 6
LEAST_ROWS = 5  # of a leaf

FEATURES = (
    "words", "word_bytes", "distinct_words", "longest_repeat", "upper", "digits", "marks",
    "pipes", "other_bytes", "words_ending_in_marks", "one_byte_words", "words_a_line", "distinct_lines",
)


def _by_class(test) -> np.ndarray:
    return np.array([test(chr(x)) for x in range(128)] + [False] * 128)


UPPER, DIGIT = _by_class(str.isupper), _by_class(str.isdigit)
MARK = _by_class(lambda x: x.isprintable() and not x.isalnum() and x != " ")


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` for each text; shares are 0 for an empty text."""
    n = len(offsets) - 1
    size = np.diff(offsets)

    def total(of_byte: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(of_byte, dtype=np.int64)))
        return np.diff(sums[offsets])

    starts, ends, text = words(data, offsets)
    hashes = word_hashes(data, starts, ends)
    by_text = lambda flags: np.bincount(text, flags, minlength=n)
    count = np.bincount(text, minlength=n)
    order = np.lexsort((hashes, text))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    again = np.zeros(len(starts), bool)  # the same word as the one before it
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    last = data[ends - 1] if len(ends) else np.empty(0, np.uint8)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(offsets[:-1][size > 0], breaks + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_text = np.searchsorted(offsets, line_starts, "right") - 1
    line_ends = np.append(line_starts[1:], len(data))
    lines = np.bincount(line_text, minlength=n)
    line_hashes = word_hashes(data, line_starts, line_ends)
    line_order = np.lexsort((line_hashes, line_text))
    new_line = np.ones(len(line_order), bool)
    new_line[1:] = (line_hashes[line_order][1:] != line_hashes[line_order][:-1]) | (
        line_text[line_order][1:] != line_text[line_order][:-1]
    )

    share = lambda part, whole: part / np.maximum(whole, 1)
    return np.column_stack(
        [
            np.log1p(count),
            share(total(~SPACE[data]), count),
            share(np.bincount(text[order], fresh, minlength=n), count),
            share(by_text(again), count),
            share(total(UPPER[data]), size),
            share(total(DIGIT[data]), size),
            share(total(MARK[data]), size),
            share(total(data == ord("|")), count),
            share(total(data >= 128), size),
            share(by_text(MARK[last]), count),
            share(by_text(ends - starts == 1), count),
            share(count, lines),
            share(np.bincount(line_text[line_order], new_line, minlength=n), lines),
        ]
    )


class QualityModel(NamedTuple):
    """``edges`` of each feature's bins; tables of features and of feature pairs."""

    edges: list[np.ndarray]
    start: float
    single: np.ndarray
    pairs: list[tuple[int, int]]
    double: np.ndarray

    def score(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.total(binned(values, self.edges))))

    def total(self, bins: np.ndarray) -> np.ndarray:
        out = np.full(len(bins), self.start)
        for k, table in enumerate(self.single):
            out += table[bins[:, k]]
        for (a, b), table in zip(self.pairs, self.double):
            out += table[bins[:, a], bins[:, b]]
        return out


def binned(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, v, "right") for e, v in zip(edges, values.T)])


def _best_cut(slope: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of bins in a row; no gain where none is possible."""
    g, h, n = np.cumsum(slope), np.cumsum(weight) + 1e-9, np.cumsum(rows)
    gain = g**2 / h + (g[-1] - g) ** 2 / (h[-1] - h + 1e-9) - g[-1] ** 2 / h[-1]
    gain[(n < LEAST_ROWS) | (n[-1] - n < LEAST_ROWS)] = 0
    return float(gain.max()), int(gain.argmax()) + 1


def _leaf(slope: np.ndarray, weight: np.ndarray) -> float:
    return float(slope.sum() / (weight.sum() + 1.0))


def _line_tree(slope: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """A tree of up to three leaves over the bins of one feature."""
    ranges = [(0, BINS)]
    for _ in range(2):
        gains = [(*_best_cut(slope[a:b], weight[a:b], rows[a:b]), a, b) for a, b in ranges]
        gain, cut, a, b = max(gains)
        if gain <= 0:
            break
        ranges.remove((a, b))
        ranges += [(a, a + cut), (a + cut, b)]
    out = np.zeros(BINS)
    for a, b in ranges:
        out[a:b] = _leaf(slope[a:b], weight[a:b])
    return out


def _square_tree(slope: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree of four leaves over the bins of two features, and its gain: the first
    is cut in two, and either part by the second."""
    gain, cut = _best_cut(slope.sum(1), weight.sum(1), rows.sum(1))
    out = np.zeros((BINS, BINS))
    for part in (slice(0, cut), slice(cut, BINS)):
        if slope[part].size:
            more, at = _best_cut(slope[part].sum(0), weight[part].sum(0), rows[part].sum(0))
            gain += more
            for side in (slice(0, at), slice(at, BINS)):
                out[part, side] = _leaf(slope[part, side], weight[part, side])
    return out, gain


def fit(values: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Learn from feature rows and labels 0 or 1; without rows every text scores 0.5."""
    cuts = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(v, cuts)) if len(v) else np.empty(0) for v in values.T]
    bins = binned(values, edges)
    mean = (labels.sum() + 1) / (len(labels) + 2)
    model = QualityModel(edges, float(np.log(mean / (1 - mean))), np.zeros((len(FEATURES), BINS)), [], np.zeros((PAIRS, BINS, BINS)))
    if not len(labels):
        return model
    total = np.full(len(labels), model.start)
    cell = {(a, b): bins[:, a] * BINS + bins[:, b] for a, b in combinations(range(len(FEATURES)), 2)}

    def unexplained(at: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
        guess = 1 / (1 + np.exp(-total))
        return tuple(np.bincount(at, x, minlength=size) for x in (labels - guess, guess * (1 - guess), None))

    for _ in range(ROUNDS):
        for k in range(len(FEATURES)):
            step = RATE * _line_tree(*unexplained(bins[:, k], BINS))
            model.single[k] += step
            total += step[bins[:, k]]
    square = lambda pair: [x.reshape(BINS, BINS) for x in unexplained(cell[pair], BINS * BINS)]
    model.pairs.extend(sorted(cell, key=lambda pair: -_square_tree(*square(pair))[1])[:PAIRS])
    for _ in range(PAIR_ROUNDS):
        for table, pair in zip(model.double, model.pairs):
            step = RATE * _square_tree(*square(pair))[0]
            table += step
            total += step.ravel()[cell[pair]]
    return model


def _features_of(column: pa.Array) -> np.ndarray:
    parts = [features(data, offsets) for _, data, offsets in text_chunks(column)]
    return np.concatenate(parts) if parts else np.empty((0, len(FEATURES)))


def learn_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Fit the model to ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1),
    on at most ``sample_docs`` documents. Only their features come to the driver."""
    known = sampled(labels.where("quality in (0, 1)").select("doc_id", "quality"), sample_docs)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _features_of(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["quality"], pa.array(list(values), pa.list_(pa.float64()))],
                names=["doc_id", "quality", "features"],
            )

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(known), "doc_id")
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"), "text")
        .mapInArrow(measure, "doc_id long, quality int, features array<double>")
        .toPandas()
    )
    rows = rows.iloc[np.lexsort((rows["quality"], rows["doc_id"]))] if len(rows) else rows
    values = np.array(rows["features"].tolist()).reshape(-1, len(FEATURES))
    return fit(values, rows["quality"].to_numpy(float))


def score_quality(docs: DataFrame, model: QualityModel, keep: float = 0.7) -> DataFrame:
    """doc_id, score (0 to 1, higher for better texts) and predicted (1 from ``keep``
    on) for every text of ``docs``. A null text is an empty one, which has a score
    too; repeated documents and null ids are kept as they come."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.score(_features_of(batch["text"]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found), pa.array((found >= keep).astype(np.int32))],
                names=["doc_id", "score", "predicted"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double, predicted int"
    )
