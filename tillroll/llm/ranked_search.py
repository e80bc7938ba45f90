"""Exact ranked search of texts for a set of items, by buckets of equally long vectors.

A document is the vector of its impacts, an item that of its terms' repeats, both times
the root of each term's weight, so their product is the score. In every batch documents
are ordered by length and cut into buckets. With the score that an item's last hit has
so far, whole buckets go as their longest vector cannot reach it (Cauchy-Schwarz). Within
a bucket the item's heaviest coordinates are added up, and the lengths of what remains
bound the rest. Only what may still reach the score is rescored exactly, in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.steps import stored
from tillroll.llm.text_arrays import hashed_words

BUCKET = 512
FOCUS = 6  # coordinates of an item that a bucket is filtered by
ITEMS_AT_ONCE, CHARS_AT_ONCE = 1000, 1 << 22

# Terms are runs of ASCII digits and letters and of all other than ASCII characters.
APART = np.ones(256, bool)
APART[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = False

HITS = "item long, doc_id long, score long"


def item_blocks(items: DataFrame) -> Iterator[list]:
    """The different rows of ``items``, a bounded number and size at a time."""
    block, size = [], 0
    for row in items.select(F.col("item_id"), "text").where("text is not null").distinct().toLocalIterator():
        block.append(row)
        size += len(row.text)
        if len(block) == ITEMS_AT_ONCE or size > CHARS_AT_ONCE:
            yield block
            block, size = [], 0
    if block:
        yield block


def _term_vectors(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """doc_id, number of terms, and place in ``terms`` and occurrences of those it holds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            size, keys, times = np.zeros(n, np.int64), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for row, term in hashed_words(batch["text"], APART):
                size += np.bincount(row, minlength=n)
                at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
                held = terms[at] == term
                key, number = np.unique(row[held] * len(terms) + at[held], return_counts=True)
                keys.append(key)
                times.append(number)
            # a long text comes in several parts
            key, place = np.unique(np.concatenate(keys), return_inverse=True)
            number = np.bincount(place, np.concatenate(times), len(key)).astype(np.int64)
            row, term = np.divmod(key, len(terms))
            ends = pa.array(np.searchsorted(row, np.arange(n + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(size), pa.ListArray.from_arrays(ends, pa.array(term, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(number))],
                names=["doc_id", "size", "terms", "times"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(count, "doc_id long, size long, terms array<int>, times array<long>").where("size > 0")


class ItemVectors:
    """The items of a block, their best hits so far, and the bounds these give."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, n: int):
        self.n = n
        self.root = np.sqrt(weights)
        self.terms, self.exact, self.scaled = [], [], []
        for item in items:
            terms, repeats = np.unique(item[weights[item] > 0], return_counts=True)
            scaled = repeats * self.root[terms]
            heavy = np.argsort(-scaled, kind="stable")
            self.terms.append(terms[heavy])
            self.exact.append((repeats * weights[terms])[heavy])
            self.scaled.append(scaled[heavy])
        self.length = np.array([math.sqrt(float((x**2).sum())) for x in self.scaled])
        self.left = [math.sqrt(float((x[FOCUS:] ** 2).sum())) for x in self.scaled]
        self.least = np.ones(len(items), np.int64)  # scores below this one are of no use
        self.hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool))] * len(items)

    def search(self, doc_id: np.ndarray, unnamed: np.ndarray, ends: np.ndarray, terms: np.ndarray, impact: np.ndarray) -> None:
        """Take in documents: ids (those in ``unnamed`` are null) and vectors, one after another."""
        owner = np.repeat(np.arange(len(doc_id)), np.diff(ends))
        scaled = impact * self.root[terms]
        length = np.sqrt(np.bincount(owner, scaled**2, len(doc_id)))
        order = np.argsort(-length, kind="stable")
        for start in range(0, len(order), BUCKET):
            docs = order[start : start + BUCKET]
            # bounds are real numbers, so they get a little room
            asked = np.flatnonzero(self.length * length[docs[0]] * (1 + 1e-9) + 1 >= self.least)
            if not len(asked) or not length[docs[0]]:
                return
            counts = ends[docs + 1] - ends[docs]
            inside = np.repeat(ends[docs] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            place = np.repeat(np.arange(len(docs)), counts)
            by_term = np.argsort(terms[inside], kind="stable")
            term, where, value = terms[inside][by_term], place[by_term], impact[inside][by_term]
            for k in asked.tolist():
                self._search_bucket(k, docs, length[docs], doc_id, unnamed, term, where, value)

    def _search_bucket(self, k, docs, length, doc_id, unnamed, term, where, value) -> None:
        low = np.searchsorted(term, self.terms[k])
        high = np.searchsorted(term, self.terms[k], "right")
        score, root_scale = np.zeros(len(docs), np.int64), self.root[self.terms[k]]
        squares = np.zeros(len(docs))
        for a, b, weight, scale in zip(low[:FOCUS], high[:FOCUS], self.exact[k], root_scale):
            score[where[a:b]] += weight * value[a:b]
            squares[where[a:b]] += (scale * value[a:b]) ** 2
        rest = np.sqrt(np.maximum(length**2 - squares, 0) + 1e-9 * length**2)
        stay = score + self.left[k] * rest * (1 + 1e-9) + 1 >= self.least[k]
        if not stay.any():
            return
        for a, b, weight in zip(low[FOCUS:], high[FOCUS:], self.exact[k][FOCUS:]):
            score[where[a:b]] += weight * value[a:b]
        found = np.flatnonzero(stay & (score >= self.least[k]))
        if len(found):
            ids, scores, null = self.hits[k]
            ids = np.concatenate([ids, doc_id[docs[found]]])
            scores, null = np.concatenate([scores, score[found]]), np.concatenate([null, unnamed[docs[found]]])
            best = np.lexsort((ids, null, -scores))[: self.n]
            self.hits[k] = ids[best], scores[best], null[best]
            if len(best) == self.n:
                self.least[k] = max(1, scores[best[-1]])

    def found(self) -> pa.RecordBatch:
        """item, doc_id and score of all hits."""
        item = np.repeat(np.arange(len(self.hits)), [len(x[0]) for x in self.hits])
        ids, scores, null = (np.concatenate(x) for x in zip(*self.hits))
        return pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids, mask=null), pa.array(scores)], names=["item", "doc_id", "score"])


def _best_hits(vectors: DataFrame, items: list[np.ndarray], weights: np.ndarray, texts: int, total: int, n: int) -> DataFrame:
    """The ``n`` best documents of each item in every task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ItemVectors(items, weights, n)
        for batch in batches:
            lengths = 75 + 25 * batch["size"].to_numpy() * texts // total
            terms, times = batch["terms"].flatten().to_numpy(), batch["times"].flatten().to_numpy()
            ends = np.concatenate(([0], np.cumsum(batch["terms"].value_lengths().to_numpy(zero_copy_only=False))))
            impact = 1_000_000_000 * times // (1000 * times + 12 * np.repeat(lengths, np.diff(ends)))
            unnamed = np.asarray(batch["doc_id"].is_null())
            found.search(batch["doc_id"].fill_null(0).to_numpy(), unnamed, ends, terms, impact)
        yield found.found()

    return vectors.mapInArrow(search, HITS)


def ranked_search(docs: DataFrame, items: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` best documents of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    A term that df of all N documents with terms hold weighs floor(1000 ln((2N+2)/(2df+1))).
    Where it occurs tf times in a document of n terms, its impact is
    10^9 tf div (1000 tf + 12 m), with m = 75 + 25 n N div L and L the terms of all
    documents. The score adds weight times impact over the item's terms, repeats included.

    Returns item_id, rank from 1, doc_id and score, without scores of 0; ties go to the
    smaller id, null last. Null texts have no terms. Repeated documents are each ranked;
    repeated items count once, and items that share an id are ranked apart under it. Items
    come to the driver at most 1000 at a time, and every such block goes over all documents.
    """
    hits = None
    for block in item_blocks(items):
        hashes = [np.empty(0, np.uint64)] * len(block)
        for row, term in hashed_words(pa.array([x.text for x in block], pa.string()), APART):
            for k in np.unique(row).tolist():
                hashes[k] = np.concatenate([hashes[k], term[row == k]])
        terms = np.unique(np.concatenate(hashes))
        if not len(terms):
            continue
        vectors = stored(_term_vectors(docs, terms), "term-vectors")
        texts, total = vectors.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
        held = np.zeros(len(terms), np.int64)
        for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held[row.term] = row["count"]
        weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * x + 1))) for x in held.tolist()])
        found = _best_hits(vectors, [np.searchsorted(terms, x) for x in hashes], weights, texts, total, n)
        names = docs.sparkSession.createDataFrame([(k, x.item_id) for k, x in enumerate(block)], "item long, item_id " + items.schema["item_id"].dataType.simpleString())
        best = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
        found = found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        hits = found if hits is None else hits.unionByName(found)
    if hits is None:
        return items.select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return hits
