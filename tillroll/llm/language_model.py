"""A language model of word triples, counted on all training texts and used to score texts.

1. Words are counted and written as parts of a word list, sorted by hash.
2. Tasks count word triples, a million words at a time, and send them to shards by where
   the triple's first two words should stand among all. The words of a very frequent
   first word are spread over several shards by the second.
3. Each shard is written as compact levels (``ngram_levels``).
4. Scoring tasks map the files into memory and look up what their texts hold.

The driver only sees a row for each part and shard.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.ngram_levels import ABSENT, DISCOUNT, Shard, build_shard, find, pack, unpack
from tillroll.llm.steps import delete_at_exit, stored
from tillroll.llm.text_arrays import hashed_words
from tillroll.llm.token_files import open_numbers
from tillroll.session import work_area

PART_WORDS = 1 << 22  # different words in a part of the word list
SHARD_TOKENS = 1 << 21  # tokens behind a shard
AT_ONCE = 1 << 20  # tokens that a task works on
END = 0  # the token at the end of a text, and the context of its first word
HASHES = 1 << 62
ADDED = 0.1  # to every word's count, and to that of all unknown words together


@dataclass(frozen=True)
class LanguageModel:
    """Where the files of a model lie, with the counts that lead to them."""

    folder: str
    parts: tuple[tuple[str, int, int, int], ...]  # file, number, words before it, tokens before it
    shards: tuple[tuple[str, int, int, int], ...]  # file, number, first and last first word
    degrees: tuple[tuple[int, int], ...]  # words at the ends of shards, and how many follow them in all
    words: int
    tokens: int
    part_width: int
    shard_tokens: int
    at_once: int


def token_runs(column: pa.Array, at_once: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, hash) of all tokens, about ``at_once`` at a time, every text between two
    ``END``. Each run starts with the last two tokens of the one before; before the
    first and after the last stand two tokens of rows that do not exist."""
    n, open_row = len(column), -1
    rows, hashes, size = [np.array([-1, -1])], [np.array([END, END])], 0
    for row, word in chain(hashed_words(column), [(np.array([n]), np.array([1], np.uint64))]):
        if not len(row):
            continue
        # whenever a word is some rows on, each of these has ended and the next begun
        place = np.arange(len(row)) + 2 * (row - open_row)
        found = np.full(place[-1] + 1, END)
        found[place] = (word >> np.uint64(2)).astype(np.int64)
        between = np.ones(len(found), bool)
        between[place] = False
        at = open_row + np.cumsum(between) // 2
        open_row = row[-1]
        real = (at >= 0) & (at < n)
        rows.append(at[real])
        hashes.append(found[real])
        size += len(rows[-1])
        if size > at_once:
            rows, hashes, size = [np.concatenate(rows)], [np.concatenate(hashes)], 0
            yield rows[0], hashes[0]
            rows, hashes = [rows[0][-2:]], [hashes[0][-2:]]
    yield np.concatenate([*rows, [n, n]]), np.concatenate([*hashes, [END, END]])


def _write(folder: str, data: bytes) -> str:
    """A new file; each attempt of a task has its own, and only those that succeed are used."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    name = uuid.uuid4().hex
    with store.open_output_stream(f"{root}/{name}") as file:
        file.write(data)
    return name


class WordList:
    """Looks words up by hash."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.parts = [unpack(open_numbers(model.folder, name, "u1"), "i8 i8") for name, *_ in model.parts]

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Id (-1 if unknown), count, and the count of all words before it. Words repeat
        far more often than not, so each distinct one is looked up once."""
        coded = pa.array(hashes).dictionary_encode()
        place, hashes = coded.indices.to_numpy(), coded.dictionary.to_numpy()
        ids, counts, before = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        width = self.model.part_width
        part = hashes // width
        for (_, number, base, tokens), (known, ends) in zip(self.model.parts, self.parts):
            here = np.flatnonzero(part == number)
            wanted = hashes[here] - number * width
            at = find(known, np.zeros(len(here), np.int64), np.full(len(here), len(known)), wanted, width)
            here, at = here[at >= 0], at[at >= 0]
            ids[here] = base + at
            counts[here] = ends[at + 1] - ends[at]
            before[here] = tokens + ends[at]
        return ids[place], counts[place], before[place]

    def shard(self, count_a: np.ndarray, before_a: np.ndarray, before_b: np.ndarray) -> np.ndarray:
        """The shard of word pairs: where they would stand if words followed each other at random."""
        place = before_a + count_a * (before_b / max(1, self.model.tokens))
        return (place / self.model.shard_tokens).astype(np.int64)


@lru_cache(maxsize=1)
def word_list(model: LanguageModel) -> WordList:
    return WordList(model)


@lru_cache(maxsize=1)
def opened_shards(model: LanguageModel) -> dict[int, Shard]:
    return {
        number: Shard(open_numbers(model.folder, name, "u1"), low, high, model.words) for name, number, low, high in model.shards
    }


def _count_words(docs: DataFrame, at_once: int) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, word in token_runs(batch["text"], at_once):
                own = (row[2:] == row[1:-1]) & (row[2:] >= 0) & (row[2:] < batch.num_rows)  # all but the END before a text
                words, counts = np.unique(word[2:][own], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _write_words(counts: DataFrame, folder: str, width: int) -> list:
    def write(group: pa.Table) -> pa.Table:
        group = group.sort_by("word")
        number = group["word"][0].as_py() // width
        ends = np.concatenate(([0], np.cumsum(group["n"].to_numpy())))
        name = _write(folder, pack([group["word"].to_numpy() - number * width, ends]))
        return pa.table({"name": [name], "number": [number], "words": [group.num_rows], "tokens": [int(ends[-1])]})

    groups = counts.groupBy(F.expr(f"word div {width}").alias("part"))
    return sorted(groups.applyInArrow(write, "name string, number long, words long, tokens long").collect(), key=lambda x: x.number)


def _planes(*columns: np.ndarray) -> bytes:
    """Numbers byte by byte, all first bytes before all second ones: they compress well."""
    return b"".join(x.view(np.uint8).reshape(len(x), -1).T.tobytes() for x in columns)


def _count_triples(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Triples and their counts in packed blocks, a block or more for each shard."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_list(model)
        for batch in batches:
            for row, word in token_runs(batch["text"], model.at_once):
                ids, counts, before = known.look_up(word)
                first = np.flatnonzero((row[:-2] == row[1:-1]) & (row[:-2] >= 0))
                pair = ids[first].astype(np.uint64) * np.uint64(model.words) + ids[first + 1].astype(np.uint64)
                third = np.where(row[first + 2] == row[first], ids[first + 2], int(ABSENT)).astype(np.uint32)
                shard = known.shard(counts[first], before[first], before[first + 1])
                order = np.lexsort((third, pair))
                pair, third, shard = pair[order], third[order], shard[order]
                fresh = np.ones(len(pair), bool)
                fresh[1:] = (pair[1:] != pair[:-1]) | (third[1:] != third[:-1])
                starts = np.flatnonzero(fresh)
                n = np.diff(np.append(starts, len(pair))).astype(np.uint32)
                pair, third, shard = pair[starts], third[starts], shard[starts]
                cuts = np.flatnonzero(np.diff(shard, prepend=-1))
                blocks, sizes = [], []
                for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(pair)]):
                    step = np.diff(pair[a:b], prepend=np.uint64(0))
                    blocks.append(pa.compress(_planes(step, third[a:b], n[a:b]), "zstd", asbytes=True))
                    sizes.append(b - a)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard[cuts]), pa.array(sizes, pa.int32()), pa.array(blocks, pa.binary())], names=["shard", "n", "block"]
                )

    return docs.select("text").mapInArrow(count, "shard long, n int, block binary")


def _write_shards(blocks: DataFrame, folder: str, words: int) -> list:
    def write(group: pa.Table) -> pa.Table:
        pair, third, count = [], [], []
        for n, block in zip(group["n"].to_pylist(), group["block"]):
            data = np.frombuffer(pa.decompress(block.as_buffer(), 16 * n, "zstd"), np.uint8).reshape(16, n)
            step, follower, times = (np.ascontiguousarray(x.T).view(kind).ravel() for x, kind in
                                     ((data[:8], np.uint64), (data[8:12], np.uint32), (data[12:], np.uint32)))
            pair.append(np.cumsum(step, dtype=np.uint64))
            third.append(follower)
            count.append(times)
        data, ends = build_shard(np.concatenate(pair), np.concatenate(third), np.concatenate(count).astype(np.int64), words)
        row = {"name": _write(folder, data), "number": group["shard"][0].as_py(), **ends}
        return pa.table({k: [v] for k, v in row.items()})

    found = blocks.groupBy("shard").applyInArrow(
        write, "name string, number long, low long, high long, low_degree long, high_degree long"
    )
    return sorted(found.collect(), key=lambda x: x.number)


def fit_language_model(
    docs: DataFrame, part_words: int = PART_WORDS, shard_tokens: int = SHARD_TOKENS, at_once: int = AT_ONCE
) -> LanguageModel:
    """Count all words and word triples of ``docs`` (text; null is empty).

    Tokens are words in lower case (A to Z only) and an end after each text. The model
    has a file for every ``part_words`` different words and every ``shard_tokens`` tokens,
    in the shared work folder, which executors must reach through a mount or a store that
    Arrow can open; they are deleted when the application ends. Tasks work on ``at_once``
    tokens at a time.
    """
    spark = docs.sparkSession
    folder = work_area(spark, "language-model")
    delete_at_exit(spark, folder)
    counts = stored(_count_words(docs, at_once), "word-counts")
    words, tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    width = HASHES // (words // part_words + 1) + 1
    parts = _write_words(counts, folder, width)
    bases = zip(accumulate((x.words for x in parts), initial=0), accumulate((x.tokens for x in parts), initial=0))
    placed = tuple((x.name, x.number, *base) for x, base in zip(parts, bases))
    model = LanguageModel(folder, placed, (), (), words, tokens, width, shard_tokens, at_once)
    shards = _write_shards(_count_triples(docs, model), folder, words)
    degrees: dict[int, int] = {}
    for x in shards:
        degrees[x.low] = degrees.get(x.low, 0) + x.low_degree
        if x.high != x.low:
            degrees[x.high] = degrees.get(x.high, 0) + x.high_degree
    placed_shards = tuple((x.name, x.number, x.low, x.high) for x in shards)
    return replace(model, shards=placed_shards, degrees=tuple(sorted(degrees.items())))


def log_probabilities(model: LanguageModel, row: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token of a run but the first two: its count, and the log10 of its
    probability by its count alone and by the model. A run is one of ``token_runs``."""
    ids, counts, before = word_list(model).look_up(word)
    alone = (counts + ADDED) / (model.tokens + ADDED * (model.words + 1))
    degree, pairs, followers, triples = np.zeros((4, len(word) - 1))
    known = np.flatnonzero((row[:-1] == row[1:]) & (ids[:-1] >= 0) & (ids[1:] >= 0))
    unseen = np.flatnonzero((row[:-1] == row[1:]) & (ids[:-1] >= 0) & (ids[1:] < 0))  # still needs the first word's degree
    asked = np.concatenate([known, unseen])
    shard = word_list(model).shard(counts[asked], before[asked], before[asked + 1])
    order = np.argsort(shard, kind="stable")
    asked, shard = asked[order], shard[order]
    cuts = np.flatnonzero(np.diff(shard, prepend=-1))
    third = np.append(np.where(row[2:] == row[:-2], ids[2:], -1), -1)
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(asked)]):
        if (levels := opened_shards(model).get(int(shard[a]))) is not None:
            here = asked[a:b]
            degree[here], pairs[here], followers[here], triples[here] = levels.look_up(ids[here], ids[here + 1], third[here])
    ends = np.array(model.degrees, np.int64).reshape(-1, 2)
    at = np.minimum(np.searchsorted(ends[:, 0], ids[:-1]), max(0, len(ends) - 1))
    if len(ends):
        degree = np.where(ends[at, 0] == ids[:-1], ends[at, 1], degree)
    context = np.maximum(counts[:-1], 1)
    second = (np.maximum(pairs - DISCOUNT, 0) + DISCOUNT * degree * alone[1:]) / context
    second = np.where(degree > 0, second, alone[1:])[1:]  # of the third token on
    context = np.maximum(pairs[:-1], 1)
    full = (np.maximum(triples[:-1] - DISCOUNT, 0) + DISCOUNT * followers[:-1] * second) / context
    full = np.where((followers[:-1] > 0) & (row[2:] == row[:-2]), full, second)
    return counts[2:], np.log10(alone[2:]), np.log10(full)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text; null is empty).

    Returns doc_id, n_tokens (words and the end), n_known (those of the training texts),
    train_tokens, base_score (log10 probability of the text by word counts alone) and
    score (that by the model). Repeated rows are each scored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            total = np.zeros((4, n))
            for row, word in token_runs(batch["text"], model.at_once):
                count, base, full = log_probabilities(model, row, word)
                own = (row[2:] == row[1:-1]) & (row[2:] >= 0) & (row[2:] < n)
                for k, weight in enumerate((np.ones(len(count)), count > 0, base, full)):
                    total[k] += np.bincount(row[2:][own], weight[own], n)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, total[:2].astype(np.int64)), pa.array(np.full(n, model.tokens)), *map(pa.array, total[2:])],
                names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
