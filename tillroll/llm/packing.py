"""Packing documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.steps import stored
from tillroll.llm.tokens import encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = PIECES + ", sequence_id long, offset long, settled boolean"
COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
PIECES_AT_ONCE = 1_000_000


def cut_into_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Encode each text and cut it every ``capacity`` ids; the last piece may be
    shorter. ``ids_crc32`` is the CRC-32 of the piece's 32-bit ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, end_id)
        for batch in batches:
            columns: tuple[list, ...] = ([], [], [], [], [])
            texts = (x.as_py() for x in batch["text"])
            for key, ids in zip(batch["doc_id"].to_pylist(), encode.encode(texts)):
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    for column, value in zip(columns, (key, piece, at // 4, len(own) // 4, zlib.crc32(own))):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int32() if k == 1 else pa.int64()) for k, x in enumerate(columns)],
                names=COLUMNS,
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that ``lengths`` need, from dual feasible functions.

    Such a function maps lengths so that whatever fits one bin still does; the
    mapped total over the capacity then bounds the bins. Used here, for every
    threshold t up to half the capacity: lengths over capacity - t count as a
    full bin, those under t as nothing. t = 0 gives the plain total.
    """
    if not len(lengths):
        return 0
    times = np.bincount(lengths, minlength=capacity + 1)
    number = np.concatenate(([0], np.cumsum(times)))  # lengths below each value
    total = np.concatenate(([0], np.cumsum(times * np.arange(capacity + 1))))
    t = np.arange(capacity // 2 + 1)
    full = number[-1] - number[capacity - t + 1]
    return int((full + -(-(total[capacity - t + 1] - total[t]) // capacity)).max())


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest first, each into the fullest bin with room for it: the bin and the
    offset of every length, and the free room of each bin."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free room
    rooms = 0  # bit r is set while a bin has r free
    free: list[int] = []
    for k in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[k])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            own = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, own = capacity, len(free)
            free.append(capacity)
        bins[k], offsets[k] = own, capacity - room
        room -= length
        free[own] = room
        if room:
            open_bins[room].append(own)
            rooms |= 1 << room
    return bins, offsets, np.array(free, np.int64)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a sequence and an offset in it, gapless from 0.

    Each task packs its pieces by best fit decreasing, up to a million at once,
    and certifies its bin count with the lower bound. The emptiest bins, two more
    than twice the gap to the bound, hand their documents over if they have room
    left; the others are settled. The next round packs what all tasks handed over,
    in fewer tasks. Rounds end when one block holds all that is left, or when a round
    had no fewer blocks than the one before, so what crosses tasks is a few bins of
    each and never the corpus.
    """
    rounds: list[DataFrame] = []
    left, before = pieces, None
    for turn in count():

        def place(batches: Iterator[pa.RecordBatch], turn: int = turn) -> Iterator[pa.RecordBatch]:
            task = TaskContext.get().partitionId()
            for block, table in enumerate(_blocks(batches)):
                lengths = table["length"].to_numpy()
                bins, offsets, free = best_fit_decreasing(lengths, capacity)
                gap = len(free) - fewest_bins(lengths, capacity)
                settled = np.ones(len(free), bool)
                emptiest = np.argsort(-free, kind="stable")[: 2 * gap + 2]
                settled[emptiest[free[emptiest] > 0]] = False
                sequence = bins + ((turn << 58) + (task << 36) + (block << 26))
                for name, column in (("sequence_id", sequence), ("offset", offsets), ("settled", settled[bins])):
                    table = table.append_column(name, pa.array(column))
                yield from table.to_batches(max_chunksize=100_000)

        packed = stored(left.select(COLUMNS).mapInArrow(place, PACKED), "packed")
        handed_over = packed.where(~F.col("settled"))
        blocks = packed.select(F.shiftright("sequence_id", 26).alias("block")).distinct().count()
        if blocks <= 1 or before is not None and blocks >= before:
            rounds.append(packed)
            break
        before = blocks
        rounds.append(packed.where("settled"))
        n_left = handed_over.count()
        left = handed_over.repartition(max(1, -(-n_left // PIECES_AT_ONCE)), "doc_id", "piece")
    result = rounds[0]
    for more in rounds[1:]:
        result = result.unionByName(more)
    return result.drop("settled")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= PIECES_AT_ONCE:
            yield pa.Table.from_batches(waiting)
            waiting, rows = [], 0
    if rows:
        yield pa.Table.from_batches(waiting)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into sequences of ``capacity`` ids.

    One row per piece: doc_id, piece (from 0), start (the document's ids before
    it), length, ids_crc32, sequence_id, offset. ``end_id`` closes each document,
    so an empty or null text is one id long. Repeated documents are packed as
    often as they come; an empty table gives no rows.
    """
    return pack(stored(cut_into_pieces(docs, tokenizer, end_id, capacity), "pieces"), capacity)
