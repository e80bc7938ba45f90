"""Corpora as flat files of token ids that training jobs map into memory.

A corpus folder holds, for each part, three files of plain little-endian numbers:

- ``<part>.ids``: the unsigned token ids of its documents one after another, 16
  bits wide if every id fits, else 32;
- ``<part>.offsets``: 64-bit places where its documents start, counted in ids
  over the whole part, with the end of the last;
- ``<part>.docs``: the 64-bit document ids (``NO_ID`` where it is null).

Parts follow each other in ascending document id, nulls last. The manifest has a
row for each part with ``base``, the ids in all parts before it.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tokens import encoder

NO_ID = -(1 << 63)
MANIFEST = "part string, position int, documents long, ids long, width int"
INDEX = "doc_id long, start long, n_tokens long, ids_crc32 long"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, wide: bool = False) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) into ``folder`` and return the
    manifest. ``tokenizer`` is the JSON text of a tokenizer, ``end_id`` closes each
    document, ``wide`` asks for 32-bit ids whatever their size.

    A null text is an empty one; repeated documents are written as often as they
    come; an empty table gives an empty manifest. The folder must be one that all
    executors reach through a mount or a store that Arrow can open. Each attempt
    of a task writes files with names of its own, and the manifest lists those of
    the attempts that succeeded, so lost executors leave no half-written part in it.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        encode = encoder(tokenizer, end_id)
        width = 4 if wide or max(end_id, encode.tokenizer.get_vocab_size() - 1) > 0xFFFF else 2
        part, total, documents = uuid.uuid4().hex, 0, 0
        names = [f"{root}/{part}.{kind}" for kind in ("ids", "offsets", "docs")]
        with (
            store.open_output_stream(names[0]) as ids,
            store.open_output_stream(names[1]) as offsets,
            store.open_output_stream(names[2]) as keys,
        ):
            offsets.write(np.array([0], "<i8").tobytes())
            for batch in batches:
                keys.write(batch["doc_id"].fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                sizes = []
                for found in encode.encode(x.as_py() for x in batch["text"]):
                    sizes.append(len(found) // 4)
                    ids.write(found if width == 4 else np.frombuffer(found, "<u4").astype("<u2").tobytes())
                ends = total + np.cumsum(sizes, dtype="<i8")
                offsets.write(ends.tobytes())
                total, documents = int(ends[-1]) if sizes else total, documents + len(sizes)
        if documents:
            row = [[part], [TaskContext.get().partitionId()], [documents], [total], [width]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(row, (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int32()))],
                names=["part", "position", "documents", "ids", "width"],
            )

    tie = F.xxhash64("text")
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange(F.col("doc_id").asc_nulls_last())
        .sortWithinPartitions(F.col("doc_id").asc_nulls_last(), tie)
    )
    # a row for each written part, not for each document
    parts = sorted(ordered.mapInArrow(write, MANIFEST).collect(), key=lambda x: x.position)
    bases = accumulate((x.ids for x in parts), initial=0)
    return docs.sparkSession.createDataFrame(
        [(*x, base) for x, base in zip(parts, bases)], f"{MANIFEST}, base long"
    )


def open_numbers(folder: str, name: str, kind: str) -> np.ndarray:
    """The numbers of one file, mapped into memory where it is a local one."""
    store, root = fs.FileSystem.from_uri(folder)
    path = f"{root}/{name}"
    if store.get_file_info(path).size == 0:
        return np.empty(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), kind)


def read_documents(folder: str, part: str, width: int) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(doc_id, start within the part, token ids) of every document of a part."""
    ids = open_numbers(folder, f"{part}.ids", f"<u{width}")
    offsets = open_numbers(folder, f"{part}.offsets", "<i8")
    keys = open_numbers(folder, f"{part}.docs", "<i8")
    for key, start, end in zip(keys.tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
        yield None if key == NO_ID else key, start, ids[start:end]


def document_index(manifest: DataFrame, folder: str) -> DataFrame:
    """Where each document lies in the corpus, read from the files: doc_id, start
    (ids before it), n_tokens, and the CRC-32 of its ids as 32-bit numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                found: tuple[list, ...] = ([], [], [], [])
                for key, start, ids in read_documents(folder, part["part"], part["width"]):
                    row = (key, part["base"] + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                    for column, value in zip(found, row):
                        column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in found], names=["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    # with the number given, Spark does not merge these few small rows into one task
    return manifest.repartition(max(1, manifest.count())).mapInArrow(read, INDEX)
