"""Text files too many for a file scan: listed by tasks, then read from the list.

A Spark scan plans every file on the driver and takes milliseconds to open each one.
Here file names are rows like any others: the driver sees only folders, and a task
opens its files one after the other. The folders must be ones that all executors
reach through a mount or a store that Arrow can open.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_SCHEMA = "folder string, file_name string"
PIECE_BYTES = 4 << 20
BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def split_lines(text: Column) -> Column:
    """The lines of a text: only ``\\n`` ends a line, and the last one may lack it."""
    lines = F.split(text, "\n", -1)
    return F.when(F.element_at(lines, -1) == "", F.slice(lines, F.lit(1), F.size(lines) - 1)).otherwise(lines)


def _spread(rows: DataFrame, tasks: int) -> DataFrame:
    """Rows dealt out by name. The number of tasks is given, since the names are too
    short for Spark to see how much work they stand for."""
    return rows.repartition(tasks, *rows.columns)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """folder and file_name of every file in the folders that ``path`` (which may be a
    glob) matches, and of the files it matches itself, as a scan of ``path`` would take them.

    Each folder is listed by one task, and there is a task for each core, so that a
    written list has few files. Only what ``path`` matches passes through the
    driver, so let it match folders where there are very many files.
    """

    # Functions that tasks run are local ones: Spark sends those along with the tasks.
    def visible(name: str) -> bool:
        return not name.startswith((".", "_")) and not name.endswith("._COPYING_")

    def files_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch["folder"].to_pylist():
                store, root = fs.FileSystem.from_uri(folder)
                files = [x.base_name for x in store.get_file_info(fs.FileSelector(root)) if x.is_file]
                names = pa.array(filter(visible, files), pa.string())
                yield pa.record_batch({"folder": pa.repeat(folder, len(names)), "file_name": names})

    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    if not found:
        raise FileNotFoundError(f"input not found: {path}")
    folders = [(x.getPath().toUri().toString(),) for x in found if x.isDirectory()]
    files = [x.getPath() for x in found if x.isFile() and visible(x.getPath().getName())]
    spread = _spread(spark.createDataFrame(folders, "folder string"), spark.sparkContext.defaultParallelism)
    listed = spread.mapInArrow(files_in, LISTING_SCHEMA)
    if not files:
        return listed
    return listed.unionByName(
        spark.createDataFrame([(x.getParent().toUri().toString(), x.getName()) for x in files], LISTING_SCHEMA)
    )


def read_listed_files(files: DataFrame) -> DataFrame:
    """file_name, line_no (1-based) and line of the text files listed in ``files``, a
    table or a stream with folder and file_name. A file listed twice is read twice."""

    def pieces(file) -> Iterator[bytes]:
        """A file in pieces that end with a line, without its byte order mark."""
        rest = file.read(PIECE_BYTES).removeprefix(BYTE_ORDER_MARK)
        while block := file.read(PIECE_BYTES):
            end = block.rfind(b"\n") + 1
            if end:
                yield rest + block[:end]
                rest = block[end:]
            else:
                rest += block
        if rest:
            yield rest

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store_of = lru_cache(fs.FileSystem.from_uri)
        found, size = [], 0
        for batch in batches:
            for folder, name in zip(batch["folder"].to_pylist(), batch["file_name"].to_pylist()):
                store, root = store_of(folder)
                first = 1
                with store.open_input_stream(f"{root}/{name}") as file:
                    for piece in pieces(file):
                        found.append((name, first, piece))
                        first += piece.count(b"\n")
                        size += len(piece)
                        if size >= PIECE_BYTES:
                            yield as_batch(found)
                            found, size = [], 0
        if found:
            yield as_batch(found)

    def as_batch(found: list[tuple[str, int, bytes]]) -> pa.RecordBatch:
        # Without the end of its last line, a piece is split into just its lines.
        found = [(name, first, piece.removesuffix(b"\n")) for name, first, piece in found]
        columns = zip(zip(*found), (pa.string(), pa.int32(), pa.binary()))
        return pa.record_batch([pa.array(x, kind) for x, kind in columns], names=["file_name", "_first", "_text"])

    spark = files.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    spread = _spread(files.select("folder", "file_name"), tasks)
    texts = spread.mapInArrow(read, "file_name string, _first int, _text binary")
    lines = F.posexplode(F.split(F.col("_text").cast("string"), "\n", -1)).alias("_at", "line")
    return texts.select("file_name", "_first", lines).select(
        "file_name", (F.col("_first") + F.col("_at")).alias("line_no"), "line"
    )
