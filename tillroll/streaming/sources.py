"""Streaming scans of the sales inbox."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleaning import read_sales
from tillroll.sources.fixed_width import position_columns
from tillroll.sources.listed_files import LISTING_SCHEMA, read_listed_files, split_lines

WHOLE_FILES = "path string, modificationTime timestamp, length bigint, content binary"


def lines_of(content: Column) -> Column:
    """The lines of a whole file, as a scan of the text gives them: only ``\\n`` ends a
    line, the last one may lack it, and a byte order mark is left out."""
    text = content.cast("string")
    text = F.when(F.startswith(text, F.lit("\ufeff")), F.substring(text, 2, 2**31 - 1)).otherwise(text)
    return split_lines(text)


def listing_stream(spark: SparkSession, listings: str) -> DataFrame:
    """Sales files as they are listed: a stream over a folder of Parquet lists, each
    written by :func:`tillroll.sources.list_files` when its files have landed."""
    return spark.readStream.schema(LISTING_SCHEMA).parquet(listings)


def sales_stream(
    spark: SparkSession, inbox: str | DataFrame, max_files_per_trigger: int | None = None, small_files: bool = False
) -> DataFrame:
    """Lines of sales files as they land in ``inbox`` (a folder or glob),
    with file_name, the file's path and block start, and line.

    Files are taken oldest modification time first; ``max_files_per_trigger``
    bounds each micro-batch. With ``small_files``, each file is read whole, which
    takes a fraction of the time to open it as text; such files must be
    uncompressed and fit in memory.

    ``inbox`` may also be a :func:`listing_stream`, for more files than the driver can
    keep track of. Each micro-batch then takes all files of the new lists, and its
    lines have file_name and line_no.
    """
    if isinstance(inbox, DataFrame):
        return read_listed_files(inbox)
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if small_files:
        files = reader.format("binaryFile").schema(WHOLE_FILES).load(inbox)
        *position, _ = position_columns()
        return files.select(*position, F.explode(lines_of(F.col("content"))).alias("line"))
    return reader.format("text").option("lineSep", "\n").load(inbox).select(*position_columns())


def parsed_sales_stream(
    spark: SparkSession, inbox: str | DataFrame, max_files_per_trigger: int | None = None, small_files: bool = False
) -> DataFrame:
    """The typed sales of landing files, with file_name."""
    return read_sales(sales_stream(spark, inbox, max_files_per_trigger, small_files), keep=("file_name",))
