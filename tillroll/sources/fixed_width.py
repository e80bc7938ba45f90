"""Fixed-width sales text: cutting lines into fields and scanning text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.layout import SALES_LAYOUT, Field


def cut_fields(
    lines: DataFrame,
    layout: Sequence[Field] = SALES_LAYOUT,
    line_col: str = "line",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Cut each line into one string column per layout field.

    Positions count characters, not bytes, so a non-ASCII character is one
    position. Values are the substrings exactly as they stand, spaces kept. A
    short line keeps what is present and a field starting past its end is the
    empty string. Text after the last field is ignored. ``keep`` names columns
    of ``lines`` to carry along in front of the fields.
    """
    line = F.col(line_col)
    fields = [F.substring(line, f.start, f.width).alias(f.name) for f in layout]
    return lines.select(*keep, *fields)


def scan_sales_text(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Scan sales text files into one row per line, column ``line``.

    Only ``\\n`` ends a line, so a stray carriage return stays inside its line.
    The file's name comes along as ``file_name``.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return (
        spark.read.option("lineSep", "\n")
        .text(paths)
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))
    )


def scan_positions(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Scan text files keeping what :func:`number_positioned_lines` needs:
    the file's path, the start of the block a task read, and the line."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.option("lineSep", "\n").text(paths).select(*position_columns())


def position_columns() -> list:
    """The scanned file's path and name, the start of the block, and the line."""
    return [
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    ]


def add_positions(scanned: DataFrame) -> DataFrame:
    """Tag each scanned line with an id that increases in file order within
    its task; :func:`number_positioned_lines` turns it into a line number."""
    return scanned.withColumn("_pos", F.monotonically_increasing_id())


def number_positioned_lines(scanned: DataFrame) -> DataFrame:
    """file_name, line_no (1-based) and line from a scan with positions.

    Spark splits large files into blocks read by different tasks, and inside
    a task the lines of a block arrive in file order. So a line's number is
    its position inside its block plus the lines of the earlier blocks of
    the same file. The per-block counts are one small row per block; no file
    is ever gathered into one task or one row.
    """
    with_pos = scanned if "_pos" in scanned.columns else add_positions(scanned)
    blocks = with_pos.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    return with_pos.join(blocks.drop("_lines"), ["_path", "_block"]).select(
        "file_name",
        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line",
    )


def number_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Scan sales text files into file_name, line_no (1-based) and line."""
    return number_positioned_lines(scan_positions(spark, path))
