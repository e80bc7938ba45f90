"""Reloading saved reports for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.layout import CUSTOMER_REPORT_SCHEMA
from tillroll.storage import CSV_WRITE_OPTIONS, check_format, path_exists


def read_report(
    spark: SparkSession,
    path: str,
    fmt: str = "csv",
    schema: str = CUSTOMER_REPORT_SCHEMA,
    missing_ok: bool = False,
) -> DataFrame:
    """Load a report folder written by :func:`tillroll.sinks.write_report`.

    Only the folder's data part files are read (``*.csv`` or ``*.parquet``),
    bound to the declared schema instead of guessing types per file; a CSV
    header that disagrees with the schema raises rather than swapping columns, and
    so does a malformed row. Names may hold line breaks, so a CSV part file is
    read by one task, as one task wrote it.
    A missing folder raises FileNotFoundError, or with ``missing_ok`` gives an
    empty table with the declared columns.
    """
    fmt = check_format(fmt)
    if not path_exists(spark, path):
        if missing_ok:
            return spark.createDataFrame([], schema)
        raise FileNotFoundError(f"report folder not found: {path}")
    reader = spark.read.schema(schema).option("pathGlobFilter", f"*.{fmt}")
    if fmt == "csv":
        reader = reader.options(**CSV_WRITE_OPTIONS).options(
            header="true", enforceSchema="false", multiLine="true", lineSep="\n", mode="FAILFAST"
        )
    return reader.format(fmt).load(path)
