"""The landing tables, stored as Parquet under one folder.

``sale_text`` holds one row per line of every delivered sales file
(file_name, line_no, line), ``customer_export`` one row per data row of every
CRM export, and ``landed_files`` one row per file that reached the inbox.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def sale_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """file_name, line_no, line: the raw lines of every landed sales file."""
    return table(spark, base_dir, "sale_text")


def customer_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """file_name, row_no, customer_id, name, birth_date, email: raw export rows."""
    return table(spark, base_dir, "customer_export")


def landed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """file_name, feed, landed_at, size_bytes, sender: the inbox listing."""
    return table(spark, base_dir, "landed_files")
