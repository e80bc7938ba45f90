"""Customer exports: typing raw rows and reading CRM CSV files by header name."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions.parsing import blank_to_null, parse_birth_date, parse_id
from tillroll.layout import CUSTOMER_COLUMNS
from tillroll.storage import CSV_WRITE_OPTIONS as CSV_OPTIONS


def read_customers(rows: DataFrame, rename: Mapping[str, str] | None = None) -> DataFrame:
    """Type raw customer rows, keeping every row and any extra columns.

    customer_id is the key as given (text is parsed like a sales id); name and
    email are kept exactly, with a blank field becoming NULL; birth_date is a
    real yyyy-MM-dd date or NULL. Nothing is deduplicated: repeated rows,
    repeated keys and NULL keys all stay.
    """
    if rename:
        rows = rows.withColumnsRenamed(dict(rename))
    key = F.col("customer_id")
    if isinstance(rows.schema["customer_id"].dataType, StringType):
        key = parse_id(key)
    typed = {
        "customer_id": key.cast("bigint"),
        "name": blank_to_null(F.col("name").cast("string")),
        "birth_date": parse_birth_date(F.col("birth_date").cast("string")),
        "email": blank_to_null(F.col("email").cast("string")),
    }
    extra = [c for c in rows.columns if c not in typed]
    return rows.select(*[typed[c].alias(c) for c in CUSTOMER_COLUMNS], *extra)


def _header_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """path and header: the first line of every file that has one."""
    lines = (
        spark.read.text(paths)
        .where((F.col("_metadata.file_block_start") == 0) & (F.trim("value") != ""))
        .select(F.col("_metadata.file_path").alias("path"), "value", F.monotonically_increasing_id().alias("at"))
    )
    return lines.groupBy("path").agg(F.min_by("value", "at").alias("header"))


def _literal_path(uri: str) -> str:
    """The path of a file as Spark reports it, with nothing left to expand."""
    return re.sub(r"([{}\[\]*?\\])", r"\\\1", unquote(uri))


def read_customer_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    multi_line: bool = False,
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CRM CSV exports, binding columns by header name in every file.

    Files may differ in the order of their columns, in the case of the names and
    in the columns they have besides customer_id, name, birth_date and email. Files
    with the same header line are read together, since Spark takes the names from
    one file of a read; only where headers differ do the names of files come to the
    driver. A file without birth_date or email has NULLs there; one without customer_id
    or name raises ValueError.
    Returns the typed rows of :func:`read_customers`, the other columns as text
    (NULL for files without them), and file_name, which replaces a column of that
    name. Files without a line give no rows.

    ``rename`` maps header names in the files to ours. ``multi_line`` allows
    quoted values with line breaks, at the cost of reading each file in one task.
    """
    paths = [path] if isinstance(path, str) else list(path)
    names = {c: c for c in CUSTOMER_COLUMNS} | {k.lower(): v for k, v in (rename or {}).items()}
    headers = _header_lines(spark, paths)
    groups = headers.groupBy("header").agg(F.min("path").alias("example")).collect()
    reader = spark.read.options(**CSV_OPTIONS, header="true", multiLine=str(multi_line).lower())
    rows = None
    for group in groups:
        if len(groups) == 1 and not multi_line:
            raw = reader.csv(paths)
        else:
            alike = headers.where(F.col("header") == group.header).select("path").collect()
            raw = reader.csv([_literal_path(file.path) for file in alike])
        raw = raw.withColumn("file_name", F.col("_metadata.file_name"))
        columns = [names.get(c.strip().lower(), c) for c in raw.columns]
        missing = [c for c in CUSTOMER_COLUMNS if c not in columns]
        if set(missing) & {"customer_id", "name"}:
            raise ValueError(f"{unquote(group.example)} has no column for {', '.join(missing)}")
        raw = raw.toDF(*columns).withColumns({c: F.lit(None).cast("string") for c in missing})
        rows = raw if rows is None else rows.unionByName(raw, allowMissingColumns=True)
    if rows is None:
        rows = spark.createDataFrame([], ", ".join(f"{c} string" for c in (*CUSTOMER_COLUMNS, "file_name")))
    return read_customers(rows)
