"""Data-quality checks on parsed sales: validity, orphans and counts.

Only the amount decides validity: a sale is valid when its amount is above
zero and invalid when it is NULL, zero or negative (refunds are rejected, not
netted). A sale is an orphan when its customer_id is NULL or matches no
customer key. Orphans are flagged, not removed, and a sale can be both.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillroll.layout import SALES_LAYOUT, Field
from tillroll.operators.cleaning import clean_amounts, clean_dates, clean_ids
from tillroll.sources.fixed_width import cut_fields

log = logging.getLogger("tillroll.quality")


def is_valid(amount: str = "amount") -> Column:
    return F.coalesce(F.col(amount) > 0, F.lit(False))


def is_invalid(amount: str = "amount") -> Column:
    return ~is_valid(amount)


def valid_sales(sales: DataFrame) -> DataFrame:
    """Sales with an amount above zero; NULL ids and dates do not exclude a row."""
    return sales.where(is_valid())


def invalid_sales(sales: DataFrame) -> DataFrame:
    """Sales whose amount is NULL, zero or negative: the exact complement of
    :func:`valid_sales`."""
    return sales.where(is_invalid())


def customer_keys(customers: DataFrame) -> DataFrame:
    """The distinct non-NULL customer keys: one row per key, however many
    export rows share it, so joins against it never multiply sales."""
    return customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


def orphan_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales, valid or not, whose customer_id is NULL or unknown to the exports.

    An anti join: a NULL key never matches, so it is an orphan, and a sale appears
    once however many export rows share its key. The keys stay as they come, since
    Spark splits a hot customer's sales only where no aggregation fixes how the
    other side is dealt out.
    """
    return sales.join(customers.select("customer_id"), "customer_id", "left_anti").select(*sales.columns)


def orphan_invalid_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales in both quarantines: unknown or missing customer and a bad amount.
    The amount filter runs first, so only invalid rows reach the join."""
    return orphan_sales(invalid_sales(sales), customers)


def _keyed_counts(sales: DataFrame, by: Sequence[str], customers: DataFrame) -> DataFrame:
    """Sale and invalid-sale counts per (by..., customer_id), each marked known
    or not. The sales are combined per key before the join, so the join sees
    one row per key and group instead of one per sale, and a hot customer
    cannot skew it."""
    per_key = sales.groupBy(*by, "customer_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(is_invalid()).alias("_invalid")
    )
    known = customer_keys(customers).withColumn("_known", F.lit(True))
    return per_key.join(known, "customer_id", "left")


def quality_counts(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """One row: orphan_count and invalid_count, from one pass over the sales.
    Repeated sales rows count each time; repeated customer keys do not
    multiply the orphan count."""
    counted = _keyed_counts(sales, (), customers)
    return counted.agg(
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_rows"))), F.lit(0))
        .cast("bigint")
        .alias("orphan_count"),
        F.coalesce(F.sum("_invalid"), F.lit(0)).cast("bigint").alias("invalid_count"),
    )


def warn_on_quality(counts: Row | dict) -> None:
    """Log a warning for each count above zero."""
    values = counts.asDict() if isinstance(counts, Row) else dict(counts)
    if values.get("orphan_count", 0):
        log.warning("%d sales have no matching customer", values["orphan_count"])
    if values.get("invalid_count", 0):
        log.warning("%d sales have a NULL, zero or negative amount", values["invalid_count"])


def quality_counts_by_file(
    sales: DataFrame, customers: DataFrame, landed: DataFrame | None = None
) -> DataFrame:
    """Per sales file: line_count, orphan_count and invalid_count.

    ``sales`` carries file_name. Files listed in ``landed`` (feed = sales) with
    no lines, such as empty deliveries, give zeros.
    """
    counted = _keyed_counts(sales, ("file_name",), customers)
    per_file = counted.groupBy("file_name").agg(
        F.sum("_rows").cast("bigint").alias("line_count"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_rows"))), F.lit(0))
        .cast("bigint")
        .alias("orphan_count"),
        F.sum("_invalid").cast("bigint").alias("invalid_count"),
    )
    if landed is None:
        return per_file
    listed = landed.where(F.col("feed") == "sales").select("file_name").distinct()
    zero = F.lit(0).cast("bigint")
    return per_file.join(listed, "file_name", "full").select(
        "file_name",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("line_count", "orphan_count", "invalid_count")],
    )


def sales_parse_quality(
    lines: DataFrame, layout: Sequence[Field] = SALES_LAYOUT, line_col: str = "line"
) -> DataFrame:
    """Per layout field: rows, blank_count (empty or only spaces) and
    null_count (NULL after parsing, blanks included).

    One pass over the lines computes every count as a single global
    aggregate; the counts are then unpivoted to one row per field.
    """
    names = [f.name for f in layout]
    raw = cut_fields(lines, layout, line_col)
    parsed = (
        raw.select(*names, *[F.col(n).alias(f"_raw_{n}") for n in names])
        .transform(clean_ids)
        .transform(clean_amounts)
        .transform(clean_dates)
    )
    aggs = [F.count(F.lit(1)).alias("rows")]
    for n in names:
        aggs.append(F.count_if(F.trim(F.col(f"_raw_{n}")) == "").alias(f"blank_{n}"))
        aggs.append(F.count_if(F.col(n).isNull()).alias(f"null_{n}"))
    stack = ", ".join(f"'{n}', blank_{n}, null_{n}" for n in names)
    return (
        parsed.agg(*aggs)
        .selectExpr("rows", f"stack({len(names)}, {stack}) as (field, blank_count, null_count)")
        .select(
            "field",
            F.col("rows").cast("bigint").alias("rows"),
            F.col("blank_count").cast("bigint").alias("blank_count"),
            F.col("null_count").cast("bigint").alias("null_count"),
        )
    )


__all__ = [
    "customer_keys",
    "invalid_sales",
    "is_invalid",
    "is_valid",
    "orphan_invalid_sales",
    "orphan_sales",
    "quality_counts",
    "quality_counts_by_file",
    "sales_parse_quality",
    "valid_sales",
    "warn_on_quality",
]
