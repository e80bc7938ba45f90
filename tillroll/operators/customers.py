"""The customer dimension: repeated keys, the current customer table and its history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.layout import CUSTOMER_COLUMNS

# Columns a stored customer table keeps to decide later merges.
CURRENT_COLUMNS = (*CUSTOMER_COLUMNS, "file_name", "landed_at", "row_no")
# Columns of a stored customer history; seen lists the export rows behind a version.
HISTORY_COLUMNS = (*CUSTOMER_COLUMNS, "valid_from", "valid_to", "seen")


def duplicate_customer_keys(rows: DataFrame) -> DataFrame:
    """Customer keys exported more than once, which multiply their sales in
    the customer report.

    row_count counts the key's rows, identical repeats included;
    distinct_rows the distinct (name, birth_date, email) combinations, NULL
    counting as a value; name_count the distinct non-NULL names, compared
    exactly. Keys seen once have no row.

    Computed as three plain aggregations (per combination, per name, per
    key) instead of distinct counts, so every step combines map-side and a
    key with a very large number of rows is never gathered into one task.
    """
    keyed = rows.where(F.col("customer_id").isNotNull())
    per_combination = keyed.groupBy("customer_id", "name", "birth_date", "email").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    per_name = per_combination.groupBy("customer_id", "name").agg(
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_combinations")
    )
    return (
        per_name.groupBy("customer_id")
        .agg(
            F.sum("_rows").alias("row_count"),
            F.sum("_combinations").alias("distinct_rows"),
            F.count("name").alias("name_count"),
        )
        .where(F.col("row_count") > 1)
        .select(
            "customer_id",
            *[F.col(c).cast("bigint").alias(c) for c in ("row_count", "distinct_rows", "name_count")],
        )
    )


def _with_landing(rows: DataFrame, landed: DataFrame) -> DataFrame:
    """Attach each export row's landing time; rows with a NULL key are set aside."""
    times = landed.select("file_name", "landed_at")
    return rows.where(F.col("customer_id").isNotNull()).join(times, "file_name", "left")


def _candidates(exports: DataFrame, landed: DataFrame | None) -> DataFrame:
    if "landed_at" not in exports.columns:
        if landed is None:
            raise ValueError("exports need landed_at, or pass the landed files")
        exports = _with_landing(exports, landed)
    return exports.where(F.col("customer_id").isNotNull()).select(*CURRENT_COLUMNS)


def merge_customers(current: DataFrame | None, exports: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """Merge typed export rows into the current customer table.

    ``exports`` carries file_name and row_no (and landed_at, or ``landed``
    supplies it). For each non-NULL key the winner is the row of the file
    that landed last (equal times: the greater file_name), and within it the
    highest row_no. The winner is picked with ``max_by``, which combines
    map-side, so no key's rows ever gather in one place. Picking a maximum
    is associative and idempotent: merging exports one by one in landing
    order, all at once, or one of them again gives the same table. Keys not
    in the new exports keep their row; nobody is deleted.
    """
    candidates = _candidates(exports, landed)
    if current is not None:
        candidates = candidates.unionByName(current.select(*CURRENT_COLUMNS))
    rank = F.struct("landed_at", "file_name", "row_no")
    values = F.struct(*[c for c in CURRENT_COLUMNS if c != "customer_id"])
    return (
        candidates.groupBy("customer_id")
        .agg(F.max_by(values, rank).alias("_row"))
        .select("customer_id", "_row.*")
    )


def current_customers(table: DataFrame) -> DataFrame:
    """The published columns of a merged customer table."""
    return table.select(*CUSTOMER_COLUMNS, "file_name")


def customer_versions(history: DataFrame | None, exports: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """Merge typed export rows into a customer history.

    A customer's state at a landing time is their row in the file landed then: the
    greatest file_name if there are several, and in it the highest row_no. One row
    for each version, an unbroken run of states with equal name, birth_date and
    email (text compares exactly, NULL equals NULL). valid_from is the landing time
    of the first of them, valid_to that of the next version, NULL for the current
    one. Missing from an export ends nothing.

    Every version remembers the rows it was seen in, so exports may come one by one
    or all at once, in any order, and again. Only one row for each customer and
    landing time is ever grouped by customer.
    """
    rows = _candidates(exports, landed)
    if history is not None:
        seen = history.select(*CUSTOMER_COLUMNS, F.explode("seen").alias("at")).select(*CUSTOMER_COLUMNS, "at.*")
        rows = rows.unionByName(seen)
    values = [c for c in CUSTOMER_COLUMNS if c != "customer_id"]
    last = F.max_by(F.struct(*values, "file_name", "row_no"), F.struct("file_name", "row_no"))
    states = rows.groupBy("customer_id", "landed_at").agg(last.alias("state"))
    by_time = Window.partitionBy("customer_id").orderBy("landed_at")
    state = F.struct(*[F.col(f"state.{c}") for c in values])
    changed = (F.row_number().over(by_time) == 1) | ~state.eqNullSafe(F.lag(state).over(by_time))
    return (
        states.withColumn("changed", changed)
        .withColumn("version", F.count_if("changed").over(by_time))
        .groupBy("customer_id", "version")
        .agg(
            F.min("landed_at").alias("valid_from"),
            F.any_value(state).alias("state"),
            F.collect_list(F.struct("state.file_name", "landed_at", "state.row_no")).alias("seen"),
        )
        .withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("version")))
        .select("customer_id", "state.*", "valid_from", "valid_to", "seen")
    )
