"""Customer ids in sales that may be typing errors for known ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.inbox import store_in_name

DIGITS = 10  # ids are compared with leading zeros


def _neighbours(id_column: str) -> list[Column]:
    """Every id with one digit changed, and every one with two neighbouring digits swapped."""
    own = F.col(id_column)
    digits = [F.expr(f"{id_column} div {10**place}L % 10") for place in range(DIGITS)]
    changed = [own + (digit - digits[place]) * 10**place for place in range(DIGITS) for digit in range(10)]
    swapped = [own + (digits[k] - digits[k + 1]) * (9 * 10**k) for k in range(DIGITS - 1)]
    return changed + swapped


def mistyped_customer_ids(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Known customers that each unknown customer id in the sales may stand for.

    ``sales`` are parsed sales with file_name, whatever their amount. One row for each
    unknown and known id that differ in one digit or by two neighbouring digits in each
    other's place. store_sales counts the known customer's sales in the stores where the
    unknown id occurs: the more, the likelier that customer was meant. Ids are compared as
    ten digits; negative and longer ones are left out.

    Sales are counted by customer and store first. Each unknown id then asks for its
    hundred or so neighbours by plain equality, so ids are never compared in pairs.
    """
    usable = F.col("customer_id").between(0, 10**DIGITS - 1)
    by_store = (
        sales.where(usable)
        .groupBy("customer_id", store_in_name().alias("store"))
        .agg(F.count("*").alias("sales"))
    )
    known = customers.where(usable).select(F.col("customer_id").alias("known_id")).distinct()
    unknown = by_store.join(known, F.col("customer_id") == F.col("known_id"), "left_anti")
    meant = (
        unknown.select(F.col("customer_id").alias("unknown_id")).distinct()
        .select("unknown_id", F.explode(F.array_distinct(F.array(*_neighbours("unknown_id")))).alias("known_id"))
        .join(known, "known_id")
    )
    where_unknown = unknown.select(F.col("customer_id").alias("unknown_id"), "store")
    where_known = by_store.withColumnRenamed("customer_id", "known_id")
    return (
        meant.join(where_unknown, "unknown_id")
        .join(where_known, ["known_id", "store"], "left")
        .groupBy("unknown_id", "known_id")
        .agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("store_sales"))
    )
