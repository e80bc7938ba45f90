"""What customers buy together and whether they come back."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.quality import valid_sales

COUNTER_CUSTOMER = 1  # stands for all buyers without a customer card
BASKET_SLOT = 400  # products of one customer that meet all others in one task
PAIRS_IN_TASK = 2_000_000  # a task holds the counts of the pairs it finds, at most some 100 bytes for each


def bought_together(
    sales: DataFrame, unnamed: Sequence[int] = (COUNTER_CUSTOMER,), min_shared: int = 5, n: int = 10
) -> DataFrame:
    """For each product, the ``n`` others its buyers are most drawn to.

    A product's buyers are the distinct customers with a valid sale of it, without
    those in ``unnamed``. Products that share at least ``min_shared`` buyers are
    candidates for each other. affinity is the shared buyers' part of the other
    product's buyers, so bestsellers do not win by size alone; ties go to more
    shared buyers, then to the smaller id. position counts from 1.

    Products with too few buyers go before any are paired. Each pair is counted
    from its smaller id, in the task that finds it, before it is sent on. The
    products of a customer with very many are dealt out over several tasks. The
    baskets are counted first, since a few bytes of them can make very many pairs:
    there are as many tasks as the pairs need, whatever the size of their input.
    """
    bought = (
        valid_sales(sales)
        .where(F.col("product_id").isNotNull() & F.col("customer_id").isNotNull())
        .where(~F.col("customer_id").isin(list(unnamed)))
        .select("customer_id", "product_id")
        .distinct()
    )
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers")).where(F.col("buyers") >= min_shared)
    baskets = bought.groupBy("customer_id").agg(F.count("*").cast("double").alias("size"))
    found = baskets.agg(F.sum(F.col("size") * F.col("size") / 2)).first()[0] or 0
    tasks = max(bought.sparkSession.sparkContext.defaultParallelism, math.ceil(found / PAIRS_IN_TASK))
    basket = F.count("*").over(Window.partitionBy("customer_id"))
    bought = bought.join(buyers, "product_id").withColumn("slots", F.ceil(basket / BASKET_SLOT).cast("int"))
    one = bought.select(
        "customer_id", F.pmod(F.hash("product_id"), F.col("slots")).alias("slot"), F.col("product_id").alias("a")
    )
    other = bought.select(
        "customer_id", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)).alias("slot"), F.col("product_id").alias("b")
    )
    pairs = (
        one.repartition(tasks, "customer_id", "slot")
        .join(other.repartition(tasks, "customer_id", "slot"), ["customer_id", "slot"])
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared_buyers"))
        .where(F.col("shared_buyers") >= min_shared)
    )
    both_ways = F.explode(
        F.array(
            F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")),
            F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id")),
        )
    )
    candidates = (
        pairs.select(both_ways.alias("pair"), "shared_buyers")
        .select("pair.*", "shared_buyers")
        .join(buyers.withColumnRenamed("product_id", "other_product_id"), "other_product_id")
        .withColumn("affinity", F.col("shared_buyers") / F.col("buyers"))
    )
    best = Window.partitionBy("product_id").orderBy(F.desc("affinity"), F.desc("shared_buyers"), "other_product_id")
    return (
        candidates.withColumn("position", F.row_number().over(best))
        .where(F.col("position") <= n)
        .select("product_id", "position", "other_product_id", "shared_buyers", "affinity")
    )


def customer_retention(sales: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many bought in each later one.

    Over valid sales with a customer and a date. cohort_month is the first day of the
    customers' first month, months_later 0 that month itself. retained_pct is the part
    of the cohort, rounded half up to one decimal. Months without such a sale have no
    row. Only one row for each customer and month is ever grouped by customer.
    """
    active = (
        valid_sales(sales)
        .where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
        .select("customer_id", F.trunc("sale_date", "month").alias("month"))
        .distinct()
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counted = (
        active.withColumn("cohort_month", first)
        .groupBy("cohort_month", later.cast("int").alias("months_later"))
        .agg(F.count("*").alias("customer_count"))
    )
    # everybody is there in the first month
    size = F.max("customer_count").over(Window.partitionBy("cohort_month"))
    tenths = F.expr("(2000 * customer_count + size) div (2 * size)")
    return counted.withColumn("size", size).select(
        "cohort_month", "months_later", "customer_count", (tenths / F.lit(10)).cast("decimal(4,1)").alias("retained_pct")
    )
