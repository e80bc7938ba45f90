"""Revenue reports: per customer and per product.

Measures of both reports: total_amount is the sum of amount; sale_count counts
rows with a non-NULL sale_id, so a NULL id adds to the total only and a repeated
id counts each time; avg_ticket is total_amount / sale_count rounded half up to
cents, NULL when sale_count is 0. It is deliberately not avg(amount).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import avg_ticket, money
from tillroll.layout import SALES_COLUMNS


def _measures(total: str = "_total", count: str = "_count") -> list:
    return [
        money(total).alias("total_amount"),
        F.col(count).cast("bigint").alias("sale_count"),
        avg_ticket(total, count).alias("avg_ticket"),
    ]


def _key_match(left: DataFrame, right: DataFrame, keys: tuple[str, ...]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return cond


def _changed_keys(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return rows.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()


def replace_groups(stored: DataFrame, new_rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The stored report with every group that ``new_rows`` carries replaced
    by its new row(s); other groups pass through untouched. NULL keys match
    each other."""
    changed = _changed_keys(new_rows, keys)
    kept = stored.join(changed, _key_match(stored, changed, keys), "left_anti")
    return kept.unionByName(new_rows.select(*stored.columns))


def add_to_groups(stored: DataFrame, delta: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Upsert the totals in ``delta`` into a stored report: groups it does not
    touch pass through as they are, touched groups get their stored and new
    totals added (avg_ticket recomputed), new groups are inserted."""
    changed = _changed_keys(delta, keys)
    touched = stored.join(changed, _key_match(stored, changed, keys), "left_semi")
    merged = merge_totals(touched.unionByName(delta.select(*stored.columns)), keys)
    return replace_groups(stored, merged.select(*stored.columns), keys)


def merge_totals(parts: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Add up report rows that share a group (NULL keys group together) and
    recompute avg_ticket from the merged total and count.

    This is how a stored report absorbs the totals of new sales without
    revisiting old ones: the union of the stored rows and the new batch's
    rows, merged, equals the report over all sales at once.
    """
    return parts.groupBy(*keys).agg(
        F.sum("total_amount").alias("_total"), F.sum("sale_count").alias("_count")
    ).select(*keys, *_measures())


def _per_customer_key(valid: DataFrame) -> DataFrame:
    """Valid sales combined to one row per customer_id (NULL is one group).

    The combine runs map-side before any shuffle, so the counter customer who
    carries a large share of all sales costs one row per task, and the join
    that follows sees one row per key instead of one per sale.
    """
    return valid.groupBy("customer_id").agg(
        F.sum("amount").alias("_total"), F.count("sale_id").alias("_count")
    )


def enrich_sales(valid: DataFrame, customers: DataFrame) -> DataFrame:
    """Each valid sale with the name, birth_date and email of every customer
    row sharing its key; a sale with no match (or a NULL key) gets NULLs.

    A key exported n times yields each of its sales n times, as a left join
    does. Spark picks the join strategy; with adaptive execution a hot
    customer key is split across tasks.
    """
    attrs = customers.select("customer_id", "name", "birth_date", "email")
    return valid.join(attrs, "customer_id", "left").select(
        *SALES_COLUMNS, "name", "birth_date", "email"
    )


def customer_summary(valid: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, sale count and average ticket per (customer_id, name).

    Equal to grouping :func:`enrich_sales` by (customer_id, name), but the
    sales are first combined per key, then joined to the customer rows and
    combined again: a key exported n times still counts its sales n times, a
    key exported with two spellings gives two rows with all its sales each,
    customers sharing a name stay apart, and an orphan key appears with a
    NULL name.
    """
    names = customers.select("customer_id", "name").where(F.col("customer_id").isNotNull())
    joined = _per_customer_key(valid).join(names, "customer_id", "left")
    return joined.groupBy("customer_id", "name").agg(
        F.sum("_total").alias("_total"), F.sum("_count").alias("_count")
    ).select("customer_id", "name", *_measures())


def customer_summary_latest(valid: DataFrame, current: DataFrame) -> DataFrame:
    """Revenue per customer_id against the current customer table (one row
    per key, see :func:`tillroll.operators.merge_customers`), so each sale
    counts once and the totals add up to the valid sales' total."""
    names = current.select("customer_id", "name").where(F.col("customer_id").isNotNull())
    return (
        _per_customer_key(valid)
        .join(names, "customer_id", "left")
        .select("customer_id", "name", *_measures())
    )


def product_summary(valid: DataFrame) -> DataFrame:
    """Revenue, sale count and average ticket per product_id (NULL is one
    group). Customers play no part, so repeated customer keys change nothing."""
    return valid.groupBy("product_id").agg(
        F.sum("amount").alias("_total"), F.count("sale_id").alias("_count")
    ).select("product_id", *_measures())


def sort_report(summary: DataFrame) -> DataFrame:
    """Customer report by total_amount descending, then customer_id and name
    ascending with NULL last; (customer_id, name) is unique, so the order is
    total."""
    return summary.orderBy(
        F.col("total_amount").desc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
        F.col("name").asc_nulls_last(),
    )


def sort_product_report(summary: DataFrame) -> DataFrame:
    """Product report by total_amount descending, then product_id ascending
    with NULL last."""
    return summary.orderBy(
        F.col("total_amount").desc_nulls_last(), F.col("product_id").asc_nulls_last()
    )
