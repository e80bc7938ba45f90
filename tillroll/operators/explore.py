"""The dashboard's questions, asked of the saved reports.

Searches come before any top-n cut and before the revenue share, so the share's
denominator is every matching product. The KPIs ignore both searches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import kpi_ticket, money, share_pct
from tillroll.functions.search import id_matches, name_matches
from tillroll.operators.reports import sort_product_report, sort_report


def search_customers(summary: DataFrame, pattern: str = "") -> DataFrame:
    """Rows whose name contains a match of ``pattern`` ignoring case (Unicode
    case folding, not accents). Empty text keeps every row, NULL names too;
    otherwise NULL names never match. An invalid expression raises."""
    if not pattern:
        return summary
    return summary.where(name_matches("name", pattern))


def search_products(summary: DataFrame, pattern: str = "") -> DataFrame:
    """Rows whose product_id, as decimal text, contains a match of ``pattern``.
    Empty text keeps every row; otherwise a NULL id never matches."""
    if not pattern:
        return summary
    return summary.where(id_matches("product_id", pattern))


def top_customers(summary: DataFrame, search: str = "", n: int = 10) -> DataFrame:
    """The first ``n`` searched customers in report order. Spark plans the
    sort and limit as one top-n step, keeping only n rows per task."""
    return sort_report(search_customers(summary, search)).limit(n)


def top_products(summary: DataFrame, search: str = "", n: int = 10) -> DataFrame:
    """The first ``n`` searched products in report order."""
    return sort_product_report(search_products(summary, search)).limit(n)


def product_share(summary: DataFrame, pattern: str = "", scale: int = 1) -> DataFrame:
    """Each searched product's percentage of the searched products' revenue.

    share_pct = 100 * total_amount / G rounded half up to ``scale`` decimals,
    G being the exact decimal sum over every kept row. G is one value, so it
    is computed once as a scalar subquery and handed to every task; no
    single-task window and no join are needed.
    """
    kept = search_products(summary, pattern)
    grand = kept.select(money(F.sum("total_amount"))).scalar()
    return kept.select("product_id", "total_amount", share_pct("total_amount", grand, scale).alias("share_pct"))


def overall_kpis(customer_report: DataFrame) -> DataFrame:
    """One row, also for an empty report: total_amount and sale_count summed
    over the customer report, and avg_ticket their quotient rounded half to
    even, 0 when the count is 0. Because it sums the customer report, a key
    exported n times contributes its sales n times."""
    totals = customer_report.agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).alias("_total"),
        F.coalesce(F.sum("sale_count"), F.lit(0)).alias("_count"),
    )
    return totals.select(
        money("_total").alias("total_amount"),
        F.col("_count").cast("bigint").alias("sale_count"),
        kpi_ticket("_total", "_count").alias("avg_ticket"),
    )
