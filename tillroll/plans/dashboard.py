"""The dashboard's views, computed on Spark from the saved reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.layout import CUSTOMER_REPORT_SCHEMA, PRODUCT_REPORT_SCHEMA
from tillroll.operators import (
    overall_kpis,
    product_share,
    search_customers,
    search_products,
    top_customers,
    top_products,
    union_parts,
)
from tillroll.sources import read_report


@dataclass(frozen=True)
class DashboardViews:
    customers: DataFrame
    top_customers: DataFrame
    products: DataFrame
    top_products: DataFrame
    product_share: DataFrame
    kpis: DataFrame

    def as_table(self) -> DataFrame:
        """All views in one table, one ``view`` label per row."""
        return union_parts(
            *[
                df.withColumn("view", F.lit(name))
                for name, df in (
                    ("customers", self.customers),
                    ("top_customers", self.top_customers),
                    ("products", self.products),
                    ("top_products", self.top_products),
                    ("product_share", self.product_share),
                    ("kpis", self.kpis),
                )
            ]
        ).select(
            "view", "customer_id", "name", "product_id", "total_amount", "sale_count",
            "avg_ticket", "share_pct",
        )


def refresh_dashboard(
    spark: SparkSession,
    customer_report_path: str,
    product_report_path: str,
    fmt: str = "csv",
    customer_search: str = "",
    product_search: str = "",
    n: int = 10,
    share_scale: int = 1,
    missing_ok: bool = False,
) -> DashboardViews:
    """Reload both saved reports and compute every view: both searches, the
    two top-n lists, product shares over the searched products, and the KPIs
    of the whole customer report (searches never apply to the KPIs).
    A missing report raises FileNotFoundError; with ``missing_ok`` it counts as empty."""
    customers = read_report(spark, customer_report_path, fmt, CUSTOMER_REPORT_SCHEMA, missing_ok)
    products = read_report(spark, product_report_path, fmt, PRODUCT_REPORT_SCHEMA, missing_ok)
    return DashboardViews(
        customers=search_customers(customers, customer_search),
        top_customers=top_customers(customers, customer_search, n),
        products=search_products(products, product_search),
        top_products=top_products(products, product_search, n),
        product_share=product_share(products, product_search, share_scale),
        kpis=overall_kpis(customers),
    )
