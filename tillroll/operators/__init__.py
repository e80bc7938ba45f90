"""DataFrame operators of the sales job. Each takes and returns DataFrames."""

from tillroll.operators.buying import bought_together, customer_retention
from tillroll.operators.cleaning import clean_amounts, clean_dates, clean_ids, read_sales
from tillroll.operators.customers import (
    current_customers,
    customer_versions,
    duplicate_customer_keys,
    merge_customers,
)
from tillroll.operators.explore import (
    overall_kpis,
    product_share,
    search_customers,
    search_products,
    top_customers,
    top_products,
)
from tillroll.operators.identities import customer_identities
from tillroll.operators.loyalty import buy_again_odds
from tillroll.operators.quality import (
    customer_keys,
    invalid_sales,
    orphan_invalid_sales,
    orphan_sales,
    quality_counts,
    quality_counts_by_file,
    sales_parse_quality,
    valid_sales,
    warn_on_quality,
)
from tillroll.operators.reports import (
    customer_summary,
    customer_summary_latest,
    enrich_sales,
    product_summary,
    sort_product_report,
    sort_report,
)
from tillroll.operators.typing_errors import mistyped_customer_ids
from tillroll.operators.union import union_parts

__all__ = [
    "bought_together",
    "buy_again_odds",
    "clean_amounts",
    "clean_dates",
    "clean_ids",
    "current_customers",
    "customer_identities",
    "customer_keys",
    "customer_retention",
    "customer_summary",
    "customer_summary_latest",
    "customer_versions",
    "duplicate_customer_keys",
    "enrich_sales",
    "invalid_sales",
    "merge_customers",
    "mistyped_customer_ids",
    "orphan_invalid_sales",
    "orphan_sales",
    "overall_kpis",
    "product_share",
    "product_summary",
    "quality_counts",
    "quality_counts_by_file",
    "read_sales",
    "sales_parse_quality",
    "search_customers",
    "search_products",
    "sort_product_report",
    "sort_report",
    "top_customers",
    "top_products",
    "union_parts",
    "valid_sales",
    "warn_on_quality",
]
