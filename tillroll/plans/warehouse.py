"""Jobs over the landing tables kept as Parquet under one folder.

Each job takes the session and that folder and returns a DataFrame. The raw
lines of ``sale_text`` are parsed with the same operators that parse sales
files, and ``customer_export`` rows are typed like the CSV reader types them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import layout
from tillroll.operators import (
    bought_together,
    buy_again_odds,
    clean_amounts,
    clean_dates,
    clean_ids,
    customer_identities,
    customer_retention,
    customer_summary,
    customer_summary_latest,
    duplicate_customer_keys,
    enrich_sales,
    invalid_sales,
    merge_customers,
    mistyped_customer_ids,
    orphan_invalid_sales,
    orphan_sales,
    overall_kpis,
    product_share,
    product_summary,
    quality_counts,
    quality_counts_by_file,
    read_sales,
    sales_parse_quality,
    search_customers,
    search_products,
    sort_product_report,
    sort_report,
    top_customers,
    top_products,
    union_parts,
    valid_sales,
    warn_on_quality,
)
from tillroll.operators.customers import current_customers
from tillroll.operators.inbox import (
    late_sales_files,
    missing_store_days,
    resent_sales_files,
    revenue_restatement,
    store_day_revenue,
)
from tillroll.sources import customer_rows, cut_fields, landed_files, read_customers, sale_lines

# Searches the dashboard jobs run by default.
CUSTOMER_SEARCH = "^ç|balc"
PRODUCT_SEARCH = "7$|^10009"
SHARE_SEARCH = "7"
SHARE_SCALE = 4
# Month for which the odds of buying again are given.
ODDS_MONTH = dt.date(2024, 12, 1)


def sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed sales table parsed from every landed line."""
    return read_sales(sale_lines(spark, base_dir))


def customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed customer rows of every export, with file_name and row_no."""
    return read_customers(customer_rows(spark, base_dir))


def fixed_width_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return cut_fields(sale_lines(spark, base_dir))


def sales_with_clean_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_ids(fixed_width_fields(spark, base_dir))


def sales_with_clean_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_amounts(fixed_width_fields(spark, base_dir))


def sales_with_clean_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_dates(fixed_width_fields(spark, base_dir))


def customer_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers(spark, base_dir).select(*layout.CUSTOMER_COLUMNS)


def rejected_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return invalid_sales(sales(spark, base_dir))


def accepted_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_sales(sales(spark, base_dir))


def unknown_customer_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return orphan_sales(sales(spark, base_dir), customers(spark, base_dir))


def doubly_rejected_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return orphan_invalid_sales(sales(spark, base_dir), customers(spark, base_dir))


def enriched_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich_sales(accepted_sales(spark, base_dir), customers(spark, base_dir))


def customer_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_summary(accepted_sales(spark, base_dir), customers(spark, base_dir))


def product_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_summary(accepted_sales(spark, base_dir))


def sales_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orphan and invalid counts in one pass, logging a warning for each
    count above zero. The single row is computed once and handed back."""
    counts = quality_counts(sales(spark, base_dir), customers(spark, base_dir)).first()
    warn_on_quality(counts)
    return spark.createDataFrame([counts], layout.QUALITY_SCHEMA)


def sales_quality_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = read_sales(sale_lines(spark, base_dir), keep=("file_name",))
    return quality_counts_by_file(parsed, customers(spark, base_dir), landed_files(spark, base_dir))


def field_parse_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_parse_quality(sale_lines(spark, base_dir))


def kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return overall_kpis(customer_report(spark, base_dir))


def product_revenue_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_share(product_report(spark, base_dir), SHARE_SEARCH, SHARE_SCALE)


def sorted_customer_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return sort_report(customer_report(spark, base_dir))


def sorted_product_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return sort_product_report(product_report(spark, base_dir))


def found_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return search_customers(customer_report(spark, base_dir), CUSTOMER_SEARCH)


def found_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return search_products(product_report(spark, base_dir), PRODUCT_SEARCH)


def best_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_customers(customer_report(spark, base_dir))


def best_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_products(product_report(spark, base_dir))


def report_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both reports appended by column name, as one table."""
    both = union_parts(customer_report(spark, base_dir), product_report(spark, base_dir))
    return both.select(*layout.CUSTOMER_REPORT_COLUMNS, "product_id")


def repeated_customer_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_customer_keys(customer_rows(spark, base_dir))


def latest_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current customer table: one row per key, latest landed export winning."""
    merged = merge_customers(None, customers(spark, base_dir), landed_files(spark, base_dir))
    return current_customers(merged)


def customer_report_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_summary_latest(accepted_sales(spark, base_dir), latest_customers(spark, base_dir))


def landed_sales_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed sales files, in landing order."""
    return landed_files(spark, base_dir).where(F.col("feed") == "sales")


def late_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales files that landed more than a day after their business day."""
    return late_sales_files(landed_files(spark, base_dir), sale_lines(spark, base_dir))


def resent_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-sent sales files next to their first delivery."""
    return resent_sales_files(landed_files(spark, base_dir), sale_lines(spark, base_dir))


def store_day_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per store and business day, each delivered sale counted once."""
    parsed = read_sales(sale_lines(spark, base_dir), keep=("file_name", "line_no"))
    return store_day_revenue(landed_files(spark, base_dir), parsed)


def cross_selling(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each product, the ten others its buyers are most drawn to."""
    return bought_together(sales(spark, base_dir))


def returning_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the customers who first bought in a month, how many bought in each later one."""
    return customer_retention(sales(spark, base_dir))


def restated_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's revenue by the month in which its sales files landed."""
    parsed = read_sales(sale_lines(spark, base_dir), keep=("file_name",))
    return revenue_restatement(parsed, landed_files(spark, base_dir))


def missing_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of days for which a store delivered no sales file."""
    return missing_store_days(landed_files(spark, base_dir))


def likely_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known customers that unknown customer ids in the sales may stand for."""
    parsed = read_sales(sale_lines(spark, base_dir), keep=("file_name",))
    return mistyped_customer_ids(parsed, customers(spark, base_dir))


def persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """The person behind each customer key, with the number of their keys."""
    return customer_identities(customers(spark, base_dir))


def odds_of_buying_again(spark: SparkSession, base_dir: str, month: dt.date = ODDS_MONTH) -> DataFrame:
    """How likely each customer is to buy in ``month``, told from the months before."""
    return buy_again_odds(sales(spark, base_dir), month)
