"""Every warehouse job agrees with its SQL statement on the sf0.01 tables."""

import os

import pytest

from tests.sqlcheck import diff
from tillroll.plans import jobs
from tillroll.plans import warehouse as w
from tillroll.plans import warehouse_sql as sql

CASES = {
    "fields": (w.fixed_width_fields, sql.SALE_FIELDS_SQL),
    "clean_ids": (w.sales_with_clean_ids, sql.CLEAN_IDS_SQL),
    "clean_amounts": (w.sales_with_clean_amounts, sql.CLEAN_AMOUNTS_SQL),
    "clean_dates": (w.sales_with_clean_dates, sql.CLEAN_DATES_SQL),
    "sales": (w.sales, sql.SALES_SQL),
    "customers": (w.customer_table, sql.CUSTOMERS_SQL),
    "invalid": (w.rejected_sales, sql.INVALID_SALES_SQL),
    "valid": (w.accepted_sales, sql.VALID_SALES_SQL),
    "orphans": (w.unknown_customer_sales, sql.ORPHAN_SALES_SQL),
    "orphan_invalid": (w.doubly_rejected_sales, sql.ORPHAN_INVALID_SALES_SQL),
    "enriched": (w.enriched_sales, sql.ENRICHED_SALES_SQL),
    "customer_report": (w.customer_report, sql.CUSTOMER_SUMMARY_SQL),
    "product_report": (w.product_report, sql.PRODUCT_SUMMARY_SQL),
    "quality": (w.sales_quality, sql.QUALITY_COUNTS_SQL),
    "quality_by_file": (w.sales_quality_by_file, sql.QUALITY_COUNTS_BY_FILE_SQL),
    "parse_quality": (w.field_parse_quality, sql.SALES_PARSE_QUALITY_SQL),
    "kpis": (w.kpis, sql.OVERALL_KPIS_SQL),
    "share": (w.product_revenue_share, sql.PRODUCT_SHARE_SQL),
    "sorted_customers": (w.sorted_customer_report, sql.CUSTOMER_SUMMARY_SQL),
    "sorted_products": (w.sorted_product_report, sql.PRODUCT_SUMMARY_SQL),
    "found_customers": (w.found_customers, sql.SEARCH_CUSTOMERS_SQL),
    "found_products": (w.found_products, sql.SEARCH_PRODUCTS_SQL),
    "top_customers": (w.best_customers, sql.TOP_CUSTOMERS_SQL),
    "top_products": (w.best_products, sql.TOP_PRODUCTS_SQL),
    "parts": (w.report_parts, sql.REPORT_PARTS_SQL),
    "duplicate_keys": (w.repeated_customer_keys, sql.DUPLICATE_CUSTOMER_KEYS_SQL),
    "latest_customers": (w.latest_customers, sql.CUSTOMER_UPSERT_SQL),
    "customer_report_latest": (w.customer_report_latest, sql.CUSTOMER_SUMMARY_LATEST_SQL),
    "customer_upsert_store": (jobs.customer_upsert_job, sql.CUSTOMER_UPSERT_SQL),
    "csv_round_trip": (jobs.write_csv_job, sql.CUSTOMER_SUMMARY_SQL),
    "parquet_round_trip": (jobs.write_parquet_job, sql.PRODUCT_SUMMARY_SQL),
    "quarantine": (jobs.write_quarantine_job, sql.QUARANTINE_SQL),
    "reloaded_report": (jobs.read_report_job, sql.CUSTOMER_SUMMARY_SQL),
    "late_files": (w.late_deliveries, sql.LATE_SALES_FILES_SQL),
    "resent_files": (w.resent_deliveries, sql.RESENT_SALES_FILES_SQL),
    "bought_together": (w.cross_selling, sql.BOUGHT_TOGETHER_SQL),
    "retention": (w.returning_customers, sql.CUSTOMER_RETENTION_SQL),
    "restatement": (w.restated_revenue, sql.REVENUE_RESTATEMENT_SQL),
    "missing_days": (w.missing_deliveries, sql.MISSING_STORE_DAYS_SQL),
    "customer_history": (jobs.customer_history_job, sql.CUSTOMER_HISTORY_SQL),
    "orphan_recheck": (jobs.orphan_recheck_job, sql.ORPHAN_RECHECK_SQL),
    "mistyped_ids": (w.likely_customers, sql.MISTYPED_CUSTOMER_IDS_SQL),
    "persons": (w.persons, sql.CUSTOMER_IDENTITIES_SQL),
    "store_days": (w.store_day_report, sql.STORE_DAY_REVENUE_SQL),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_job_agrees_with_sql(spark, data_dir, case):
    job, statement = CASES[case]
    sf_dir = os.path.join(data_dir, "sf0.01")
    assert diff(job(spark, sf_dir), sf_dir, statement) is None


def test_top_customers_order(spark, data_dir):
    from tests.sqlcheck import duckdb_rows, spark_rows

    sf_dir = os.path.join(data_dir, "sf0.01")
    _, ours = spark_rows(w.best_customers(spark, sf_dir))
    _, theirs = duckdb_rows(sf_dir, sql.TOP_CUSTOMERS_SQL)
    assert ours == theirs


def test_dashboard_views(spark, data_dir):
    sf_dir = os.path.join(data_dir, "sf0.001")
    views = {r.view: 0 for r in jobs.dashboard_refresh_job(spark, sf_dir).select("view").distinct().collect()}
    assert {"top_customers", "top_products", "kpis"} <= set(views)
