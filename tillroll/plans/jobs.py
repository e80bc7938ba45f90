"""Jobs that write files and read them back, over the landing tables.

Their folders are created fresh under the session's shared checkpoint folder,
so they work the same on a laptop and on a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.layout import CUSTOMER_REPORT_SCHEMA, PRODUCT_REPORT_SCHEMA, SALES_SCHEMA
from tillroll.plans import warehouse as w
from tillroll.plans.customer_store import CustomerHistory, CustomerStore
from tillroll.plans.dashboard import refresh_dashboard
from tillroll.plans.etl import build_reports
from tillroll.plans.orphans import OrphanQuarantine
from tillroll.plans.ticket_summaries import TicketSummaries
from tillroll.session import work_area
from tillroll.sinks import write_quarantine, write_report
from tillroll.sinks.quarantine import INVALID_FOLDER, ORPHAN_FOLDER
from tillroll.operators import read_sales
from tillroll.sources import landed_files, read_report, sale_lines


def customer_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge every customer export into a fresh stored customer table, then
    merge them all again to show a re-merge changes nothing."""
    store = CustomerStore(spark, work_area(spark, "customers"))
    exports = w.customers(spark, base_dir)
    landed = landed_files(spark, base_dir)
    store.merge(exports, landed)
    store.merge(exports, landed)
    return store.table()


def _in_two_parts(landed: DataFrame) -> list[DataFrame]:
    """The listing as it stood half-way through its time, and all of it."""
    time = F.unix_micros("landed_at")
    half = landed.select((F.min(time) + (F.max(time) - F.min(time)) / 2).alias("half")).scalar()
    return [landed.where(time <= half), landed]


def customer_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build a stored customer history from the exports of the first half of the
    time, then merge all exports into it."""
    store = CustomerHistory(spark, work_area(spark, "customer-history"))
    exports = w.customers(spark, base_dir)
    for landed in _in_two_parts(landed_files(spark, base_dir)):
        store.merge(exports.join(landed.select("file_name", "landed_at"), "file_name"))
    return store.table()


def orphan_recheck_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine the orphan sales of the first half of the time, then take in all
    other files and release the sales whose customer has arrived."""
    store = OrphanQuarantine(spark, work_area(spark, "orphans"))
    sales = read_sales(sale_lines(spark, base_dir), keep=("file_name", "line_no"))
    for landed in _in_two_parts(landed_files(spark, base_dir)):
        store.run(landed, sales, w.customers(spark, base_dir))
    return store.table()


def ticket_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summarise the sales of files landed in the first half of the time by day, add
    those of the others, and read the quantiles of all months and years off."""
    store = TicketSummaries(spark, work_area(spark, "ticket-summaries"))
    sales = read_sales(sale_lines(spark, base_dir), keep=("file_name",))
    first = _in_two_parts(landed_files(spark, base_dir))[0]
    store.add(sales.join(first, "file_name", "left_semi"))
    store.add(sales.join(first, "file_name", "left_anti"))
    return store.quantiles()


def write_csv_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the customer report as CSV and read the folder back."""
    folder = work_area(spark, "customer-report-csv")
    write_report(w.customer_report(spark, base_dir), folder, "CSV")
    return read_report(spark, folder, "csv", CUSTOMER_REPORT_SCHEMA)


def write_parquet_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the product report as Parquet and read the folder back."""
    folder = work_area(spark, "product-report-parquet")
    write_report(w.product_report(spark, base_dir), folder, "Parquet")
    return read_report(spark, folder, "parquet", PRODUCT_REPORT_SCHEMA)


def read_quarantine(spark: SparkSession, root: str, fmt: str) -> DataFrame:
    """Both quarantine folders read back, labelled by kind."""
    parts = []
    for kind, folder in (("orphan", ORPHAN_FOLDER), ("invalid", INVALID_FOLDER)):
        rows = read_report(spark, f"{root}/{folder}", fmt, SALES_SCHEMA)
        parts.append(rows.select(F.lit(kind).alias("kind"), *rows.columns))
    return parts[0].unionByName(parts[1])


def write_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine orphan and invalid sales as CSV and read both folders back."""
    root = work_area(spark, "quarantine")
    write_quarantine(w.sales(spark, base_dir), w.customers(spark, base_dir), root, "csv")
    return read_quarantine(spark, root, "csv")


def read_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the customer report as CSV, then load it with its declared schema."""
    folder = work_area(spark, "customer-report")
    write_report(w.customer_report(spark, base_dir), folder, "csv")
    return read_report(spark, folder, "csv", CUSTOMER_REPORT_SCHEMA)


def dashboard_refresh_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and save both reports, reload them and compute every dashboard
    view, returned as one labelled table."""
    root = work_area(spark, "dashboard")
    customer_report, product_report = build_reports(w.sales(spark, base_dir), w.customers(spark, base_dir))
    write_report(customer_report, f"{root}/customer_report", "csv")
    write_report(product_report, f"{root}/product_report", "csv")
    views = refresh_dashboard(
        spark,
        f"{root}/customer_report",
        f"{root}/product_report",
        "csv",
        customer_search=w.CUSTOMER_SEARCH,
        product_search=w.PRODUCT_SEARCH,
    )
    return views.as_table()
