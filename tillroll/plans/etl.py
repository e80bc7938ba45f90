"""The end-to-end batch run: files in, quarantine and two sorted reports out."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.layout import CUSTOMER_COLUMNS, PORTUGUESE_CUSTOMER_HEADERS, SALES_LAYOUT, SALES_LAYOUTS, Field
from tillroll.operators import customer_summary, product_summary, sort_product_report, sort_report, valid_sales
from tillroll.operators.cleaning import read_sales
from tillroll.sinks import write_quarantine, write_report
from tillroll.sources import list_files, read_customer_csv, read_listed_files, scan_sales_text
from tillroll.storage import check_format, path_exists, remove_own_folder

log = logging.getLogger("tillroll.etl")

CUSTOMER_REPORT_FOLDER = "customer_report"
PRODUCT_REPORT_FOLDER = "product_report"
QUARANTINE_FOLDER = "quarantine"


@dataclass(frozen=True)
class EtlResult:
    customer_report: str
    product_report: str
    quarantine: str
    fmt: str
    orphan_count: int
    invalid_count: int


def build_reports(sales: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both revenue reports over the valid sales, sorted by revenue."""
    valid = valid_sales(sales)
    return sort_report(customer_summary(valid, customers)), sort_product_report(product_summary(valid))


def run_sales_etl(
    spark: SparkSession,
    customers_path: str,
    sales_path: str,
    output_root: str,
    fmt: str = "csv",
    layout: Sequence[Field] = SALES_LAYOUT,
    customer_headers: Mapping[str, str] | None = None,
    small_files: bool = False,
) -> EtlResult:
    """Read customer CSV exports and fixed-width sales files, set bad sales
    aside, and write the customer and product reports under ``output_root``.

    Every run overwrites all four output folders (two quarantine folders and
    two reports). A missing input path raises before anything is written; an
    unknown format is rejected. ``layout`` cuts the sales lines (the compact
    31-character files use ``COMPACT_SALES_LAYOUT``); ``customer_headers``
    maps header names in the customer files to ours. With ``small_files``, tasks list the
    sales files and read each one whole, which suits very many of them. The orphan and invalid counts are observed
    while the quarantine is written and logged as warnings.

    Customers and sales are parsed once into Parquet tables in a working folder
    under ``output_root``, which every executor reaches anyway; the quarantine
    and both reports read only the columns they need from them, and a lost
    executor costs a re-read, not a re-parse. The folder is removed when the run
    ends.
    """
    fmt = check_format(fmt)
    for path in (customers_path, sales_path):
        if not path_exists(spark, path):
            raise FileNotFoundError(f"input not found: {path}")
    root = output_root.rstrip("/")
    exports = read_customer_csv(spark, customers_path, rename=customer_headers).select(*CUSTOMER_COLUMNS)
    work = f"{root}/_work-{uuid.uuid4().hex}"
    try:
        exports.write.parquet(f"{work}/customers")
        lines = read_listed_files(list_files(spark, sales_path)) if small_files else scan_sales_text(spark, sales_path)
        read_sales(lines, layout).write.parquet(f"{work}/sales")
        customers, sales = (spark.read.parquet(f"{work}/{name}") for name in ("customers", "sales"))
        quarantine = f"{root}/{QUARANTINE_FOLDER}"
        counts = write_quarantine(sales, customers, quarantine, fmt)
        log.info("quarantine: %d orphan sales, %d invalid sales", counts["orphan"], counts["invalid"])
        customer_report, product_report = build_reports(sales, customers)
        customer_dir = f"{root}/{CUSTOMER_REPORT_FOLDER}"
        product_dir = f"{root}/{PRODUCT_REPORT_FOLDER}"
        write_report(customer_report, customer_dir, fmt)
        write_report(product_report, product_dir, fmt)
    finally:
        remove_own_folder(spark, work)
    log.info("reports written under %s", root)
    return EtlResult(customer_dir, product_dir, quarantine, fmt, counts["orphan"], counts["invalid"])


def main(argv: list[str] | None = None) -> int:
    """Command line: --customers PATH --sales PATH --output ROOT [--format csv|parquet]."""
    import argparse

    parser = argparse.ArgumentParser(description="Build the customer and product revenue reports.")
    parser.add_argument("--customers", required=True, help="customer CSV file or folder")
    parser.add_argument("--sales", required=True, help="fixed-width sales file or folder")
    parser.add_argument("--output", required=True, help="output root folder")
    parser.add_argument("--format", default="csv", help="csv or parquet")
    parser.add_argument("--layout", default="wide", choices=sorted(SALES_LAYOUTS), help="sales line layout")
    parser.add_argument(
        "--portuguese-headers", action="store_true", help="customer files use cliente_id,nome,data_nascimento"
    )
    parser.add_argument("--small-files", action="store_true", help="the sales are very many small files")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = SparkSession.builder.appName("tillroll-sales-etl").getOrCreate()
    try:
        run_sales_etl(
            spark, args.customers, args.sales, args.output, args.format,
            layout=SALES_LAYOUTS[args.layout],
            customer_headers=PORTUGUESE_CUSTOMER_HEADERS if args.portuguese_headers else None,
            small_files=args.small_files,
        )
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
