"""Readers: warehouse tables, fixed-width sales text, customer CSV, saved reports."""

from tillroll.sources.customers import read_customer_csv, read_customers
from tillroll.sources.fixed_width import cut_fields, number_lines, scan_sales_text
from tillroll.sources.listed_files import list_files, read_listed_files
from tillroll.sources.reports import read_report
from tillroll.sources.tables import customer_rows, landed_files, sale_lines

__all__ = [
    "customer_rows",
    "cut_fields",
    "landed_files",
    "list_files",
    "number_lines",
    "read_customer_csv",
    "read_customers",
    "read_listed_files",
    "read_report",
    "sale_lines",
    "scan_sales_text",
]
