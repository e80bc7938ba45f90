"""Record layouts and the schemas of every table tillroll reads or writes."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """One fixed-width field: 1-based start character and width in characters."""

    name: str
    start: int
    width: int


# Default layout of a sales line, counted in characters from 1:
# sale id 1-10, customer id 11-20, product id 21-30, amount 31-42, sale date 43-50.
# Anything after character 50 is a free-text note and is ignored.
SALES_LAYOUT: tuple[Field, ...] = (
    Field("sale_id", 1, 10),
    Field("customer_id", 11, 10),
    Field("product_id", 21, 10),
    Field("amount", 31, 12),
    Field("sale_date", 43, 8),
)

# Layout of the older, compact 31-character sales files: sale id 1-5,
# customer id 6-10, product id 11-15, amount 16-23, sale date 24-31.
COMPACT_SALES_LAYOUT: tuple[Field, ...] = (
    Field("sale_id", 1, 5),
    Field("customer_id", 6, 5),
    Field("product_id", 11, 5),
    Field("amount", 16, 8),
    Field("sale_date", 24, 8),
)

SALES_LAYOUTS = {"wide": SALES_LAYOUT, "compact": COMPACT_SALES_LAYOUT}

SALES_COLUMNS = ("sale_id", "customer_id", "product_id", "amount", "sale_date")
ID_COLUMNS = ("sale_id", "customer_id", "product_id")

SALES_SCHEMA = (
    "sale_id bigint, customer_id bigint, product_id bigint, "
    "amount decimal(18,2), sale_date date"
)
INGESTED_SALES_SCHEMA = "file_name string, line_no int, " + SALES_SCHEMA

# Header of a CRM customer export, in the order the CRM writes it.
CUSTOMER_COLUMNS = ("customer_id", "name", "birth_date", "email")
# Header names of older customer exports written in Portuguese, mapped to ours.
PORTUGUESE_CUSTOMER_HEADERS = {
    "cliente_id": "customer_id",
    "nome": "name",
    "data_nascimento": "birth_date",
    "email": "email",
}
CUSTOMER_SCHEMA = "customer_id bigint, name string, birth_date date, email string"

MONEY = "decimal(20,2)"
AMOUNT = "decimal(18,2)"

CUSTOMER_REPORT_SCHEMA = (
    "customer_id bigint, name string, total_amount decimal(20,2), "
    "sale_count bigint, avg_ticket decimal(20,2)"
)
PRODUCT_REPORT_SCHEMA = (
    "product_id bigint, total_amount decimal(20,2), sale_count bigint, "
    "avg_ticket decimal(20,2)"
)
KPI_SCHEMA = "total_amount decimal(20,2), sale_count bigint, avg_ticket decimal(20,2)"
QUALITY_SCHEMA = "orphan_count bigint, invalid_count bigint"

CUSTOMER_REPORT_COLUMNS = ("customer_id", "name", "total_amount", "sale_count", "avg_ticket")
PRODUCT_REPORT_COLUMNS = ("product_id", "total_amount", "sale_count", "avg_ticket")
