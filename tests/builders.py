"""Small made-up inputs for the tests. All ids, names and amounts are invented."""

from __future__ import annotations

from decimal import Decimal

from tillroll.layout import CUSTOMER_SCHEMA, SALES_SCHEMA


def sale_line(sale_id="", customer_id="", product_id="", amount="", sale_date="", note=""):
    """A 50-character sales line; each field right-aligned in its width."""
    return (
        sale_id.rjust(10)[:10]
        + customer_id.rjust(10)[:10]
        + product_id.rjust(10)[:10]
        + amount.rjust(12)[:12]
        + sale_date.rjust(8)[:8]
        + note
    )


def lines_df(spark, lines, file_name="sales_st00001_20240101_00001.txt"):
    rows = [(file_name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def sales_df(spark, rows):
    """rows of (sale_id, customer_id, product_id, amount, sale_date)."""
    fixed = [(a, b, c, None if d is None else Decimal(d), e) for a, b, c, d, e in rows]
    return spark.createDataFrame(fixed, SALES_SCHEMA)


def customers_df(spark, rows):
    """rows of (customer_id, name)."""
    return spark.createDataFrame([(k, n, None, None) for k, n in rows], CUSTOMER_SCHEMA)


def as_tuples(df, order=None):
    rows = [tuple(r) for r in df.collect()]
    return rows if order is False else sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))
