"""Typing the raw text fields of sales lines.

Each step replaces only its own columns and leaves the others as they are, so
the steps chain with ``DataFrame.transform`` in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillroll.functions.parsing import parse_amount, parse_date, parse_id
from tillroll.layout import ID_COLUMNS, SALES_COLUMNS, SALES_LAYOUT, Field
from tillroll.sources.fixed_width import cut_fields


def clean_ids(fields: DataFrame, columns: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Zero- or space-padded id text to bigint; anything else is NULL."""
    return fields.withColumns({c: parse_id(c) for c in columns})


def clean_amounts(fields: DataFrame, column: str = "amount") -> DataFrame:
    """Amount text to decimal(18,2) money; a decimal comma is accepted and any
    other shape (``12.5``, ``+12.00``, ``1,234.50``, blank) is NULL."""
    return fields.withColumns({column: parse_amount(column)})


def clean_dates(fields: DataFrame, column: str = "sale_date", fmt: str = "yyyyMMdd") -> DataFrame:
    """yyyyMMdd text to a date; impossible dates and other text are NULL."""
    return fields.withColumns({column: parse_date(column, fmt)})


def read_sales(
    lines: DataFrame,
    layout: Sequence[Field] = SALES_LAYOUT,
    line_col: str = "line",
    keep: Sequence[str] = (),
    date_format: str = "yyyyMMdd",
) -> DataFrame:
    """The typed sales table from raw lines: one row per line, none dropped.

    Header, trailer, blank and cut lines give rows whose bad fields are NULL;
    a bad field nulls only its own column. ``keep`` carries columns of
    ``lines`` (such as file_name and line_no) in front of the sale columns.
    """
    return (
        cut_fields(lines, layout, line_col, keep)
        .transform(clean_ids)
        .transform(clean_amounts)
        .transform(clean_dates, fmt=date_format)
        .select(*keep, *SALES_COLUMNS)
    )
