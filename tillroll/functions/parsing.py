"""Parsing rules for the raw text fields of sales lines and customer exports.

Every rule is total: bad text becomes NULL in its own column and never raises,
whether or not ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.layout import AMOUNT

# An id: optional sign, then ASCII digits. Range is checked by the cast.
ID_PATTERN = r"^[+-]?[0-9]+\z"
# An amount after the comma became a point: optional minus, ASCII digits,
# optionally a point and exactly two decimals. No implied decimals.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{2})?\z"
# A sale date: exactly eight ASCII digits, read as yyyyMMdd.
COMPACT_DATE_PATTERN = r"^[0-9]{8}\z"
# A birth date: exactly yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# The calendar has no such year, and Python cannot hold a date in it.
NO_YEAR = "0000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_id(c: Column | str) -> Column:
    """Strip surrounding spaces; a signed run of ASCII digits that fits 64 bits
    gives that integer (leading zeros ignored), anything else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(ID_PATTERN), t.try_cast("bigint"))


def parse_amount(c: Column | str) -> Column:
    """Money from text: every comma becomes a point, surrounding spaces go,
    and what is left must match AMOUNT_PATTERN; otherwise NULL.

    ``000000000045`` is 45.00 and ``084,85`` is 84.85, while ``12.5``, ``.50``,
    ``+12.00``, ``1,234.50`` and ``1.2.3`` are NULL.
    """
    t = F.trim(F.replace(_col(c), F.lit(","), F.lit(".")))
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast(AMOUNT))


def parse_date(c: Column | str, fmt: str = "yyyyMMdd") -> Column:
    """A calendar date written in ``fmt``; impossible dates and any other text
    give NULL. The compact default format must be exactly eight digits."""
    c = _col(c)
    parsed = F.try_to_date(c, fmt)
    if fmt == "yyyyMMdd":
        return F.when(c.rlike(COMPACT_DATE_PATTERN) & ~c.startswith(NO_YEAR), parsed)
    return parsed


def parse_birth_date(c: Column | str) -> Column:
    """A real date written exactly yyyy-MM-dd; dd/MM/yyyy, impossible dates and
    blanks give NULL. Future dates are kept."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN) & ~c.startswith(NO_YEAR), F.try_to_date(c, "yyyy-MM-dd"))


def blank_to_null(c: Column | str) -> Column:
    """An empty field is NULL; any other text is kept exactly as given."""
    c = _col(c)
    return F.when(c != "", c)
