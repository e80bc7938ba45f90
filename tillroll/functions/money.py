"""Money measures with exact decimal arithmetic.

Totals are cast to decimal(20,2) before any division. A sum of sums widens to
decimal(38,2), and dividing that keeps only six decimals of the quotient, which
can round a result twice; at decimal(20,2) the quotient keeps enough digits for
the final rounding to be exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.layout import MONEY


def money(c: Column | str) -> Column:
    """A total as decimal(20,2)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)


def avg_ticket(total: Column | str, count: Column | str) -> Column:
    """total / count rounded half up to cents; NULL when count is 0."""
    total = F.col(total) if isinstance(total, str) else total
    count = F.col(count) if isinstance(count, str) else count
    return F.round(F.try_divide(money(total), count), 2).cast(MONEY)


def kpi_ticket(total: Column | str, count: Column | str) -> Column:
    """total / count rounded half to even to cents; 0 when count is 0."""
    total = F.col(total) if isinstance(total, str) else total
    count = F.col(count) if isinstance(count, str) else count
    quotient = F.bround(F.try_divide(money(total), count), 2)
    return F.coalesce(quotient, F.lit(0)).cast(MONEY)


def share_pct(total: Column | str, grand_total: Column, scale: int = 1) -> Column:
    """100 * total / grand_total rounded half up to ``scale`` decimals, as a double."""
    total = F.col(total) if isinstance(total, str) else total
    return F.round(F.try_divide(money(total) * 100, money(grand_total)), scale).cast("double")
