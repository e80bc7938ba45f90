"""Appending report parts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_parts(*parts: DataFrame) -> DataFrame:
    """Append parts by column name, keeping duplicates and filling columns a
    part lacks with NULL. Nothing is re-aggregated; the row count is the sum
    of the parts' row counts."""
    if not parts:
        raise ValueError("union_parts needs at least one part")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
