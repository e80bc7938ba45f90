"""Dashboard search conditions, as unanchored Java regular expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_matches(c: Column | str, pattern: str) -> Column:
    """The name contains a match of ``pattern``, ignoring case with Unicode case
    folding (é matches É) but not accents, with no Unicode normalisation.

    Java's plain ``(?i)`` folds ASCII only, so the Unicode-case flag is added.
    NULL names never match.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.rlike("(?iu)" + pattern), F.lit(False))


def id_matches(c: Column | str, pattern: str) -> Column:
    """The id written as a plain decimal integer without sign contains a match of
    ``pattern`` (case-sensitive). This is text search, not equality: ``01``
    matches 1001012. NULL ids never match."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.ltrim(c.cast("string"), F.lit("-")).rlike(pattern), F.lit(False))
