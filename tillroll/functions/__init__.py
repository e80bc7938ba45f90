"""Column expressions shared by every operator: parsing, money and search.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation with no Python in the data path.
"""

from tillroll.functions.money import avg_ticket, kpi_ticket, money, share_pct
from tillroll.functions.parsing import (
    blank_to_null,
    parse_amount,
    parse_birth_date,
    parse_date,
    parse_id,
)
from tillroll.functions.search import id_matches, name_matches

__all__ = [
    "avg_ticket",
    "blank_to_null",
    "id_matches",
    "kpi_ticket",
    "money",
    "name_matches",
    "parse_amount",
    "parse_birth_date",
    "parse_date",
    "parse_id",
    "share_pct",
]
