"""Setting rejected sales aside for review."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillroll.operators.quality import invalid_sales, orphan_sales
from tillroll.sinks.files import write_report
from tillroll.storage import check_format

log = logging.getLogger("tillroll.quarantine")

ORPHAN_FOLDER = "orphan_sales"
INVALID_FOLDER = "invalid_sales"


def write_quarantine(
    sales: DataFrame, customers: DataFrame, root: str, fmt: str = "csv"
) -> dict[str, int]:
    """Write orphan sales and invalid sales into two folders under ``root``.

    Both folders are overwritten on every run, also when a set is empty, so a
    clean rerun leaves no old rejects. The row counts are observed while
    writing, so counting costs no extra pass over the sales; a warning is
    logged for each count above zero. Returns both counts.
    """
    fmt = check_format(fmt)
    root = root.rstrip("/")
    counts = {}
    for kind, folder, rows in (
        ("orphan", ORPHAN_FOLDER, orphan_sales(sales, customers)),
        ("invalid", INVALID_FOLDER, invalid_sales(sales)),
    ):
        seen = Observation(f"{kind}_sales")
        write_report(rows.observe(seen, F.count(F.lit(1)).alias("rows")), f"{root}/{folder}", fmt)
        counts[kind] = int(seen.get["rows"])
        if counts[kind] > 0:
            log.warning("%d %s sales set aside in %s/%s", counts[kind], kind, root, folder)
    return counts
