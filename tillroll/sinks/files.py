"""Writing reports as CSV or Parquet part files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.storage import CSV_WRITE_OPTIONS, check_format, check_mode

def write_report(
    df: DataFrame,
    path: str,
    fmt: str = "csv",
    mode: str = "overwrite",
    single_file: bool = False,
) -> None:
    """Write a report into the folder ``path`` as CSV (with a header line) or Parquet.

    Format and mode names ignore case; overwrite replaces what the folder held,
    append adds, error raises and ignore does nothing when the folder exists.
    ``single_file`` writes exactly one part file by funnelling the rows through
    one task, which keeps a sorted report's order; use it for small reports.
    """
    fmt = check_format(fmt)
    mode = check_mode(mode)
    if single_file:
        df = df.coalesce(1)
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).option("header", "true").csv(path)
    else:
        writer.parquet(path)
