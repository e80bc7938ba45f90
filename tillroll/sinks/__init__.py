"""Writers: reports as CSV or Parquet, quarantine folders, committed snapshots."""

from tillroll.sinks.files import write_report
from tillroll.sinks.quarantine import write_quarantine
from tillroll.sinks.snapshots import committed_versions, latest_version

__all__ = [
    "committed_versions",
    "latest_version",
    "write_quarantine",
    "write_report",
]
