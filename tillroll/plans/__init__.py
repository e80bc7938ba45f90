"""Whole jobs: warehouse reports, the file-to-report batch run, the dashboard
refresh and the incremental ingest with its stored reports."""
