"""Structured Streaming jobs over a sales inbox folder.

New sales files are picked up as they land (oldest modification time first),
parsed with the batch operators, and fed to checkpointed queries. Each query
resumes from its checkpoint after a stop, so no file is lost or counted twice.
Lateness never drops anything: reports have no watermark, because each is a
running total over all sales ever received. Another stream watches the listing of
the inbox and raises an alert when a store falls silent.
"""
from tillroll.streaming.sources import listing_stream, parsed_sales_stream, sales_stream

__all__ = [
    "listing_stream",
    "parsed_sales_stream",
    "sales_stream",
]
