"""tillroll: store-sales reporting on Spark.

Stores send fixed-width sales files, a CRM sends CSV customer exports. tillroll
parses both into typed DataFrames, sets bad sales aside (unknown customer, bad
amount), reports revenue, sale count and average ticket per customer and per
product, and answers the dashboard questions on top of those reports (search,
top n, revenue share, overall KPIs). Batch, incremental and streaming variants
share the same column expressions, so every path gives the same numbers.

Every function takes and returns DataFrames; the caller owns the session.
"""

__all__ = ["layout"]
