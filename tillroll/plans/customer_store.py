"""The current customer table and its history, kept as committed versions under one
folder each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.layout import CUSTOMER_COLUMNS
from tillroll.operators.customers import (
    CURRENT_COLUMNS,
    HISTORY_COLUMNS,
    current_customers,
    customer_versions,
    merge_customers,
)
from tillroll.operators.reports import replace_groups
from tillroll.sinks.snapshots import latest_version, version_path

PREFIX = "version"


class CustomerStore:
    """One row per customer key, the latest landed export winning.

    Each merge reads the latest committed version, merges the new export rows
    into it and commits the result as the next version. Only keys present in
    the export can change: their stored rows are merged with the new rows,
    and every other row is copied through an anti join against the export's
    keys. A merge stopped midway leaves the previous version current. Merging an export again
    changes nothing. Rows with a NULL key cannot be merged; each merge sets
    them aside under ``set_aside/version=<n>`` for review.
    """

    columns = CURRENT_COLUMNS
    combine = staticmethod(merge_customers)

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _stored(self) -> DataFrame | None:
        version = latest_version(self.spark, self.root, PREFIX)
        if version is None:
            return None
        return self.spark.read.parquet(version_path(self.root, PREFIX, version))

    def merge(self, exports: DataFrame, landed: DataFrame | None = None) -> int:
        """Merge typed export rows (with file_name, row_no and landed_at, or
        ``landed`` to look landing times up); returns the new version."""
        stored = self._stored()
        if stored is None:
            merged = self.combine(None, exports, landed).select(*self.columns)
        else:
            keys = exports.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
            touched = stored.join(keys, "customer_id", "left_semi")
            changed = self.combine(touched, exports, landed).select(*self.columns)
            merged = replace_groups(stored.select(*self.columns), changed, ("customer_id",))
        version = (latest_version(self.spark, self.root, PREFIX) or 0) + 1
        exports.where(F.col("customer_id").isNull()).write.mode("overwrite").parquet(
            version_path(f"{self.root}/set_aside", PREFIX, version)
        )
        merged.write.mode("overwrite").parquet(version_path(self.root, PREFIX, version))
        return version

    def set_aside(self) -> DataFrame:
        """Export rows with a NULL key, from every merge; an export merged again
        adds none."""
        return self.spark.read.parquet(f"{self.root}/set_aside").dropDuplicates(["file_name", "row_no"])

    def table(self) -> DataFrame:
        """The published customer table of the latest version."""
        stored = self._stored()
        if stored is None:
            return self.spark.createDataFrame(
                [], "customer_id bigint, name string, birth_date date, email string, file_name string"
            )
        return current_customers(stored)


class CustomerHistory(CustomerStore):
    """Every customer's past names, birth dates and e-mails with their validity.

    Merging works as for the current table: an export's customers have their
    versions derived anew, all others are copied.
    """

    columns = HISTORY_COLUMNS
    combine = staticmethod(customer_versions)

    def table(self) -> DataFrame:
        """customer_id, name, birth_date, email, valid_from, valid_to."""
        stored = self._stored()
        if stored is None:
            return self.spark.createDataFrame(
                [], "customer_id bigint, name string, birth_date date, email string, valid_from timestamp, valid_to timestamp"
            )
        return stored.select(*CUSTOMER_COLUMNS, "valid_from", "valid_to")
