"""Incremental ingest of landed sales files and the reports kept current from it.

Layout under the store's root folder::

    planned/batch=<n>     files chosen for batch n (written first)
    sales/batch=<n>       parsed sales of those files, with file_name and line_no
    quarantine/orphan_sales/batch=<n>, quarantine/invalid_sales/batch=<n>
    ingested/batch=<n>    the durable record of ingested files: the commit point
    customer_report/upto=<n>, product_report/upto=<n>   reports covering batches 1..n

A batch exists only once its ``ingested`` folder is committed. A run stopped
before that point leaves no visible trace: the next run plans the same batch
number again and overwrites whatever the stopped run left. So a restart
neither loses nor repeats a file, and a run with no new file adds nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.layout import (
    CUSTOMER_REPORT_COLUMNS,
    CUSTOMER_REPORT_SCHEMA,
    INGESTED_SALES_SCHEMA,
    PRODUCT_REPORT_COLUMNS,
    PRODUCT_REPORT_SCHEMA,
)
from tillroll.operators import customer_summary, invalid_sales, orphan_sales, product_summary, valid_sales
from tillroll.operators.cleaning import read_sales
from tillroll.operators.reports import add_to_groups
from tillroll.sinks.snapshots import latest_version, version_path

log = logging.getLogger("tillroll.incremental")

BATCH = "batch"
UPTO = "upto"


class SalesIngest:
    """Ingest each landed sales file exactly once into a sales table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def last_batch(self) -> int:
        """Number of the last committed batch, 0 before the first."""
        return latest_version(self.spark, self._dir("ingested"), BATCH) or 0

    def ingested_files(self) -> DataFrame:
        """file_name, landed_at and batch of every committed file."""
        last = self.last_batch()
        if last == 0:
            return self.spark.createDataFrame([], "file_name string, landed_at timestamp, batch int")
        return self.spark.read.parquet(self._dir("ingested")).where(F.col(BATCH) <= last)

    def run(
        self,
        landed: DataFrame,
        lines: DataFrame,
        customers: DataFrame | None = None,
        max_files: int | None = None,
    ) -> int | None:
        """Ingest the listed sales files not yet ingested; returns the batch
        number, or None when there was no new file.

        ``landed`` is the inbox listing (file_name, feed, landed_at); ``lines``
        holds file_name, line_no and line and is read only for the new files,
        so keep it partitioned by file or landing day for the filter to prune.
        ``max_files`` takes at most that many files, oldest landing first.
        Each batch's orphan and invalid sales are also quarantined when
        ``customers`` is given.
        """
        batch = self.last_batch() + 1
        listed = landed.where(F.col("feed") == "sales").select("file_name", "landed_at")
        new = listed.join(self.ingested_files().select("file_name"), "file_name", "left_anti")
        if max_files is not None:
            new = new.orderBy("landed_at", "file_name").limit(max_files)
        planned_dir = version_path(self._dir("planned"), BATCH, batch)
        seen = Observation("planned_files")
        new.observe(seen, F.count(F.lit(1)).alias("files")).write.mode("overwrite").parquet(planned_dir)
        if seen.get["files"] == 0:
            log.info("no new sales file to ingest")
            return None
        planned = self.spark.read.parquet(planned_dir)
        batch_lines = lines.join(planned.select("file_name"), "file_name", "left_semi")
        parsed = read_sales(batch_lines, keep=("file_name", "line_no"))
        sales_dir = version_path(self._dir("sales"), BATCH, batch)
        parsed.write.mode("overwrite").parquet(sales_dir)
        if customers is not None:
            stored = self.spark.read.parquet(sales_dir)
            for folder, rows in (
                ("orphan_sales", orphan_sales(stored, customers)),
                ("invalid_sales", invalid_sales(stored)),
            ):
                rows.write.mode("overwrite").parquet(
                    version_path(self._dir(f"quarantine/{folder}"), BATCH, batch)
                )
        planned.write.mode("overwrite").parquet(
            version_path(self._dir("ingested"), BATCH, batch)
        )
        log.info("ingested batch %d", batch)
        return batch

    def sales(self, first: int = 1, last: int | None = None) -> DataFrame:
        """Ingested sales of committed batches ``first``..``last`` (default all)."""
        last = self.last_batch() if last is None else last
        if last < first:
            return self.spark.createDataFrame([], INGESTED_SALES_SCHEMA + ", batch int")
        return self.spark.read.parquet(self._dir("sales")).where(F.col(BATCH).between(first, last))

    def quarantine(self, kind: str) -> DataFrame:
        """Committed orphan or invalid sales of every batch."""
        return self.spark.read.parquet(self._dir(f"quarantine/{kind}_sales")).where(
            F.col(BATCH) <= self.last_batch()
        )


class IncrementalReports:
    """Customer and product reports kept current from an ingest store.

    Each update takes the batches committed since the stored report was
    written, summarises only their valid sales into a small delta table, and
    upserts it into the stored report as its next version: groups the delta
    does not touch are copied through an anti join against the delta's keys,
    touched groups get the delta's totals added. Rerunning after a
    stop picks up exactly the batches the stored version does not cover.
    """

    def __init__(self, ingest: SalesIngest):
        self.ingest = ingest
        self.spark = ingest.spark

    def _report_dir(self, name: str) -> str:
        return f"{self.ingest.root}/{name}"

    def _update(self, name: str, columns: Sequence[str], keys: Sequence[str], summarise) -> int:
        root = self._report_dir(name)
        covered = latest_version(self.spark, root, UPTO) or 0
        last = self.ingest.last_batch()
        if last <= covered:
            return covered
        delta_dir = version_path(f"{root}/_delta", UPTO, last)
        summarise(valid_sales(self.ingest.sales(covered + 1, last))).select(*columns).write.mode(
            "overwrite"
        ).parquet(delta_dir)
        delta = self.spark.read.parquet(delta_dir)
        if covered:
            stored = self.spark.read.parquet(version_path(root, UPTO, covered))
            merged = add_to_groups(stored, delta, tuple(keys))
        else:
            merged = delta
        merged.select(*columns).write.mode("overwrite").parquet(version_path(root, UPTO, last))
        return last

    def update_customer_report(self, customers: DataFrame) -> int:
        """Merge new batches into the customer report; returns the last batch covered."""
        return self._update(
            "customer_report",
            CUSTOMER_REPORT_COLUMNS,
            ("customer_id", "name"),
            lambda valid: customer_summary(valid, customers),
        )

    def update_product_report(self) -> int:
        return self._update("product_report", PRODUCT_REPORT_COLUMNS, ("product_id",), product_summary)

    def report(self, name: str, schema: str) -> DataFrame:
        root = self._report_dir(name)
        covered = latest_version(self.spark, root, UPTO)
        if covered is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(version_path(root, UPTO, covered))

    def customer_report(self) -> DataFrame:
        return self.report("customer_report", CUSTOMER_REPORT_SCHEMA)

    def product_report(self) -> DataFrame:
        return self.report("product_report", PRODUCT_REPORT_SCHEMA)
