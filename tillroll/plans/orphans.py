"""Orphan sales kept until their customer arrives.

Layout under the store's root folder, one subfolder ``run=<n>`` for each run::

    planned       files taken by the run (written first)
    arrived       customers that came with the run's exports: customer_id, landed_at
    quarantined   sales of the run's files whose customer had not landed by then
    released      quarantined sales of customers who arrived since, with released_at
    done          the files again: the commit point

Nothing written is changed later. A run stopped before its commit point is not seen,
and the next run writes the same folders again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.layout import INGESTED_SALES_SCHEMA
from tillroll.sinks.snapshots import latest_version, version_path

log = logging.getLogger("tillroll.orphans")

RUN = "run"
COLUMNS = [field.split()[0] for field in INGESTED_SALES_SCHEMA.split(", ")]


class OrphanQuarantine:
    """Recheck quarantined orphan sales whenever customer exports land.

    A sale, valid or not, is quarantined if its customer_id is NULL or in no export
    that had landed when the sale's file landed; an export of the same instant
    counts. It is released at the landing time of the first export with its
    customer. Files may be handed over one by one in landing order or all at once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def last_run(self) -> int:
        """Number of the last committed run, 0 before the first."""
        return latest_version(self.spark, f"{self.root}/done", RUN) or 0

    def _write(self, name: str, run: int, rows: DataFrame) -> DataFrame:
        path = version_path(f"{self.root}/{name}", RUN, run)
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _read(self, name: str, schema: str, upto: int) -> DataFrame:
        """What committed runs up to ``upto`` wrote."""
        if upto == 0:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, {RUN} int").parquet(f"{self.root}/{name}")
        return rows.where(F.col(RUN) <= upto).drop(RUN)

    def _quarantined(self, upto: int) -> DataFrame:
        return self._read("quarantined", f"{INGESTED_SALES_SCHEMA}, landed_at timestamp", upto)

    def _arrived(self, upto: int) -> DataFrame:
        return self._read("arrived", "customer_id bigint, landed_at timestamp", upto)

    def run(self, landed: DataFrame, sales: DataFrame, customers: DataFrame) -> int | None:
        """Take in all listed files not taken yet; returns the run's number, or None
        if there were none.

        ``sales`` are parsed sales with file_name and line_no, ``customers`` typed
        export rows with file_name. Stored sales are only read for customers who
        arrive with this run.
        """
        before = self.last_run()
        run = before + 1
        listed = landed.select("file_name", "landed_at")
        new = listed.join(self._read("done", "file_name string, landed_at timestamp", before), "file_name", "left_anti")
        seen = Observation("new_files")
        files = self._write("planned", run, new.observe(seen, F.count("*").alias("files")))
        if seen.get["files"] == 0:
            log.info("no new file to check")
            return None

        first_landed = (
            customers.where(F.col("customer_id").isNotNull())
            .join(files, "file_name")
            .groupBy("customer_id")
            .agg(F.min("landed_at").alias("landed_at"))
        )
        arrivals = self._write(
            "arrived", run, first_landed.join(self._arrived(before), "customer_id", "left_anti")
        )
        known = self._arrived(before).unionByName(arrivals).select(
            F.col("customer_id").alias("known_id"), F.col("landed_at").alias("known_at")
        )
        in_time = (F.col("customer_id") == F.col("known_id")) & (F.col("known_at") <= F.col("landed_at"))
        new_sales = sales.select(*COLUMNS).join(files, "file_name").select(*COLUMNS, "landed_at")
        quarantined = self._write("quarantined", run, new_sales.join(known, in_time, "left_anti"))

        late = (F.col("customer_id") == F.col("known_id")) & (F.col("known_at") > F.col("landed_at"))
        arrived_now = arrivals.toDF("known_id", "known_at")
        released = (
            self._quarantined(before).join(arrived_now, late).unionByName(quarantined.join(known, late))
            .select(*COLUMNS, F.col("known_at").alias("released_at"))
        )
        self._write("released", run, released)
        self._write("done", run, files)
        log.info("orphan check %d done", run)
        return run

    def released(self, since: int = 1) -> DataFrame:
        """Sales released by run ``since`` and later ones, ready to be reported."""
        rows = self.spark.read.schema(f"{INGESTED_SALES_SCHEMA}, released_at timestamp, {RUN} int")
        return rows.parquet(f"{self.root}/released").where(F.col(RUN).between(since, self.last_run())).drop(RUN)

    def waiting(self) -> DataFrame:
        """Quarantined sales whose customer has not arrived: today's orphan sales."""
        last = self.last_run()
        return self._quarantined(last).join(self._arrived(last), "customer_id", "left_anti").select(*COLUMNS)

    def table(self) -> DataFrame:
        """Every sale ever quarantined, with released_at, NULL while it waits."""
        waiting = self.waiting().withColumn("released_at", F.lit(None).cast("timestamp"))
        return waiting.unionByName(self.released()) if self.last_run() else waiting
