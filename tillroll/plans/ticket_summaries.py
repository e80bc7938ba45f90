"""Stored daily summaries of sale amounts that answer quantiles of any period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.quality import valid_sales
from tillroll.operators.reports import replace_groups
from tillroll.sinks.snapshots import latest_version, version_path

PREFIX = "version"
SCHEMA = "sale_date date, sale_count bigint, sketch binary"
SKETCH_SIZE = 4000  # ranks are within 0.1 % of the number of sales, merged or not
QUANTILES = {"median_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}


class TicketSummaries:
    """One row for each sale date: the number of valid sales and a quantile sketch of
    their amounts in cents (KLL), of 80 KB at most however many sales there are.

    Adding sales merges them into the summaries of their dates and copies the others
    into the next committed version; an addition stopped midway leaves the last one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def days(self) -> DataFrame:
        """sale_date, sale_count and sketch."""
        version = latest_version(self.spark, self.root, PREFIX)
        if version is None:
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.parquet(version_path(self.root, PREFIX, version))

    def add(self, sales: DataFrame) -> int:
        """Add newly landed sales, each once; returns the new version. Only valid ones
        with a date count, repeated rows each time."""
        cents = (F.col("amount") * 100).cast("bigint")
        new = (
            valid_sales(sales).where(F.col("sale_date").isNotNull()).groupBy("sale_date")
            .agg(F.count("*").alias("sale_count"), F.kll_sketch_agg_bigint(cents, SKETCH_SIZE).alias("sketch"))
        )
        stored = self.days()
        touched = stored.join(new.select("sale_date"), "sale_date", "left_semi")
        merged = new.unionByName(touched).groupBy("sale_date").agg(
            F.sum("sale_count").alias("sale_count"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")
        )
        version = (latest_version(self.spark, self.root, PREFIX) or 0) + 1
        added = version_path(f"{self.root}/_added", PREFIX, version)
        merged.write.mode("overwrite").parquet(added)
        replaced = replace_groups(stored, self.spark.read.parquet(added), ("sale_date",))
        replaced.write.mode("overwrite").parquet(version_path(self.root, PREFIX, version))
        return version

    def months_and_years(self) -> DataFrame:
        """first_day and last_day of every calendar month and year with a sale."""
        days = self.days().select("sale_date")
        month, year = F.trunc("sale_date", "month"), F.trunc("sale_date", "year")
        months = days.select(month.alias("first_day"), F.last_day("sale_date").alias("last_day"))
        years = days.select(year.alias("first_day"), F.date_sub(F.add_months(year, 12), 1).alias("last_day"))
        return months.unionByName(years).distinct()

    def quantiles(self, periods: DataFrame | None = None) -> DataFrame:
        """The number of sales and their median, 90th and 99th percentile for each of
        ``periods`` (first_day, last_day, both included; they may overlap), by default all
        months and years. Periods without a sale have no row. Reads the summaries alone."""
        periods = self.months_and_years() if periods is None else periods.select("first_day", "last_day").distinct()
        dates = periods.where("first_day <= last_day").select(
            "*", F.explode(F.sequence("first_day", "last_day")).alias("sale_date")
        )
        merged = dates.join(self.days(), "sale_date").groupBy("first_day", "last_day").agg(
            F.sum("sale_count").alias("sale_count"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")
        )
        at = lambda share: (F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).cast("decimal(20,0)") / 100).cast("decimal(18,2)")
        return merged.select("first_day", "last_day", "sale_count", *[at(q).alias(name) for name, q in QUANTILES.items()])
