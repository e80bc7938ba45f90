"""How likely each customer is to buy again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.quality import valid_sales

LEARNED_MONTHS = 6  # earlier months whose outcome the odds are learned from
LONGEST_PAUSE = 12  # months; longer pauses count as this one
CAUTION = 10  # customers' worth of the wider group's odds mixed into a group's own


def buy_again_odds(sales: DataFrame, month: dt.date) -> DataFrame:
    """customer_id, buy_odds: how likely each customer is to buy in ``month``.

    Over valid sales with a customer and a date. Every customer who bought before the
    month has a row. What happened in the month or later plays no part.

    For each of the six months before, customers are grouped by how many days they had
    bought on until then and how many months they had paused. The part of a group that
    then bought gives the odds of those who are in that group now. Small groups lean
    towards all who bought on as many days, and these towards everybody. Sales are first reduced to one row for each customer
    and month, and what is learned is a table of a few hundred rows at any size.
    """
    month = month.replace(day=1)
    active = (
        valid_sales(sales)
        .where(F.col("customer_id").isNotNull() & (F.col("sale_date") < F.lit(month)))
        .select("customer_id", "sale_date")
        .distinct()
        .groupBy("customer_id", F.trunc("sale_date", "month").alias("month"))
        .agg(F.count("*").alias("days"))
    )
    targets = F.array(*[F.add_months(F.lit(month), -back) for back in range(LEARNED_MONTHS + 1)])
    before = F.col("month") < F.col("target")
    standing = (
        active.withColumn("target", F.explode(targets))
        .where("month <= target")
        .groupBy("target", "customer_id")
        .agg(
            F.sum(F.when(before, F.col("days"))).alias("days"),
            F.max(F.when(before, F.col("month"))).alias("last"),
            F.max((~before).cast("int")).alias("bought"),
        )
        .where("days > 0")
        .select(
            "target", "customer_id", "bought",
            F.floor(2 * F.log2("days")).alias("habit"),
            F.least(F.months_between("target", "last").cast("int"), F.lit(LONGEST_PAUSE)).alias("pause"),
        )
    )
    learned = standing.where(F.col("target") < F.lit(month))
    average = learned.agg(F.coalesce(F.avg("bought"), F.lit(0.5)).alias("average")).scalar()
    habits = learned.groupBy("habit").agg(((F.sum("bought") + CAUTION * average) / (F.count("*") + CAUTION)).alias("usual"))
    groups = learned.groupBy("habit", "pause").agg(F.count("*").alias("seen"), F.sum("bought").alias("came"))
    came, seen, usual = F.coalesce("came", F.lit(0)), F.coalesce("seen", F.lit(0)), F.coalesce("usual", average)
    return (
        standing.where(F.col("target") == F.lit(month))
        .join(habits, "habit", "left")
        .join(groups, ["habit", "pause"], "left")
        .select("customer_id", ((came + CAUTION * usual) / (seen + CAUTION)).alias("buy_odds"))
    )
