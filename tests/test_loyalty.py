import datetime as dt
import os

from pyspark.sql import functions as F

from tests.builders import sales_df
from tillroll.operators import buy_again_odds
from tillroll.plans import warehouse as w

MONTH = dt.date(2024, 12, 1)


def _odds(sales, month=MONTH):
    return {r.customer_id: r.buy_odds for r in buy_again_odds(sales, month).collect()}


def test_regular_buyers_have_better_odds_and_the_future_plays_no_part(spark):
    # Made-up buyers: 0-19 come every month, 20-39 came once in spring.
    visits = [(c, dt.date(2024, m, 5)) for c in range(20) for m in range(1, 12)]
    visits += [(c, dt.date(2024, 4, 9)) for c in range(20, 40)]
    past = sales_df(spark, [(1, c, 5, "1.00", day) for c, day in visits])
    left_out = sales_df(
        spark,
        [(1, 90, 5, "0.00", dt.date(2024, 3, 1)), (1, None, 5, "1.00", dt.date(2024, 3, 1)), (1, 91, 5, "1.00", None),
         (1, 92, 5, "1.00", MONTH), (1, 25, 5, "1.00", MONTH), (1, 26, 5, "1.00", dt.date(2025, 1, 3))],
    )
    odds = _odds(past)
    assert set(odds) == set(range(40))
    assert min(odds[c] for c in range(20)) > 0.8 > 0.2 > max(odds[c] for c in range(20, 40))
    assert _odds(past.unionByName(left_out).unionByName(past)) == odds


def test_odds_without_anything_to_learn_from(spark):
    assert _odds(sales_df(spark, [])) == {}
    assert _odds(sales_df(spark, [(1, 3, 5, "1.00", dt.date(2024, 11, 30))])) == {3: 0.5}


def test_odds_come_true(spark, data_dir):
    """The squared error is a fifth below that of giving everybody the average."""
    sf_dir = os.path.join(data_dir, "sf0.01")
    came = (
        w.accepted_sales(spark, sf_dir)
        .where(F.trunc("sale_date", "month") == F.lit(MONTH))
        .select("customer_id", F.lit(1.0).alias("came")).distinct()
    )
    judged = w.odds_of_buying_again(spark, sf_dir).join(came, "customer_id", "left").fillna(0.0, ["came"])
    error = F.avg((F.col("buy_odds") - F.col("came")) ** 2).alias("error")
    got = judged.agg(F.avg("came").alias("average"), error, F.count("*").alias("customers")).first()
    assert got.customers > 1000
    assert got.error <= 0.8 * got.average * (1 - got.average)
