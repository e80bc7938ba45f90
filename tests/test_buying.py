import datetime as dt
import re
from collections import Counter
from itertools import permutations

from tests.builders import sales_df
from tillroll.operators import bought_together, buying, customer_retention
from tillroll.operators.buying import BASKET_SLOT

DAY = dt.date(2024, 1, 31)


def _bought(spark, baskets):
    return sales_df(spark, [(1, c, p, "1.00", DAY) for c, products in baskets for p in products])


def test_bought_together_ranks_by_affinity_then_shared_buyers(spark):
    # Made-up baskets: 7 is a bestseller that everybody buys.
    baskets = [(c, [7, 8]) for c in range(10, 13)] + [(c, [7, 8, 9]) for c in range(13, 15)] + [(20, [7]), (1, [7, 8, 9])]
    sales = _bought(spark, baskets + baskets[:2]).unionByName(
        sales_df(spark, [(1, 10, 9, "-1.00", DAY), (1, None, 9, "1.00", DAY), (1, 10, None, "1.00", None)])
    )
    got = [tuple(r) for r in bought_together(sales, min_shared=2).orderBy("product_id", "position").collect()]
    assert got == [
        (7, 1, 8, 5, 1.0), (7, 2, 9, 2, 1.0),
        (8, 1, 9, 2, 1.0), (8, 2, 7, 5, 5 / 6),
        (9, 1, 8, 2, 2 / 5), (9, 2, 7, 2, 2 / 6),
    ]
    assert bought_together(sales, min_shared=2, n=1).count() == 3
    assert bought_together(sales, min_shared=7).count() == 0


def test_a_customer_with_very_many_products_is_counted_in_full(spark):
    many = range(BASKET_SLOT * 2 + 50)
    baskets = [(2, many), (3, many), (4, [0, 1, 2])]
    got = bought_together(_bought(spark, baskets), min_shared=2, n=len(many)).collect()
    found = {(r.product_id, r.other_product_id): r.shared_buyers for r in got}
    assert len(got) == len(found) == len(many) * (len(many) - 1)
    assert Counter(found.values()) == {2: len(found) - 6, 3: 6}
    assert all(found[pair] == 3 for pair in permutations(range(3), 2))


def test_pairs_are_dealt_out_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(buying, "PAIRS_IN_TASK", 10)
    got = bought_together(_bought(spark, [(c, range(20)) for c in range(10, 15)]))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(customer_id#\d+L?, slot#\d+, 100\)", plan)  # 5 baskets of 20: 1000 pairs
    assert got.count() == 20 * 10


def test_retention_counts_a_customer_once_a_month(spark):
    # Made-up buyers: 1 skips a month, 2 comes once, 3 starts later, 4 comes twice a month.
    visits = [(1, (2023, 12, 31)), (1, (2024, 2, 1)), (2, (2023, 12, 1)), (3, (2024, 2, 29)), (4, (2023, 12, 5)),
              (4, (2023, 12, 6)), (4, (2024, 1, 1)), (4, (2024, 2, 2))]
    sales = sales_df(
        spark,
        [(1, c, 5, "1.00", dt.date(*day)) for c, day in visits]
        + [(1, 2, 5, "0.00", dt.date(2024, 1, 1)), (1, None, 5, "1.00", DAY), (1, 9, 5, "1.00", None)],
    )
    got = {(r.cohort_month, r.months_later): (r.customer_count, float(r.retained_pct)) for r in customer_retention(sales).collect()}
    assert got == {
        (dt.date(2023, 12, 1), 0): (3, 100.0),
        (dt.date(2023, 12, 1), 1): (1, 33.3),
        (dt.date(2023, 12, 1), 2): (2, 66.7),
        (dt.date(2024, 2, 1), 0): (1, 100.0),
    }
    assert customer_retention(sales.limit(0)).count() == 0
