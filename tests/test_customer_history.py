import datetime as dt

import pytest

from tests.builders import as_tuples
from tillroll.plans.customer_store import CustomerHistory

EXPORTS = "customer_id bigint, name string, birth_date date, email string, file_name string, row_no int, landed_at timestamp"
BORN = dt.date(1990, 1, 1)


def _day(n):
    return dt.datetime(2024, 1, n)


def _exports(spark):
    # Made-up customers. Files b and c landed at the same instant; c counts.
    return spark.createDataFrame(
        [
            (1, "Ana", BORN, "a@example.com", "a", 1, _day(1)),
            (1, "Ana", BORN, "old@example.com", "b", 1, _day(2)),
            (1, "Ana", BORN, "a@example.com", "c", 1, _day(2)),
            (1, "ana", BORN, "a@example.com", "d", 1, _day(3)),
            (1, "Ana", BORN, "a@example.com", "e", 1, _day(4)),
            (2, None, None, None, "a", 2, _day(1)),
            (2, None, None, None, "d", 2, _day(3)),
            (2, "Bia", None, None, "d", 3, _day(3)),
            (2, "Bia", None, None, "d", 3, _day(3)),
            (3, "Caio", BORN, None, "b", 2, _day(2)),
            (None, "Nobody", None, None, "a", 3, _day(1)),
        ],
        EXPORTS,
    )


EXPECTED = [
    (1, "Ana", BORN, "a@example.com", _day(1), _day(3)),
    (1, "ana", BORN, "a@example.com", _day(3), _day(4)),
    (1, "Ana", BORN, "a@example.com", _day(4), None),
    (2, None, None, None, _day(1), _day(3)),
    (2, "Bia", None, None, _day(3), None),
    (3, "Caio", BORN, None, _day(2), None),
]


def _sorted(rows):
    return sorted(rows, key=lambda r: (r[0], r[4]))


def test_all_exports_at_once_and_again(spark, scratch):
    store = CustomerHistory(spark, f"{scratch}/history")
    assert store.table().count() == 0
    for _ in range(2):
        store.merge(_exports(spark))
        assert _sorted(as_tuples(store.table())) == EXPECTED
    assert store.set_aside().count() == 1


@pytest.mark.parametrize("order", [("abcde"), ("cbade"), ("edcba")])
def test_exports_one_by_one_in_any_order(spark, scratch, order):
    store = CustomerHistory(spark, f"{scratch}/history")
    for name in (*order, order[0]):
        store.merge(_exports(spark).where(f"file_name = '{name}'"))
    assert _sorted(as_tuples(store.table())) == EXPECTED
