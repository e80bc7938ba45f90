import datetime as dt

from tests.builders import as_tuples
from tillroll.plans.orphans import OrphanQuarantine

SALES = (
    "file_name string, line_no int, sale_id bigint, customer_id bigint, product_id bigint, "
    "amount decimal(18,2), sale_date date"
)


def _inbox(spark):
    # Made-up files: exports e2, e4 and e5 bring customers 2, 4 and 5 (4 twice).
    landed = spark.createDataFrame(
        [(name, dt.datetime(2024, 1, day)) for name, day in [("e1", 1), ("s1", 2), ("e2", 3), ("s2", 4), ("e4", 4), ("e5", 5)]],
        "file_name string, landed_at timestamp",
    )
    sales = spark.createDataFrame(
        [
            (name, line, line, customer, 7, None, None)
            for name, line, customer in [
                ("s1", 1, 1), ("s1", 2, 2), ("s1", 2, 2), ("s1", 3, None), ("s1", 4, 4), ("s1", 5, 9),
                ("s2", 1, 2), ("s2", 2, 4), ("s2", 3, 5), ("s2", 4, 9),
            ]
        ],
        SALES,
    )
    customers = spark.createDataFrame(
        [("e1", 1), ("e1", None), ("e2", 2), ("e2", 1), ("e4", 4), ("e5", 4), ("e5", 5), ("e5", 5)],
        "file_name string, customer_id bigint",
    )
    return landed, sales, customers


def _state(store):
    return sorted(
        ((r.file_name, r.line_no, r.customer_id, r.released_at and r.released_at.day) for r in store.table().collect()), key=str
    )


EXPECTED = sorted(
    [("s1", 2, 2, 3), ("s1", 2, 2, 3), ("s1", 3, None, None), ("s1", 4, 4, 4), ("s1", 5, 9, None), ("s2", 3, 5, 5), ("s2", 4, 9, None)],
    key=str,
)


def test_all_files_at_once_then_nothing_new(spark, scratch):
    landed, sales, customers = _inbox(spark)
    store = OrphanQuarantine(spark, f"{scratch}/orphans")
    assert store.table().count() == 0
    assert store.run(landed, sales, customers) == 1
    assert store.run(landed, sales, customers) is None
    assert _state(store) == EXPECTED


def test_a_run_after_each_file_gives_the_same_state(spark, scratch):
    landed, sales, customers = _inbox(spark)
    store = OrphanQuarantine(spark, f"{scratch}/orphans")
    for name in ("e1", "s1", "e2", "s2", "e4", "e5"):  # s2 and e4 landed at the same instant
        until = landed.where(f"file_name = '{name}'")
        assert store.run(until, sales, customers) is not None
    assert _state(store) == EXPECTED
    # only the sales of customer 5 are touched by the run that brings that customer
    assert [(r.file_name, r.customer_id) for r in store.released(since=6).collect()] == [("s2", 5)]


def test_a_stopped_run_is_done_again(spark, scratch):
    landed, sales, customers = _inbox(spark)
    store = OrphanQuarantine(spark, f"{scratch}/orphans")
    store.run(landed.where("file_name in ('e1', 's1')"), sales, customers)
    for name in ("arrived", "quarantined", "released"):  # left by a run that never committed
        rows = spark.read.parquet(f"{scratch}/orphans/{name}/run=1")
        rows.write.parquet(f"{scratch}/orphans/{name}/run=2")
    assert store.waiting().count() == 5
    store.run(landed, sales, customers)
    assert _state(store) == EXPECTED
    assert len(as_tuples(store.waiting())) == 3
