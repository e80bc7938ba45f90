import datetime as dt

from tests.builders import as_tuples
from tillroll.operators import duplicate_customer_keys, merge_customers
from tillroll.operators.customers import current_customers
from tillroll.plans.customer_store import CustomerStore
from tillroll.sources import read_customers

RAW = "file_name string, row_no int, customer_id bigint, name string, birth_date string, email string"
LANDED = "file_name string, feed string, landed_at timestamp, size_bytes bigint, sender string"


def _exports(spark):
    # Made-up CRM exports: b lands after a; c lands at the same time as b.
    rows = [
        ("a.csv", 1, 1, "Ana", "1990-01-01", "ana@example.org"),
        ("a.csv", 2, 2, "Bia", "1991-02-02", "bia@example.org"),
        ("a.csv", 3, None, "Sem Chave", None, None),
        ("a.csv", 4, 3, "Caio", "1992-03-03", "caio@example.org"),
        ("b.csv", 1, 2, "Bia Nova", "1991-02-02", "bia@example.net"),
        ("b.csv", 2, 3, "Caio", "1992-03-03", "CAIO@EXAMPLE.ORG"),
        ("b.csv", 3, 3, "Caio Último", "1992-03-03", "caio@example.net"),
        ("c.csv", 1, 1, "Ana C", "1990-01-01", "ana@example.com"),
        ("a.csv", 4, 3, "Caio", "1992-03-03", "caio@example.org"),
    ]
    landed = [
        ("a.csv", "customers", dt.datetime(2024, 1, 1), 10, "crm"),
        ("b.csv", "customers", dt.datetime(2024, 2, 1), 10, "crm"),
        ("c.csv", "customers", dt.datetime(2024, 2, 1), 10, "crm"),
    ]
    return spark.createDataFrame(rows, RAW), spark.createDataFrame(landed, LANDED)


def test_latest_landed_row_wins(spark):
    raw, landed = _exports(spark)
    merged = current_customers(merge_customers(None, read_customers(raw), landed))
    got = {r.customer_id: (r.name, r.file_name) for r in merged.collect()}
    assert got == {1: ("Ana C", "c.csv"), 2: ("Bia Nova", "b.csv"), 3: ("Caio Último", "b.csv")}


def test_merge_one_by_one_again_or_at_once_agree(spark, scratch):
    raw, landed = _exports(spark)
    typed = read_customers(raw)
    at_once = as_tuples(current_customers(merge_customers(None, typed, landed)))
    store = CustomerStore(spark, f"{scratch}/customers")
    for name in ("a.csv", "b.csv", "c.csv", "a.csv"):
        store.merge(typed.where(f"file_name = '{name}'"), landed)
    assert as_tuples(store.table()) == at_once
    store.merge(typed, landed)
    assert as_tuples(store.table()) == at_once
    assert {r.name for r in store.set_aside().collect()} == {"Sem Chave"}


def test_duplicate_customer_keys(spark):
    raw, _ = _exports(spark)
    got = {r.customer_id: (r.row_count, r.distinct_rows, r.name_count) for r in duplicate_customer_keys(raw).collect()}
    assert got == {1: (2, 2, 2), 2: (2, 2, 2), 3: (4, 3, 2)}
