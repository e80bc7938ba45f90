import datetime as dt

from tests.builders import as_tuples, customers_df, sale_line
from tillroll.operators import customer_summary, product_summary, read_sales, valid_sales
from tillroll.plans.incremental import IncrementalReports, SalesIngest

LANDED = "file_name string, feed string, landed_at timestamp, size_bytes bigint, sender string"
LINES = "file_name string, line_no int, line string"


def _inbox(spark):
    # Made-up sales files: f3 is a re-sent copy of f1 under a new name; f4 is empty.
    f1 = [sale_line("1", "1", "501", "10.00", "20240101"), sale_line("2", "2", "502", "-3.00", "20240101")]
    f2 = [sale_line("3", "9", "501", "5,00", "20240102"), "EOF 000001", ""]
    rows = [("f1.txt", i + 1, v) for i, v in enumerate(f1)] + [("f2.txt", i + 1, v) for i, v in enumerate(f2)]
    rows += [("f3_resend.txt", i + 1, v) for i, v in enumerate(f1)]
    rows += [("f1.txt", 1, f1[0])]
    landed = [
        ("f1.txt", "sales", dt.datetime(2024, 1, 2, 3), 100, "st1"),
        ("f2.txt", "sales", dt.datetime(2024, 1, 3, 3), 100, "st1"),
        ("f3_resend.txt", "sales", dt.datetime(2024, 2, 1, 3), 100, "st1"),
        ("f4.txt", "sales", dt.datetime(2024, 2, 2, 3), 0, "st2"),
        ("crm.csv", "customers", dt.datetime(2024, 1, 1), 10, "crm"),
    ]
    return spark.createDataFrame(rows, LINES), spark.createDataFrame(landed, LANDED)


def test_each_file_once_across_stops_and_reruns(spark, scratch):
    lines, landed = _inbox(spark)
    customers = customers_df(spark, [(1, "Ana"), (2, "Bia")])
    ingest = SalesIngest(spark, f"{scratch}/store")
    first = landed.where("landed_at < '2024-01-05'")
    assert ingest.run(first, lines, customers) == 1
    assert ingest.run(first, lines, customers) is None
    # A run stopped after writing its sales but before committing.
    read_sales(lines, keep=("file_name", "line_no")).write.mode("overwrite").parquet(f"{scratch}/store/sales/batch=2")
    assert ingest.sales().count() == 6
    assert ingest.run(landed, lines, customers, max_files=1) == 2
    assert ingest.run(landed, lines, customers) == 3
    assert ingest.run(landed, lines, customers) is None
    expected = read_sales(lines, keep=("file_name", "line_no"))
    assert as_tuples(ingest.sales().drop("batch")) == as_tuples(expected)
    assert ingest.quarantine("invalid").count() == 4


def test_incremental_reports_equal_full_recompute(spark, scratch):
    lines, landed = _inbox(spark)
    customers = customers_df(spark, [(1, "Ana"), (2, "Bia"), (2, "Bia")])
    ingest = SalesIngest(spark, f"{scratch}/store")
    reports = IncrementalReports(ingest)
    for cutoff in ("2024-01-02 12:00", "2024-01-05", "2024-03-01"):
        ingest.run(landed.where(f"landed_at < '{cutoff}'"), lines, customers)
        reports.update_customer_report(customers)
        reports.update_product_report()
        reports.update_product_report()
    valid = valid_sales(read_sales(lines))
    assert as_tuples(reports.customer_report()) == as_tuples(customer_summary(valid, customers))
    assert as_tuples(reports.product_report()) == as_tuples(product_summary(valid))
