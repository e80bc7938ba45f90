import datetime as dt

from tests.builders import customers_df, lines_df, sale_line
from tillroll.operators import quality_counts_by_file, read_sales, sales_parse_quality

LANDED = "file_name string, feed string, landed_at timestamp, size_bytes bigint, sender string"


def test_quality_counts_by_file_lists_empty_files(spark):
    lines = lines_df(spark, [sale_line("1", "1", "501", "1.00", "20240101"), sale_line("2", "7", "501", "0.00", "20240101"), ""], "a.txt")
    parsed = read_sales(lines, keep=("file_name",))
    landed = spark.createDataFrame(
        [("a.txt", "sales", dt.datetime(2024, 1, 2), 10, None), ("empty.txt", "sales", dt.datetime(2024, 1, 2), 0, None),
         ("crm.csv", "customers", dt.datetime(2024, 1, 2), 10, "crm")],
        LANDED,
    )
    got = {tuple(r) for r in quality_counts_by_file(parsed, customers_df(spark, [(1, "Ana")]), landed).collect()}
    assert got == {("a.txt", 3, 2, 2), ("empty.txt", 0, 0, 0)}


def test_sales_parse_quality(spark):
    lines = lines_df(spark, [
        sale_line("1", "", "501", "1.2.3", "20240101"),
        sale_line("XXXXXXXXXX", "1", "??????????", "1.00", "20230230"),
        "",
    ])
    got = {r.field: (r.rows, r.blank_count, r.null_count) for r in sales_parse_quality(lines).collect()}
    assert got == {
        "sale_id": (3, 1, 2),
        "customer_id": (3, 2, 2),
        "product_id": (3, 1, 2),
        "amount": (3, 1, 2),
        "sale_date": (3, 1, 2),
    }
