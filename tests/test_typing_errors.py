from tillroll.operators import mistyped_customer_ids


def test_neighbours_are_one_digit_or_one_swap_away(spark):
    # Made-up ids: 1234 and 77 are unknown.
    sales = [("a", 1234), ("a", 1234), ("b", 1234), ("a", 1243), ("b", 1243), ("c", 1243), ("a", 1235), ("a", 1235), ("b", 77), ("b", -3), ("b", None)]
    sales = spark.createDataFrame([(f"sales_{store}_20240101_x.txt", c) for store, c in sales], "file_name string, customer_id bigint")
    known = [1243, 1243, 1235, 1000001234, 2134, 1324, 4231, 1225, 12340, 123, None, 11234567890]
    customers = spark.createDataFrame([(c,) for c in known], "customer_id bigint")
    got = {(r.unknown_id, r.known_id): r.store_sales for r in mistyped_customer_ids(sales, customers).collect()}
    assert got == {(1234, 1243): 2, (1234, 1235): 2, (1234, 1000001234): 0, (1234, 2134): 0, (1234, 1324): 0}
