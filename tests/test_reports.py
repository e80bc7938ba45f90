from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tests.builders import as_tuples, customers_df, sales_df
from tillroll.layout import CUSTOMER_REPORT_SCHEMA, PRODUCT_REPORT_SCHEMA
from tillroll.operators import (
    customer_summary,
    customer_summary_latest,
    enrich_sales,
    invalid_sales,
    orphan_invalid_sales,
    orphan_sales,
    overall_kpis,
    product_share,
    product_summary,
    quality_counts,
    search_customers,
    search_products,
    sort_product_report,
    sort_report,
    top_customers,
    top_products,
    union_parts,
    valid_sales,
)

D = Decimal


@pytest.fixture(scope="module")
def sales(spark):
    return sales_df(
        spark,
        [
            (1, 1, 501, "10.00", None),
            (2, 1, 502, "25.05", None),
            (3, 2, 501, "30.00", None),
            (4, 3, 503, "30.00", None),
            (None, 1, 501, "5.00", None),  # no sale id: adds to the total only
            (6, 99, 502, "7.00", None),  # orphan, valid
            (7, None, 503, "3.00", None),  # no customer
            (8, 99, 501, "-1.00", None),  # orphan and invalid
            (9, 2, 501, "0.00", None),
            (10, 2, 502, None, None),
            (None, 98, None, "2.00", None),
        ],
    )


@pytest.fixture(scope="module")
def customers(spark):
    # Made-up customers: 2 and 3 share a name; key 4 has no sales.
    return customers_df(spark, [(1, "Élio Prado"), (2, "Nina Vale"), (3, "Nina Vale"), (4, "Otto Reis")])


def test_valid_and_invalid_split_the_sales(spark, sales):
    valid, invalid = valid_sales(sales).count(), invalid_sales(sales).count()
    assert (valid, invalid) == (8, 3)
    assert valid + invalid == sales.count()


def test_orphans_include_null_keys_and_invalid_rows(spark, sales, customers):
    got = sorted(r.sale_id or 0 for r in orphan_sales(sales, customers).collect())
    assert got == [0, 6, 7, 8]
    assert [r.sale_id for r in orphan_invalid_sales(sales, customers).collect()] == [8]


def test_orphans_not_multiplied_by_repeated_keys(spark, sales, customers):
    doubled = customers.unionByName(customers)
    assert orphan_sales(sales, doubled).count() == 4
    row = quality_counts(sales, doubled).first()
    assert (row.orphan_count, row.invalid_count) == (4, 3)


def test_customer_summary(spark, sales, customers):
    got = as_tuples(customer_summary(valid_sales(sales), customers))
    assert got == as_tuples(
        spark.createDataFrame(
            [
                (1, "Élio Prado", D("40.05"), 2, D("20.03")),
                (2, "Nina Vale", D("30.00"), 1, D("30.00")),
                (3, "Nina Vale", D("30.00"), 1, D("30.00")),
                (99, None, D("7.00"), 1, D("7.00")),
                (None, None, D("3.00"), 1, D("3.00")),
                (98, None, D("2.00"), 0, None),
            ],
            CUSTOMER_REPORT_SCHEMA,
        )
    )


def test_customer_summary_equals_grouped_enriched_sales(spark, sales, customers):
    from pyspark.sql import functions as F

    enriched = enrich_sales(valid_sales(sales), customers.unionByName(customers.where("customer_id = 2")))
    direct = enriched.groupBy("customer_id", "name").agg(
        F.sum("amount").cast("decimal(20,2)").alias("t"), F.count("sale_id").alias("n")
    )
    summary = customer_summary(valid_sales(sales), customers.unionByName(customers.where("customer_id = 2")))
    assert as_tuples(direct) == as_tuples(summary.select("customer_id", "name", "total_amount", "sale_count"))


def test_repeated_key_multiplies_customer_report_not_product_report(spark, sales, customers):
    doubled = customers.unionByName(customers.where("customer_id = 2"))
    row = customer_summary(valid_sales(sales), doubled).where("customer_id = 2").first()
    assert (row.total_amount, row.sale_count) == (D("60.00"), 2)
    assert as_tuples(product_summary(valid_sales(sales))) == as_tuples(product_summary(valid_sales(sales)))
    kpi = overall_kpis(customer_summary(valid_sales(sales), doubled)).first()
    assert kpi.total_amount == D("142.05")


def test_two_spellings_give_two_rows(spark, sales):
    # Made-up export: one key written with two spellings.
    spelled = customers_df(spark, [(2, "Nina Vale"), (2, "NINA VALE")])
    rows = customer_summary(valid_sales(sales), spelled).where("customer_id = 2").collect()
    assert sorted((r.name, r.total_amount) for r in rows) == [("NINA VALE", D("30.00")), ("Nina Vale", D("30.00"))]


def test_product_summary(spark, sales):
    got = as_tuples(product_summary(valid_sales(sales)))
    assert got == as_tuples(
        spark.createDataFrame(
            [
                (501, D("45.00"), 2, D("22.50")),
                (503, D("33.00"), 2, D("16.50")),
                (502, D("32.05"), 2, D("16.03")),
                (None, D("2.00"), 0, None),
            ],
            PRODUCT_REPORT_SCHEMA,
        )
    )


def test_half_up_in_reports_and_half_even_in_kpis(spark, customers):
    sales = sales_df(spark, [(1, 1, 501, "0.10", None), (2, 1, 501, "0.15", None)])
    report = customer_summary(valid_sales(sales), customers)
    assert report.first().avg_ticket == D("0.13")
    assert overall_kpis(report).first().avg_ticket == D("0.12")


def test_kpis_of_empty_report(spark):
    empty = spark.createDataFrame([], CUSTOMER_REPORT_SCHEMA)
    assert tuple(overall_kpis(empty).first()) == (D("0.00"), 0, D("0.00"))


def test_sort_orders_ties_by_keys_nulls_last(spark, sales, customers):
    ordered = sort_report(customer_summary(valid_sales(sales), customers)).collect()
    assert [(r.customer_id, r.name) for r in ordered] == [
        (1, "Élio Prado"), (2, "Nina Vale"), (3, "Nina Vale"), (99, None), (None, None), (98, None),
    ]
    products = [r.product_id for r in sort_product_report(product_summary(valid_sales(sales))).collect()]
    assert products == [501, 503, 502, None]


def test_top_n_cuts_ties_by_order(spark, sales, customers):
    top = top_customers(customer_summary(valid_sales(sales), customers), n=2).collect()
    assert [r.customer_id for r in top] == [1, 2]
    assert [r.product_id for r in top_products(product_summary(valid_sales(sales)), n=1).collect()] == [501]


def test_search_customers_folds_case_not_accents(spark):
    # Made-up names, one written in decomposed Unicode form.
    report = spark.createDataFrame(
        [(1, "Élio Prado", D("1.00"), 1, D("1.00")), (2, "elio reis", D("1.00"), 1, D("1.00")),
         (3, "Élio Nfd", D("1.00"), 1, D("1.00")), (4, None, D("1.00"), 1, D("1.00")),
         (5, "Cliente Balcão", D("1.00"), 1, D("1.00")), (6, "çumoira", D("1.00"), 1, D("1.00"))],
        CUSTOMER_REPORT_SCHEMA,
    )
    ids = lambda p: sorted(r.customer_id for r in search_customers(report, p).collect())
    assert ids("élio") == [1]
    assert ids("elio") == [2]
    assert ids("^ç|balc") == [5, 6]
    assert ids("") == [1, 2, 3, 4, 5, 6]
    with pytest.raises((PySparkException, Py4JJavaError)):
        search_customers(report, "(").collect()


def test_search_products_is_text_search(spark):
    report = spark.createDataFrame(
        [(1001012, D("1.00"), 1, D("1.00")), (501, D("1.00"), 1, D("1.00")), (None, D("1.00"), 1, D("1.00"))],
        PRODUCT_REPORT_SCHEMA,
    )
    assert [r.product_id for r in search_products(report, "01").collect()] == [1001012, 501]
    assert search_products(report, "").count() == 3


def test_product_share(spark, sales):
    products = product_summary(valid_sales(sales))
    shares = {r.product_id: r.share_pct for r in product_share(products).collect()}
    assert shares == {501: 40.2, 503: 29.5, 502: 28.6, None: 1.8}
    kept = {r.product_id: r.share_pct for r in product_share(products, "0[12]", 4).collect()}
    assert kept == {501: 58.4036, 502: 41.5964}
    assert product_share(products, "nothing").count() == 0


def test_customer_summary_latest_counts_each_sale_once(spark, sales):
    current = customers_df(spark, [(1, "Élio Prado"), (2, "Nina Vale")])
    report = customer_summary_latest(valid_sales(sales), current)
    total = sum(r.total_amount for r in report.collect())
    assert total == sum(r.amount for r in valid_sales(sales).collect())
    assert report.where("customer_id = 3").first().name is None


def test_union_parts(spark, sales, customers):
    a = customer_summary(valid_sales(sales), customers)
    b = product_summary(valid_sales(sales))
    both = union_parts(a, b, a)
    assert both.count() == 2 * a.count() + b.count()
    assert set(both.columns) == set(a.columns) | {"product_id"}


def test_group_upserts_match_null_keys(spark):
    from tillroll.operators.reports import add_to_groups, replace_groups

    stored = spark.createDataFrame(
        [(1, "Ana", D("10.00"), 2, D("5.00")), (None, None, D("3.00"), 1, D("3.00")), (2, None, D("1.00"), 0, None)],
        CUSTOMER_REPORT_SCHEMA,
    )
    delta = spark.createDataFrame(
        [(None, None, D("2.00"), 1, D("2.00")), (2, None, D("1.00"), 1, D("1.00")), (3, "Caio", D("4.00"), 1, D("4.00"))],
        CUSTOMER_REPORT_SCHEMA,
    )
    added = as_tuples(add_to_groups(stored, delta, ("customer_id", "name")))
    assert added == as_tuples(spark.createDataFrame(
        [(1, "Ana", D("10.00"), 2, D("5.00")), (None, None, D("5.00"), 2, D("2.50")),
         (2, None, D("2.00"), 1, D("2.00")), (3, "Caio", D("4.00"), 1, D("4.00"))],
        CUSTOMER_REPORT_SCHEMA,
    ))
    replaced = as_tuples(replace_groups(stored, delta, ("customer_id", "name")))
    assert replaced == as_tuples(stored.where("customer_id = 1").unionByName(delta))


def test_results_do_not_depend_on_partitioning(spark, sales, customers):
    base = as_tuples(customer_summary(valid_sales(sales), customers))
    for n in (1, 3, 7):
        spread = sales.repartition(n, "product_id")
        assert as_tuples(customer_summary(valid_sales(spread), customers.repartition(n))) == base
        assert as_tuples(product_summary(valid_sales(spread))) == as_tuples(product_summary(valid_sales(sales)))


def test_report_totals_agree_when_keys_are_unique(spark, sales, customers):
    valid = valid_sales(sales)
    by_customer = sum(r.total_amount for r in customer_summary(valid, customers).collect())
    by_product = sum(r.total_amount for r in product_summary(valid).collect())
    assert by_customer == by_product == overall_kpis(customer_summary(valid, customers)).first().total_amount
