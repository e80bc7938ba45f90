"""The physical plans have the shape the jobs are designed for."""

import os

import pytest

from tillroll.operators.quality import orphan_sales
from tillroll.plans import warehouse as w


@pytest.fixture(scope="module")
def sf_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _executed(df) -> str:
    """The executed plan; with adaptive execution, only its final form."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


JOBS = [
    w.fixed_width_fields, w.sales_with_clean_ids, w.accepted_sales, w.unknown_customer_sales,
    w.customer_report, w.product_report, w.sales_quality_by_file, w.field_parse_quality, w.kpis,
    w.product_revenue_share, w.best_customers, w.repeated_customer_keys, w.customer_report_latest,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_the_data_path(spark, sf_dir, job):
    plan = _executed(job(spark, sf_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_top_n_is_one_step(spark, sf_dir):
    assert "TakeOrderedAndProject" in _executed(w.best_customers(spark, sf_dir))


def test_sales_are_combined_before_the_customer_join(spark, sf_dir):
    lines = _optimized(w.customer_report(spark, sf_dir)).splitlines()
    join = next(i for i, line in enumerate(lines) if "Join LeftOuter" in line)
    assert "Aggregate" in lines[join + 1]


def test_quality_counts_scan_the_sales_once(spark, sf_dir):
    from tillroll.operators import quality_counts

    plan = _executed(quality_counts(w.sales(spark, sf_dir), w.customers(spark, sf_dir)))
    assert sum("sale_text.parquet" in line and "Scan" in line for line in plan.splitlines()) == 1


def test_share_has_no_single_task_window(spark, sf_dir):
    assert "Window" not in _executed(w.product_revenue_share(spark, sf_dir))


def test_customer_columns_are_pruned(spark, sf_dir):
    plan = _executed(w.repeated_customer_keys(spark, sf_dir))
    scan = next(line for line in plan.splitlines() if "customer_export" in line)
    assert "row_no" not in scan.split("ReadSchema")[-1]


def test_a_hot_customer_is_split_in_the_orphan_join(spark, scratch):
    sales = spark.range(200_000).selectExpr("id AS sale_id", "IF(id % 2 = 0, 1, id) AS customer_id", "repeat('x', 20) AS note")
    sales.repartition(8).write.parquet(f"{scratch}/sales")
    spark.range(100_000).selectExpr("id AS customer_id").write.parquet(f"{scratch}/customers")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = orphan_sales(spark.read.parquet(f"{scratch}/sales"), spark.read.parquet(f"{scratch}/customers"))
        assert len(found.collect()) == 50_000
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
