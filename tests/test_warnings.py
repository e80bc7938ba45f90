import logging
import os

from tests.builders import customers_df, sales_df
from tillroll.operators import quality_counts, warn_on_quality
from tillroll.sinks import write_quarantine


def test_quality_warnings_only_for_counts_above_zero(spark, caplog):
    customers = customers_df(spark, [(1, "Ana")])
    sales = sales_df(spark, [(1, 1, 501, "1.00", None), (2, 7, 501, "-1.00", None)])
    with caplog.at_level(logging.WARNING, logger="tillroll"):
        warn_on_quality(quality_counts(sales, customers).first())
    assert len(caplog.records) == 2
    caplog.clear()
    clean = sales_df(spark, [(1, 1, 501, "1.00", None)])
    with caplog.at_level(logging.WARNING, logger="tillroll"):
        warn_on_quality(quality_counts(clean, customers).first())
    assert caplog.records == []


def test_quarantine_write_warns_with_counts(spark, caplog, scratch):
    customers = customers_df(spark, [(1, "Ana")])
    sales = sales_df(spark, [(1, 9, 501, "1.00", None), (2, 9, 501, "1.00", None)])
    with caplog.at_level(logging.WARNING, logger="tillroll"):
        write_quarantine(sales, customers, f"{scratch}/q", "csv")
    assert [r.getMessage().split()[0] for r in caplog.records] == ["2"]
