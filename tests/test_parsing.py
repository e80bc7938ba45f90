import datetime as dt
from decimal import Decimal

import pytest

from tests.builders import lines_df, sale_line
from tillroll.functions.parsing import parse_amount, parse_birth_date, parse_date, parse_id
from tillroll.functions.search import id_matches
from tillroll.layout import Field
from tillroll.operators import clean_amounts, clean_dates, clean_ids, read_sales
from tillroll.sources import cut_fields


@pytest.fixture(scope="module")
def edge_lines():
    # Made-up sales lines, one per case; the trailing notes are ignored text.
    return [
        sale_line("0000000001", "0000000001", "0000000501", "000000010.00", "20240109", "  ok"),
        sale_line("0000000002", "         2", "0000000502", "000000084,85", "20240229", " nota"),
        sale_line("0000000003", "0000000002", "0000000501", "000000000045", "20230230"),
        sale_line("XXXXXXXXXX", "", "??????????", "        12.5", "2024-3-5"),
        sale_line("Nº00000005", "0000000099", "0000000503", "-00000012.00", "20241231", " promoção"),
        sale_line("0000000006", "0000000001", "0000000502", "   R$ 45,00 ", "20240110"),
        "0000000007000000000100000005",
        "",
        "SALE_ID   CUSTOMER  PRODUCT   AMOUNT      DATE    ",
        "EOF 000123",
        sale_line("0000000008", "+000000001", "0000000503", "      +12.00", "20240111"),
        sale_line("0000000009", "0000000001", "0000000503", "     .50    ", "20240112"),
        sale_line("0000000010", "0000000001", "0000000503", "    1,234.50", "20240113"),
        sale_line("0000000011", "0000000001", "0000000503", "       1.2.3", "20240114"),
        sale_line("0000000012", "0000000001", "0000000503", "000000000.00", "20240115"),
        sale_line("99999999999999999999", "1.5", "0000000503", "      49.46", "20240116"),
    ]


def test_cut_fields_counts_characters_and_keeps_spaces(spark, edge_lines):
    rows = cut_fields(lines_df(spark, edge_lines)).collect()
    assert len(rows) == len(edge_lines)
    assert rows[1]["customer_id"] == "         2"
    assert rows[4]["sale_id"] == "Nº00000005"
    assert rows[4]["customer_id"] == "0000000099"
    short = rows[6]
    assert (short.sale_id, short.customer_id, short.product_id, short.amount, short.sale_date) == (
        "0000000007", "0000000001", "00000005", "", "",
    )
    assert all(v == "" for v in rows[7])


def test_cut_fields_custom_layout(spark):
    layout = (Field("a", 1, 2), Field("b", 3, 3))
    row = cut_fields(lines_df(spark, ["12345678"]), layout).first()
    assert (row.a, row.b) == ("12", "345")


def test_clean_ids(spark, edge_lines):
    rows = clean_ids(cut_fields(lines_df(spark, edge_lines))).collect()
    assert (rows[0].sale_id, rows[0].customer_id, rows[0].product_id) == (1, 1, 501)
    assert rows[1].customer_id == 2
    assert (rows[3].sale_id, rows[3].customer_id, rows[3].product_id) == (None, None, None)
    assert rows[4].sale_id is None
    assert rows[10].customer_id == 1
    assert rows[15].sale_id == 9999999999 and rows[15].customer_id is None
    assert rows[0].amount == "000000010.00"


def test_ids_beyond_64_bits_are_null(spark):
    layout = (Field("sale_id", 1, 20),)
    lines = ["99999999999999999999", " 9223372036854775807", "-9223372036854775808"]
    got = [r.sale_id for r in clean_ids(cut_fields(lines_df(spark, lines), layout), ("sale_id",)).collect()]
    assert got == [None, 9223372036854775807, -9223372036854775808]


def test_clean_amounts(spark, edge_lines):
    amounts = [r.amount for r in clean_amounts(cut_fields(lines_df(spark, edge_lines))).collect()]
    assert amounts[0] == Decimal("10.00")
    assert amounts[1] == Decimal("84.85")
    assert amounts[2] == Decimal("45.00")
    assert amounts[4] == Decimal("-12.00")
    assert amounts[14] == Decimal("0.00")
    assert amounts[15] == Decimal("49.46")
    for i in (3, 5, 6, 7, 8, 9, 10, 11, 12, 13):
        assert amounts[i] is None, i


def test_clean_dates(spark, edge_lines):
    dates = [r.sale_date for r in clean_dates(cut_fields(lines_df(spark, edge_lines))).collect()]
    assert dates[0] == dt.date(2024, 1, 9)
    assert dates[1] == dt.date(2024, 2, 29)
    for i in (2, 3, 6, 7, 8, 9):
        assert dates[i] is None, i


def test_read_sales_keeps_every_line(spark, edge_lines):
    df = read_sales(lines_df(spark, edge_lines), keep=("line_no",))
    rows = df.collect()
    assert df.columns == ["line_no", "sale_id", "customer_id", "product_id", "amount", "sale_date"]
    assert len(rows) == len(edge_lines)
    assert rows[2].amount == Decimal("45.00") and rows[2].sale_date is None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsing_never_raises(spark, edge_lines, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert len(read_sales(lines_df(spark, edge_lines)).collect()) == len(edge_lines)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_line_ends_and_the_year_0_are_no_values(spark):
    row = spark.createDataFrame([("12\r", "00000101", "0000-01-01")], "number string, day string, birth string")
    found = row.select(parse_id("number"), parse_amount("number"), parse_date("day"), parse_birth_date("birth")).first()
    assert tuple(found) == (None, None, None, None)


def test_ids_are_searched_without_sign(spark):
    row = spark.createDataFrame([(-12,)], "id long")
    assert row.where(id_matches("id", "^12$")).count() == 1
    assert row.where(id_matches("id", "-")).count() == 0
