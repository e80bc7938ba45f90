import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.builders import as_tuples, customers_df, sale_line, sales_df
from tillroll.layout import CUSTOMER_REPORT_SCHEMA, PRODUCT_REPORT_SCHEMA, SALES_SCHEMA
from tillroll.operators import read_sales
from tillroll.plans.etl import run_sales_etl
from tillroll.sinks import write_quarantine, write_report
from tillroll.sources import number_lines, read_customer_csv, read_report, scan_sales_text

D = Decimal


@pytest.fixture(scope="module")
def odd_report(spark):
    # Made-up names that are hard to round-trip through CSV.
    rows = [
        (1, "Dedenho, Bemolin", D("10.00"), 1, D("10.00")),
        (2, 'Níroira "Lerú" Lerúnda', D("20.00"), 2, D("10.00")),
        (3, "  leading and trailing  ", D("3.00"), 1, D("3.00")),
        (4, "CLIENTE BALCÃO", D("4.00"), 1, D("4.00")),
        (5, "Célia decomposed", D("5.00"), 1, D("5.00")),
        (6, None, D("6.00"), 0, None),
        (8, "line\nbreak, \r\nanother", D("8.00"), 1, D("8.00")),
        (None, "no key", D("7.00"), 1, D("7.00")),
    ]
    return spark.createDataFrame(rows, CUSTOMER_REPORT_SCHEMA)


def test_csv_round_trip_keeps_strings(spark, odd_report, scratch):
    folder = f"{scratch}/report"
    write_report(odd_report, folder, "CSV")
    parts = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert parts
    with open(f"{folder}/{parts[0]}", encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n") == "customer_id,name,total_amount,sale_count,avg_ticket"
    back = read_report(spark, folder, "csv", CUSTOMER_REPORT_SCHEMA)
    assert as_tuples(back) == as_tuples(odd_report)


def test_single_file_and_save_modes(spark, odd_report, scratch):
    folder = f"{scratch}/one"
    write_report(odd_report, folder, "csv", single_file=True)
    assert len([f for f in os.listdir(folder) if f.endswith(".csv")]) == 1
    write_report(odd_report, folder, "csv", mode="Ignore")
    assert read_report(spark, folder).count() == odd_report.count()
    write_report(odd_report, folder, "csv", mode="append")
    assert read_report(spark, folder).count() == 2 * odd_report.count()
    with pytest.raises(PySparkException):
        write_report(odd_report, folder, "csv", mode="error")
    write_report(odd_report, folder, "csv")
    assert read_report(spark, folder).count() == odd_report.count()


def test_parquet_round_trip_and_unknown_format(spark, scratch):
    products = spark.createDataFrame(
        [(501, D("1.00"), 1, D("1.00")), (None, D("2.00"), 0, None)], PRODUCT_REPORT_SCHEMA
    )
    folder = f"{scratch}/products"
    write_report(products, folder, "PARQUET")
    back = read_report(spark, folder, "parquet", PRODUCT_REPORT_SCHEMA)
    assert back.schema == products.schema
    assert as_tuples(back) == as_tuples(products)
    with pytest.raises(ValueError):
        write_report(products, f"{scratch}/x", "json")


def test_read_report_missing_folder(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_report(spark, f"{scratch}/absent")
    empty = read_report(spark, f"{scratch}/absent", missing_ok=True)
    assert empty.count() == 0 and empty.columns[0] == "customer_id"


def test_read_report_reads_only_data_files(spark, odd_report, scratch):
    folder = f"{scratch}/with-notes"
    write_report(odd_report, folder, "csv")
    with open(f"{folder}/README.txt", "w") as fh:
        fh.write("not a report\n")
    assert read_report(spark, folder).count() == odd_report.count()


def test_customer_csv_binds_columns_by_header(spark, scratch):
    folder = f"{scratch}/exports"
    os.makedirs(folder)
    # Made-up CRM exports; the second file has its columns in another order.
    with open(f"{folder}/crm_a.csv", "w", encoding="utf-8") as fh:
        fh.write("customer_id,name,birth_date,email\n")
        fh.write('1,"Prado, Élio",1979-02-11,elio@example.org\n')
        fh.write("2,Nina Vale,04/06/1993,\n")
        fh.write(",  Sem Chave ,1985-02-30,SEM-EMAIL\n")
    with open(f"{folder}/crm_b.csv", "w", encoding="utf-8") as fh:
        fh.write("email,birth_date,customer_id,name\n")
        fh.write('otto@example.org,1968-09-30,4,"Otto ""O"" Reis"\n')
        fh.write("otto@example.org,1968-09-30,4,\"Otto \"\"O\"\" Reis\"\n")
    got = as_tuples(read_customer_csv(spark, folder).select("customer_id", "name", "birth_date", "email"))
    assert got == sorted(
        [
            (1, "Prado, Élio", dt.date(1979, 2, 11), "elio@example.org"),
            (2, "Nina Vale", None, None),
            (None, "  Sem Chave ", None, "SEM-EMAIL"),
            (4, 'Otto "O" Reis', dt.date(1968, 9, 30), "otto@example.org"),
            (4, 'Otto "O" Reis', dt.date(1968, 9, 30), "otto@example.org"),
        ],
        key=lambda r: tuple((v is None, str(v)) for v in r),
    )


def test_line_numbers_survive_block_splits(spark, scratch):
    folder = f"{scratch}/inbox"
    os.makedirs(folder)
    expected = []
    for f in range(3):
        lines = [sale_line(str(f * 1000 + i).zfill(10), "1", "501", "1.00", "20240101", "x" * (i % 7))
                 for i in range(400)]
        lines[5] = ""
        with open(f"{folder}/sales_{f}.txt", "w", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in lines))
        expected += [(f"sales_{f}.txt", i + 1, line) for i, line in enumerate(lines)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        scanned = number_lines(spark, folder)
        assert scanned.rdd.getNumPartitions() > 3
        got = sorted(tuple(r) for r in scanned.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == sorted(expected)


def test_scan_keeps_carriage_returns_inside_lines(spark, scratch):
    path = f"{scratch}/cr.txt"
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("a\rb\nc\n")
    assert [r.line for r in scan_sales_text(spark, path).collect()] == ["a\rb", "c"]


def _write_sales_file(path, lines):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))


def test_quarantine_overwrites_even_when_clean(spark, scratch):
    customers = customers_df(spark, [(1, "Ana")])
    bad = sales_df(spark, [(1, 2, 501, "-1.00", None), (2, 1, 501, "1.00", None)])
    root = f"{scratch}/q"
    counts = write_quarantine(bad, customers, root, "parquet")
    assert counts == {"orphan": 1, "invalid": 1}
    clean = sales_df(spark, [(2, 1, 501, "1.00", None)])
    assert write_quarantine(clean, customers, root, "parquet") == {"orphan": 0, "invalid": 0}
    for folder in ("orphan_sales", "invalid_sales"):
        assert read_report(spark, f"{root}/{folder}", "parquet", SALES_SCHEMA).count() == 0


def test_etl_run_end_to_end(spark, scratch, monkeypatch):
    def no_shared_folder(spark):
        raise RuntimeError("the batch job needs no shared folder besides its output")

    monkeypatch.setattr("tillroll.session.shared_root", no_shared_folder)
    os.makedirs(f"{scratch}/in")
    _write_sales_file(
        f"{scratch}/in/sales.txt",
        [
            "SALE_ID   CUSTOMER  PRODUCT   AMOUNT      DATE    ",
            sale_line("0000000001", "0000000001", "0000000501", "000000010.00", "20240109"),
            sale_line("0000000002", "0000000002", "0000000501", "000000005,50", "20240110"),
            sale_line("0000000003", "0000000009", "0000000502", "-00000001.00", "20240111"),
            "EOF 000003",
        ],
    )
    with open(f"{scratch}/in/customers.csv", "w", encoding="utf-8") as fh:
        # Made-up customers.
        fh.write("customer_id,name,birth_date,email\n1,Ana,1990-01-01,ana@example.org\n2,Bia,,\n")
    out = f"{scratch}/out"
    result = run_sales_etl(spark, f"{scratch}/in/customers.csv", f"{scratch}/in/sales.txt", out, "csv")
    assert (result.orphan_count, result.invalid_count) == (3, 3)
    assert sorted(os.listdir(out)) == ["customer_report", "product_report", "quarantine"]
    customers = read_report(spark, result.customer_report, "csv", CUSTOMER_REPORT_SCHEMA).collect()
    assert [(r.customer_id, r.total_amount) for r in customers] == [(1, D("10.00")), (2, D("5.50"))]
    products = read_report(spark, result.product_report, "csv", PRODUCT_REPORT_SCHEMA).collect()
    assert [(r.product_id, r.sale_count) for r in products] == [(501, 2)]
    with pytest.raises(FileNotFoundError):
        run_sales_etl(spark, f"{scratch}/in/missing.csv", f"{scratch}/in/sales.txt", out)
    with pytest.raises(ValueError):
        run_sales_etl(spark, f"{scratch}/in/customers.csv", f"{scratch}/in/sales.txt", out, "xlsx")


def test_text_scan_parses_like_table_lines(spark, scratch):
    lines = [sale_line("0000000001", "0000000001", "0000000501", "000000010.00", "20240109"), "", "EOF 1"]
    _write_sales_file(f"{scratch}/s.txt", lines)
    from_file = read_sales(scan_sales_text(spark, f"{scratch}/s.txt"))
    from_rows = read_sales(spark.createDataFrame([(line,) for line in lines], "line string"))
    assert as_tuples(from_file) == as_tuples(from_rows)


def test_dashboard_views_from_saved_reports_equal_direct_views(spark, scratch):
    from tests.builders import customers_df as _customers
    from tillroll.operators import (
        customer_summary, overall_kpis, product_share, product_summary, search_customers,
        search_products, top_customers, top_products, valid_sales,
    )
    from tillroll.plans.dashboard import refresh_dashboard

    # Made-up sales and customers.
    sales = sales_df(spark, [(1, 1, 501, "10.00", None), (2, 2, 502, "5.55", None), (3, 3, 1001012, "7.00", None),
                             (4, 9, 501, "1.00", None), (None, 2, None, "2.00", None)])
    customers = _customers(spark, [(1, "Élio Prado"), (2, "elio, o \"segundo\""), (3, "Otto")])
    valid = valid_sales(sales)
    c_report, p_report = customer_summary(valid, customers), product_summary(valid)
    write_report(c_report, f"{scratch}/c", "csv")
    write_report(p_report, f"{scratch}/p", "csv")
    views = refresh_dashboard(spark, f"{scratch}/c", f"{scratch}/p", "csv", customer_search="ÉLIO|elio",
                              product_search="01", n=2, share_scale=2)
    assert as_tuples(views.customers) == as_tuples(search_customers(c_report, "ÉLIO|elio"))
    assert as_tuples(views.top_customers, order=False) == as_tuples(top_customers(c_report, "ÉLIO|elio", 2), order=False)
    assert as_tuples(views.products) == as_tuples(search_products(p_report, "01"))
    assert as_tuples(views.top_products, order=False) == as_tuples(top_products(p_report, "01", 2), order=False)
    assert as_tuples(views.product_share) == as_tuples(product_share(p_report, "01", 2))
    assert as_tuples(views.kpis) == as_tuples(overall_kpis(c_report))
    table = views.as_table()
    assert table.count() == sum(v.count() for v in (views.customers, views.top_customers, views.products,
                                                   views.top_products, views.product_share, views.kpis))


def test_customer_csv_multi_line_values(spark, scratch):
    folder = f"{scratch}/multi"
    os.makedirs(folder)
    # Made-up export with a quoted name that spans two lines.
    with open(f"{folder}/crm.csv", "w", encoding="utf-8") as fh:
        fh.write('name,customer_id,email,birth_date\n"Ana\nMaria",1,ana@example.org,1990-01-01\nBia,2,,\n')
    rows = read_customer_csv(spark, folder, multi_line=True).select("customer_id", "name").collect()
    assert sorted((r.customer_id, r.name) for r in rows) == [(1, "Ana\nMaria"), (2, "Bia")]


def test_etl_run_on_compact_files_with_portuguese_headers(spark, scratch):
    from tillroll.layout import COMPACT_SALES_LAYOUT, PORTUGUESE_CUSTOMER_HEADERS

    os.makedirs(f"{scratch}/in")
    # Made-up compact sales lines (31 characters plus a note) and customers.
    _write_sales_file(f"{scratch}/in/vendas.txt", [
        "000010000110001" + "00250.00" + "20230401",
        "000020000210002" + "00120,50" + "20230402" + " nota",
        "000030000310001" + "-0010.00" + "20230403",
    ])
    with open(f"{scratch}/in/clientes.csv", "w", encoding="utf-8") as fh:
        fh.write("cliente_id,nome,data_nascimento,email\n1,Ana Souza,1990-01-01,ana@example.org\n2,Bia Lima,1985-05-05,bia@example.org\n")
    result = run_sales_etl(spark, f"{scratch}/in/clientes.csv", f"{scratch}/in/vendas.txt", f"{scratch}/out",
                           layout=COMPACT_SALES_LAYOUT, customer_headers=PORTUGUESE_CUSTOMER_HEADERS)
    assert (result.orphan_count, result.invalid_count) == (1, 1)
    rows = read_report(spark, result.customer_report).collect()
    assert [(r.customer_id, r.name, r.total_amount) for r in rows] == [(1, "Ana Souza", D("250.00")), (2, "Bia Lima", D("120.50"))]


def test_customer_csv_with_other_headers(spark, scratch):
    folder = f"{scratch}/more"
    os.makedirs(folder)
    # Made-up exports: more columns in front and behind, other letter case, an empty file.
    files = {
        "crm a.csv": "phone,customer_id,name,birth_date,email\n555,1,Ana,1990-01-01,ana@example.org\n",
        "crm_[b].csv": "Name,Customer_ID,Birth_Date,EMAIL,segment\nBia,2,,,gold\n",
        "crm_c.csv": "",
    }
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
            fh.write(text)
    rows = read_customer_csv(spark, folder).orderBy("customer_id").collect()
    assert [(r.customer_id, r.name, r.email, r.phone, r.segment, r.file_name) for r in rows] == [
        (1, "Ana", "ana@example.org", "555", None, rows[0].file_name),
        (2, "Bia", None, None, "gold", rows[1].file_name),
    ]
    assert read_customer_csv(spark, f"{folder}/crm_c.csv").count() == 0
    with open(f"{folder}/crm_d.csv", "w", encoding="utf-8") as fh:
        fh.write("customer_id,name,email\n3,Caio,\n")
    rows = read_customer_csv(spark, folder).where("customer_id = 3").collect()
    assert [(r.name, r.birth_date, r.email) for r in rows] == [("Caio", None, None)]
    with open(f"{scratch}/crm_e.csv", "w", encoding="utf-8") as fh:
        fh.write("CUSTOMER_ID,Name\n4,Davi\n")
    assert [(r.name, r.birth_date, r.email) for r in read_customer_csv(spark, f"{scratch}/crm_e.csv").collect()] == [("Davi", None, None)]
    with open(f"{folder}/crm_f.csv", "w", encoding="utf-8") as fh:
        fh.write("customer_id,birth_date,email\n5,1990-01-01,\n")
    with pytest.raises(ValueError, match="crm_f.csv has no column for name"):
        read_customer_csv(spark, folder)


def test_malformed_report_row_raises(spark, odd_report, scratch):
    write_report(odd_report, f"{scratch}/bad", "csv", single_file=True)
    part = next(f for f in os.listdir(f"{scratch}/bad") if f.endswith(".csv"))
    os.makedirs(f"{scratch}/changed")
    with open(f"{scratch}/bad/{part}", encoding="utf-8", newline="") as fh, \
            open(f"{scratch}/changed/{part}", "w", encoding="utf-8", newline="") as out:
        out.write(fh.read() + "ten,Ana,1.00,1,1.00\n")  # corrupted for the test
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_report(spark, f"{scratch}/changed").collect()


def test_dashboard_reports_a_missing_report(spark, scratch):
    from tillroll.plans.dashboard import refresh_dashboard

    with pytest.raises(FileNotFoundError):
        refresh_dashboard(spark, f"{scratch}/none", f"{scratch}/none")
    assert refresh_dashboard(spark, f"{scratch}/none", f"{scratch}/none", missing_ok=True).customers.count() == 0
