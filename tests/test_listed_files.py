"""Sales files that are listed first and then read from the list."""

import gzip
from pathlib import Path

import pytest

from tests.builders import as_tuples, sale_line
from tillroll.plans.etl import run_sales_etl
from tillroll.sources import list_files, listed_files, number_lines, read_listed_files

# made-up contents with every kind of line end
CONTENTS = ["", "\n", "a", "a\n", "a\r\nb\n\n", "\n\nção\n b ", "﻿a\n﻿b", "\n".join("abcdefghij")]


@pytest.mark.parametrize("piece", [3, 7, 1 << 20])
def test_listed_files_have_the_lines_of_a_text_scan(spark, scratch, monkeypatch, piece):
    monkeypatch.setattr(listed_files, "PIECE_BYTES", piece)
    for number, content in enumerate(CONTENTS):
        folder = Path(scratch, "inbox", f"day {number % 3}")
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"{number}.txt").write_bytes(content.encode())
    (folder / "_hidden").write_text("x")
    (folder / "packed.txt.gz").write_bytes(gzip.compress(b"a\nb"))
    Path(scratch, "inbox", "alone.txt").write_text("c\n")
    found = read_listed_files(list_files(spark, f"{scratch}/inbox/*"))
    assert found.schema.simpleString() == "struct<file_name:string,line_no:int,line:string>"
    assert as_tuples(found) == as_tuples(number_lines(spark, f"{scratch}/inbox/*"))
    assert found.count() == 25


def test_a_written_list_has_a_file_for_each_core_at_most(spark, scratch):
    for number in range(200):
        folder = Path(scratch, "inbox", str(number))
        folder.mkdir(parents=True)
        (folder / f"{number}.txt").write_text("a")
    list_files(spark, f"{scratch}/inbox/*").write.parquet(f"{scratch}/list")
    assert len(list(Path(scratch, "list").glob("*.parquet"))) <= spark.sparkContext.defaultParallelism
    assert spark.read.parquet(f"{scratch}/list").count() == 200


def test_listing_a_missing_path_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        list_files(spark, f"{scratch}/none/*")


def _land(spark, scratch, wave, lines):
    """Made-up sales files of one line each, and the list of them."""
    folder = Path(scratch, "inbox", wave)
    folder.mkdir(parents=True)
    for number, line in enumerate(lines):
        (folder / f"{wave}-{number}.txt").write_text(line + "\n")
    list_files(spark, str(folder)).write.mode("append").parquet(f"{scratch}/listings")


def test_batch_run_over_small_files_gives_the_same_reports(spark, scratch):
    Path(scratch, "customers.csv").write_text("customer_id,name,birth_date,email\n1,Ana,,\n")
    sale = sale_line("1", "1", "501", "2.50", "20240101")
    _land(spark, scratch, "day", [sale, sale, sale_line("2", "9", "502", "-1.00", "20240101")])
    runs = [
        run_sales_etl(spark, f"{scratch}/customers.csv", f"{scratch}/inbox/*", f"{scratch}/out-{small}", "parquet", small_files=small)
        for small in (False, True)
    ]
    assert [(run.orphan_count, run.invalid_count) for run in runs] == [(1, 1), (1, 1)]
    for report in ("customer_report", "product_report"):
        text, listed = (as_tuples(spark.read.parquet(getattr(run, report))) for run in runs)
        assert text == listed and len(text) == 1
