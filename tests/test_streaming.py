import os
from pathlib import Path

import pytest

from tests.builders import customers_df, sale_line
from tillroll.streaming.sources import sales_stream

FILES = {
    # Made-up sales files landing in two waves.
    "a.txt": [sale_line("1", "1", "501", "10.00", "20240101"), sale_line("2", "2", "502", "-3.00", "20240101"), ""],
    "b.txt": [sale_line("3", "9", "501", "5,00", "20240102"), "EOF 000001"],
    "c.txt": [sale_line("4", "1", "503", "0.15", "20231101"), sale_line("", "2", "503", "0.10", "20240103")],
}


def _land(inbox, names, stamp):
    os.makedirs(inbox, exist_ok=True)
    for name in names:
        path = f"{inbox}/{name}"
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in FILES[name]))
        os.utime(path, (stamp, stamp))
        stamp += 1


def _run_in_waves(inbox, start):
    _land(inbox, ["a.txt"], 1_700_000_000)
    for q in _as_list(start()):
        q.awaitTermination()
    _land(inbox, ["b.txt", "c.txt"], 1_700_100_000)
    for q in _as_list(start()):
        q.awaitTermination()
    for q in _as_list(start()):
        q.awaitTermination()


def _as_list(q):
    return q if isinstance(q, list) else [q]


@pytest.fixture
def customers(spark):
    return customers_df(spark, [(1, "Ana"), (2, "Bia"), (2, "Bia")])


def test_small_files_read_whole_give_the_lines_of_a_text_scan(spark, scratch):
    inbox = Path(scratch, "inbox")
    inbox.mkdir()
    # made-up contents with every kind of line end
    contents = ["", "\n", "a", "a\n", "a\r\nb\n\n", "\n\nção\n b ", "\ufeffa\n\ufeffb"]
    for number, content in enumerate(contents):
        (inbox / f"{number}.txt").write_bytes(content.encode())
    found = []
    for small in (False, True):
        stream = sales_stream(spark, str(inbox), 2, small_files=small)
        out = f"{scratch}/out-{small}"
        query = stream.writeStream.format("parquet").option("checkpointLocation", f"{out}-log")
        query.trigger(availableNow=True).start(out).awaitTermination()
        found.append(sorted(map(tuple, spark.read.parquet(out).collect())))
    assert found[0] == found[1]
    assert len(found[0]) == 12
