"""Archives read back page by page, and selected records through the index."""

import gzip
import hashlib

import pytest

from aerowx.llm import warc
from aerowx.session import new_run_dir
from tests.conftest import data_dir


def expected(rows):
    holder = {}
    for page, html in rows:
        data = (html or "").encode()
        if len(data) >= 1000 and page is not None:
            holder[data] = max(holder.get(data, page), page)
    out = []
    for page, html in rows:
        data = (html or "").encode()
        other = holder.get(data, page)
        revisit = other != page
        out.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", other if revisit else None))
    return sorted(out, key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_pages(spark, scale):
    pages = spark.read.parquet(f"{data_dir(scale)}/pages.parquet")
    found = [tuple(r) for r in warc.archived_pages(pages).collect()]
    assert sorted(found, key=str) == expected([tuple(r) for r in pages.select("page_id", "html").collect()])


def test_odd_pages(spark):
    long = "é\r\n\r\nx" * 300
    rows = [(1, "http://a/ b", long), (2, None, long), (3, "u", None), (4, "u", ""), (5, "u", "x" * 999), (6, "u", "x" * 999), (7, "", "y" * 3_000_000), (None, "u", long)]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, sha1 int")
    found = [tuple(r) for r in warc.archived_pages(pages).collect()]
    assert sorted(found, key=str) == expected([(r[0], r[2]) for r in rows])
    assert warc.archived_pages(pages.limit(0)).count() == 0


def test_selected_records(spark):
    pages = spark.createDataFrame([(i, f"http://site/{i}", f"<p>page {i}</p>" * 200) for i in range(50)], "page_id long, url string, html string")
    index = warc.write_archives(pages.repartition(2), new_run_dir(spark, "warc-test"))
    some = index.filter("id % 7 = 3")
    found = {int(r.id): (r.url, bytes(r.payload).decode()) for r in warc.read_records(some).collect()}
    assert found == {i: (f"http://site/{i}", f"<p>page {i}</p>" * 200) for i in range(3, 50, 7)}
    row = index.first()
    with open(row.file.removeprefix("file://"), "rb") as f:
        text = gzip.decompress(f.read())  # a standard reader sees all records one after another
    assert text.startswith(b"WARC/1.1\r\n") and text.count(b"WARC-Type: response") > 1
