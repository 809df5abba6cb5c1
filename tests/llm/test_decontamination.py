"""Benchmark passages in documents against a brute-force search of every window."""

import hashlib
import re

import pytest

from aerowx.llm import decontamination
from tests.conftest import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        size = min(10, len(w))
        for i in range(len(w) - size + 1 if w and item is not None else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if (key := tuple(w[i : i + size])) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[key]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc, len(w), len(hit), len(found), digest, bool(hit)))
    return out


def key(row):
    return tuple((x is not None, x) for x in row)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equals_brute_force_on_stored_tables(spark, scale):
    docs, items = (spark.read.parquet(f"{data_dir(scale)}/{t}.parquet") for t in ("documents", "benchmark"))
    expected = brute_force(
        [tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.select("item_id", "text").collect()]
    )
    found = [tuple(r) for r in decontamination.contamination(docs, items).collect()]
    assert sorted(found, key=key) == sorted(expected, key=key)
    assert any(r[5] for r in found)


@pytest.mark.parametrize("block", [16_000_000, 30])
def test_short_repeated_and_overlapping_items(spark, documents, monkeypatch, block):
    monkeypatch.setattr(decontamination, "ITEM_CHARS", block)  # the small size searches in several passes
    long_item = " ".join(f"w{i}" for i in range(14))
    items = [(1, "Lone"), (2, "a b, c"), (3, long_item), (4, long_item), (5, None), (6, "..."), (None, "x y"), (7, "b c d"), (1, "solo")]
    texts = [
        None, "", "lone lone other LONE", "a b c d e", "a b x c", "pre " + long_item.upper() + " post", " ".join(long_item.split()[2:12]),
        " ".join(long_item.split()[:9]), "x y solo", "b c d " * 5_000, "c a b", "Z" * 100_000, "漢字 a b c",
    ]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = [tuple(r) for r in decontamination.contamination(documents(texts), table).collect()]
    assert sorted(found) == sorted(brute_force(enumerate(texts), items))


def test_dropping_keeps_other_rows_whole(spark, documents):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = documents(["clean text", f"before {passage} after", None, ""]).withColumnRenamed("n_chars", "spans")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contamination(documents([]), none).count() == 0
    rows = decontamination.contamination(documents(["some text"]), none).collect()
    assert [(r.n_words, r.n_hit, r.contaminated) for r in rows] == [(2, 0, False)]
