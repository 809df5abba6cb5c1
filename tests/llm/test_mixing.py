"""Source targets against repeated resharing, and draws against their budgets."""

import re

import pytest
from pyspark.sql import functions as F

from aerowx.llm import mixing
from tests.conftest import data_dir


def reshared(sizes):
    """Targets by the plain rule: share by weight, cut what exceeds twice the size, share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, left = dict.fromkeys(order, 0.0), 1.5 * sum(sizes.values())
    while left > 1e-9:
        free = [s for s in order if target[s] < 2 * sizes[s] - 1e-9]
        share = left / sum(weight[s] for s in free)
        for s in free:
            target[s] += share * weight[s]
        left = sum(max(0.0, target[s] - 2 * sizes[s]) for s in order)
        target = {s: min(t, 2 * sizes[s]) for s, t in target.items()}
    return target


def check(docs, found):
    sizes = {}
    size = {}
    for r in docs.select("doc_id", "text", "source").collect():
        size[r.doc_id] = len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        sizes[r.source] = sizes.get(r.source, 0) + size[r.doc_id]
    source = {r.doc_id: r.source for r in docs.collect()}
    target, taken, largest = reshared(sizes), dict.fromkeys(sizes, 0), dict.fromkeys(sizes, 0)
    assert len(found) == docs.count()
    for r in found:
        s = source[r.doc_id]
        assert r.size == size[r.doc_id] and r.source_size == sizes[s]
        assert r.target == pytest.approx(target[s], rel=1e-9)
        assert r.taken <= 2 * r.size and (r.size == 0 or r.taken % r.size == 0)
        taken[s] += r.taken
        largest[s] = max(largest[s], r.size)
    for s in sizes:
        assert abs(taken[s] - target[s]) <= largest[s] / 2 + 1e-6


def test_stored_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    found = mixing.mixed_sizes(docs).collect()
    check(docs, found)
    assert sorted(found) == sorted(mixing.mixed_sizes(docs.repartition(5)).collect()), "reruns agree"


def test_odd_sources_and_texts(documents, odd_texts):
    names = [None, "b", "a", "é", "Z", ""]
    rows = [(i, t, names[i % 6]) for i, t in enumerate(odd_texts)]
    rows += [(100 + i, "some words " * (i % 9), "b" if i % 3 else "a") for i in range(300)]
    docs = documents(rows)
    check(docs, mixing.mixed_sizes(docs).collect())


def test_many_key_ranges(documents, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 7)
    docs = documents([(i, "w " * (i % 13), "hot" if i % 3 else f"s{i % 5}") for i in range(500)])
    check(docs, mixing.mixed_sizes(docs).collect())


@pytest.mark.parametrize("weight", [0.1, 0.15, 0.39, 1.0])
def test_no_key_range_is_crowded(spark, weight):
    keys = spark.range(100_000).select((-F.log((F.col("id") + 0.5) / 100_000) / weight).alias("key"))
    counts = [r["count"] for r in keys.groupBy(mixing.key_range(F.col("key"), 1_000)).count().collect()]
    assert max(counts) <= 10 * 100


def test_mixed_documents_repeat_as_planned(documents):
    docs = documents([(i, "w " * (i % 7), "ab"[i % 2]) for i in range(60)]).withColumnRenamed("lang", "cut")
    planned = {r.doc_id: r.taken // r.size for r in mixing.mixed_sizes(docs).collect() if r.size}
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.filter("n_chars > 0").groupBy("doc_id").count().collect()}
    assert counts == {d: n for d, n in planned.items() if n}


def test_empty_table(documents):
    assert mixing.mixed_sizes(documents([])).count() == 0
