"""The classifier's accuracy on labels it has not seen, and its answers for odd rows."""

import math

import numpy as np
import pyarrow as pa
import pytest

from aerowx.llm import toxicity
from tests.conftest import data_dir


def test_held_out_accuracy(spark):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    found = toxicity.score_toxicity(docs, labels)
    assert found.count() == docs.count()
    rows = found.filter("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    hits = sum(r.predicted == r.toxic == 1 for r in rows)
    assert hits / sum(r.predicted for r in rows) > 0.9
    assert hits / sum(r.toxic for r in rows) > 0.6  # four in ten labelled toxic here hold no insult


def slot(gram):
    code = 0
    for letter in gram:
        code = ((code ^ ord(letter)) * 0x9E3779B1) % 2**32
        code ^= code >> 15
    return code % toxicity.SLOTS


def test_scores_are_those_of_the_whole_model(odd_texts):
    weights = np.random.default_rng(6).normal(0, 1e-3, toxicity.SLOTS)  # many small ones add up
    found = toxicity.scores(pa.array(odd_texts), toxicity.Model(weights, -0.25))
    for text, score in zip(odd_texts, found, strict=True):
        padded = f"   {(text or '').lower()}   "
        slots = {slot(padded[i : i + toxicity.GRAM]) for i in range(len(padded) - toxicity.GRAM + 1)}
        assert score == pytest.approx(1 / (1 + math.exp(0.25 - sum(weights[s] for s in slots))), abs=1e-9), text


def test_odd_rows(spark, documents, odd_texts):
    docs = documents([*odd_texts, *["a vile insult here"] * 30, *["a kind word here"] * 30])
    labels = spark.createDataFrame(
        [(len(odd_texts) + i, int(i < 30)) for i in range(60)] + [(0, None), (None, 1), (1, 7)], "doc_id long, toxic int"
    )
    rows = toxicity.score_toxicity(docs, labels).collect()
    assert len(rows) == len(odd_texts) + 60
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in rows)
    by_id = {r.doc_id: r.score for r in rows}
    assert by_id[len(odd_texts)] > by_id[len(odd_texts) + 59]
    assert by_id[0] == by_id[1], "null is scored as empty"


@pytest.mark.parametrize("toxic", [None, 0])
def test_without_examples_of_both_classes(spark, documents, toxic):
    labels = spark.createDataFrame([] if toxic is None else [(i, toxic) for i in range(9)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(documents(["a b c"] * 9), labels).collect()
    assert len({r.score for r in rows}) == 1
    assert toxicity.score_toxicity(documents([]), labels).count() == 0


def test_filter_returns_whole_rows(spark, documents):
    docs = documents(["awful awful slur"] * 40 + ["good morning"] * 40).withColumnRenamed("lang", "score")
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "doc_id long, toxic int")
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(40, 80))
