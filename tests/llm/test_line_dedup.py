"""Repeated lines against a comparison of every two lines."""

import random
import re

import pytest

from aerowx.llm import line_dedup, set_similarity
from tests.conftest import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def shingles(text):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def brute_force(rows):
    by_shingle, out = {}, {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        removed = []
        for n, line in enumerate((text or "").split("\n")):
            s = shingles(line)
            near = {o for x in s for o in by_shingle.get(x, ())}
            if any(len(s & o) >= 0.8 * len(s | o) - 1e-9 for o in near):
                removed.append(n)
            for x in s:
                by_shingle.setdefault(x, set()).add(s)
        out[doc] = ((text or "").count("\n") + 1, len(removed), removed)
    return out


@pytest.mark.parametrize("block", [1_000, 5])
def test_equals_all_pairs(documents, odd_texts, monkeypatch, block):
    monkeypatch.setattr(set_similarity, "BLOCK", block)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    bases = [rng.choices(words, k=rng.randint(1, 50)) for _ in range(25)]
    texts = list(odd_texts)
    for _ in range(60):
        part = []
        for _ in range(rng.randint(0, 6)):
            line = list(rng.choice(bases)) if rng.random() < 0.6 else rng.choices(words, k=30)
            for _ in range(rng.randint(0, 2)):
                line[rng.randrange(len(line))] = rng.choice(words)
            part.append(" ".join(line))
        texts.append("\n".join(part))
    found = {r.doc_id: tuple(r)[1:] for r in line_dedup.line_report(documents(texts)).collect()}
    assert found == brute_force(list(enumerate(texts)))


def test_stored_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in line_dedup.line_report(docs).collect()}
    assert found == brute_force([tuple(r) for r in docs.select("doc_id", "text").collect()])


def test_cleaned_texts_and_repeated_rows(documents):
    docs = documents([(2, "first line\nown words", "a"), (1, "First, line!\n\n", "a"), (2, "other first\nfirst line", "a"), (None, None, "a"), (1, "First, line!\n\n", "a")])
    kept = sorted((r.doc_id is not None, r.doc_id, r.text) for r in line_dedup.drop_repeated_lines(docs).collect())
    assert kept == [(False, None, ""), (True, 1, "First, line!\n\n"), (True, 1, "First, line!\n\n"), (True, 2, "other first"), (True, 2, "own words")]
    assert line_dedup.line_report(documents([])).count() == 0
