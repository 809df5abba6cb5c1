"""The divergence of sources against a plain computation in Python integers. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from aerowx.llm.source_divergence import divergence, skyband
from tests.conftest import data_dir

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, least_docs, k):
    """Rows of (text, lang, source) to the whole result, each share computed for every kept term."""
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in ((t or "", g or "", s or "") for t, g, s in rows):
        terms = TERM.findall(text.translate(LOWER))
        groups.add((lang, source))
        counts[lang, source].update(terms)
        counts[lang].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(group, kept=kept):
            total = sum(counts[group][t] for t in kept)
            return {t: 1 + 10**9 * (counts[group][t] + 5) // (total + 5 * len(kept)) for t in kept}

        own, whole = shares((lang, source)), shares(lang)
        pairs = []
        for g, other in groups:
            if g == lang and other != source:
                theirs = shares((lang, other))
                pairs.append((-sum(abs(own[t] - theirs[t]) for t in kept), other.encode(), other))
        terms = [(whole[t] - own[t], t.encode(), t) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:k])):
            out |= {(lang, source, part, item, -value, i + 1) for i, (value, _, item) in enumerate(found)}
    return out


def found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("seed", range(3))
def test_equals_plain_computation(spark, seed):
    rng = random.Random(seed)
    words = ["Ab", "ab", "cd", "Éf", "éf", "漢字", "it's", "x1y", "zz", "q", "Zebra", "ähm", "lo", "li", "la"]
    langs, sources = ["en", "de", None, ""], ["a", "b", "B", None, "é", "z"]
    rows = [
        (
            rng.choice([None, "", " ".join(rng.choices(words, range(1, 16), k=rng.randrange(1, 60)))]),
            rng.choice(langs),
            rng.choice(sources),
        )
        for _ in range(300)
    ]
    rows += [(None, "none", "a"), ("", "none", "b"), ("once", "alone", "a")] + rows[:20]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(5)
    assert found(divergence(docs, 7, 4)) == expected(rows, 7, 4)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_plain_computation_on_documents(spark, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet")
    rows = [tuple(r) for r in docs.select("text", "lang", "source").collect()]
    assert found(divergence(docs)) == expected(rows, 30, 50)


def test_no_documents_and_clashing_columns(spark):
    schema = "text string, lang string, source string, n long, docs long, term string, value string"
    assert divergence(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([("a b", "en", s, 1, 2, "t", "v") for s in "ab"], schema)
    assert found(divergence(docs, 1, 5)) == expected([("a b", "en", "a"), ("a b", "en", "b")], 1, 5)


def test_skyband_keeps_exactly_the_terms_with_few_dominators():
    rng = np.random.default_rng(0)
    n, lang_n = rng.integers(0, 12, 200), rng.integers(0, 12, 200)
    terms = [f"t{i}" for i in rng.permutation(200)]
    for k in (1, 3, 10):
        kept = {
            i
            for i in range(200)
            if sum(n[j] >= n[i] and lang_n[j] <= lang_n[i] and terms[j] < terms[i] for j in range(200)) < k
        }
        assert set(skyband(n, lang_n, terms, k)) == kept
