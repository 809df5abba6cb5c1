"""Near-duplicate classes against the Jaccard similarity of all pairs."""

import random
import re

import numpy as np
import pytest

from aerowx.llm import components, near_duplicates, set_similarity
from aerowx.llm.words import Words
from tests.conftest import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def shingles(text):
    w = WORD.findall((text or "").lower())
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute_force(rows):
    """Per row: links, smallest linked id; by comparing every two texts."""
    sets = [shingles(t) for _, t in rows]
    root, links = list(range(len(rows))), [0] * len(rows)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    by_shingle = {}
    for i, s in enumerate(sets):
        near = {j for x in s for j in by_shingle.get(x, ())}
        for j in near:
            both = len(s & sets[j])
            if both >= 0.8 * (len(s) + len(sets[j]) - both) - 1e-9:
                links[i] += 1
                links[j] += 1
                root[max(find(i), find(j))] = min(find(i), find(j))
        for x in s:
            by_shingle.setdefault(x, []).append(i)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc), doc)
    return sorted((doc, links[i], least[find(i)], doc == least[find(i)]) for i, (doc, _) in enumerate(rows))


def near_copies(seed=3):
    """Groups of texts that differ in a word or two, made up for the test, beside unrelated ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3_000)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(80)]
    for size in (2, 3, 40):
        base = rng.choices(words, k=90)
        for _ in range(size):
            copy = list(base)
            for at in rng.sample(range(90), rng.randint(0, 2)):
                copy[at] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts + texts[:5] + [texts[1].upper()]


@pytest.mark.parametrize("block", [1_000, 7])
def test_equals_all_pairs(documents, odd_texts, monkeypatch, block):
    monkeypatch.setattr(set_similarity, "BLOCK", block)  # the small size cuts large groups into many tasks
    texts = odd_texts + near_copies()
    found = near_duplicates.near_duplicate_classes(documents(texts)).collect()
    assert sorted(tuple(r) for r in found) == brute_force(list(enumerate(texts)))


def test_stored_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert sorted(tuple(r) for r in found) == brute_force([tuple(r) for r in docs.select("doc_id", "text").collect()])


def test_measured_recall_sets_the_prefix(spark):
    docs = spark.range(3_000).selectExpr(
        "id", "xxhash64(id) as text_hash", "array_join(transform(sequence(1, 150), i -> hex(xxhash64(id, i))), ' ') as text"
    )
    recalls = near_duplicates.forest_recall(near_duplicates.signatures(docs, 0.8))
    expected = [1 - (1 - 0.8**n) ** near_duplicates.TREES for n in range(1, near_duplicates.DEPTH + 1)]
    assert recalls == pytest.approx(expected, abs=2e-3) and recalls == sorted(recalls, reverse=True)
    assert near_duplicates.prefix_length(recalls, 0.9995) == 4
    assert near_duplicates.prefix_length(recalls, 0.98) == near_duplicates.DEPTH
    nothing = near_duplicates.forest_recall(near_duplicates.signatures(docs.limit(0), 0.8))
    assert near_duplicates.prefix_length(nothing, 0.9995) == near_duplicates.DEPTH // 2


def test_altered_copies_are_just_similar_enough():
    sets = Words(np.arange(1, 1_001, dtype=np.uint64), np.array([0, 100, 1_000]))
    copies = near_duplicates.altered(sets, 0.8)
    for a, b in ((0, 100), (100, 1_000)):
        one, other = set(sets.code[a:b].tolist()), set(copies.code[a:b].tolist())
        assert 0.8 <= len(one & other) / len(one | other) < 0.81


def test_dropping_keeps_one_of_each_class(documents):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text, "a"), (1, text + " end", "a"), (2, "other words", "b"), (None, text, "a"), (None, "alone", "a"), (2, text, "b"), (5, None, "a")]
    docs = documents(rows).withColumnRenamed("n_chars", "class_id")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, text + " end"), (2, "other words"), (None, "alone"), (5, None)}
    assert near_duplicates.near_duplicate_classes(documents([])).count() == 0


def test_one_document_stays_where_ids_repeat_or_are_null(documents):
    long, other, third = (" ".join(f"{c}{i}" for i in range(50)) for c in "abc")
    rows = [(1, long, "a"), (1, long, "b"), (2, long, "a"), (3, other, "a"), (3, other + " end", "a"), (None, third, "a"), (None, third + " end", "a"), (None, third, "a")]
    docs = documents(rows + [(4, "", "a"), (4, "", "a")])
    kept = [(r.doc_id, r.text[:2]) for r in near_duplicates.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == [(1, "a0"), (3, "b0"), (4, ""), (4, ""), (None, "c0")]
    classes = near_duplicates.near_duplicate_classes(docs)
    assert sorted((r.class_id for r in classes.filter("kept").collect()), key=str) == [1, 3, 4, 4, None]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 101), (102, 101), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in components.component_ids(links).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100, 102: 100}
