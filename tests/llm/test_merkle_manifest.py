"""The manifest's digests and proofs against a plain tree built in Python. Altered copies are made up for the tests."""

import hashlib
import random

import pytest

from aerowx.llm.merkle_manifest import ROW_LIMIT, prove

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, copy string, leaf string, size long"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(digests):
    """The last digest over ``digests``, and for each one the runs of others it meets: (place, run) per level."""
    paths, places = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        runs = [digests[i : i + 3] for i in range(0, len(digests), 3)]
        for path, i in zip(paths, places, strict=True):
            path.append((i % 3, runs[i // 3]))
        places, digests = [i // 3 for i in places], [sha("".join(r)) for r in runs]
    return digests[0], paths


def expected(rows):
    """Rows of (doc_id, source, lang, n_chars, text, copy) to the whole report."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, bytes.fromhex(leaf(*r[:5])))) for s in sources]
    trees = [climb([leaf(*r[:5]) for r in group]) for group in groups]
    root, upper = climb([top for top, _ in trees])
    out = []
    for group, (subroot, paths), rest in zip(groups, trees, upper, strict=True):
        for row, path in zip(group, paths, strict=True):
            folded, siblings = leaf(*row[:4], row[5]), []
            for slot, run in path + rest:
                siblings += run[:slot] + run[slot + 1 :]
                folded = sha("".join([*run[:slot], folded, *run[slot + 1 :]]))
            out.append((row[0], leaf(*row[:5]), subroot, root, sha("".join(siblings)), folded, folded == root))
    return sorted(out, key=str)


def report(spark, rows):
    docs = spark.createDataFrame([(*r, "other leaf", 7) for r in rows], SCHEMA).repartition(4)
    return sorted((tuple(r) for r in prove(docs, received={"text": "copy"}).collect()), key=str)


def made(n, sources, seed=0):
    rng = random.Random(seed)
    texts = [None, "", "a\nb", "é漢字\n", "x" * 50_000, "plain"]
    rows = []
    for i in range(n):
        text = rng.choice(texts)
        copy = text if text is None or i % 2 else text.replace("\n", "")
        rows.append((i * 7 % n, rng.choice(sources), rng.choice(["en", None]), rng.choice([None, 5]), text, copy))
    return rows


@pytest.mark.parametrize(
    ("n", "sources"), [(1, ["a"]), (3, ["a"]), (4, ["a"]), (9, ["a"]), (28, ["a"]), (5, list("abcde")), (200, ["a"] * 9 + ["b", None, "", "é", "Z"])]
)
def test_equals_a_plain_tree(spark, n, sources):
    rows = made(n, sources, n)
    assert report(spark, rows) == expected(rows)


def test_repeated_rows_and_null_ids(spark):
    rows = made(20, ["a", "b"]) * 2 + [(None, "a", None, None, "t", "t"), (None, None, None, None, None, None)]
    found = report(spark, rows)
    assert found == expected(rows)
    assert any(r[-1] for r in found)
    assert not all(r[-1] for r in found)


def test_no_documents_and_the_row_limit_is_put_back(spark):
    before = spark.conf.get(ROW_LIMIT)
    assert report(spark, []) == []
    assert spark.conf.get(ROW_LIMIT) == before
