"""Links between vectors against the cosine of all pairs."""

import numpy as np
import pytest

from aerowx.llm import embedding_duplicates
from tests.conftest import data_dir


def brute_force(rows, threshold=0.98):
    """(id, links, component, kept) of (id, vector, label) rows."""
    good = [v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v) and lab is not None for _, v, lab in rows]
    root, links = list(range(len(rows))), [0] * len(rows)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    groups = {}
    for i, (_, v, lab) in enumerate(rows):
        if good[i]:
            groups.setdefault((lab, len(v)), []).append(i)
    for members in groups.values():
        m = np.array([rows[i][1] for i in members], float)
        m /= np.linalg.norm(m, axis=1, keepdims=True)
        for a, b in np.argwhere(np.triu(m @ m.T >= threshold, 1)):
            i, j = members[a], members[b]
            links[i] += 1
            links[j] += 1
            root[max(find(i), find(j))] = min(find(i), find(j))
    least = {}
    for i, r in enumerate(rows):
        least[find(i)] = min(least.get(find(i), r[0]), r[0])
    return sorted((r[0], links[i], least[find(i)], r[0] == least[find(i)]) for i, r in enumerate(rows))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_vectors(spark, scale):
    table = spark.read.parquet(f"{data_dir(scale)}/embeddings.parquet")
    found = embedding_duplicates.near_duplicate_vectors(table).collect()
    assert sorted(tuple(r) for r in found) == brute_force([tuple(r) for r in table.select("vec_id", "embedding", "label").collect()])


@pytest.mark.parametrize("shard", [8_192, 300])
def test_groups_shards_and_odd_vectors(spark, monkeypatch, shard):
    monkeypatch.setattr(embedding_duplicates, "SHARD", shard)
    rng = np.random.default_rng(4)
    centre = rng.normal(size=16)
    rows = [(i, [float(x) for x in rng.normal(size=16)], i % 3 % 2) for i in range(900)]
    rows += [(1000 + i, [float(x) for x in centre + rng.normal(size=16) * 0.02], 1) for i in range(150)]
    rows += [(2000 + i, rows[i][1], rows[i][2]) for i in range(20)]
    rows += [(3000, None, 1), (3001, [0.0] * 16, 1), (3002, [float("nan")] * 16, 1), (3003, rows[0][1], None), (3004, [], 0)]
    rows += [(3005, [1e300, 1e300], 1), (3006, [1.0, 1.0], 1), (3007, [float("inf"), 1.0], 1), (3008, [None, 1.0], 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, digest string")
    found = sorted(tuple(r) for r in embedding_duplicates.near_duplicate_vectors(table).collect())
    expected = brute_force([r for r in rows if r[0] != 3005]) # its length overflows in the plain formula
    assert [r for r in found if r[0] not in (3005, 3006)] == [r for r in expected if r[0] != 3006]
    assert [r for r in found if r[0] in (3005, 3006)] == [(3005, 1, 3005, True), (3006, 1, 3005, False)]


def test_spread_out_vectors_keep_their_links(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(7_000, 128))
    vectors = np.concatenate([vectors, vectors[:700] + rng.normal(size=(700, 128)) * 0.15])
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = embedding_duplicates.near_duplicate_vectors(table).agg({"n_links": "sum"}).first()[0]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = int((unit @ unit.T >= 0.98).sum()) - len(unit)
    assert expected > 1_000 and 0.97 * expected <= found <= expected


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_duplicates.near_duplicate_vectors(table).count() == 0
