"""Links vectors of one label whose cosine similarity is at least a threshold.

The vectors of a label are dealt over shards of bounded size, each with a navigable small-world graph.
Every vector is looked up in every shard of its label. A search's beam is widened until an audit
against all vectors of the shard finds the recall of links high enough; where the audited vectors have few
links, near copies of the shard's vectors are looked up as well. A vector whose whole beam is similar
enough has more links than the beam holds and is compared with the whole shard. All links are
verified in double precision. Equal vectors are joined beforehand and take part once.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.llm import small_worlds
from aerowx.llm.components import named_classes
from aerowx.llm.set_similarity import roots
from aerowx.llm.storage import stored

#: Vectors in a shard, about.
SHARD = 8_192
#: First beam, the recall to reach, and the queries that each audit compares with all vectors of the shard.
BEAM, RECALL, AUDITED = 48, 0.97, 256


def shard_graph(group: pa.Table) -> pa.Table:
    """One row for a shard: its vectors, scaled to length 1, and their graph."""
    vectors = group["vector"].combine_chunks().flatten().to_numpy().reshape(group.num_rows, -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    order, layers = small_worlds.build(vectors.astype(np.float32))
    shard = {"digest": group["digest"].to_numpy()[order], "copies": group["copies"].to_numpy()[order], "vectors": vectors[order], "layers": layers}
    one = group.select(["space", "shard", "shards"]).slice(0, 1)
    return one.append_column("graph", pa.array([pickle.dumps(shard)], pa.large_binary()).cast(pa.binary()))


def similar(vectors: np.ndarray, queries: np.ndarray, i: np.ndarray, j: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of a query i and a vector j reach the threshold, in double precision."""
    parts = range(0, len(i), 100_000)
    values = [np.einsum("nd,nd->n", queries[i[p : p + 100_000]], vectors[j[p : p + 100_000]]) for p in parts]
    return np.concatenate([np.zeros(0), *values]) >= threshold


def exact_pairs(vectors: np.ndarray, queries: np.ndarray, rows: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of the queries in ``rows`` and vectors that may reach the threshold."""
    found = [(np.zeros(0, np.int64),) * 2]
    for begin in range(0, len(rows), 512):
        part = rows[begin : begin + 512]
        i, j = np.nonzero(queries[part] @ vectors.T >= threshold - 1e-5)
        found.append((part[i], j))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def near_copies(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """For each unit vector, one whose cosine with it is the threshold, in a random direction from it."""
    aside = np.random.default_rng(4).normal(size=vectors.shape)
    aside -= (aside * vectors).sum(axis=1, keepdims=True) * vectors
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    return (threshold * vectors + np.sqrt(max(0.0, 1 - threshold**2)) * aside).astype(np.float32)


def links(shard: dict, queries: np.ndarray, threshold: float, own: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (query, vector of the shard) found to reach the threshold."""
    vectors = shard["vectors"].astype(np.float32)
    narrow = queries.astype(np.float32)
    audited = np.random.default_rng(2).permutation(len(queries))[:AUDITED]
    wanted_i, wanted_j = exact_pairs(vectors, narrow, audited, threshold)
    if own is not None:  # finding itself is no link
        others = wanted_j != own[wanted_i]
        wanted_i, wanted_j = wanted_i[others], wanted_j[others]
    wanted = wanted_i * len(vectors) + wanted_j
    planted = np.random.default_rng(3).permutation(len(vectors))[: max(0, AUDITED - len(wanted))]
    copies = near_copies(vectors[planted], threshold)
    beam = BEAM
    while True:
        if beam >= len(vectors) // 2:
            full = np.ones(len(queries), bool)
            ids, values = np.zeros((len(queries), 0), np.int64), np.zeros((len(queries), 0))
            break
        ids, values = small_worlds.search(shard["layers"], vectors, narrow, beam, own)
        full = values[:, -1] >= threshold - 1e-5
        open_ = wanted[~full[wanted // len(vectors)]]
        found = (np.arange(len(queries))[:, None] * len(vectors) + ids)[audited]
        met, total = np.isin(open_, found).sum(), len(open_)
        if len(planted):
            near, cosines = small_worlds.search(shard["layers"], vectors, copies, beam)
            counted = cosines[:, -1] < threshold - 1e-5
            met, total = met + (near == planted[:, None])[counted].any(axis=1).sum(), total + counted.sum()
        if met >= RECALL * total:
            break
        beam *= 2
    i, place = np.nonzero((values >= threshold - 1e-5) & ~full[:, None])
    more = exact_pairs(vectors, narrow, np.flatnonzero(full), threshold)
    i, j = np.concatenate([i, more[0]]), np.concatenate([ids[i, place], more[1]])
    right = similar(shard["vectors"], queries, i, j, threshold)
    return i[right], j[right]


def shard_links(group: pa.Table, threshold: float) -> pa.Table:
    """Links within one shard or between two, as ``digest``, ``links`` and ``root``."""
    shards = [pickle.loads(g.as_py()) for g in group["graph"]]
    n = len(shards[0]["digest"])
    if len(shards) == 1:
        i, j = links(shards[0], shards[0]["vectors"], threshold, np.arange(n))
    else:
        i, j = links(shards[1], shards[0]["vectors"], threshold, None)
        b, a = links(shards[0], shards[1]["vectors"], threshold, None)
        i, j = np.concatenate([i, a]), np.concatenate([j, b]) + n
    digest, copies = (np.concatenate([s[c] for s in shards]) for c in ("digest", "copies"))
    pairs = np.unique(np.minimum(i, j) * len(digest) + np.maximum(i, j))
    i, j = pairs // len(digest), pairs % len(digest)
    i, j = i[i != j], j[i != j]
    count = np.bincount(i, copies[j], len(digest)) + np.bincount(j, copies[i], len(digest))
    linked = count > 0
    root = digest[roots(len(digest), i, j)]
    return pa.table({"digest": digest[linked], "links": count[linked].astype(np.int64), "root": root[linked]})


def near_duplicate_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    threshold: float = 0.98,
) -> DataFrame:
    """Per vector: its id, ``n_links`` to other vectors, ``component_id`` (the smallest id that links connect it
    with, its own included) and ``kept``, true for the vector of that id.

    Vectors that are null, empty, zero or hold null or non-finite components, and those without a label,
    link with nothing; nor do vectors of different length. Repeated rows count as separate vectors. Other
    columns are not read; an empty table gives an empty result.
    """
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    usable = F.expr("forall(vector, x -> x is not null and abs(x) < double('inf')) and exists(vector, x -> x != 0)")
    read = vectors.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{label_column}`").alias("label"), vector.alias("vector"))
    digest = F.when(F.col("label").isNotNull() & usable, F.xxhash64("label", "vector"))
    read = read.withColumn("digest", digest)
    items = read.filter("digest is not null").groupBy("digest").agg(
        F.count("*").alias("copies"),
        F.min("id").alias("least_id"),
        F.min(F.struct(F.xxhash64("label", F.size("vector")).alias("space"), "vector")).alias("sample"),
    )
    items = stored(items.select("digest", "copies", "least_id", "sample.*"), "vectors")
    shards = items.groupBy("space").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("shards"))
    dealt = items.join(shards, "space").withColumn("shard", F.pmod(F.xxhash64("digest", F.lit(1)), "shards").cast("int"))
    graphs = dealt.select("space", "shard", "shards", "digest", "copies", "vector").groupBy("space", "shard").applyInArrow(
        shard_graph, "space long, shard int, shards int, graph binary"
    )
    graphs = stored(graphs, "graphs").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    pairs = graphs.select("space", F.least("shard", "other").alias("low"), F.greatest("shard", "other").alias("high"), "graph")
    found = pairs.groupBy("space", "low", "high").applyInArrow(
        lambda group: shard_links(group, threshold), "digest long, links long, root long"
    )
    classes = named_classes(items, stored(found, "verified"))
    component = F.when(F.col("digest").isNull(), F.col("id")).otherwise(F.col("class_id"))
    return read.select("id", "digest").join(classes, "digest", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.cast("long").alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
