"""Hierarchical navigable small-world graphs over unit vectors, built and searched in numpy.

Whole batches of queries walk the graph together, so each step is a few array operations. Vectors are
ordered by level: layer ``l`` holds the first ``len(layers[l])`` of them.
"""

from __future__ import annotations

import numpy as np

#: Neighbours of a node in each layer, candidates looked at to choose them, and nodes inserted together.
DEGREE, CANDIDATES, BATCH = 16, 48, 512


def similarities(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Cosine of each query with its own row of ids; minus infinity where there is no id."""
    return np.where(ids >= 0, np.einsum("qnd,qd->qn", vectors[ids], queries, optimize=True), -np.inf)


def best(ids: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-values, axis=1, kind="stable")[:, :n]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(values, order, 1)


def without_repeats(ids: np.ndarray) -> np.ndarray:
    ids = np.sort(ids, axis=1)
    ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
    return ids


def walk(near: np.ndarray, vectors: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes that each query meets on its way from its entries, nearest first."""
    n = len(queries)
    ids, values = best(entries := without_repeats(entries), similarities(vectors, entries, queries), beam)
    missing = beam - ids.shape[1]
    ids = np.pad(ids, ((0, 0), (0, missing)), constant_values=-1)
    values = np.pad(values, ((0, 0), (0, missing)), constant_values=-np.inf)
    ids[np.isinf(values)] = -1
    opened, live = ids < 0, np.arange(n)
    while True:
        closed = np.where(opened[live], -np.inf, values[live])
        live, closed = live[going := (closed > -np.inf).any(axis=1)], closed[going]
        if not len(live):
            return ids, values
        pick = np.argsort(-closed, axis=1)[:, :4]
        usable = np.take_along_axis(closed, pick, 1) > -np.inf
        opened[live[:, None], pick] = True
        new = near[np.take_along_axis(ids[live], pick, 1)]
        new[~usable] = -1
        new = without_repeats(new.reshape(len(live), -1))
        new[(new[:, :, None] == ids[live][:, None, :]).any(axis=2)] = -1
        every = np.concatenate([values[live], similarities(vectors, new, queries[live])], axis=1)
        order = np.argsort(-every, axis=1, kind="stable")[:, :beam]
        values[live] = np.take_along_axis(every, order, 1)
        ids[live] = np.where(np.isinf(values[live]), -1, np.take_along_axis(np.concatenate([ids[live], new], axis=1), order, 1))
        opened[live] = np.take_along_axis(np.concatenate([opened[live], new < 0], axis=1), order, 1) | (ids[live] < 0)


def chosen(vectors: np.ndarray, ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Neighbours for each node out of its candidates, nearest first: those nearer to it than to one chosen
    before, then the rest. The first kind keeps dense groups connected with what surrounds them."""
    out = np.empty((len(ids), DEGREE), np.int32)
    for begin in range(0, len(ids), BATCH):
        near, value = ids[begin : begin + BATCH], values[begin : begin + BATCH]
        points = vectors[near]
        mutual = points @ points.transpose(0, 2, 1)
        spread = np.zeros(near.shape, bool)
        for c in range(near.shape[1]):
            spread[:, c] = (near[:, c] >= 0) & ~((mutual[:, c] > value[:, c, None]) & spread).any(axis=1)
        order = np.argsort(np.where(near < 0, 2, np.where(spread, 0, 1)), axis=1, kind="stable")[:, :DEGREE]
        picked = np.take_along_axis(near, order, 1)
        out[begin : begin + BATCH] = np.pad(picked, ((0, 0), (0, DEGREE - picked.shape[1])), constant_values=-1)
    return out


def connect(near: np.ndarray, vectors: np.ndarray, new: np.ndarray, ids: np.ndarray, values: np.ndarray) -> None:
    """Links new nodes with neighbours chosen from their candidates, in both directions."""
    near[new] = chosen(vectors, ids, values)
    source, target = np.repeat(new, DEGREE), near[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    value = np.einsum("nd,nd->n", vectors[source], vectors[target])
    order = np.lexsort((-value, target))
    source, target = source[order], target[order]
    nodes, first = np.unique(target, return_index=True)
    place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
    incoming = np.full((len(nodes), DEGREE), -1, np.int32)
    few = place < DEGREE
    incoming[np.searchsorted(nodes, target[few]), place[few]] = source[few]
    both = without_repeats(np.concatenate([near[nodes], incoming], axis=1))
    near[nodes] = chosen(vectors, *best(both, similarities(vectors, both, vectors[nodes]), 2 * DEGREE))


def descend(layers: list[np.ndarray], vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Entries for the layer below the given ones (highest last)."""
    entries = np.zeros((len(queries), 1), np.int64)
    for near in reversed(layers):
        entries = walk(near, vectors, queries, entries, 8)[0]
    return entries


def build(vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """(order, layers): ``layers`` is the graph of ``vectors[order]``, lowest layer first."""
    level = np.floor(-np.log(1 - np.random.default_rng(1).random(len(vectors))) / np.log(DEGREE)).astype(int)
    order = np.argsort(-level, kind="stable")
    vectors, upper = vectors[order], []
    for height in range(level.max(initial=0), -1, -1):
        size = int((level >= height).sum())
        near, done = np.full((size, DEGREE), -1, np.int32), 0
        while done < size:
            new = np.arange(done, min(size, done + max(64, min(done, BATCH))))
            points = vectors[new]
            among = points @ points.T
            np.fill_diagonal(among, -np.inf)
            ids, values = best(np.broadcast_to(new, among.shape), among, CANDIDATES)
            ids = np.where(np.isinf(values), -1, ids)
            if done:
                entries = np.where((e := descend(upper[::-1], vectors, points)) < done, e, -1)
                entries = np.concatenate([entries, np.zeros((len(new), 1), np.int64)], axis=1)
                found = walk(near, vectors, points, entries, CANDIDATES)
                ids, values = best(np.concatenate([ids, found[0]], axis=1), np.concatenate([values, found[1]], axis=1), CANDIDATES)
            connect(near, vectors, new, ids, values)
            done = new[-1] + 1
        upper.append(near)
    return order, upper[::-1]


def search(
    layers: list[np.ndarray], vectors: np.ndarray, queries: np.ndarray, beam: int, own: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """About the ``beam`` nearest vectors of each query, nearest first, with their cosines.

    ``own`` tells where the queries themselves are in the graph, if they are."""
    found = []
    for begin in range(0, len(queries), BATCH):
        part = queries[begin : begin + BATCH]
        entries = descend(layers[1:], vectors, part)
        if own is not None:
            entries = np.concatenate([entries, own[begin : begin + BATCH, None]], axis=1)
        found.append(walk(layers[0], vectors, part, entries, beam))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
