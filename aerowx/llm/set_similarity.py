"""Exact Jaccard similarity within groups of candidate sets, block by block."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Sets of one candidate group that are compared in one piece; a larger group is cut into blocks of about this many.
BLOCK = 1_000
#: Cells of the 0/1 matrix that is multiplied at a time.
CELLS = 1 << 22


def block_pairs(group: Column, members: Column, member: Column) -> Column:
    """The pieces of work that a member of a group takes part in: structs of ``task``, ``own`` and ``other``.

    A group of g blocks has a task for each pair of blocks, so every two members meet in exactly one.
    """
    blocks = F.ceil(members / BLOCK).cast("int")
    own = F.pmod(F.xxhash64(member, F.lit(1)), blocks).cast("int")

    def task(other: Column) -> Column:
        low, high = F.least(own, other), F.greatest(own, other)
        return F.struct(F.xxhash64(group, low, high).alias("task"), own.alias("own"), other.alias("other"))

    return F.transform(F.sequence(F.lit(0), blocks - 1), task)


def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one task after another, from batches sorted by ``task``."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        task = batch.column("task").to_numpy()
        cuts = [0, *(np.flatnonzero(task[1:] != task[:-1]) + 1), len(task)]
        for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
            if waiting and waiting[0].column("task")[0].as_py() != task[begin]:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(begin, end - begin))
    if waiting:
        yield pa.Table.from_batches(waiting)


def similar_pairs(sets: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """All (i, j), i < j, of non-empty sets of codes whose Jaccard similarity is at least ``threshold``."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    if n == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        far = both < threshold * (sizes.sum() - both) - 1e-9
        return (np.zeros(0, np.int64),) * 2 if far else (np.array([0]), np.array([1]))
    codes, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    owner, place = np.repeat(np.arange(n), sizes)[shared[place]], (np.cumsum(shared) - 1)[place[shared[place]]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    common = np.zeros((n, n), np.float32)
    width = max(1, CELLS // n)
    for begin in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(place, (begin, begin + width))
        part = np.zeros((n, min(width, int(shared.sum()) - begin)), np.float32)
        part[owner[a:b], place[a:b] - begin] = 1
        common += part @ part.T
    near = common >= threshold * (sizes[:, None] + sizes - common) - 1e-6
    return np.nonzero(np.triu(near, 1))


def roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n members, the smallest one that pairs (i, j) connect it with."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new
