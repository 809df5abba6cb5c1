"""Joins documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Candidates come from a MinHash LSH forest. Each text has a label in each of ``TREES`` trees: ``DEPTH`` MinHash
values of ``BITS`` bits, the first in the highest bits, so that labels in order are a prefix trie. Texts that share
a prefix in some tree are candidates. The prefix begins at the whole label and is shortened until enough of the
links planted for the purpose are met: altered copies of the corpus's own texts, just similar enough to count.
All candidates are then verified exactly. Texts with equal words are joined beforehand and take part once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.llm.components import named_classes
from aerowx.llm.set_similarity import block_pairs, roots, similar_pairs, tasks
from aerowx.llm.storage import stored
from aerowx.llm.words import Words, blocks, distinct, mix, shingles, split_words

WIDTH, THRESHOLD = 5, 0.8
TREES, DEPTH, BITS, RECALL = 16, 6, 10, 0.9995
#: One text in so many, by its words, gets a planted copy. Shorter texts than this many shingles get none, as
#: they can't be altered finely enough to end up near the threshold.
AUDITED, LEAST_SHINGLES = 8, 50


def labels(sets: Words) -> np.ndarray:
    """For each text (none may be empty) and tree, its label."""
    rng = np.random.default_rng(5)
    found = np.zeros((len(sets.first) - 1, TREES), np.uint64)
    for tree in range(TREES if len(found) else 0):
        for _ in range(DEPTH):
            salt, factor = rng.integers(0, 1 << 63, 2, np.uint64)
            least = np.minimum.reduceat((sets.code ^ salt) * (factor | np.uint64(1)), sets.first[:-1])
            found[:, tree] = (found[:, tree] << np.uint64(BITS)) | (mix(least) >> np.uint64(64 - BITS))
    return found


def altered(sets: Words, threshold: float) -> Words:
    """A copy of each set of codes with as many of them replaced as the threshold allows."""
    sizes = np.diff(sets.first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((mix(sets.code ^ np.uint64(11)), owner))
    replaced = np.arange(len(order)) - sets.first[owner] < np.floor(sizes * (1 - threshold) / (1 + threshold))[owner]
    code = sets.code[order]
    return Words(np.where(replaced, mix(mix(code ^ np.uint64(13))), code), sets.first)


def planted_meetings(sets: Words, threshold: float) -> np.ndarray:
    """For each set and prefix length from 1, the number of trees in which it meets its altered copy."""
    apart = labels(sets) ^ labels(altered(sets, threshold))
    return np.stack([(apart >> np.uint64(BITS * (DEPTH - n)) == 0).sum(axis=1) for n in range(1, DEPTH + 1)], axis=1)


def word_digests(words: Words) -> np.ndarray:
    """A code of each text's word sequence; texts have equal codes if their words are equal."""
    salted = words.code + mix(np.arange(len(words.code), dtype=np.uint64) - np.repeat(words.first[:-1], np.diff(words.first)).astype(np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(salted), dtype=np.uint64)])
    return mix(sums[words.first[1:]] - sums[words.first[:-1]])


def signatures(docs: DataFrame, threshold: float) -> DataFrame:
    """``id``, ``text_hash``, ``digest``, ``labels`` and ``met`` per document.

    ``digest`` is null for texts without words, and ``met``, the planted meetings, for all that are not audited.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                words = split_words(block.column("text"))
                full = np.diff(words.first) > 0
                first = np.append(words.first[:-1][full], words.first[-1])
                words = Words(words.code, first)
                digest, trees = np.zeros(len(full), np.int64), np.zeros((len(full), TREES), np.int64)
                met: list[list[int] | None] = [None] * len(full)
                if full.any():
                    codes, sets = word_digests(words), shingles(words, WIDTH)
                    digest[full], trees[full] = codes.view(np.int64), labels(sets).view(np.int64)
                    audited = np.flatnonzero((codes % np.uint64(AUDITED) == 0) & (np.diff(sets.first) >= LEAST_SHINGLES))
                    parts = [sets.code[sets.first[t] : sets.first[t + 1]] for t in audited]
                    if parts:
                        some = distinct(Words(np.concatenate(parts), np.cumsum([0, *map(len, parts)])))
                        for row, counts in zip(np.flatnonzero(full)[audited], planted_meetings(some, threshold).tolist(), strict=True):
                            met[row] = counts
                lists = pa.FixedSizeListArray.from_arrays(pa.array(trees.ravel()), TREES).cast(pa.list_(pa.int64()))
                columns = [block.column("id"), block.column("text_hash"), pa.array(digest, mask=~full), lists, pa.array(met, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "text_hash", "digest", "labels", "met"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"id {kind}, text_hash long, digest long, labels array<long>, met array<long>")


def forest_recall(signed: DataFrame) -> list[float]:
    """The measured recall of links at the threshold, for each prefix length from 1.

    It follows from the share of trees in which planted links meet. One further link that never meets
    is counted in, so that few audited texts make it cautious; without any it is 0.
    """
    sums = signed.filter("met is not null").agg(F.count("*"), *[F.sum(F.get("met", F.lit(n))) for n in range(DEPTH)]).first()
    return [1 - (1 - (met or 0) / (TREES * (sums[0] + 1))) ** TREES for met in sums[1:]]


def prefix_length(recalls: list[float], recall: float) -> int:
    """The longest prefix that reaches the recall; half a label if the measure shows none that does."""
    return max((n for n, found in enumerate(recalls, 1) if found >= recall), default=DEPTH // 2)


def verified_links(members: DataFrame, threshold: float) -> DataFrame:
    """``digest``, the number of documents ``links`` it is linked with, and a connected digest ``root``, per task.

    ``members`` has a row for each text: ``digest``, ``copies``, ``keys``, ``work`` (what it takes part in) and ``text``.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", 2 << 20):
                found = distinct(shingles(split_words(block.column("text")), WIDTH))
                codes = pa.array([found.code[a:b].tobytes() for a, b in zip(found.first[:-1], found.first[1:], strict=True)], pa.binary())
                work = block.column("work")
                row = np.repeat(np.arange(len(work)), np.diff(work.offsets.to_numpy()))
                work, per_text = work.flatten().flatten(), [*(block.column(c) for c in ("digest", "copies", "keys")), codes]
                for begin in range(0, len(row), 500):
                    part = pa.array(row[begin : begin + 500])
                    columns = [*(c.slice(begin, 500) for c in work), *(c.take(part) for c in per_text)]
                    yield pa.RecordBatch.from_arrays(columns, names)

    names = ["task", "own", "other", "tree", "digest", "copies", "keys", "codes"]
    kinds = "task long, own int, other int, tree int, digest long, copies long, keys array<long>, codes binary"

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in tasks(batches):
            digest, unique = np.unique(group["digest"].to_numpy(), return_index=True)
            group = group.take(pa.array(unique)).combine_chunks()
            if len(digest) < 2:
                continue
            i, j = similar_pairs([np.frombuffer(c.as_py(), np.uint64) for c in group["codes"]], threshold)
            own, across = group["own"].to_numpy(), (group["own"].to_numpy() != group["other"].to_numpy()).any()
            if across:  # pairs within a block have a task of their own
                i, j = i[own[i] != own[j]], j[own[i] != own[j]]
            # a pair that shares prefixes in several trees counts in the first of them
            keys = np.array(group["keys"].to_pylist())[:, : group["tree"][0].as_py()]
            new = np.ones(len(i), bool)
            for tree in keys.T:
                new &= tree[i] != tree[j]
            copies = group["copies"].to_numpy()
            links = np.bincount(i[new], copies[j[new]], len(digest)) + np.bincount(j[new], copies[i[new]], len(digest))
            root = digest[roots(len(digest), i, j)]
            linked = (links > 0) | (root != digest)
            columns = [pa.array(digest[linked]), pa.array(links[linked].astype(np.int64)), pa.array(root[linked])]
            yield pa.RecordBatch.from_arrays(columns, ["digest", "links", "root"])

    work = members.mapInArrow(sets, kinds).repartition("task").sortWithinPartitions("task")
    return work.mapInArrow(verify, "digest long, links long, root long")


def text_hash(text_column: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(f"`{text_column}`"), F.lit("")))


def classes_by_text(docs: DataFrame, id_column: str, text_column: str, threshold: float, recall: float) -> DataFrame:
    """``id``, ``text_hash``, ``n_links``, ``class_id`` and ``kept`` per document; see ``near_duplicate_classes``."""
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    read = docs.select(F.col(f"`{id_column}`").alias("id"), text.alias("text"), text_hash(text_column).alias("text_hash"))
    signed = stored(signatures(read, threshold).withColumn("row", F.monotonically_increasing_id()), "signatures")
    rest = BITS * (DEPTH - prefix_length(forest_recall(signed), recall))
    prefixes = F.transform("labels", lambda label, tree: F.xxhash64(tree, F.shiftrightunsigned(label, rest))).alias("keys")
    # names the class and tells its rows apart, even those that are equal in id and text
    first = F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "text_hash", "row")).alias("least_id")
    sample = F.min(F.struct("id", "text_hash", prefixes)).alias("sample")
    texts = stored(signed.filter("digest is not null").groupBy("digest").agg(F.count("*").alias("copies"), first, sample), "texts")
    entries = texts.select("digest", F.posexplode("sample.keys").alias("tree", "key"))
    shared = entries.groupBy("key").agg(
        F.count("*").alias("members"), F.min("tree").alias("tree"), F.sum(F.xxhash64("digest").cast("decimal(38,0)")).alias("content")
    )
    # near copies meet in most trees: of groups with the same members, the one in the first tree is enough
    shared = shared.filter("members > 1").groupBy("content", "members").agg(F.min(F.struct("tree", "key")).alias("first"))
    shared = stored(shared.select("members", "first.*"), "candidate-groups")
    pieces = F.transform(
        block_pairs(F.col("key"), F.col("members"), F.col("digest")), lambda w: F.struct(w["task"], w["own"], w["other"], F.col("tree"))
    )
    work = entries.join(shared.select("key", "members"), "key").select("digest", pieces.alias("work"))
    work = work.groupBy("digest").agg(F.flatten(F.collect_list("work")).alias("work"))
    members = texts.join(work, "digest").select("digest", "copies", "work", "sample.*").alias("m")
    same = F.col("m.id").eqNullSafe(F.col("t.id")) & (F.col("m.text_hash") == F.col("t.text_hash"))
    members = members.join(read.alias("t"), same).select("digest", "copies", "keys", "work", "text")
    found = stored(verified_links(members, threshold), "verified")
    classes = named_classes(texts, found)
    alone = F.col("digest").isNull()
    return signed.select("id", "text_hash", "digest", "row").join(classes, "digest", "left").select(
        "id",
        "text_hash",
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.when(alone, F.col("id")).otherwise(F.col("class_id.id")).alias("class_id"),
        (alone | (F.col("row") == F.col("class_id.row"))).alias("kept"),
    )


def near_duplicate_classes(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = THRESHOLD, recall: float = RECALL
) -> DataFrame:
    """Per document: its id, ``n_links`` to other documents, ``class_id`` and ``kept``.

    Two documents are linked if their shingle sets are similar enough; a class is what links connect,
    named by its smallest id. One document of each class is kept: that with this id, and of several
    with it, one. A text of fewer than five words is one shingle. Texts without words, null ones among
    them, link with nothing and are all kept. Rows that repeat an id and text count as separate
    documents. A null id names a class only if all its ids are null. Other columns are not read; an empty table gives an empty result.
    """
    found = classes_by_text(docs, id_column, text_column, threshold, recall)
    return found.drop("text_hash").withColumnRenamed("id", id_column)


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = THRESHOLD, recall: float = RECALL
) -> DataFrame:
    """One document, with all its columns, of each class of near duplicates: the one ``near_duplicate_classes`` keeps.

    Of rows that are equal in id and text, any one may stay.
    """
    fates = classes_by_text(docs, id_column, text_column, threshold, recall).groupBy("id", "text_hash")
    fates = fates.agg(F.max("kept").alias("one"), F.min("kept").alias("every")).filter("not every")
    fates = stored(fates.select("id", "text_hash", "one"), "dropped").alias("d")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{id_column}`").alias("id"), text_hash(text_column).alias("text_hash")
    ).alias("r")
    same = F.col("r.id").eqNullSafe(F.col("d.id")) & (F.col("r.text_hash") == F.col("d.text_hash"))
    repeated = rows.join(fates.filter("one"), same, "left_semi").groupBy("id", "text_hash").agg(F.first("row").alias("row"))
    return rows.join(fates, same, "left_anti").select("row").union(repeated.select("row")).select("row.*")
