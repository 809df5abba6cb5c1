"""Removes lines that nearly repeat an earlier line of the corpus, by an exact set-similarity join.

A line's set holds its five-word shingles. Two sets of Jaccard similarity t or more share one of the
first n - ceil(t n) + 1 elements in any common order, so only these prefixes are compared. Ordering
elements by rarity keeps the groups of lines that share one small. Length and position filters then
drop pairs that cannot reach the threshold, and the rest is verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerowx.llm.set_similarity import block_pairs, similar_pairs, tasks
from aerowx.llm.storage import stored
from aerowx.llm.words import Words, blocks, distinct, mix, shingles, split_words

WIDTH, THRESHOLD = 5, 0.8
#: Leading bits of an element's code. Elements that share them are counted together, so the counts have a fixed size.
COUNTED_BITS = 20
REST = np.uint64(64 - COUNTED_BITS)
#: Rows that the counts are cut into while they are summed.
PARTS = 16


def lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lines of all texts, and the text of each."""
    split = pc.split_pattern(texts.fill_null(""), "\n")
    return split.flatten(), np.repeat(np.arange(len(split)), np.diff(split.offsets.to_numpy()))


def rarity_ranks(docs: DataFrame) -> np.ndarray:
    """For the leading bits of a code, their rank by how often the whole corpus has elements with them, rarest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTED_BITS, np.int64)
        for batch in batches:
            for block in blocks(batch, "text"):
                code = shingles(split_words(lines(block.column("text"))[0]), WIDTH).code
                np.add.at(total, (code >> REST).astype(np.int64), 1)
        for i, part in enumerate(np.split(total, PARTS)):
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([part.tobytes()])], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
                totals[i] = totals.get(i, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        for i, part in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([part.tobytes()])], ["part", "counts"])

    kind = "part int, counts binary"
    total = np.zeros((PARTS, (1 << COUNTED_BITS) // PARTS), np.int64)
    for found in docs.select("text").mapInArrow(count, kind).repartition("part").mapInArrow(add, kind).collect():
        total[found.part] = np.frombuffer(found.counts, np.int64)
    ranks = np.empty(1 << COUNTED_BITS, np.uint32)
    ranks[np.argsort(total.ravel(), kind="stable")] = np.arange(1 << COUNTED_BITS, dtype=np.uint32)
    return ranks


def by_rarity(sets: Words, ranks: np.ndarray) -> Words:
    """The elements with new codes, rare ones the smaller: the leading bits give way to their rank, so none coincide."""
    rest = sets.code & np.uint64((1 << int(REST)) - 1)
    return Words((ranks[(sets.code >> REST).astype(np.int64)].astype(np.uint64) << REST) | rest, sets.first)


def set_digests(sets: Words) -> np.ndarray:
    """A code of each set; equal sets have equal codes."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets.code), dtype=np.uint64)])
    return mix(sums[sets.first[1:]] - sums[sets.first[:-1]]).view(np.int64)


def line_table(docs: DataFrame, ranks: np.ndarray, threshold: float) -> DataFrame:
    """``row``, ``line`` number, ``size``, ``digest`` and ``prefix`` of the set of every line with words.

    Of equal sets in a block of text only one has its prefix, the rarest elements in order; the others have null.
    """
    ranked = docs.sparkSession.sparkContext.broadcast(ranks)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                text, owner = lines(block.column("text"))
                number = np.arange(len(owner)) - np.searchsorted(owner, owner)
                sets = distinct(by_rarity(shingles(split_words(text), WIDTH), ranked.value))
                full = np.flatnonzero(np.diff(sets.first))
                size, digest = np.diff(sets.first)[full], set_digests(sets)[full]
                once = np.zeros(len(full), bool)
                once[np.unique(digest, return_index=True)[1]] = True
                length = np.where(once, size - np.ceil(threshold * size - 1e-9).astype(np.int64) + 1, 0)
                ends = np.concatenate([[0], np.cumsum(length)])
                place = np.arange(ends[-1]) - np.repeat(ends[:-1], length)
                element = sets.code[np.repeat(sets.first[full], length) + place].view(np.int64)
                prefix = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(element), mask=pa.array(~once))
                columns = [block.column("row").take(pa.array(owner[full])), *map(pa.array, (number[full].astype(np.int32), size.astype(np.int32), digest)), prefix]
                yield pa.RecordBatch.from_arrays(columns, ["row", "line", "size", "digest", "prefix"])

    kinds = "row struct<id:long,text:long>, line int, size int, digest long, prefix array<long>"
    return docs.select("row", "text").mapInArrow(read, kinds)


def candidates(table: DataFrame, threshold: float) -> DataFrame:
    """``digest`` and the ``work`` it takes part in, for lines that share a prefix element with one of matching length."""
    prefixes = table.filter("prefix is not null").select("digest", "size", F.posexplode("prefix").alias("place", "element"))
    # one number for size and place keeps the rows of the largest shuffle small
    both = (F.shiftleft(F.col("size").cast("long"), 32) + F.col("place")).alias("both")
    prefixes = prefixes.select("element", "digest", both).repartition("element").groupBy("element", "digest").agg(F.min("both").alias("both"))
    size, place = F.shiftright("both", 32).cast("int"), F.col("both").bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
    prefixes = prefixes.select("element", "digest", size.alias("size"), place.alias("place"))
    by_size = Window.partitionBy("element").orderBy("size", "digest")
    before, after = F.lag("size").over(by_size), F.lead("size").over(by_size)
    near = (before >= threshold * F.col("size") - 1e-9) | (F.col("size") >= threshold * after - 1e-9)
    found = stored(prefixes.withColumn("near", near).filter("near").drop("near", "size"), "shared-elements")
    # Near copies share most elements. Of groups with the same members one is enough: that of the element
    # which comes first in all of them, as the position filter needs.
    groups = found.groupBy("element").agg(
        F.count("*").alias("members"), F.bit_xor(F.xxhash64("digest")).alias("content"), F.sum("place").alias("places")
    )
    groups = groups.groupBy("content", "members").agg(F.min(F.struct("places", "element"))["element"].alias("element"))
    pieces = block_pairs(F.col("element"), F.col("members"), F.col("digest"))
    pieces = F.transform(pieces, lambda w: F.struct(w["task"], w["own"], w["other"], F.col("place")))
    work = found.join(groups.select("element", "members"), "element").select("digest", pieces.alias("work"))
    return work.groupBy("digest").agg(F.flatten(F.collect_list("work")).alias("work"))


def within_reach(sizes: np.ndarray, places: np.ndarray, threshold: float) -> bool:
    """Whether any two sets can match, given their sizes and where in their order the shared element stands."""
    room, both = sizes - places, sizes[:, None] + sizes
    enough = np.minimum(room[:, None], room) >= threshold / (1 + threshold) * both - 1e-9
    long = np.minimum(sizes[:, None], sizes) >= threshold * np.maximum(sizes[:, None], sizes) - 1e-9
    return bool(np.triu(enough & long, 1).any())


def verified(members: DataFrame, threshold: float) -> DataFrame:
    """Digests of lines that match a line with a smaller first occurrence.

    ``members`` has a row per document that holds first occurrences: its ``text`` and ``found``, structs of ``line``,
    ``digest``, ``first`` (the place of the first occurrence) and ``work``.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", 2 << 20):
                text, found = lines(block.column("text")), block.column("found")
                begins = np.searchsorted(text[1], np.arange(block.num_rows))
                fields = dict(zip((f.name for f in found.type.value_type), found.flatten().flatten(), strict=True))
                owner = np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy()))
                chosen = text[0].take(pa.array(begins[owner] + fields["line"].to_numpy()))
                known = distinct(shingles(split_words(chosen), WIDTH))
                codes = pa.array([known.code[a:b].tobytes() for a, b in zip(known.first[:-1], known.first[1:], strict=True)], pa.binary())
                row = np.repeat(np.arange(len(chosen)), np.diff(fields["work"].offsets.to_numpy()))
                work = fields["work"].flatten().flatten()
                for begin in range(0, len(row), 2_000):
                    part = pa.array(row[begin : begin + 2_000])
                    columns = [c.slice(begin, 2_000) for c in work]
                    columns += [c.take(part) for c in (fields["digest"], fields["first"], codes)]
                    yield pa.RecordBatch.from_arrays(columns, ["task", "own", "other", "place", "digest", "first", "codes"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in tasks(batches):
            digest, unique = np.unique(group["digest"].to_numpy(), return_index=True)
            group = group.take(pa.array(unique))
            codes = [np.frombuffer(c.as_py(), np.uint64) for c in group["codes"]]
            if not within_reach(np.array([len(c) for c in codes]), group["place"].to_numpy(), threshold):
                continue
            i, j = similar_pairs(codes, threshold)
            places = [(f["row"]["id"], f["row"]["text"], f["line"]) for f in group["first"].to_pylist()]
            rank = np.argsort(sorted(range(len(places)), key=places.__getitem__))
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(digest[np.where(rank[i] < rank[j], j, i)]))], ["digest"])

    kinds = "task long, own int, other int, place int, digest long, first struct<row:struct<id:long,text:long>,line:int>, codes binary"
    work = members.mapInArrow(sets, kinds).repartition("task").sortWithinPartitions("task")
    return work.mapInArrow(verify, "digest long").distinct()


def numbered(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``row``, which orders documents by id and tells texts of one id apart, beside ``id`` and ``text``."""
    whole = docs.schema[id_column].dataType.typeName() in ("long", "integer", "short", "byte")
    order = F.col(f"`{id_column}`").cast("long") if whole else F.xxhash64(F.col(f"`{id_column}`"))
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    row = F.struct(F.coalesce(order, F.lit(-(1 << 63))).alias("id"), F.xxhash64(text).alias("text"))
    return docs.select(row.alias("row"), F.col(f"`{id_column}`").alias("id"), text.alias("text"))


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Per document with such lines: ``row`` and the numbers, from 0, of its ``repeated`` lines.

    A line is repeated if an earlier line of the corpus, by document id and line number, has a similar
    enough set. A line of fewer than five words is one shingle; lines without words never match. Null ids
    come first, ids that aren't whole numbers are ordered by hash, and rows equal in id and text count as one.
    """
    read = numbered(docs, id_column, text_column)
    table = stored(line_table(read, rarity_ranks(read), threshold), "lines")
    firsts = table.groupBy("digest").agg(F.min(F.struct("row", "line")).alias("first"))
    work = stored(candidates(table, threshold), "line-candidates")
    found = work.join(firsts, "digest").select(F.col("first.row").alias("row"), F.struct("first.line", "digest", "first", "work").alias("found"))
    found = found.groupBy("row").agg(F.collect_list("found").alias("found"))
    later = stored(verified(read.select("row", "text").join(found, "row"), threshold), "later-lines").withColumn("matched", F.lit(True))
    place = F.struct("row", "line")
    marked = table.join(firsts, "digest").join(later, "digest", "left").filter((place != F.col("first")) | F.col("matched"))
    return marked.groupBy("row").agg(F.array_sort(F.collect_set("line")).alias("repeated"))


def line_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Per document: its id, ``n_lines``, ``n_removed`` and the ``removed`` line numbers. A null text is one empty line."""
    read = numbered(docs, id_column, text_column)
    counts = read.select("row", "id", (F.length("text") - F.length(F.translate("text", "\n", "")) + 1).cast("long").alias("n_lines"))
    found = counts.join(repeated_lines(docs, id_column, text_column, threshold), "row", "left")
    removed = F.coalesce("repeated", F.array().cast("array<int>"))
    return found.select(F.col("id").alias(id_column), "n_lines", F.size(removed).cast("long").alias("n_removed"), removed.alias("removed"))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``id_column`` and ``text_column`` of all documents, without their repeated lines. Null texts come back empty."""
    read = numbered(docs, id_column, text_column)
    found = read.join(repeated_lines(docs, id_column, text_column, threshold), "row", "left")
    kept = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains(F.coalesce("repeated", F.array().cast("array<int>")), i))
    return found.select(F.col("id").alias(id_column), F.array_join(kept, "\n").alias(text_column))
