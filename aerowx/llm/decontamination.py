"""Finds passages of test items in a corpus through suffix arrays of the corpus.

Each block of documents gets a suffix array over its words. Every suffix of every test item is
looked up in it by binary search, which gives all places where its first ``width`` words occur.
Runs of such places are the longest verbatim matches. A suffix that begins with fewer than
``width`` words known from the test items cannot match and is left out of the array; this keeps it
small without losing a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.llm.storage import stored
from aerowx.llm.words import blocks, split_words

#: Characters of test items that are broadcast together; more are searched in further passes.
ITEM_CHARS = 16_000_000
FOUND = "spans array<struct<begin:int,end:int>>, items array<string>"


class Passages(NamedTuple):
    """The distinct windows of a block of test items, as rows of word numbers padded with 0."""

    vocabulary: np.ndarray  # sorted word codes; word number = place + 1
    windows: np.ndarray
    sizes: np.ndarray
    first: np.ndarray  # items of window w: owners[first[w]:first[w + 1]]
    owners: np.ndarray
    names: list[str]


def passages(names: list[str], texts: list[str | None], width: int) -> Passages:
    words = split_words(pa.array(texts, pa.string()))
    vocabulary, number = np.unique(words.code, return_inverse=True)
    counts = np.diff(words.first)
    item = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(number))
    size = np.minimum(counts, width)[item] if len(item) else np.zeros(0, np.int64)
    whole = at + size <= words.first[1:][item]
    at, item, size = at[whole], item[whole], size[whole]
    reach = at[:, None] + np.arange(width)
    padded = np.concatenate([number + 1, np.zeros(width, number.dtype)])
    rows = np.where(np.arange(width) < size[:, None], padded[reach], 0).astype(np.int64)
    windows, which = np.unique(rows, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([which.reshape(-1), item], axis=1), axis=0)
    first = np.searchsorted(pairs[:, 0], np.arange(len(windows) + 1))
    return Passages(vocabulary, windows, (windows > 0).sum(axis=1), first, pairs[:, 1], names)


def ranks_of_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the pairs (a, b), and each pair's rank from 1; equal pairs share a rank."""
    n, high = len(a), int(max(a.max(), b.max())).bit_length()
    low = n.bit_length()
    if 2 * high + low <= 63:  # sorting packed integers is several times faster
        packed = np.sort((a << (high + low)) | (b << low) | np.arange(n))
        order, key = packed & ((1 << low) - 1), packed >> low
        new = key[1:] != key[:-1]
    else:
        order = np.lexsort((b, a))
        new = (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])
    rank = np.empty(n, np.int64)
    rank[order] = np.concatenate([[1], 1 + np.cumsum(new)])
    return order, rank


def suffix_array(symbols: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """``positions`` sorted by their next ``depth`` symbols; 0 ends a passage. Prefix doubling."""
    if depth == 1:
        return positions[np.argsort(symbols[positions], kind="stable")]
    rank, known = symbols, 1
    while known < depth:
        order, new = ranks_of_pairs(rank[positions], rank[positions + known])
        rank = np.zeros(len(symbols), np.int64)
        rank[positions] = new
        known *= 2
    return positions[order]


def bounds(symbols: np.ndarray, suffixes: np.ndarray, found: Passages) -> tuple[np.ndarray, np.ndarray]:
    """For each window, the range of suffixes that begin with it, by binary search."""
    n, width = found.windows.shape
    out = []
    for after in (False, True):
        low, high = np.zeros(n, np.int64), np.full(n, len(suffixes))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            here = suffixes[np.minimum(middle, len(suffixes) - 1)]
            difference = symbols[here[:, None] + np.arange(width)] - found.windows
            difference[np.arange(width) >= found.sizes[:, None]] = 0
            sign = difference[np.arange(n), (difference != 0).argmax(axis=1)]
            below = (sign < 0) | ((sign == 0) & after)
            low, high = np.where(open_ & below, middle + 1, low), np.where(open_ & ~below, middle, high)
        out.append(low)
    return out[0], out[1]


def spread(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """begin[0], begin[0] + 1, ... size[0] numbers, then the same for the others."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + size, size)


def search(texts: pa.Array, found: Passages) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[list[str]]]:
    """Per text: its number of words, the merged word ranges that match, and the items they come from."""
    words = split_words(texts)
    n, counts, width = len(texts), np.diff(words.first), found.windows.shape[1]
    spans, items = [[] for _ in range(n)], [[] for _ in range(n)]
    if not len(found.windows) or not len(words.code):
        return counts, spans, items
    # word numbers with a 0 after every document and for words that no item has
    near = np.minimum(np.searchsorted(found.vocabulary, words.code), len(found.vocabulary) - 1)
    number = np.where(found.vocabulary[near] == words.code, near + 1, 0)
    begins = words.first[:-1] + np.arange(n)
    symbols = np.zeros(len(number) + n + 2 * width, np.int64)
    symbols[np.arange(len(number)) + np.repeat(np.arange(n), counts)] = number
    edges = np.diff((symbols > 0).astype(np.int8), prepend=0)
    start, stop = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    long = stop - start >= found.sizes.min()
    positions = spread(start[long], (stop - start)[long])
    if not len(positions):
        return counts, spans, items
    suffixes = suffix_array(symbols, positions, width)
    low, high = bounds(symbols, suffixes, found)
    window = np.repeat(np.arange(len(low)), high - low)
    place = suffixes[spread(low, high - low)]
    # overlapping occurrences merge into the longest matches
    change = np.bincount(place, minlength=len(symbols)) - np.bincount(place + found.sizes[window], minlength=len(symbols))
    edges = np.diff((np.cumsum(change) > 0).astype(np.int8), prepend=0)
    start, stop = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    for text, a, b in zip(np.searchsorted(begins, start, "right") - 1, start, stop, strict=True):
        spans[text].append((int(a - begins[text]), int(b - begins[text])))
    text = np.searchsorted(begins, place, "right") - 1
    pairs = np.unique(np.stack([text, window], axis=1), axis=0) if len(text) else np.zeros((0, 2), np.int64)
    size = found.first[pairs[:, 1] + 1] - found.first[pairs[:, 1]]
    owner = found.owners[spread(found.first[pairs[:, 1]], size)]
    for text, item in np.unique(np.stack([np.repeat(pairs[:, 0], size), owner], axis=1), axis=0):
        items[text].append(found.names[item])
    return counts, spans, items


def item_blocks(items: DataFrame, id_column: str, text_column: str, width: int) -> Iterator[Passages]:
    """The test items in blocks of bounded size, fetched one after another."""
    names, texts, size = [], [], 0
    rows = items.selectExpr(f"cast(`{id_column}` as string) as id", f"`{text_column}` as text")
    for row in rows.filter("id is not null and text is not null").toLocalIterator():
        names.append(row.id)
        texts.append(row.text)
        size += len(row.text)
        if size >= ITEM_CHARS:
            yield passages(names, texts, width)
            names, texts, size = [], [], 0
    if names:
        yield passages(names, texts, width)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: list[str],
    width: int = 10,
    text_column: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Where the test items' passages occur: ``row`` (a struct of the columns in ``keep``), ``n_words``, ``spans``, ``items``.

    A passage is ``width`` consecutive words of an item, or the whole item if it has fewer. ``spans``
    are the matched ranges of word numbers, overlapping ones merged within a pass; ``items`` are the ids of the matching items
    as text, without repeats. Null and empty documents have no words and match nothing; null items or
    item ids are skipped; items that share an id count as one. Repeated documents are all reported.
    Input columns stay inside ``row``, so their names cannot clash with the results.
    """
    spark = docs.sparkSession
    row = F.struct(*[F.col(f"`{c}`") for c in keep])
    found = docs.select(
        row.alias("row"),
        F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<begin:int,end:int>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    row_type = found.schema["row"].dataType.simpleString()
    parts = item_blocks(benchmark, item_id, item_text, width)
    part = next(parts, passages([], [], width))
    while part:
        following = next(parts, None)
        known = spark.sparkContext.broadcast(part)
        names = ["row", "text", "n_words", "spans", "items"]

        def match(batches: Iterator[pa.RecordBatch], known=known, names=names) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in blocks(batch, "text"):
                    counts, spans, items = search(block.column("text"), known.value)
                    before = [block.column(c).to_pylist() for c in ("spans", "items")]
                    spans = [[(s["begin"], s["end"]) for s in a] + b for a, b in zip(before[0], spans, strict=True)]
                    items = [sorted({*a, *b}) for a, b in zip(before[1], items, strict=True)]
                    span_type = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
                    made = {
                        "row": block.column("row"),
                        "text": block.column("text"),
                        "n_words": pa.array(counts, pa.int64()),
                        "spans": pa.array([[{"begin": a, "end": b} for a, b in s] for s in spans], span_type),
                        "items": pa.array(items, pa.list_(pa.string())),
                    }
                    yield pa.RecordBatch.from_arrays([made[c] for c in names], names)

        if following:
            found = stored(found.mapInArrow(match, f"row {row_type}, text string, n_words long, {FOUND}"), "passages")
        else:
            names.remove("text")
            found = found.mapInArrow(match, f"row {row_type}, n_words long, {FOUND}")
        part = following
    return found


#: Words in the union of all spans.
MATCHED_WORDS = """aggregate(array_sort(spans), named_struct('n', 0L, 'upto', 0),
    (a, s) -> named_struct('n', a.n + greatest(0, s.end - greatest(s.begin, a.upto)), 'upto', greatest(a.upto, s.end)),
    a -> a.n)"""


def contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per document: its id, ``n_words``, ``n_hit`` words inside test passages, ``n_items``, ``items_sha256`` of
    the sorted item ids joined by commas, and ``contaminated``. See ``find_passages`` for odd rows."""
    found = find_passages(docs, benchmark, [id_column])
    return found.select(
        F.col(f"row.`{id_column}`").alias(id_column),
        "n_words",
        F.expr(MATCHED_WORDS).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents, with all their columns, in which no passage of a test item occurs."""
    return find_passages(docs, benchmark, docs.columns, text_column=text_column).filter("size(spans) = 0").select("row.*")
