"""Mixes sources to target weights by weighted sampling without replacement.

A source that needs more words than it has is first taken whole as often as it fits (complete
epochs). The rest is drawn by Efraimidis and Spirakis's method: each document gets an
exponentially distributed key, divided by its quality weight, and documents are taken in key order
until the prefix sum of their words reaches the budget. That order depends on the key alone, so a
source's draw comes down to one cut-off key: word sums of key ranges show which range the budget
ends in, and only that range is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.llm.storage import stored

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: Documents in one key range, about.
RANGE_ROWS = 2_000
#: Quality weights whose key distributions, in equal parts, set the key ranges.
RANGE_WEIGHTS = (0.1, 0.2, 0.4, 0.7, 1.0)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null texts have none."""
    # Every such run begins after white space or at the start: collapse the runs, then count what is left.
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*+", "w")) - F.when(
        F.coalesce(text, F.lit("")).rlike(r"\A[\x20\x09-\x0D]"), F.length(F.regexp_extract(text, r"\A[\x20\x09-\x0D]+", 0))
    ).otherwise(0)


def quality(text: Column) -> Column:
    """A weight from 0.1 to 1 that falls with the share of digits and symbols in the text."""
    marks = F.length(F.coalesce(text, F.lit(""))) - F.length(F.translate(F.coalesce(text, F.lit("")), "0123456789#$%&*+/<=>@[]^_{|}~", ""))
    return F.greatest(F.lit(0.1), 1 - 4 * marks / F.greatest(F.length(text), F.lit(1)))


def source_targets(sizes: DataFrame, budget_share: float, most_epochs: float) -> DataFrame:
    """Per ``source`` with ``source_size``: the ``target`` number of words.

    Targets share ``budget_share`` of all words by weight. None exceeds ``most_epochs`` times its
    source's size; what that frees is shared by weight among the others until none is above. In order
    of size per weight the capped sources come first, so running sums find them without a loop.
    """
    position = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(WEIGHTS)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), position + 1))
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    cap = most_epochs * F.col("source_size")
    left = weighted.withColumns(
        {
            "words_left": budget_share * F.sum("source_size").over(everything)
            - F.coalesce(F.sum(cap).over(before), F.lit(0.0)),
            "weight_left": F.sum("weight").over(in_order.rowsBetween(0, Window.unboundedFollowing)),
            "place": F.row_number().over(in_order),
        }
    )
    left = left.withColumn("level", F.col("words_left") / F.col("weight_left"))  # words per weight if none of the rest is capped
    left = left.withColumn("capped", F.col("level") * F.col("weight") > cap)
    level = F.min(F.when(~F.col("capped"), F.struct("place", "level"))).over(everything)  # of the first that isn't capped
    return left.select("source", "source_size", F.when(F.col("capped"), cap).otherwise(level["level"] * F.col("weight")).alias("target"))


def sampling_key(id_column: str, text_column: str, seed: int) -> Column:
    """Exponentially distributed, divided by the document's quality weight; equal for equal ids and texts."""
    text = F.col(f"`{text_column}`")
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(f"`{id_column}`"), text), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(uniform) / quality(text)


def key_range(key: Column, ranges: int) -> Column:
    """The number of the range that a key falls into, in key order.

    Keys of one weight w are exponentially distributed with rate w. As every weight has one of
    ``RANGE_WEIGHTS`` at most a factor of 2 below it, no range gets over 10 times its even share of a corpus,
    whatever the quality of its texts.
    """
    below = [1 - F.exp(-weight * key) for weight in RANGE_WEIGHTS]
    return F.floor(sum(below[1:], below[0]) / len(below) * ranges)


def plan_mix(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    budget_share: float = 1.5,
    most_epochs: float = 2.0,
    seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """(``keys``: a row per document with id, source, size and key; ``cuts``: a row per source).

    A document is taken ``epochs`` times, and once more if its key is at most ``cut``.
    """
    keys = docs.select(
        F.col(f"`{id_column}`").alias("id"),
        F.col(f"`{source_column}`").alias("source"),
        word_count(F.col(f"`{text_column}`")).cast("long").alias("size"),
        sampling_key(id_column, text_column, seed).alias("key"),
    )
    keys = stored(keys, "mix-keys")
    ranges = max(1, keys.count() // RANGE_ROWS)
    ranged = keys.withColumn("range", key_range(F.col("key"), ranges))
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sums = stored(sums, "mix-ranges")
    targets = source_targets(sums.groupBy("source").agg(F.sum("range_size").alias("source_size")), budget_share, most_epochs)
    targets = targets.withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    ).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    targets = stored(targets, "mix-targets")
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    started = sums.withColumn("before", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
    ends_here = (F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("range_size"))
    last = started.join(targets, same(started, targets) & ends_here).select(
        started["source"], "range", (F.col("rest") - F.col("before")).alias("rest")
    )
    inside = ranged.join(last, same(ranged, last) & (ranged["range"] == last["range"])).select(
        ranged["source"], "key", "size", "rest"
    )
    # a document is taken if at least half of it lies within the budget
    upto = Window.partitionBy("source").orderBy("key")
    taken = inside.withColumn("middle", F.sum("size").over(upto) - F.col("size") / 2)
    found = taken.groupBy("source").agg(
        F.max(F.when(F.col("middle") <= F.col("rest"), F.col("key"))).alias("in_range"), F.min("key").alias("first")
    )
    below = F.col("first") * (1 - 1e-15)  # all earlier ranges, nothing of this one
    found = found.select(F.col("source").alias("cut_source"), F.coalesce("in_range", below).alias("cut"))
    cuts = targets.join(found, targets["source"].eqNullSafe(found["cut_source"]), "left").select(
        "source", "source_size", "target", "epochs", F.coalesce("cut", F.lit(-1.0)).alias("cut")
    )
    return keys, stored(cuts, "mix-cuts")


def mixed_sizes(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """Per document: its id, ``size`` in words, ``source_size``, its source's ``target``, and the words ``taken``.

    Null texts have size 0 and take nothing. A null source is a source of its own, last in order.
    Reruns agree, as keys are hashes of id and text; fully equal rows share a key and are taken
    together. An empty table gives an empty result. Other columns are not read.
    """
    keys, cuts = plan_mix(docs, id_column, **options)
    return keys.join(cuts, keys["source"].eqNullSafe(cuts["source"])).select(
        F.col("id").alias(id_column),
        "size",
        "source_size",
        "target",
        (F.col("size") * (F.col("epochs") + (F.col("key") <= F.col("cut")).cast("long"))).alias("taken"),
    )


def mix_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 17,
    **options,
) -> DataFrame:
    """The mixed corpus: each document, with all its columns, as often as the mix takes it. See ``mixed_sizes``."""
    _, cuts = plan_mix(docs, id_column, text_column, source_column, seed=seed, **options)
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(f"`{source_column}`").alias("from"),
        sampling_key(id_column, text_column, seed).alias("key"),
    )
    copies = (F.col("epochs") + (F.col("key") <= F.col("cut")).cast("long")).cast("int")
    taken = rows.join(cuts, rows["from"].eqNullSafe(cuts["source"])).select("row", F.array_repeat(F.lit(0), copies).alias("copies"))
    return taken.select("row", F.explode("copies")).select("row.*")
