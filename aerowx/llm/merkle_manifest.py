"""A Merkle manifest of a corpus: one root digest that commits to every document, and a proof per document.

Each document is a leaf. The leaves of a source are hashed together in runs of three, level by level, to
one digest; the sources' digests are hashed together likewise. Levels are stored as rows that name their
parent. A recursive query then climbs from every leaf to the root: each step appends the siblings that the
leaf meets and folds the digest of the copy at hand with them. An altered copy arrives at another root.

Digests are hashed as lower-case hex text, and kept as bytes in between.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.llm.storage import stored
from aerowx.operators.sizing import broadcast_if_small
from aerowx.session import new_run_dir

#: Nodes hashed together.
WIDTH = 3
#: A node's number holds its level from this bit on. Levels above the sources' digests count from ``ABOVE_SOURCES``.
LEVEL = 1 << 56
ABOVE_SOURCES = 64
#: Spark ends a recursive query beyond this many rows, a million unless set. A climb has some for each document.
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

#: A digest put between its siblings and hashed with them; and these siblings, end to end.
FOLDED = "unhex(sha2(lower(array_join(transform(n.children, (h, i) -> hex(if(i = c.slot, c.digest, h))), '')), 256))"
SIBLINGS = "unhex(array_join(transform(filter(n.children, (h, i) -> i != c.slot), h -> hex(h)), ''))"

#: Two thirds of all nodes are on the first level. Leaves pass it at once, so that later steps read the others only.
CLIMB = f"""
WITH RECURSIVE climb(leaf, parent, slot, step, digest, siblings) AS (
  SELECT c.leaf, nvl2(n.node, n.parent, c.parent), nvl2(n.node, n.slot, c.slot), 1, nvl2(n.node, {FOLDED}, c.digest), {SIBLINGS}
  FROM {{leaves}} c LEFT JOIN {{first}} n ON n.node = c.parent
  UNION ALL
  SELECT c.leaf, n.parent, n.slot, c.step + 1, {FOLDED}, {SIBLINGS}
  FROM climb c JOIN {{nodes}} n ON n.node = c.parent
)
SELECT leaf, step, if(parent IS NULL, digest, NULL) AS arrived, siblings FROM climb
"""


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def hex_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def row_digest(columns: Sequence[str]) -> Column:
    """The digest of a row: of each value its length in UTF-8 bytes, a colon and the value, or a dash for null."""
    values = [F.col(c).cast("string") for c in columns]
    return text_digest(
        F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values))
    )


def numbered(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """``df``, stored, with each row's number from 0 on in the given order, without sorting in one task.

    Ranges of rows are sorted apart; only their sizes, a row each, are added up.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(ranges.withColumn("at", F.monotonically_increasing_id()), name)  # the range's number from bit 33 on
    placed = placed.withColumn("range", F.shiftright("at", 33))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("range").agg(F.count("*").alias("rows"))
    starts = sizes.select("range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    number = F.col("start") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(broadcast_if_small(starts), "range").withColumn("number", number).drop("range", "at", "start")


def above(level: int) -> tuple[Column, Column]:
    """The parent of a node on ``level`` and its place below it; beyond a source's last level, among the sources."""
    several, inner = F.col("size") > 1, F.lit((level + 1) * LEVEL) + F.col("tree") + F.floor(F.col("index") / WIDTH)
    outer = F.lit((ABOVE_SOURCES + 1) * LEVEL) + F.floor(F.col("rank") / WIDTH)
    return F.when(several, inner).otherwise(outer).alias("parent"), (
        F.when(several, F.col("index") % WIDTH).otherwise(F.col("rank") % WIDTH).cast("int").alias("slot")
    )


def write_levels(level: DataFrame, most: int, lowest: int, folder: str) -> list[str]:
    """Writes all levels above ``level`` and returns their paths.

    ``level`` has ``tree, rank, index, size, digest``: which tree, its place among the sources, the
    node's place in the level, and how many there are. The largest tree has ``most`` nodes.
    """
    paths, number = [], lowest
    while most > 1:
        number, most = number + 1, math.ceil(most / WIDTH)
        runs = level.filter("size > 1").groupBy("tree", "rank", "size", F.floor(F.col("index") / WIDTH).alias("run")).agg(
            F.array_sort(F.collect_list(F.struct("index", "digest")))["digest"].alias("children")  # at most three
        )
        joined = F.array_join(F.transform("children", F.hex), "")
        nodes = runs.select(
            "tree", "rank", F.col("run").alias("index"), F.ceil(F.col("size") / WIDTH).alias("size"), "children",
            text_digest(F.lower(joined)).alias("digest"),
        )
        node = F.lit(number * LEVEL) + F.col("tree") + F.col("index")
        paths.append(f"{folder}/level-{number}")
        nodes.select("*", node.alias("node"), *above(number)).write.parquet(paths[-1])
        level = level.sparkSession.read.schema(NODES).parquet(paths[-1])
    return paths


NODES = "tree long, rank long, index long, size long, children array<binary>, digest binary, node long, parent long, slot int"


def prove(
    docs: DataFrame,
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    received: dict[str, str] | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Builds the manifest over ``docs`` and checks each document's copy against it.

    ``columns`` are covered by the digests; ``received`` names, for some of them, the column that holds
    the value of the copy to check. Per row: its id, ``leaf``, the digest ``subroot`` of its source,
    ``root``, ``proof_sha256`` (the digest of all siblings on the way up), ``folded_root`` (where the copy
    arrives) and ``verified``, whether that is the root. Leaves are ordered by id, null first, then by
    digest, so repeated rows are leaves of their own. A null source is a source. An empty table gives no
    rows. Other columns are not read.
    """
    spark = docs.sparkSession
    copies = [(received or {}).get(c, c) for c in columns]
    digests = docs.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"),
        row_digest(columns).alias("digest"), row_digest(copies).alias("received"),
    )
    leaves = numbered(stored(digests, "manifest-digests"), ["source", "id", "digest"], "manifest-leaves")
    leaves = leaves.withColumnRenamed("number", "leaf")
    sources = leaves.groupBy("source").agg(F.min("leaf").alias("tree"), F.count("*").alias("size"))
    sources = numbered(sources, ["source"], "manifest-sources")
    n_sources, largest = sources.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    sources = sources.select(
        F.col("source").alias("of"), "tree", "size", F.when(F.lit(n_sources > 1), F.col("number")).alias("rank")
    )
    placed = leaves.join(broadcast_if_small(sources), F.col("source").eqNullSafe(F.col("of"))).drop("source", "of")
    placed = stored(placed.withColumn("index", F.col("leaf") - F.col("tree")).select("*", *above(0)), "manifest-tree")

    folder = new_run_dir(spark, "manifest-nodes")
    tree_columns = ["tree", "rank", "index", "size", "digest"]
    lower = write_levels(placed.select(*tree_columns), largest, 0, folder)
    done = placed.filter("size = 1").select("tree", "rank", "digest")
    if lower:
        done = done.unionByName(spark.read.schema(NODES).parquet(*lower).filter("size = 1").select("tree", "rank", "digest"))
    done = stored(done, "manifest-subroots")
    tops = done.select(
        F.lit(0).cast("long").alias("tree"), F.lit(None).cast("long").alias("rank"), F.coalesce("rank", F.lit(0)).alias("index"),
        F.lit(n_sources).cast("long").alias("size"), "digest",
    )
    upper = write_levels(tops, n_sources, ABOVE_SOURCES, folder)
    last = spark.read.schema(NODES).parquet(upper[-1]) if upper else done
    root = F.lit(bytes(next(iter(last.select("digest").take(1)), [b""])[0]))

    first, rest = (
        spark.read.schema(NODES).parquet(*paths) if paths else spark.createDataFrame([], NODES)
        for paths in (lower[:1], [*lower[1:], *upper])
    )
    climbed = climb(placed.select("leaf", "parent", "slot", F.col("received").alias("digest")), first, rest)
    subroots = done.select("tree", F.col("digest").alias("subroot"))
    return placed.join(broadcast_if_small(subroots), "tree").join(climbed, "leaf").select(
        F.col("id").alias(id_column), hex_text(F.col("digest")).alias("leaf"), hex_text(F.col("subroot")).alias("subroot"),
        hex_text(root).alias("root"), "proof_sha256", hex_text(F.col("folded")).alias("folded_root"),
        (F.col("folded") == root).alias("verified"),
    )


def climb(leaves: DataFrame, first: DataFrame, nodes: DataFrame) -> DataFrame:
    """Where each leaf arrives: ``leaf, folded, proof_sha256``, stored. All leaves take one level a step.

    The nodes aren't marked for broadcast: every step would send them through the driver anew.
    """
    spark, columns = leaves.sparkSession, ["node", "parent", "slot", "children"]
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        steps = spark.sql(CLIMB, leaves=leaves, first=first.select(*columns), nodes=nodes.select(*columns))
        siblings = F.array_sort(F.collect_list(F.struct("step", "siblings")))["siblings"]
        arrived = steps.groupBy("leaf").agg(F.max("arrived").alias("folded"), siblings.alias("siblings"))
        proof = F.sha2(F.lower(F.array_join(F.transform("siblings", F.hex), "")), 256)
        return stored(arrived.select("leaf", "folded", proof.alias("proof_sha256")), "manifest-proofs")
    finally:
        spark.conf.set(ROW_LIMIT, limit)
