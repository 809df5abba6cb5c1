"""How the vocabulary of each source departs from its language: from the other sources, and in single terms.

Texts are counted once; everything after works on the terms that enough documents of a language hold.
A term's share in a group of texts is smoothed and scaled to whole numbers, so all results are exact.

The terms that a source favours most are found by a dominance skyband. A term's value rises with its
count in the source and falls with its count in the language, and equal values rank by text. So a term
with k others that are at least as frequent in the source, at most as frequent in the language and
earlier in the alphabet can't be among the first k. Each partition keeps only terms with fewer such
dominators; the kept ones of all partitions are thinned again and then ranked exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.llm.storage import stored
from aerowx.llm.words import blocks
from aerowx.operators.sizing import broadcast_if_small

#: Byte -> its lower-case form if it belongs to a term (letters and all bytes beyond ASCII), else a space.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
#: Shares are multiples of one part in this many.
SCALE = 1_000_000_000
#: Added to every count, so that a term missing from a source still has a share.
PRIOR = 5
#: Terms that one task counts before it passes its counts on.
MOST_COUNTED = 400_000


def count_terms(docs: DataFrame) -> DataFrame:
    """Partial counts: ``lang, source, term, n`` occurrences and ``docs`` with the term, to be summed.

    ``docs`` needs text, lang and source; nulls there are empty texts. A row with a null term stands
    for the texts themselves, so that a group without any term is known too.
    """
    read = docs.selectExpr(*(f"coalesce({c}, '') as {c}" for c in ("text", "lang", "source")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter, int]] = {}
        for batch in batches:
            for block in blocks(batch, "text"):
                for text, *group in zip(*(block.column(c).to_pylist() for c in ("text", "lang", "source")), strict=True):
                    terms = text.encode().translate(TERM_BYTES).split()
                    n, holding, texts = found.get(tuple(group)) or (Counter(), Counter(), 0)
                    n.update(terms)
                    holding.update(set(terms))
                    found[tuple(group)] = n, holding, texts + 1
                if sum(len(n) for n, _, _ in found.values()) > MOST_COUNTED:
                    yield from counted(found)
                    found = {}
        yield from counted(found)

    return read.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def counted(found: dict[tuple[str, str], tuple[Counter, Counter, int]]) -> Iterator[pa.RecordBatch]:
    """The counts of each group as rows, those of its texts first."""
    for (lang, source), (n, holding, texts) in found.items():
        terms = [None, *(t.decode() for t in n)]
        columns = [
            pa.array([lang] * len(terms)),
            pa.array([source] * len(terms)),
            pa.array(terms, pa.string()),
            pa.array([0, *n.values()], pa.int64()),
            pa.array([texts, *map(holding.__getitem__, n)], pa.int64()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])


def kept_terms(docs: DataFrame, least_docs: int) -> DataFrame:
    """Per language, the terms in at least ``least_docs`` of its documents: ``lang, term, n, sources``.

    ``sources`` lists each source with its count. The row with a null term lists all sources of the
    language. Counts were summed in the tasks before, so a frequent term gives few rows; both
    groupings share one shuffle.
    """
    spread = count_terms(docs).repartition("lang", "term")
    per_source = spread.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    per_term = per_source.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources")
    )
    return stored(per_term.filter(F.col("term").isNull() | (F.col("docs") >= least_docs)).drop("docs"), "kept-terms")


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term counted ``n`` times among ``total``, in whole parts of ``SCALE``, at least 1.

    Decimals keep products beyond 64 bits exact.
    """
    above = F.lit(SCALE).cast("decimal(10,0)") * (n + PRIOR).cast("decimal(20,0)")
    return 1 + F.call_function("div", above, (total + PRIOR * terms).cast("decimal(20,0)"))


def language_groups(kept: DataFrame) -> DataFrame:
    """Per language: its kept ``terms``, their ``total`` count, and its sources in order with each one's total."""
    terms = kept.filter("term is not null")
    sources = kept.filter("term is null").select("lang", F.explode("sources.source").alias("source"))
    totals = terms.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.n").alias("total"))
    groups = sources.join(totals, ["lang", "source"], "left").groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total")))).alias("groups")
    )
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("total"))
    return stored(groups.join(sizes, "lang", "left").fillna(0, ["terms", "total"]), "language-groups")


def source_distances(kept: DataFrame, languages: DataFrame) -> DataFrame:
    """For each two sources of a language, the sum of the differences of their shares: ``lang, source, item, value``.

    Each task sums whole matrices of differences for its terms; only these sums are shuffled.
    """
    terms = kept.filter("term is not null").select("lang", F.map_from_entries("sources").alias("counts"))
    joined = terms.join(broadcast_if_small(languages), "lang")
    shares = joined.select(
        "lang",
        F.transform(
            "groups", lambda g: share(F.coalesce(F.col("counts")[g["source"]], F.lit(0)), g["total"], F.col("terms"))
        ).alias("shares"),
    )

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            lists = batch.column("shares")
            for lang in set(langs.tolist()):
                own = lists.filter(pa.array(langs == lang))
                table = own.flatten().to_numpy().reshape(len(own), -1)
                found = np.stack([np.abs(table - table[:, [i]]).sum(0) for i in range(table.shape[1])])
                sums[lang] = sums.get(lang, 0) + found
        for lang, found in sums.items():
            for i, row in enumerate(found):
                columns = [pa.array([lang]), pa.array([i], pa.int32()), pa.array([row.tolist()], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "i", "differences"])

    partial = shares.mapInArrow(differences, "lang string, i int, differences array<long>")
    sums = partial.select("lang", "i", F.posexplode("differences").alias("j", "value")).groupBy("lang", "i", "j").agg(
        F.sum("value").alias("value")
    )
    sources = languages.select("lang", F.posexplode("groups.source").alias("i", "source"))
    others = sources.select("lang", F.col("i").alias("j"), F.col("source").alias("item"))
    pairs = sources.join(others, "lang").filter("i != j")  # every pair of sources is a row of the result
    return pairs.join(sums, ["lang", "i", "j"], "left").select(
        "lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value")
    )


def skyband(n: np.ndarray, lang_n: np.ndarray, terms: list[str], k: int) -> list[int]:
    """Which terms have fewer than ``k`` dominators: others with n no lower, lang_n no higher, and an earlier text.

    All dominators of a term come before it in the order used here. If it has k of them, then k are
    in the band themselves, so comparing it with the band found so far is enough.
    """
    place = np.empty(len(terms), np.int64)
    place[sorted(range(len(terms)), key=terms.__getitem__)] = np.arange(len(terms))
    band, lows, places, size = [], np.empty(len(terms), np.int64), np.empty(len(terms), np.int64), 0
    for i in np.lexsort((place, lang_n, -n)).tolist():
        if size < k or np.count_nonzero((lows[:size] <= lang_n[i]) & (places[:size] < place[i])) < k:
            band.append(i)
            lows[size], places[size], size = lang_n[i], place[i], size + 1
    return band


def undominated(counts: DataFrame, k: int) -> DataFrame:
    """Of ``lang, source, term, n, lang_n``, the k-skyband that each partition finds for each source.

    Rows are thinned whenever ``MOST_COUNTED`` wait, so a task holds no more than these and the bands.
    """

    def band(table: pa.Table) -> pa.Table:
        groups: dict[tuple[str, str], list[int]] = {}
        for i, group in enumerate(zip(table["lang"].to_pylist(), table["source"].to_pylist(), strict=True)):
            groups.setdefault(group, []).append(i)
        kept = []
        for rows in groups.values():
            part = table.take(pa.array(rows))
            own = skyband(part["n"].to_numpy(), part["lang_n"].to_numpy(), part["term"].to_pylist(), k)
            kept += [rows[i] for i in own]
        return table.take(pa.array(kept, pa.int64()))

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, waiting = pa.Table.from_batches([], schema), []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= MOST_COUNTED:
                table, waiting = band(pa.Table.from_batches([*table.to_batches(), *waiting], schema)), []
        yield from band(pa.Table.from_batches([*table.to_batches(), *waiting], schema)).to_batches()

    schema = pa.schema([*((c, pa.string()) for c in ("lang", "source", "term")), *((c, pa.int64()) for c in ("n", "lang_n"))])
    return counts.select(*schema.names).mapInArrow(thin, "lang string, source string, term string, n long, lang_n long")


def favoured_terms(kept: DataFrame, languages: DataFrame, k: int) -> DataFrame:
    """The ``k`` terms whose share in a source exceeds that in its language most: ``lang, source, item, value``."""
    counts = kept.filter("term is not null").select("lang", "term", F.col("n").alias("lang_n"), F.inline("sources"))
    band = undominated(undominated(counts, k).repartition("lang", "source"), k)
    groups = languages.select("lang", "terms", F.col("total").alias("lang_total"), F.inline("groups"))
    valued = band.join(broadcast_if_small(groups), ["lang", "source"]).select(
        "lang",
        "source",
        F.col("term").alias("item"),
        (share(F.col("n"), F.col("total"), F.col("terms")) - share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).alias("value"),
    )
    return valued.filter("value > 0")


def divergence(docs: DataFrame, least_docs: int = 30, k: int = 50) -> DataFrame:
    """Per language and source, ranked: its distance to each other source, and the ``k`` terms it favours most.

    Columns: ``lang, source, part`` ('pair' or 'term'), ``item`` (the other source or the term),
    ``value`` and ``rank``; equal values rank by item. Null text, lang and source are read as empty
    texts. A language without terms in ``least_docs`` documents has distances of 0 and no terms; its only
    source has no rows. Repeated rows count each. An empty table gives no rows. Other columns are not read.
    """
    kept = kept_terms(docs, least_docs)
    languages = language_groups(kept)
    parts = {"pair": source_distances(kept, languages), "term": favoured_terms(kept, languages, k)}
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [
        rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
        for part, rows in parts.items()
    ]
    return ranked[0].unionByName(ranked[1].filter(F.col("rank") <= k))
