"""Personal identifiers in texts: e-mail and IP addresses, card and phone numbers.

Patterns for each kind find the certain ones. These seed a bootstrap: the two words before known
identifiers become lexical patterns, and patterns form a graph with the tokens they introduce.
Scores spread over it in rounds: a pattern is worth the share of known identifiers among everything
it introduces in the corpus, and a token is worth its best pattern. What follows a trusted pattern and
loosely has the shape of its kind is reported too, so identifiers in unusual notation, also of several
words, are found where texts introduce them as they do others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.llm.storage import stored

#: Kinds in order of report. Possessive repeats and look-behinds keep matching linear on long runs.
#: An e-mail address may also begin where the one before it ended. A card number is a whole run of
#: single digits with at most one space or dash between them.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A token of 7 digits or more in at most 40 characters, whatever else it holds, without the punctuation after it.
DIGITS = r"(?=(?:[^\s0-9]*+[0-9]){7})\S{6,39}[^\s.,;:!?](?=[.,;:!?]*+(?!\S))"
#: Parts of an address, and what stands for @ and for the dot between them. Only a bare word "at" needs a dot after it.
NAME = r"[^\s.,;:!?\"&%@\uFF20()\[\]{}<>]{1,64}+"
AT = r"(?:\s?[(\[{<]\s?(?:at|@)\s?[)\]}>]\s?|\s?[@\uFF20]\s?|&#64;|%40)"
DOT = r"(?:\.|\s\.\s|\s?[(\[{<]\s?(?:dot|\.)\s?[)\]}>]\s?|\sdot\s)"
#: What may stand between the numbers of an IP address, and between the digits of a card or phone number.
POINT = r"[(\[{<]?(?:dot|[^\sA-Za-z0-9])[)\]}>]?"
GAP = r"(?:\x20?[()/\u2013-]{1,3}\x20?|[\x20\u00A0]{1,2}|[.,_\u00B7])"
#: Loose shapes, tried where a token begins. Numbers with spaces begin where their run of digits does.
SHAPES = {
    "email": rf"(?i)(?![a-z0-9._%+-]++@[a-z0-9-]++\.[a-z0-9-])(?:{NAME}(?:{DOT}{NAME}){{0,8}}+"
    rf"(?:{AT}{NAME}(?:{DOT}{NAME}){{0,8}}+|(?<!\b(?:me|us))\sat\s{NAME}(?:{DOT}{NAME}){{1,8}}+)"
    rf"|[^\s@]{{1,64}}?[_-]at[_-]{NAME}(?:(?:{DOT}|[_-]dot[_-]){NAME}){{1,8}}+|[^\s@]{{1,64}}?[_-]at[_-]\S{{1,64}}?[_-]dot[_-]{NAME})",
    "ip": rf"[0-9]{{1,3}}+(?:{POINT}[0-9]{{1,3}}+){{3}}(?![.,-]?[A-Za-z0-9])"
    rf"|(?<![0-9]\x20)[0-9]{{1,3}}+(?:(?:\x20(?:{POINT})?|{POINT})\x20?[0-9]{{1,3}}+){{3}}(?![.,-]?[A-Za-z0-9])"
    rf"|(?=:*+[0-9A-Fa-f])(?:[0-9A-Fa-f]{{0,4}}+:){{2,7}}+[0-9A-Fa-f]{{0,4}}+(?![A-Za-z0-9:])|{DIGITS}",
    "number": rf"(?<![0-9]\x20)[^\sA-Za-z0-9]{{0,3}}+[0-9](?:{GAP}?[0-9]){{6,18}}(?=[^\sA-Za-z0-9]{{0,3}}(?:\s|\z))|{DIGITS}",
}
#: Distinct known identifiers that a pattern must introduce, score from which a token is accepted, and rounds.
LEAST_SUPPORT, ACCEPTED, ROUNDS = 5, 0.8, 3

SPAN = "struct<kind:string,start:int,end:int,match:string>"


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the check-sum test of card numbers."""
    numbers = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda d: d != ""), lambda d: d.cast("int"))
    doubled = F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(r"\A(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.|\z)){4}\z")
    if kind == "card":
        return luhn(digits)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def matches(text: Column, kind: str, pattern: str, loose: bool = False) -> Column:
    """Array of spans, in code points: leftmost matches of the pattern that don't overlap, or if ``loose``, one from every token it fits."""
    if loose:  # takes up one character only, so the next token is tried too
        pattern = rf"(?<!\S)(?=({pattern}))\S"
    # the text between the matches tells where each begins
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(int(loose)))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("match"))
    start = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["end"] + F.length(pair["before"])
        end = begin + F.coalesce(F.length(pair["match"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["match"].alias("match"))
        return F.struct((begin + 1 if loose else end).alias("end"), F.concat(state["found"], F.array(span.cast(SPAN))).alias("found"))

    found = F.filter(F.aggregate(pairs, start, add, lambda state: state["found"]), lambda s: s["match"].isNotNull())
    # much cheaper, and enough to rule most texts out
    hint = text.rlike("(?i)[@\uFF20]|at|&#64;|%40" if loose else "@") if kind == "email" else text.rlike("[0-9]" if kind != "ip" or not loose else "[0-9:]")
    return F.when(hint & text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def words_before(text: Column, start: Column) -> Column:
    """The two words before a position, in lower case; empty if there are not two within 80 characters."""
    near = F.substr(text, F.greatest(start - 80, F.lit(0)) + 1, F.least(start, F.lit(80)))
    return F.regexp_replace(F.lower(F.regexp_extract(near, r"(?<!\S)(\S++\s++\S++)\s++\z", 1)), r"\s+", " ")


def scan(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``row``, ``id``, the certain spans ``base`` and the other ``candidates`` by shape, each with the words before it."""
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    read = docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{id_column}`").alias("id"), text.alias("text"))

    def certain(kind: str) -> Column:
        return F.filter(matches(F.col("text"), kind, PATTERNS[kind]), lambda s: valid(kind, s["match"]))

    # a generator of one row keeps the spans from being computed again for each use
    other = F.concat(*(matches(F.col("text"), shape, pattern, loose=True) for shape, pattern in SHAPES.items()))
    spans = F.struct(F.concat(*map(certain, PATTERNS)).alias("base"), other.alias("other"))
    read = read.select("row", "id", "text", F.inline(F.array(spans)))

    def introduced(spans: Column) -> Column:
        return F.transform(spans, lambda s: s.withField("before", words_before(F.col("text"), s["start"])))

    apart = F.filter("other", lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    return read.select("row", "id", introduced(F.col("base")).alias("base"), introduced(apart).alias("candidates"))


def pattern_totals(docs: DataFrame, text_column: str, patterns: DataFrame) -> DataFrame:
    """How often each pattern, two words, occurs in the whole corpus."""
    words = F.split(F.lower(F.trim(F.col(f"`{text_column}`"))), r"\s+")
    pairs = F.transform(F.slice("words", 2, F.size("words")), lambda w, i: F.concat_ws(" ", F.element_at("words", i + 1), w))
    split = docs.select(F.inline(F.array(F.struct(words.alias("words"))))).filter("size(words) > 1")  # splits each text once
    found = split.select(F.explode(pairs).alias("before"))
    return found.join(patterns, "before").groupBy("before").agg(F.count("*").alias("total"))


def discovered(docs: DataFrame, text_column: str, scanned: DataFrame) -> DataFrame:
    """``row`` and the ``more`` spans that trusted patterns introduce in it."""
    tokens = scanned.select("row", F.explode("candidates").alias("c")).select("row", "c.*").filter("before != ''").withColumnRenamed("kind", "shape")
    known = scanned.select(F.explode("base").alias("b")).select("b.kind", "b.match", "b.before").filter("before != ''")
    support = known.groupBy("kind", "before").agg(F.count_distinct("match").alias("support"), F.count("*").alias("known"))
    shape = F.when(F.col("kind").isin("card", "phone"), "number").otherwise(F.col("kind"))
    support = support.filter(F.col("support") >= LEAST_SUPPORT).withColumn("shape", shape)
    graph = tokens.groupBy("shape", "before", "match").agg(F.count("*").alias("n"))
    patterns = stored(support.join(graph.select("shape", "before").distinct(), ["shape", "before"]), "patterns")
    totals = stored(pattern_totals(docs, text_column, patterns.select("before").distinct()), "pattern-totals")
    patterns = patterns.join(totals, "before")
    graph = stored(graph.join(patterns, ["shape", "before"]).select("shape", "kind", "before", "match", "n", "known", "total"), "pattern-graph")
    scores = graph.select("kind", "match", F.lit(0.0).alias("score")).distinct()
    for _ in range(ROUNDS):
        worth = graph.join(scores, ["kind", "match"]).groupBy("kind", "before").agg(
            ((F.first("known") + F.sum(F.col("n") * F.col("score"))) / F.first("total")).alias("worth")
        )
        scores = stored(graph.join(worth, ["kind", "before"]).groupBy("kind", "match").agg(F.max("worth").alias("score")), "scores")
    best = scores.filter(F.col("score") >= ACCEPTED).withColumn("shape", shape)
    best = best.groupBy("shape", "match").agg(F.max(F.struct("score", "kind")).alias("best"))
    accepted = tokens.join(graph.select("shape", "before", "match").distinct(), ["shape", "before", "match"]).join(best, ["shape", "match"])
    # what has the shape of two kinds is of the one its context speaks for most
    accepted = accepted.groupBy("row", "start").agg(F.max(F.struct("best.score", "best.kind", "end")).alias("best"))
    span = F.struct(F.col("best.kind").alias("kind"), "start", F.col("best.end").alias("end"))
    return accepted.groupBy("row").agg(F.collect_set(span).alias("more"))


def find_identifiers(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its id, the number of certain identifiers of each kind, ``base_sha256`` over these, and all ``spans``.

    A span is written kind:start:end in code points, the end exclusive; spans are ordered by kind (email,
    ip, card, phone), then start, and joined by commas. The counts and the digest cover what the kinds' own
    patterns find; ``spans`` also has what the context gives away. Null texts are empty and have none.
    Repeated rows are all reported, an empty table gives an empty result, other columns are not read.
    """
    scanned = stored(scan(docs, id_column, text_column), "identifiers")
    found = scanned.join(discovered(docs, text_column, scanned), "row", "left")
    base = F.transform("base", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    every = F.concat(base, F.coalesce("more", F.array().cast("array<struct<kind:string,start:int,end:int>>")))

    def written(spans: Column) -> Column:
        place = lambda s: F.struct(F.array_position(F.array(*map(F.lit, PATTERNS)), s["kind"]), s["start"], s["end"], s["kind"].alias("kind"))
        ordered = F.array_sort(F.transform(spans, place))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("id").alias(id_column), *map(count, PATTERNS), F.sha2(written(base), 256).alias("base_sha256"), written(every).alias("spans"))
