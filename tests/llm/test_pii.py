"""Identifiers against a plain scan with Python's patterns, and discovery by context. All identifiers are made up."""

import hashlib
import re

import pytest

from aerowx.llm import pii
from tests.conftest import data_dir

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def good(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, digits[::-1])))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def expected(text):
    text = text or ""
    # the plain e-mail pattern takes quadratic time on long runs of letters
    searched = {k: text if k != "email" or "@" in text else "" for k in PLAIN}
    spans = {k: [(m.start(), m.end()) for m in re.finditer(p, searched[k]) if good(k, m[0])] for k, p in PLAIN.items()}
    joined = ",".join(f"{k}:{a}:{b}" for k in PLAIN for a, b in spans[k])
    return (*(len(spans[k]) for k in PLAIN), hashlib.sha256(joined.encode()).hexdigest(), joined)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_documents(spark, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet")
    found = sorted(map(str, (tuple(r) for r in pii.find_identifiers(docs).collect())))
    assert found == sorted(str((d, *expected(t))) for d, t in docs.select("doc_id", "text").collect())


def test_odd_notations(documents, odd_texts):
    texts = odd_texts + [
        "a@b.c_d@e.fg", "a@b.com.x@y.com", "😀 é me@mail.example.org.", "@x.y a@b a@.c", "1.2.3.4.5.6.7.8 1.2.3 256.1.1.1 01.002.3.255 9.9.9.9",
        "4111 1111-1111 1111", "4111 1111 1111 1111 1", "4111111111111111 22", "4111  1111111111111", "x4111111111111111y", "4111111111111112",
        "+1 (383) 555-6083 +12 +1234567 +12345678901234567 ++49 30 1234567.", "+1" + "." * 20_000, "9" * 50_000, "a" * 50_000 + "@b.c", "a." * 20_000,
        "me@mail.example.org " * 300,
    ]
    rows = {r.doc_id: tuple(r)[1:] for r in pii.find_identifiers(documents(texts)).collect()}
    for i, text in enumerate(texts):
        assert rows[i] == expected(text), (text or "")[:80]


def test_context_gives_other_notations_away(documents):
    texts = [f"Some words here and call me on +1 (383) 555-60{n} please" for n in range(10, 40)]
    texts += ["other talk then call me on 0383/5556083x please", "a serial of the 0383/5556084x part", "it came of the +1 (383) 555-7012 box"]
    rows = {r.doc_id: r for r in pii.find_identifiers(documents(texts)).collect()}
    at = texts[30].index("0383")
    assert rows[30].spans == f"phone:{at}:{at + 13}" and rows[30].n_phone == 0
    assert rows[31].spans == ""
    assert rows[0].spans == expected(texts[0])[-1]
    assert pii.find_identifiers(documents([])).count() == 0


def test_context_gives_each_kind_away_in_its_own_notations(documents):
    texts = [f"Some words here and call me on +1 (383) 555-60{n} please" for n in range(10, 40)]
    texts += [f"for more just write to user{n}@example.org please" for n in range(30)]
    texts += [f"it runs on server address 10.0.7.{n} today" for n in range(30)]
    hidden = [
        ("phone", "so call me on ", "555 123 4567"), ("phone", "so call me on ", "(0383) 555 60 83"), ("phone", "so call me on ", "1-383-555-6083x89"),
        ("email", "or write to ", "jane[at]example.org"), ("email", "or write to ", "jane dot doe at example dot org"),
        ("email", "or write to ", "jane (at) mail.example.org"), ("email", "or write to ", "jane_at_example.org"), ("email", "or write to ", "jané@example.org"),
        ("ip", "its server address ", "10,0,0,1"), ("ip", "its server address ", "10 0 0 1"), ("ip", "its server address ", "10[.]0[.]0[.]1"),
        ("ip", "its server address ", "fe80::1"),
    ]
    texts += [f"{before}{match}, or not" for _, before, match in hidden]
    texts += ["or write to us at example.org", "or write to 555 123 4567", "a serial of 555 123 4567 and jane[at]example.org", "so call me on 12 May"]
    rows = {r.doc_id: r for r in pii.find_identifiers(documents(texts)).collect()}
    for i, (kind, before, match) in enumerate(hidden, 90):
        assert rows[i].spans == f"{kind}:{len(before)}:{len(before) + len(match)}", match
    assert [rows[i].spans for i in range(90 + len(hidden), len(texts))] == [""] * 4
