"""Merge-type encoding against the library, on whole texts. All texts are made up for the tests."""

import os
import random
from hashlib import sha256

import numpy as np
import pytest

from aerowx.llm import piece_merging
from tests.conftest import data_dir

sentencepiece = pytest.importorskip("sentencepiece")


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_file=model)


def test_ids_equal_the_librarys_on_random_texts(model, library):
    rng = random.Random(1)
    signs = ["the", "ing", "Wort", "é", "漢", "😀", " ", "  ", "\n", "\t", "▁", "\x00", " ", "'s", "12", ".", "<s>", "</s>", "<0x0A>", "́", "q"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(40))) for _ in range(3000)]
    with open(model, "rb") as f:
        vocabulary = piece_merging.MergeVocabulary(f.read())
    wanted = library.encode(texts, add_bos=True, add_eos=True)
    ids = vocabulary.encode(texts)
    assert [i.tolist() for i in ids] == wanted
    assert vocabulary.decode(ids) == library.decode(wanted)


def test_odd_texts(spark, model, library, documents, odd_texts):
    docs = documents(odd_texts)
    found = piece_merging.encode_texts(docs.withColumnRenamed("lang", "ids").withColumnRenamed("source", "decoded"), model)
    wanted = {i: library.encode(t or "", add_bos=True, add_eos=True) for i, t in enumerate(odd_texts)}
    assert {r.doc_id: r.ids for r in found.collect()} == wanted
    assert {r.doc_id: r.decoded for r in found.collect()} == {i: library.decode(ids) for i, ids in wanted.items()}
    assert piece_merging.encode_texts(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_digests_of_documents(spark, model, library, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet")
    found = {tuple(r) for r in piece_merging.encoding_digests(docs, model).collect()}
    wanted = set()
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        decoded = library.decode(ids).encode()
        wanted.add((doc_id, len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(decoded).hexdigest()))
    assert found == wanted


def test_words_are_forgotten_beyond_the_limit(model, library, monkeypatch):
    monkeypatch.setattr(piece_merging, "MOST_WORDS", 5)
    with open(model, "rb") as f:
        vocabulary = piece_merging.MergeVocabulary(f.read())
    for text in ("one two three four", "five six one", "seven eight nine ten eleven twelve"):
        assert vocabulary.encode([text])[0].tolist() == library.encode(text, add_bos=True, add_eos=True)
