"""Token counts and token files against the tokenizer library applied to whole texts."""

import os
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from aerowx.llm import token_counts, token_files
from aerowx.llm.pieces import PieceTable, read_tokenizer
from aerowx.session import new_run_dir
from tests.conftest import data_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def whole_ids(texts):
    tokenizer = Tokenizer.from_file(PATH)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_counts_equal_whole_text_encoding(documents, odd_texts):
    found = token_counts.count_tokens(documents(odd_texts), PATH).collect()
    rows = {r.doc_id: r for r in found}
    assert len(found) == len(odd_texts)
    for i, (text, ids) in enumerate(zip(odd_texts, whole_ids(odd_texts), strict=True)):
        assert (rows[i].n_tokens, rows[i].n_bytes) == (len(ids), len((text or "").encode())), text
        assert rows[i].over_limit == (len(ids) > 1024)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_files_round_trip(spark, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet")
    rows = sorted(docs.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id, r.text or ""))
    start, expected = 0, []
    for row, ids in zip(rows, whole_ids([r.text for r in rows]), strict=True):
        ids = [*ids, 0]
        expected.append((row.doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    found = token_files.encode_documents(docs, PATH).orderBy("start").collect()
    assert [tuple(r) for r in found] == expected


def test_odd_texts_round_trip(documents, odd_texts):
    found = token_files.encode_documents(documents(odd_texts), PATH).orderBy("doc_id").collect()
    assert [r.n_tokens for r in found] == [len(ids) + 1 for ids in whole_ids(odd_texts)]


def test_sequences_have_equal_length_and_masked_padding(spark, documents):
    folder = new_run_dir(spark, "token-files-test")
    docs = documents(["a few words of text " * n for n in range(1, 40)])
    index = token_files.write_token_files(docs, PATH, folder, length=16, rows=4)
    total = 0
    for row in index.select("file").distinct().collect():
        with pa.memory_map(row.file.removeprefix("file://")) as source:
            table = pa.ipc.open_file(source).read_all()
        ids, mask = table["ids"].combine_chunks(), table["mask"].combine_chunks()
        assert ids.type == pa.list_(pa.uint16(), 16)
        flat = np.array(mask.flatten().to_pylist())
        assert not flat[flat.sum() :].any(), "padding comes last"
        total += int(flat.sum())
    assert total == index.agg({"n_tokens": "sum"}).first()[0]
    assert token_files.read_token_files(index).count() == 39


def test_empty_tables(documents):
    assert token_counts.count_tokens(documents([]), PATH).count() == 0
    assert token_files.encode_documents(documents([]), PATH).count() == 0


def test_ids_of_many_pieces_are_converted_together():
    converted = []
    table = PieceTable(read_tokenizer(PATH), lambda ids: converted.append(ids) or token_files.short_ids(ids))
    words = {a + b for a in "abcdefghij" for b in "klmnopqrst"}
    table.learn(words)
    assert len(converted) == 1
    assert all(table.known[w] == token_files.short_ids(whole_ids([" " + w])[0]) for w in sorted(words)[:5])
