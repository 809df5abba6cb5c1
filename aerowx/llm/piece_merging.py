"""Encoding and decoding with merge-type SentencePiece vocabularies.

A text starts as single characters. Adjacent symbols whose joined text is a piece wait in an agenda; the
pair with the best score, the leftmost of equals, is merged first. What is no piece in the end is spelled
in bytes. No piece of such a vocabulary goes on past the end of a word, so texts are cut there and each
distinct word is merged once per worker. The library encodes the new words of every batch too, and a
difference is an error. Decoding is the library's own.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerowx.llm.words import blocks

#: How the vocabulary writes a space.
SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Words that one worker remembers at a time.
MOST_WORDS = 1_000_000


class MergeVocabulary:
    """A merge-type vocabulary: its pieces, and the words merged lately."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

        self.library = SentencePieceProcessor(model_proto=model)
        proto = ModelProto.FromString(model)
        rules, kind = proto.normalizer_spec, ModelProto.SentencePiece
        if proto.trainer_spec.model_type != TrainerSpec.BPE or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("not a merge-type vocabulary with leading spaces")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("vocabularies that alter texts are not supported")
        pieces = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kind.NORMAL}
        if len(pieces) + sum(p.type in (kind.UNKNOWN, kind.CONTROL, kind.BYTE) for p in proto.pieces) < len(proto.pieces):
            raise ValueError("vocabularies with user-defined or unused pieces are not supported")
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError("vocabularies with pieces across words are not supported")
        self.byte_ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(self.library.is_byte, self.byte_ids)):
            raise ValueError("vocabularies that don't spell in bytes are not supported")
        self.pieces = pieces
        self.cost = {p: -proto.pieces[i].score for p, i in pieces.items()}
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.known: dict[str, bytes] = {}

    def merge(self, word: str) -> list[int]:
        """The ids of one word."""
        symbols, cost = list(word), self.cost
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        pairs = map("".join, zip(symbols, symbols[1:], strict=False))
        agenda = [(cost[pair], i, pair) for i, pair in enumerate(pairs) if pair in cost]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            if right == len(symbols) or not symbols[left] or symbols[left] + symbols[right] != pair:
                continue  # one of the two was merged with another since
            symbols[left], symbols[right] = pair, ""
            after[left] = follower = after[right]
            leader = before[left]
            if follower < len(symbols):
                before[follower] = left
                if (longer := pair + symbols[follower]) in cost:
                    heappush(agenda, (cost[longer], left, longer))
            if leader >= 0 and (longer := symbols[leader] + pair) in cost:
                heappush(agenda, (cost[longer], leader, longer))
        ids = []
        for symbol in filter(None, symbols):
            if symbol in self.pieces:
                ids.append(self.pieces[symbol])
            else:
                ids += [self.byte_ids[b] for b in symbol.encode()]
        return ids

    def learn(self, words: Iterable[str]) -> None:
        """Merges the words not known yet and compares them with the library's encoding."""
        words = set(words)
        new = list(words.difference(self.known))
        if new and len(self.known) + len(new) > MOST_WORDS:
            self.known, new = {}, list(words)
        for begin in range(0, len(new), 10_000):
            part = new[begin : begin + 10_000]
            ids = list(map(self.merge, part))
            # the library itself puts the first space before a text, unless the text is empty
            wanted = self.library.encode([w.removeprefix(self.prefix) for w in part], num_threads=1)
            for word, own, theirs in zip(part, ids, wanted, strict=True):
                if own != theirs and word != self.prefix:
                    raise ValueError(f"{word!r} is encoded as {own}, by the library as {theirs}")
            self.known.update(zip(part, (np.array(i, "<u4").tobytes() for i in ids), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of whole texts, between the ids that begin and end a text."""
        words = [WORD.findall(self.prefix + t.replace(" ", SPACE)) if t else [] for t in texts]
        self.learn(w for text in words for w in text)
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        return [np.frombuffer(b"".join([begin, *map(self.known.__getitem__, w), end]), "<u4") for w in words]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self.library.decode([i.tolist() for i in ids], num_threads=1)


@lru_cache(maxsize=1)
def vocabulary(model: bytes) -> MergeVocabulary:
    """One per worker process, so that words merged for one task are known to the next."""
    return MergeVocabulary(model)


def over_texts(
    docs: DataFrame, model_path: str, id_column: str, text_column: str, made: dict[str, str],
    make: Callable[[MergeVocabulary, list[str]], list[pa.Array]],
) -> DataFrame:
    """Each row's id and the columns ``made`` (name to type) that ``make`` gives for blocks of whole texts."""
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary, less than a MB
    read = docs.selectExpr(f"`{id_column}` as id", f"coalesce(`{text_column}`, '') as text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", 4 << 20):
                columns = make(vocabulary(model.value), block.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([block.column("id"), *columns], ["id", *made])

    types = {"id": read.schema["id"].dataType.simpleString()} | made
    return read.mapInArrow(run, ", ".join(f"{c} {t}" for c, t in types.items())).withColumnRenamed("id", id_column)


def encode_texts(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: its id, the token ``ids`` of its whole text, and the text ``decoded`` from them.

    Null texts count as empty: the ids that begin and end a text. Null and repeated ids are kept, one
    row for each input row. Other columns are not read. An empty table gives none.
    """

    def make(known: MergeVocabulary, texts: list[str]) -> list[pa.Array]:
        ids = known.encode(texts)
        return [pa.array(ids, pa.list_(pa.int32())), pa.array(known.decode(ids))]

    return over_texts(docs, model_path, id_column, text_column, {"ids": "array<int>", "decoded": "string"}, make)


def encoding_digests(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """As ``encode_texts``, but ``n_tokens`` and digests in place of the ids (32-bit little-endian) and the text."""

    def make(known: MergeVocabulary, texts: list[str]) -> list[pa.Array]:
        ids = known.encode(texts)
        digests = [[sha256(i.tobytes()).hexdigest() for i in ids], [sha256(t.encode()).hexdigest() for t in known.decode(ids)]]
        return [pa.array(map(len, ids), pa.int64()), *map(pa.array, digests)]

    made = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
    return over_texts(docs, model_path, id_column, text_column, made, make)
