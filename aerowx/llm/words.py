"""Words and word shingles of whole text columns, as 64-bit codes in numpy arrays.

A word is a maximal run of digits, letters a-z (after lower-casing A-Z) and characters beyond
ASCII. Equal words have equal codes; different words collide with a chance of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Byte -> its lower-case form if it belongs to a word, else 0. Bytes of characters beyond ASCII all do.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 0 for b in range(256)
)
PRIME = np.uint64(0x9E3779B97F4A7C15)
#: Keeps the first 0 to 8 bytes of a little-endian 64-bit chunk.
FIRST_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


class Words(NamedTuple):
    """``code`` per word; the words of text ``i`` are ``first[i]`` up to ``first[i + 1]``."""

    code: np.ndarray
    first: np.ndarray


def mix(code: np.ndarray) -> np.ndarray:
    code = code * PRIME
    return code ^ (code >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins, with the total last. Null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return (data[at[0] : at[-1]].to_pybytes() if data and at[-1] > at[0] else b""), at - at[0]


def split_words(texts: pa.Array) -> Words:
    """All words of all texts. Null and wordless texts have none."""
    raw, at = text_bytes(texts)
    padded = raw.translate(WORD_BYTES) + bytes(8)
    inside = np.frombuffer(padded, np.uint8) != 0
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    begins, ends = inside & ~before, before & ~inside
    begins[at[:-1]] = inside[at[:-1]] & (np.diff(at) > 0)
    ends[at[1:]] = before[at[1:]]
    start, stop = np.flatnonzero(begins), np.flatnonzero(ends)
    chunks = np.ndarray((len(padded) - 7,), np.dtype("<u8"), padded, strides=(1,))
    code = np.zeros(len(start), np.uint64)
    rest, here, left = np.arange(len(start)), start, stop - start
    while len(rest):  # once for each eight bytes of the longest word
        code[rest] = mix(code[rest] ^ (chunks[here] & FIRST_BYTES[np.minimum(left, 8)]))
        longer = left > 8
        rest, here, left = rest[longer], here[longer] + 8, left[longer] - 8
    return Words(code, np.searchsorted(start, at))


def shingles(words: Words, width: int) -> Words:
    """The codes of every run of ``width`` words; a text of fewer words, but not none, is one shingle."""
    counts = np.diff(words.first)
    ends, at = np.repeat(words.first[1:], counts), np.arange(len(words.code))
    padded = np.concatenate([words.code, np.zeros(width, np.uint64)])
    code = np.zeros(len(words.code), np.uint64)
    for k in range(width):
        code = mix(code ^ np.where(at + k < ends, padded[k : k + len(code)], np.uint64(k)))
    whole = at + width <= ends
    short = words.first[:-1][(counts > 0) & (counts < width)]
    whole[short] = True
    kept = np.concatenate([[0], np.cumsum(whole)])
    return Words(code[whole], kept[words.first])


def distinct(codes: Words) -> Words:
    """Each text's codes sorted, without repeats."""
    if not len(codes.code):
        return codes
    owner = np.repeat(np.arange(len(codes.first) - 1), np.diff(codes.first))
    # sorting codes and then (owner, place among all codes) is several times faster than np.lexsort
    order = np.argsort(codes.code)
    place = np.sort((owner[order] << 32) | np.arange(len(order)))
    order = order[place & 0xFFFFFFFF]
    code = codes.code[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (owner[1:] != owner[:-1])
    return Words(code[new], np.concatenate([[0], np.cumsum(new)])[codes.first])


def blocks(batch: pa.RecordBatch, column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batch cut between rows into pieces of about ``most_bytes`` of text; a longer text is a piece of its own."""
    _, at = text_bytes(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + most_bytes, "right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end
