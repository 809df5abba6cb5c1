"""Token counts of whole texts without building their ids.

Each task cuts its texts into pre-tokens, counts the tokens of every distinct pre-token once, joins
those counts to the pre-token frequencies of each document and sums. No row is shuffled: joining
through a shuffle would send every (document, pre-token) pair, several times the corpus itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from aerowx.llm.pieces import piece_table, read_tokenizer
from aerowx.llm.words import blocks


def count_tokens(
    docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", limit: int = 1024
) -> DataFrame:
    """Per row: its id, ``n_bytes`` of UTF-8, ``n_tokens``, and whether these exceed ``limit``.

    Null texts count as empty: 0 bytes, 0 tokens. Null and repeated ids are kept, one row for each
    input row. Other columns are not read, so their names do not matter. An empty table gives none.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    read = docs.selectExpr(f"`{id_column}` as id", f"coalesce(`{text_column}`, '') as text")
    kind = read.schema["id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(definition.value, len)
        for batch in batches:
            for block in blocks(batch, "text", 4 << 20):
                texts = block.column("text").to_pylist()
                pieces = [table.split(t) for t in texts]
                frequencies = [Counter(p[1:]) for p in pieces]
                table.learn(set().union(*frequencies))
                known = table.known
                tokens = [
                    table.first(p[0]) + sum(known[piece] * n for piece, n in f.items())
                    for p, f in zip(pieces, frequencies, strict=True)
                ]
                sizes = [len(t.encode()) for t in texts]
                over = [n > limit for n in tokens]
                yield pa.RecordBatch.from_arrays(
                    [block.column("id"), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64()), pa.array(over, pa.bool_())],
                    ["id", "n_bytes", "n_tokens", "over_limit"],
                )

    counted = read.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean")
    return counted.withColumnRenamed("id", id_column)
