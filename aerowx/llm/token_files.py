"""Token ids as Arrow files of equal-length sequences, for training code that maps them into memory.

Every file holds record batches with two fixed-size lists a row: ``ids`` (16 bits each if the
vocabulary fits) and ``mask`` (false on the padding of a file's last sequence). Row ``r`` of a file
holds the ids ``r * length`` and on, so any sequence is read without decoding another. An index
table says in which file and at which position each document lies.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerowx.llm.pieces import piece_table, read_tokenizer
from aerowx.llm.storage import file_system, new_file
from aerowx.llm.words import blocks
from aerowx.session import new_run_dir


def short_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u2").tobytes()


def long_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class SequenceWriter:
    """Packs ids into sequences of ``length`` and writes them in batches of ``rows`` to one file."""

    def __init__(self, folder: str, length: int, rows: int, kind: np.dtype):
        self.length, self.rows, self.kind = length, rows, kind
        self.path = new_file(folder, ".arrow")
        self.written, self.waiting, self.n_waiting = 0, [], 0
        files, root = file_system(self.path)
        self.schema = pa.schema(
            [("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))]
        )
        self.stream = files.open_output_stream(root)
        self.writer = pa.ipc.new_file(self.stream, self.schema)

    def add(self, ids: bytes) -> int:
        """Appends a document's ids; where they begin in the file."""
        begin = self.written + self.n_waiting
        self.waiting.append(ids)
        self.n_waiting += len(ids) // self.kind.itemsize
        if self.n_waiting >= self.length * self.rows:
            self.flush(False)
        return begin

    def flush(self, last: bool) -> None:
        ids = np.frombuffer(b"".join(self.waiting), self.kind)
        size = self.length * self.rows
        full = len(ids) if last else len(ids) - len(ids) % size
        for begin in range(0, full, size):
            part = ids[begin : min(begin + size, full)]
            padding = -len(part) % self.length
            mask = np.arange(len(part) + padding) < len(part)
            values = [np.concatenate([part, np.zeros(padding, self.kind)]), mask]
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(v), self.length) for v in values]
            self.writer.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))
        self.written += full
        self.waiting, self.n_waiting = [ids[full:].tobytes()], len(ids) - full

    def close(self) -> None:
        self.flush(True)
        self.writer.close()
        self.stream.close()


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    end_id: int = 0,
    length: int = 2048,
    rows: int = 128,
) -> DataFrame:
    """Writes the ids of all documents in ascending id order below ``folder``; returns the stored index.

    The index has a row per document: its id, ``part`` and ``file``, the position ``begin`` of its
    ids in the file and their number ``n_tokens``, ``end_id`` included. Parts follow the id order. Null
    texts are empty: they are the end id alone. Null ids come first; rows with equal ids are ordered by
    text. An empty table gives an empty index. Other columns are not read.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    read = docs.selectExpr(f"`{id_column}` as id", f"coalesce(`{text_column}`, '') as text")
    kind = read.schema["id"].dataType.simpleString()
    ordered = read.repartitionByRange("id").sortWithinPartitions("id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, table = np.dtype("<u2"), piece_table(definition.value, short_ids)
        if table.tokenizer.get_vocab_size() > 1 << 16:
            width, table = np.dtype("<u4"), piece_table(definition.value, long_ids)
        end, part, out = np.array([end_id], width).tobytes(), TaskContext.get().partitionId(), None
        for batch in batches:
            for block in blocks(batch, "text", 1 << 20):
                out = out or SequenceWriter(folder, length, rows, width)
                pieces = [table.split(t) for t in block.column("text").to_pylist()]
                firsts = [table.first(p.pop(0)) for p in pieces]
                table.learn(set().union(*pieces))
                known, begins, sizes = table.known, [], []
                for first, rest in zip(firsts, pieces, strict=True):
                    ids = b"".join([first, *map(known.__getitem__, rest), end])
                    begins.append(out.add(ids))
                    sizes.append(len(ids) // width.itemsize)
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column("id"),
                        pa.array([part] * len(pieces), pa.int32()),
                        pa.array([out.path] * len(pieces)),
                        pa.array(begins, pa.int64()),
                        pa.array(sizes, pa.int64()),
                    ],
                    ["id", "part", "file", "begin", "n_tokens"],
                )
        if out:
            out.close()

    index = ordered.mapInArrow(write, f"id {kind}, part int, file string, begin long, n_tokens long")
    table = f"{folder}/index"
    index.write.parquet(table)
    return spark.read.schema(index.schema).parquet(table).withColumnRenamed("id", id_column)


class SequenceReader:
    """Ranges of ids of one file, without copying what its memory map or buffer holds."""

    def __init__(self, path: str):
        files, root = file_system(path)
        local = isinstance(files, fs.LocalFileSystem)
        self.path, self.source = path, pa.memory_map(root) if local else files.open_input_file(root)
        self.reader = pa.ipc.open_file(self.source)
        self.per_batch, self.batch_no = 0, -1
        if self.reader.num_record_batches:
            first = self.reader.get_batch(0)
            self.per_batch = first.num_rows * first.schema.field("ids").type.list_size

    def ranges(self, begin: int, size: int) -> Iterator[np.ndarray]:
        """The ids from ``begin`` on, in runs that each lie in one record batch."""
        while size > 0:
            number, at = divmod(begin, self.per_batch)
            if number != self.batch_no:
                self.batch_no, self.values = number, self.reader.get_batch(number).column("ids").flatten().to_numpy()
            run = self.values[at : at + size]
            yield run
            begin, size = begin + len(run), size - len(run)


def read_token_files(index: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Reads each document's ids back: its id, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` is the number of ids of all documents before it; ``ids_crc32`` covers its ids as
    little-endian unsigned 32-bit integers.
    """
    index = index.withColumnRenamed(id_column, "id")
    kind = index.schema["id"].dataType.simpleString()
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # a row for each written file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = None
        for batch in batches:
            sums = []
            for path, begin, size in zip(*(batch.column(c).to_pylist() for c in ("file", "begin", "n_tokens")), strict=True):
                if file is None or file.path != path:
                    file = SequenceReader(path)
                crc = 0
                for run in file.ranges(begin, size):
                    crc = zlib.crc32(run.astype("<u4"), crc)
                sums.append(crc)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "part", "begin", "n_tokens")), pa.array(sums, pa.int64())],
                ["id", "part", "begin", "n_tokens", "ids_crc32"],
            )

    found = index.mapInArrow(read, f"id {kind}, part int, begin long, n_tokens long, ids_crc32 long")
    return found.join(totals, "part").select(
        F.col("id").alias(id_column), (F.col("base") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32"
    )


def encode_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Writes the documents' token files to the shared folder and reads every document back from them."""
    folder = new_run_dir(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, tokenizer_path, folder, id_column, text_column), id_column)
