"""Web pages as WARC archives with an index of byte ranges, and reads of selected records through it.

Each record is a gzip member of its own, so it can be read without what comes before it. The index has
a row per record with its file, offset, length, URL and digest. Readers select rows of the index first;
the byte ranges they need are then sorted and neighbouring ones are fetched in one read.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.llm.storage import file_system, new_file, stored
from aerowx.session import new_run_dir

#: Smallest payload that is stored once only; a smaller one costs less than a reference to it.
SHARED_BYTES = 1_000
#: A file is closed beyond this size. Ranges this near are read together, up to the largest read.
FILE_BYTES, NEAR_BYTES, READ_BYTES = 1 << 30, 64 << 10, 8 << 20

RECORD = "WARC/1.1\r\nWARC-Type: {type}\r\nWARC-Record-ID: <urn:page:{id}>\r\nWARC-Date: {date}\r\n"
REVISIT = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:{refers_to}>\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"


def record_plan(pages: DataFrame, id_column: str, url_column: str, html_column: str) -> DataFrame:
    """``id``, ``url``, ``payload``, its ``sha1``, and ``refers_to``: the page that stores an equal payload, or null."""
    payload = F.coalesce(F.col(f"`{html_column}`"), F.lit("")).cast("binary")
    read = pages.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{url_column}`").alias("url"), payload.alias("payload"))
    read = read.withColumn("sha1", F.sha1("payload"))
    large = read.filter(F.octet_length("payload") >= SHARED_BYTES)
    stored_at = large.groupBy("sha1").agg(F.max("id").alias("holder"), F.count("*").alias("n")).filter("n > 1").drop("n")
    # of equal payloads the largest id holds the bytes; small payloads have no holder
    return read.join(stored_at, "sha1", "left").select(
        "id", "url", "payload", "sha1", F.when(~F.col("id").eqNullSafe(F.col("holder")), F.col("holder")).alias("refers_to")
    )


def record_bytes(page: dict, date: str) -> bytes:
    """One record: the page's HTTP response, or for a revisit only its head."""
    head, body = HTTP.format(size=len(page["payload"])).encode(), page["payload"]
    lines = RECORD.format(type="response" if page["refers_to"] is None else "revisit", id=page["id"], date=date)
    if page["refers_to"] is not None:
        lines, body = lines + REVISIT.format(refers_to=page["refers_to"]), b""
    if page["url"]:
        lines += "WARC-Target-URI: " + "".join(page["url"].split()) + "\r\n"
    digest = base64.b32encode(bytes.fromhex(page["sha1"])).decode()
    lines += f"WARC-Payload-Digest: sha1:{digest}\r\nContent-Type: application/http; msgtype=response\r\n"
    return lines.encode() + f"Content-Length: {len(head) + len(body)}\r\n\r\n".encode() + head + body + b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Writes a record for every page below ``folder``; returns the stored index: ``id``, ``url``, ``sha1``, ``file``,
    ``offset`` and ``length``.

    Of pages with equal payloads of at least ``SHARED_BYTES``, the one with the largest id is stored as
    a response and the others as revisits of it; rows that repeat that id are all responses. Null pages
    are empty payloads; a record without a URL has no target URI. ``date`` is the records' capture time.
    """
    planned = record_plan(pages, id_column, url_column, html_column)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, at = None, None, 0
        for batch in batches:
            rows, offsets, lengths, files = batch.to_pylist(), [], [], []
            for page in rows:
                if out is None or at >= FILE_BYTES:
                    if out:
                        out.close()
                    path, at = new_file(folder, ".warc.gz"), 0
                    system, root = file_system(path)
                    out = system.open_output_stream(root, compression=None)
                packer = zlib.compressobj(4, wbits=31)
                member = packer.compress(record_bytes(page, date)) + packer.flush()
                out.write(member)
                files.append(path)
                offsets.append(at)
                lengths.append(len(member))
                at += len(member)
            columns = [batch.column("id"), batch.column("url"), batch.column("sha1"), pa.array(files, pa.string())]
            columns += [pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "url", "sha1", "file", "offset", "length"])
        if out:
            out.close()

    kind = planned.schema["id"].dataType.simpleString()
    return stored(planned.mapInArrow(write, f"id {kind}, url string, sha1 string, file string, offset long, length long"), "warc-index")


def parse_record(member: bytes) -> dict:
    """A record's page id, type, reference, URL, and the payload's size and digest; the payload itself of a response."""
    head, _, block = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.decode().rpartition("Content-Length: ")[2])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    page = lambda name: fields[name].removeprefix("<urn:page:").removesuffix(">") if name in fields else None
    if fields["WARC-Type"] == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
        raise ValueError(f"damaged record of page {page('WARC-Record-ID')}")
    return {
        "id": page("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def members(rows: list[dict]) -> Iterator[bytes]:
    """The bytes of the index rows, sorted by file and offset; near ranges of a file are read at once."""
    begin = 0
    while begin < len(rows):
        first, end = rows[begin], begin + 1
        upto = first["offset"] + first["length"]
        while (
            end < len(rows)
            and rows[end]["file"] == first["file"]
            and rows[end]["offset"] - upto <= NEAR_BYTES
            and rows[end]["offset"] + rows[end]["length"] - first["offset"] <= READ_BYTES
        ):
            upto = max(upto, rows[end]["offset"] + rows[end]["length"])
            end += 1
        system, root = file_system(first["file"])
        with system.open_input_file(root) as source:
            data = source.read_at(upto - first["offset"], first["offset"])
        for row in rows[begin:end]:
            at = row["offset"] - first["offset"]
            yield data[at : at + row["length"]]
        begin = end


def read_records(selected: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of the selected index rows. Missing references and URLs are null; revisits have no payload."""
    fields = "url string, record_type string, refers_to string, payload_bytes long, payload_digest string"
    fields += ", payload binary" * with_payload
    schema = pa.schema([("id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string())])
    schema = schema.append(pa.field("payload_bytes", pa.int64())).append(pa.field("payload_digest", pa.string()))
    schema = schema.append(pa.field("payload", pa.binary())) if with_payload else schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, waiting = batch.to_pylist(), []
            for number, member in enumerate(members(rows), 1):
                waiting.append(parse_record(member))
                if len(waiting) == 200 or number == len(rows):
                    yield pa.RecordBatch.from_pylist(waiting, schema)
                    waiting = []

    ranges = selected.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return ranges.mapInArrow(read, f"id string, {fields}")


def archived_pages(pages: DataFrame, id_column: str = "page_id") -> DataFrame:
    """Archives all pages in the shared folder and reads every record back: ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to`` per page. An empty table gives an empty result."""
    index = write_archives(pages, new_run_dir(pages.sparkSession, "warc"), id_column=id_column)
    kind = pages.schema[id_column].dataType
    return read_records(index, with_payload=False).select(
        F.col("id").try_cast(kind).alias(id_column),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").try_cast(kind).alias("refers_to"),
    )
