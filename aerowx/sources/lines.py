"""The flight feed: one JSON snapshot per text line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.sources.tables import read_table, stream_table

LINE_COLUMNS = ["line_no", "receiver", "received_at", "value"]


def read_snapshot_lines(spark: SparkSession, tables_dir: str, name: str = "snapshot_lines") -> DataFrame:
    """Stored feed lines as a batch table."""
    return read_table(spark, tables_dir, name).select(*LINE_COLUMNS)


def _stamped(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.xxhash64("value").alias("line_no"),
        F.lit(None).cast("string").alias("receiver"),
        F.current_timestamp().alias("received_at"),
        "value",
    )


def line_stream_scan(
    spark: SparkSession,
    source: str,
    options: dict[str, str] | None = None,
    name: str = "snapshot_lines",
) -> DataFrame:
    """Stream of feed lines, replayable from the start.

    ``source`` is a folder of stored lines (the columns line_no, receiver, received_at,
    value), a folder of plain text files (``options={'format': 'text'}``, one snapshot
    per line), or ``socket`` with ``host`` and ``port`` options for a live, non-replayable
    feed. Bare text lines are stamped on arrival: ``received_at`` is the current time, the
    receiver is unknown, and ``line_no`` is a hash of the line, so a redelivered line keeps it.
    """
    options = dict(options or {})
    fmt = options.pop("format", "parquet")
    if source == "socket" or fmt == "socket":
        return _stamped(spark.readStream.format("socket").options(**options).load())
    if fmt == "text":
        options.pop("path", None)
        return _stamped(spark.readStream.options(**options).text(source))
    return stream_table(spark, source, name).select(*LINE_COLUMNS)
