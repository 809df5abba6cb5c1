"""Sources and sinks: topic records, text-line feeds, stored tables and inline rows."""

from aerowx.sources.lines import line_stream_scan, read_snapshot_lines
from aerowx.sources.sinks import append_sink, kafka_sink, write_topic_folder
from aerowx.sources.tables import inline_table, read_table, stream_table
from aerowx.sources.topic import kafka_scan, topic_scan

__all__ = [
    "append_sink",
    "inline_table",
    "kafka_scan",
    "line_stream_scan",
    "read_snapshot_lines",
    "read_table",
    "stream_table",
    "topic_scan",
    "kafka_sink",
    "write_topic_folder",
]
