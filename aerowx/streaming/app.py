"""The live enrichment as an application: sources in, enriched pairs out, until stopped."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerowx.operators.sites import station_sites
from aerowx.sources.lines import line_stream_scan
from aerowx.sources.tables import spread, stream_table
from aerowx.sources.topic import kafka_scan
from aerowx.streaming.jobs import ENRICH_TRIGGER, enrich_flights_job


def start_live_enrichment(
    spark: SparkSession,
    stations_path: str,
    sink: str,
    checkpoint: str,
    servers: str | None = None,
    topic: str | None = None,
    stored_feeds: str | None = None,
    line_options: dict[str, str] | None = None,
    trigger: dict | None = ENRICH_TRIGGER,
) -> StreamingQuery:
    """Start the enrichment over live feeds and return the running query.

    Weather comes from the topic ``topic`` on ``servers`` (from the earliest offsets), or
    from stored topic records under ``stored_feeds``. Flight lines come from
    ``line_options`` (for example ``{'format': 'socket', 'host': ..., 'port': ...}``) or
    from stored lines under ``stored_feeds``. Stations are read once from ``stations_path``.
    """
    if servers and topic:
        messages = kafka_scan(spark, servers, topic)
    elif stored_feeds:
        messages = stream_table(spark, stored_feeds, "weather_messages")
    else:
        raise ValueError("give servers and topic, or a folder of stored feeds")
    if line_options:
        lines = line_stream_scan(spark, line_options.get("path", "socket"), options=line_options)
    elif stored_feeds:
        lines = line_stream_scan(spark, stored_feeds)
    else:
        raise ValueError("give line source options, or a folder of stored feeds")
    lines = spread(lines, keys=("line_no",), partitions=spark.sparkContext.defaultParallelism)
    sites = station_sites(spark.read.parquet(stations_path))
    return enrich_flights_job(messages, lines, sites, sink, checkpoint, trigger=trigger)
