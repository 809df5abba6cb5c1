"""Shared inputs of the jobs: typed readings and labelled positions from the stored feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.operators.eventtime import with_flight_time, with_weather_time
from aerowx.operators.messages import normalize_responses, parse_snapshot, parse_weather, positions_from_lines
from aerowx.operators.sites import nearest_site, station_sites
from aerowx.sources.lines import read_snapshot_lines
from aerowx.functions import parse_event_time
from aerowx.sources.tables import read_table, spread
from aerowx.sources.topic import topic_scan

WEATHER = "weather_messages"
LINES = "snapshot_lines"
STATIONS = "stations"
RESPONSES = "api_responses"


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather topic records as stored."""
    return topic_scan(spark, tables_dir, WEATHER)


def readings(spark: SparkSession, tables_dir: str, keep=("partition", "offset", "timestamp")) -> DataFrame:
    """One parsed reading per message, with ``weather_time``."""
    return with_weather_time(parse_weather(messages(spark, tables_dir), keep=keep))


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored feed lines, spread over every core when the files arrive in too few splits."""
    return spread(read_snapshot_lines(spark, tables_dir, LINES), keys=("line_no",))


def snapshots(spark: SparkSession, tables_dir: str, keep=("line_no", "receiver", "received_at")) -> DataFrame:
    """One parsed snapshot per line, with ``flight_time`` from its clock."""
    return with_flight_time(parse_snapshot(lines(spark, tables_dir), keep=keep), raw="now")


def sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_sites(read_table(spark, tables_dir, STATIONS))


def raw_positions(spark: SparkSession, tables_dir: str, keep=("line_no", "receiver"), once_per_line=False) -> DataFrame:
    """One row per aircraft of each line, with ``flight_time``; not yet labelled.

    With ``once_per_line``, a redelivered line (same line_no) is kept once before parsing;
    the lines are already hashed on line_no when they were spread, so this adds no shuffle
    then.
    """
    feed = lines(spark, tables_dir)
    if once_per_line:
        feed = feed.dropDuplicates(["line_no"])
    return positions_from_lines(feed, keep=keep, clock=parse_event_time)


def positions(spark: SparkSession, tables_dir: str, keep=("line_no", "receiver"), once_per_line=False) -> DataFrame:
    """Positions labelled with their nearest station: station_id, city, distance_km."""
    raw = raw_positions(spark, tables_dir, keep=keep, once_per_line=once_per_line)
    return nearest_site(raw, sites(spark, tables_dir))


def response_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings recovered from stored weather service replies, with ``weather_time``."""
    return with_weather_time(normalize_responses(read_table(spark, tables_dir, RESPONSES)))


def topic_bound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw topic table: its row count, read from file metadata, bounds the readings."""
    return read_table(spark, tables_dir, WEATHER)
