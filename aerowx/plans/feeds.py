"""Jobs over the raw feeds: decoding, parsing, event times and arrival delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.operators import messages as msg
from aerowx.operators.eventtime import (
    FLIGHT_MAX_DELAY_S,
    WEATHER_MAX_DELAY_S,
    drop_delayed,
    with_delay,
    with_weather_time,
)
from aerowx.plans import inputs
from aerowx.sources.lines import line_stream_scan as stream_lines
from aerowx.sources.topic import topic_scan as scan_topic
from aerowx.streaming.runner import run_to_table


def topic_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every weather topic record from the earliest offset, with the topic source's columns.

    The stored topic is consumed as a stream into a sink, which is read back.
    """
    stream = scan_topic(spark, tables_dir, inputs.WEATHER, stream=True)
    out, _ = run_to_table(stream.select("topic", "partition", "offset", "timestamp", "value"), "topic_scan",
                          trigger={"availableNow": True})
    return spark.read.parquet(out)


def line_stream_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flight feed read as a replayable stream of lines, unchanged."""
    out, _ = run_to_table(stream_lines(spark, tables_dir), "line_stream_scan", trigger={"availableNow": True})
    return spark.read.parquet(out)


def decode_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather payloads as UTF-8 text (NULL when not valid UTF-8)."""
    return msg.decode_value(inputs.messages(spark, tables_dir))


def extract_json_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four top-level keys of each weather message as text, schema-free."""
    return msg.extract_json_fields(inputs.messages(spark, tables_dir))


def cast_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted measures read as numbers; unreadable text gives NULL, never an error."""
    return msg.cast_measures(msg.extract_json_fields(inputs.messages(spark, tables_dir)))


def parse_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed reading per weather message with the fixed schema."""
    return msg.parse_weather(inputs.messages(spark, tables_dir))


def parse_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flight line parsed with the nested snapshot schema."""
    return msg.parse_snapshot(inputs.lines(spark, tables_dir))


def explode_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One position row per aircraft of every parsed snapshot line."""
    return msg.positions_from_lines(inputs.lines(spark, tables_dir))


def normalize_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable readings from stored weather service replies."""
    return msg.normalize_responses(inputs.read_table(spark, tables_dir, inputs.RESPONSES))


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with a city serialised back to wire-form JSON bytes."""
    readings = msg.parse_weather(inputs.messages(spark, tables_dir)).filter(F.col("city").isNotNull())
    return msg.encode_messages(readings)


def parse_weather_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's time text and its parsed event time."""
    readings = with_weather_time(msg.parse_weather(inputs.messages(spark, tables_dir)))
    return readings.select("partition", "offset", "weather_time_raw", "weather_time")


def parse_flight_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each snapshot's clock text and its parsed event time."""
    snaps = inputs.snapshots(spark, tables_dir, keep=("line_no",))
    return snaps.select("line_no", F.col("now").alias("flight_time_raw"), "flight_time")


def flight_feed_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed arrival delay of each snapshot line, in whole seconds."""
    snaps = inputs.snapshots(spark, tables_dir)
    return with_delay(snaps, "received_at", "flight_time").select(
        "line_no", "receiver", "received_at", "flight_time", "delay_s"
    )


def weather_feed_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed arrival delay of each weather message, in whole seconds."""
    readings = inputs.readings(spark, tables_dir)
    return with_delay(readings, "timestamp", "weather_time").select(
        "partition", "offset", "city", "timestamp", "weather_time", "delay_s"
    )


def drop_delayed_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot lines that arrived at most 60 s after their own clock."""
    return drop_delayed(flight_feed_delay(spark, tables_dir), FLIGHT_MAX_DELAY_S)


def drop_delayed_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather messages that reached the topic at most 30 minutes after their reading time."""
    return drop_delayed(weather_feed_delay(spark, tables_dir), WEATHER_MAX_DELAY_S)
