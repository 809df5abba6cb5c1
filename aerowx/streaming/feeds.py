"""Streaming forms of the feeds: watermarked readings and positions, delay limits applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.operators.eventtime import (
    drop_delayed,
    with_delay,
    with_flight_time,
    with_weather_time,
)
from aerowx.operators.messages import parse_weather, positions_from_lines
from aerowx.operators.sites import nearest_site

# How far behind the newest event time each feed may run before its rows count as late.
WEATHER_WATERMARK = "30 minutes"
FLIGHT_WATERMARK = "60 seconds"


def reading_stream(
    messages: DataFrame,
    max_delay_s: int | None = None,
    watermark: str | None = WEATHER_WATERMARK,
) -> DataFrame:
    """Topic records to typed readings with ``weather_time``, optionally delay-limited and watermarked.

    The delay limit is a stateless filter on arrival minus event time; the watermark
    only bounds state. With one watermark per query (the minimum over inputs), a
    watermark alone cannot enforce a per-feed limit, so both are kept apart.
    """
    readings = with_weather_time(parse_weather(messages, keep=("partition", "offset", "timestamp")))
    if max_delay_s is not None:
        readings = drop_delayed(with_delay(readings, "timestamp", "weather_time"), max_delay_s).drop("delay_s")
    if watermark:
        readings = readings.withWatermark("weather_time", watermark)
    return readings


def position_stream(
    lines: DataFrame,
    sites: DataFrame,
    max_delay_s: int | None = None,
    watermark: str | None = FLIGHT_WATERMARK,
) -> DataFrame:
    """Feed lines to positions with ``flight_time`` and nearest station, optionally delay-limited and watermarked."""
    positions = with_flight_time(positions_from_lines(lines, keep=("line_no", "receiver", "received_at")))
    if max_delay_s is not None:
        positions = drop_delayed(with_delay(positions, "received_at", "flight_time"), max_delay_s).drop("delay_s")
    positions = nearest_site(positions, sites)
    if watermark:
        positions = positions.withWatermark("flight_time", watermark)
    return positions


def watermark_feeds(
    readings: DataFrame,
    positions: DataFrame,
    weather_delay: str = WEATHER_WATERMARK,
    flight_delay: str = FLIGHT_WATERMARK,
) -> tuple[DataFrame, DataFrame]:
    """Watermarks on both feeds' event times, so a join between them can discard old state.

    A watermark bounds state, it does not enforce a delay limit: Spark keeps one watermark
    per query (the minimum over its inputs), so a row later than its own feed's delay
    can still join. Use ``drop_delayed`` for a strict per-feed limit.
    """
    return readings.withWatermark("weather_time", weather_delay), positions.withWatermark("flight_time", flight_delay)


class Heartbeats:
    """Rows that carry a time only. They tell a stream that a feed has come so far, and close its windows.

    A watermark moves with the rows of a feed, so the last windows of a feed that falls silent or ends
    would stay open. Whoever knows that nothing earlier will come sends a heartbeat.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        spark.createDataFrame([], "at timestamp").write.parquet(folder)

    def beside(self, rows: DataFrame, time: str, key: str = "city") -> DataFrame:
        """``rows`` and the heartbeats, to be given a watermark on ``time``.

        Heartbeats have a ``key`` that no row and no other feed has: Spark drops rows without a key
        before they reach the watermark, and equal keys would meet in a join.
        """
        beats = self.spark.readStream.schema("at timestamp").parquet(self.folder)
        beats = beats.select(F.col("at").alias(time), F.lit(f"\0{time}").alias(key))
        return rows.unionByName(beats, allowMissingColumns=True)

    def beat(self, at: str) -> None:
        """Sends a heartbeat with the given time, ``yyyy-MM-dd HH:mm:ss`` in UTC."""
        self.spark.sql(f"select timestamp '{at}+00:00' as at").write.mode("append").parquet(self.folder)
