"""Event times and arrival delays of both feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.functions import parse_event_time, seconds_between

# Delay limits of the feeds, in seconds: flights may arrive 60 s late, weather 30 minutes.
FLIGHT_MAX_DELAY_S = 60
WEATHER_MAX_DELAY_S = 1800


def with_weather_time(readings: DataFrame) -> DataFrame:
    """Adds ``weather_time`` parsed from ``weather_time_raw``."""
    return readings.withColumn("weather_time", parse_event_time(F.col("weather_time_raw")))


def with_flight_time(rows: DataFrame, raw: str = "flight_time_raw") -> DataFrame:
    """Adds ``flight_time`` parsed from the snapshot clock text."""
    return rows.withColumn("flight_time", parse_event_time(F.col(raw)))


def with_delay(df: DataFrame, arrival: str, event_time: str, name: str = "delay_s") -> DataFrame:
    """Adds the signed arrival delay in whole seconds (NULL when the event time is NULL)."""
    return df.withColumn(name, seconds_between(F.col(arrival), F.col(event_time)))


def drop_delayed(df: DataFrame, max_delay_s: int, delay: str = "delay_s") -> DataFrame:
    """Keeps rows whose delay is known and at most ``max_delay_s``; early arrivals stay.

    This is a stateless filter, so unlike a watermark it applies the same limit to each
    feed independently and also works on batch tables.
    """
    return df.filter(F.col(delay).isNotNull() & (F.col(delay) <= F.lit(max_delay_s)))


def time_delta(df: DataFrame, flight_time: str = "flight_time", weather_time: str = "weather_time",
               name: str = "delta_t") -> DataFrame:
    """Adds the signed gap ``flight_time - weather_time`` in whole seconds (each side cut first)."""
    return df.withColumn(name, seconds_between(F.col(flight_time), F.col(weather_time)))
