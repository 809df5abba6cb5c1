"""The enrichment of live feeds without any limit on lateness.

A stream-stream join forgets rows once the watermark has passed them, or keeps all of them in state for
ever. Here both feeds are kept as history tables instead, divided by hour of event time. Each batch is
joined with itself and with the hours of the other side's history that its rows can reach, so a row that
comes days late still meets all its partners, and each pair is appended once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerowx.functions import epoch_seconds, parse_event_time
from aerowx.operators.bandjoin import BAND_LOWER_S, BAND_UPPER_S, time_band_join
from aerowx.operators.eventtime import with_weather_time
from aerowx.operators.messages import parse_weather, positions_from_lines
from aerowx.operators.sites import nearest_site
from aerowx.streaming.history import BatchStore
from aerowx.streaming.jobs import ENRICH_TRIGGER, ENRICHED_OUTPUT

HOUR_S = 3600
READINGS = "city string, weather_time_raw string, temperature double, wind_speed double, weather_time timestamp, hour long"
POSITIONS = (
    "flight string, lat double, lon double, alt_baro double, category string, flight_time_raw string, "
    "flight_time timestamp, station_id long, city string, distance_km double, hour long"
)
PAIRS = (
    "city string, weather_time_raw string, temperature double, wind_speed double, weather_time timestamp, flight string, "
    "lat double, lon double, alt_baro double, category string, flight_time_raw string, station_id long, "
    "distance_km double, flight_time timestamp, delta_t double"
)


def _hour(time: str, shift: int = 0):
    return F.floor((epoch_seconds(F.col(time)) + shift) / HOUR_S)


def _write(rows: DataFrame, time: str, path: str, schema: str) -> DataFrame:
    """Keeps the rows that can have partners, by hour, and reads them back."""
    usable = rows.filter(F.col("city").isNotNull() & F.col(time).isNotNull())
    usable.withColumn("hour", _hour(time)).write.partitionBy("hour").parquet(path)
    return rows.sparkSession.read.schema(schema).parquet(path)


def _reached(history: DataFrame, new: DataFrame, time: str, before: int, after: int) -> DataFrame:
    """The hours of ``history`` between ``before`` and ``after`` seconds from the times of ``new``.

    Only the numbers of these hours pass through the driver; other hours are not read.
    """
    span = F.sequence(_hour(time, before), _hour(time, after))
    hours = [r.hour for r in new.select(F.explode(span).alias("hour")).distinct().collect()]
    return history.filter(F.col("hour").isin(hours)).drop("hour")


def enrich_line_feed_job(
    messages: DataFrame,
    lines: DataFrame,
    sites: DataFrame,
    store: str,
    checkpoint: str,
    trigger: dict | None = ENRICH_TRIGGER,
    lower: int = BAND_LOWER_S,
    upper: int = BAND_UPPER_S,
) -> StreamingQuery:
    """Starts the enrichment of topic records with bare text lines; both need only ``value``.

    Every trigger appends its pairs to ``store`` (see ``read_pairs``). Equal lines and repeated messages
    count each; lines and messages that can't be read give no pairs. Restarted with the same ``store``
    and ``checkpoint``, the job goes on where it was, also after a failure within a batch.
    """
    kept = BatchStore(store)
    feeds = messages.select(F.lit(False).alias("is_line"), F.col("value").cast("binary").alias("value")).unionByName(
        lines.select(F.lit(True).alias("is_line"), F.col("value").cast("binary").alias("value"))
    )

    def join_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def write(folder: str) -> None:
            old_readings, old_positions = kept.read(spark, "readings", READINGS), kept.read(spark, "positions", POSITIONS)
            readings = with_weather_time(parse_weather(batch.filter("not is_line"), keep=()))
            text = batch.filter("is_line").select(F.col("value").cast("string").alias("value"))
            positions = nearest_site(positions_from_lines(text, keep=(), clock=parse_event_time).drop("ac_index"), sites)
            readings = _write(readings, "weather_time", f"{folder}/table=readings", READINGS)
            positions = _write(positions, "flight_time", f"{folder}/table=positions", POSITIONS)
            met = positions.drop("hour").unionByName(_reached(old_positions, readings, "weather_time", lower, upper))
            pairs = time_band_join(readings.drop("hour"), met, lower, upper)
            earlier = _reached(old_readings, positions, "flight_time", -upper, -lower)
            pairs = pairs.unionByName(time_band_join(earlier, positions.drop("hour"), lower, upper))
            pairs.select(*ENRICHED_OUTPUT).write.parquet(f"{folder}/table=pairs")

        kept.publish(batch_id, write)

    writer = feeds.writeStream.foreachBatch(join_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_pairs(spark, store: str) -> DataFrame:
    """The pairs appended to ``store`` so far."""
    return BatchStore(store).read(spark, "pairs", PAIRS)
