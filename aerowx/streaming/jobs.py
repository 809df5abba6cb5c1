"""Long-running streaming jobs. Each takes streaming inputs plus sink and checkpoint paths
and returns the started query (or queries); restarting on the same checkpoint resumes
without losing or repeating output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerowx.functions import callsign, is_json_object, parse_event_time, valid_point
from aerowx.operators.bandjoin import BAND_LOWER_S, BAND_UPPER_S, time_band_join
from aerowx.operators.messages import cast_measures, extract_json_fields, parse_weather, positions_from_lines
from aerowx.operators.eventtime import FLIGHT_MAX_DELAY_S, WEATHER_MAX_DELAY_S
from aerowx.operators.sites import nearest_site
from aerowx.sources.sinks import append_sink
from aerowx.streaming.feeds import position_stream, reading_stream
from aerowx.streaming.history import KeyedTable

ENRICH_TRIGGER = {"processingTime": "10 seconds"}
#: Tasks that one city's positions within a time bucket are dealt over in a stream.
CITY_SALTS = 8


def weather_ingest(messages: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Topic records to typed readings (quoted numbers accepted), appended to ``sink``."""
    return append_sink(ingest_readings(messages), sink, checkpoint, trigger=trigger)


def ingest_readings(messages: DataFrame) -> DataFrame:
    """The readings ``weather_ingest`` appends: extracted keys, measures read as numbers."""
    fields = extract_json_fields(messages)
    typed = cast_measures(fields.withColumnRenamed("ciudad", "_city"), keep=("partition", "offset", "_city"))
    return typed.select("partition", "offset", F.col("_city").alias("city"), "weather_time_raw", "temperature", "wind_speed")


def dual_feed_ingest(
    messages: DataFrame,
    lines: DataFrame,
    weather_sink: str,
    flight_sink: str,
    weather_checkpoint: str,
    flight_checkpoint: str,
    weather_trigger: dict | None = ENRICH_TRIGGER,
    flight_trigger: dict | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Parse both feeds side by side: two independent queries, each with its own sink, checkpoint and trigger."""
    readings = parse_weather(messages)
    positions = positions_from_lines(lines, keep=("line_no", "receiver"))
    wq = append_sink(readings, weather_sink, weather_checkpoint, trigger=weather_trigger, query_name=None)
    fq = append_sink(positions, flight_sink, flight_checkpoint, trigger=flight_trigger, query_name=None)
    return wq, fq


def stream_band_join(
    readings: DataFrame, positions: DataFrame, lower: int = BAND_LOWER_S, upper: int = BAND_UPPER_S, salts: int = 1
) -> DataFrame:
    """Stream-stream band join of watermarked readings and positions.

    The join keys are (city, time bucket, salt) and the band is stated on the event-time
    columns, so Spark evicts join state once the watermarks pass the band. With ``salts``, each
    reading is kept that often, and a hub city's positions are split over as many tasks.
    """
    return time_band_join(readings, positions, lower, upper, salts=salts)


def positions_ingest(
    lines: DataFrame,
    sites: DataFrame,
    positions_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Feed lines to labelled positions, with unparseable lines written apart.

    Each micro-batch writes its own folder under both outputs, replacing it if the
    batch is replayed after a failure, so a restart adds no duplicates.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A line that is not one JSON object yields no positions, so the positions are taken
        # from the whole batch and only the quarantine needs the object check.
        malformed = batch.filter(~is_json_object(F.col("value"))).select("line_no", "receiver", "value")
        positions = nearest_site(
            positions_from_lines(batch, keep=("line_no", "receiver"), clock=parse_event_time), sites
        )
        folder = f"batch-{batch_id:09d}"
        positions.write.mode("overwrite").parquet(f"{positions_path}/{folder}")
        malformed.write.mode("overwrite").parquet(f"{quarantine_path}/{folder}")

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _per_flight(rows: DataFrame, size: str, *measures) -> DataFrame:
    """Rows counted per window of flight_time, city and callsign, then ready to be summed per window and city.

    Distinct callsigns become rows of a first aggregation, so no state holds a set of them.
    """
    named = rows.filter(F.col("city").isNotNull() & F.col("flight_time").isNotNull())
    per_flight = named.groupBy(F.window("flight_time", size).alias("w"), "city", callsign(F.col("flight")).alias("_callsign"))
    counted = per_flight.agg(F.count(F.lit(1)).alias("_rows"), *measures)
    return counted.select("*", F.window_time("w").alias("_closed")).drop("w")


def traffic_windows(positions: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Per city and tumbling window of flight_time: positions and distinct callsigns."""
    agg = _per_flight(positions, size).groupBy(F.window("_closed", size).alias("w"), "city").agg(
        F.sum("_rows").alias("positions"), F.count("_callsign").alias("flights")
    )
    return agg.select("city", F.col("w.start").alias("window_start"), "positions", "flights")


def pair_windows(pairs: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Per city and tumbling window of flight_time over enriched pairs: pairs, flights, mean and peak wind."""
    wind = F.col("wind_speed")
    counted = _per_flight(pairs, size, F.sum(wind).alias("_sum"), F.count(wind).alias("_winds"), F.max(wind).alias("_max"))
    agg = counted.groupBy(F.window("_closed", size).alias("w"), "city").agg(
        F.sum("_rows").alias("pairs"),
        F.count("_callsign").alias("flights"),
        F.try_divide(F.sum("_sum"), F.sum("_winds")).alias("avg_wind_speed"),
        F.max("_max").alias("max_wind_speed"),
    )
    return agg.select("city", F.col("w.start").alias("window_start"), "pairs", "flights", "avg_wind_speed", "max_wind_speed")


def dedupe_reading_stream(readings: DataFrame, watermark: str = "30 minutes") -> DataFrame:
    """Resent readings dropped on the stream; state is bounded because the reading time is a key."""
    keys = ["city", "weather_time", "temperature", "wind_speed"]
    usable = readings.filter(F.col("city").isNotNull() & F.col("weather_time").isNotNull())
    return usable.withWatermark("weather_time", watermark).dropDuplicates(keys).select(*keys)


def upsert_newest(
    rows: DataFrame, key: str, order: Sequence[str], table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keeps ``table`` (a ``KeyedTable``) at the newest row per ``key``, by the largest ``order``.

    An older row never replaces a newer one, and a batch that was written already changes nothing. Only
    the parts of the table that a batch touches are written anew; no state is kept beside it.
    """
    kept = KeyedTable(table)
    writer = rows.writeStream.foreachBatch(lambda batch, batch_id: kept.upsert(batch, key, order, batch_id))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


#: What makes a position or a reading the newest of its key. Of equal lines the smaller aircraft index counts.
POSITION_ORDER = ("flight_time", "line_no", "before_index")
READING_ORDER = ("weather_time", "timestamp", "partition", "offset")


def named_positions(positions: DataFrame) -> DataFrame:
    """Positions that can stand for where a callsign is now."""
    usable = positions.filter(valid_point(F.col("lat"), F.col("lon")) & F.col("flight_time").isNotNull())
    named = usable.withColumn("flight", callsign(F.col("flight"))).filter(F.col("flight").isNotNull())
    columns = ["flight", "flight_time", "lat", "lon", "alt_baro", "station_id", "city", "line_no"]
    return named.select(*columns, (-F.col("ac_index")).alias("before_index"))


def city_readings(readings: DataFrame) -> DataFrame:
    """Readings that can stand for the weather of a city now."""
    usable = readings.filter(F.col("city").isNotNull() & F.col("weather_time").isNotNull())
    return usable.select("city", "weather_time", "temperature", "wind_speed", "partition", "offset", "timestamp")


def enrich_flights_job(
    messages: DataFrame,
    lines: DataFrame,
    sites: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = ENRICH_TRIGGER,
    weather_max_delay_s: int | None = None,
    flight_max_delay_s: int | None = None,
    lower: int = BAND_LOWER_S,
    upper: int = BAND_UPPER_S,
    salts: int = CITY_SALTS,
) -> StreamingQuery:
    """The live enrichment: topic records and feed lines in, enriched pairs appended to ``sink``.

    ``messages`` is a topic subscription (``aerowx.sources.kafka_scan``) or stored records
    with the same columns; ``lines`` has ``line_no, receiver, received_at, value``. Rows
    beyond the delay limits are dropped, both feeds are watermarked, and each matching
    (line, message) pair is appended once, also across restarts on the same checkpoint.
    """
    weather_delay = WEATHER_MAX_DELAY_S if weather_max_delay_s is None else weather_max_delay_s
    flight_delay = FLIGHT_MAX_DELAY_S if flight_max_delay_s is None else flight_max_delay_s
    readings = reading_stream(messages, max_delay_s=weather_delay)
    positions = position_stream(lines, sites, max_delay_s=flight_delay)
    pairs = stream_band_join(readings, positions, lower, upper, salts).select(*ENRICHED_OUTPUT)
    return append_sink(pairs, sink, checkpoint, trigger=trigger)


# Columns of an enriched pair, in output order.
ENRICHED_OUTPUT = [
    "city", "weather_time_raw", "temperature", "wind_speed", "weather_time",
    "flight", "lat", "lon", "alt_baro", "category", "flight_time_raw",
    "station_id", "distance_km", "flight_time", "delta_t",
]
