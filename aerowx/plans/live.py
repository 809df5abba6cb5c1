"""Streaming jobs run over the stored feeds replayed as streams.

Each function starts the production query on the stored tables (read as file
streams from their first record), drains everything available, stops, and returns
what the query wrote to its sink. Sinks and checkpoints live in a fresh folder under
the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.operators.eventtime import FLIGHT_MAX_DELAY_S, WEATHER_MAX_DELAY_S
from aerowx.operators.messages import reading_json
from aerowx.plans import inputs
from aerowx.plans.enrichment import ENRICHED_COLUMNS, PAIR_COLUMNS
from aerowx.plans.reports import dedupe_readings
from aerowx.session import new_run_dir
from aerowx.sources import lines as line_sources
from aerowx.sources.sinks import append_sink, write_topic_folder
from aerowx.sources.tables import spread, stream_table
from aerowx.streaming import jobs, patient
from aerowx.streaming.feeds import Heartbeats, position_stream, reading_stream, watermark_feeds
from aerowx.streaming.history import KeyedTable
from aerowx.streaming.runner import await_any_then_stop, drain, run_to_table

CLEAN_TOPIC = "weather.readings.clean"
WEATHER_TOPIC = "weather.readings"
#: Later than any row: a heartbeat with this time says that a stored feed has ended.
END_OF_FEED = "9999-01-01 00:00:00"


def _weather_stream(spark, tables_dir):
    return stream_table(spark, tables_dir, inputs.WEATHER)


def _line_stream(spark, tables_dir):
    # Each micro-batch of lines is hashed over all cores before the JSON is parsed.
    lines = line_sources.line_stream_scan(spark, tables_dir)
    return spread(lines, keys=("line_no",), partitions=spark.sparkContext.defaultParallelism)


def weather_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather topic from its first offset to a readings sink with a checkpoint."""
    run = new_run_dir(spark, "weather_ingest")
    q = jobs.weather_ingest(_weather_stream(spark, tables_dir), f"{run}/readings", f"{run}/checkpoint")
    drain([q])
    return spark.read.parquet(f"{run}/readings")


def dual_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds parsed side by side by two queries; the two sinks returned as one tagged table."""
    run = new_run_dir(spark, "dual_feed_ingest")
    wq, fq = jobs.dual_feed_ingest(
        _weather_stream(spark, tables_dir), _line_stream(spark, tables_dir),
        f"{run}/weather", f"{run}/flight", f"{run}/checkpoint-weather", f"{run}/checkpoint-flight",
    )
    for query in (wq, fq):
        query.processAllAvailable()
    wq.stop()  # the stored topic has ended
    await_any_then_stop(spark, [wq, fq])
    weather = spark.read.parquet(f"{run}/weather").withColumn("feed", F.lit("weather"))
    flight = spark.read.parquet(f"{run}/flight").withColumn("feed", F.lit("flight"))
    cols = ["feed", "partition", "offset", "city", "weather_time_raw", "temperature", "wind_speed", "line_no",
            "ac_index", "receiver", "flight", "lat", "lon", "alt_baro", "category", "flight_time_raw"]
    return weather.unionByName(flight, allowMissingColumns=True).select(*cols)


def stream_band_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The band join over both feeds as streams, with watermarks bounding the join state."""
    readings = reading_stream(_weather_stream(spark, tables_dir))
    positions = position_stream(_line_stream(spark, tables_dir), inputs.sites(spark, tables_dir))
    pairs = jobs.stream_band_join(readings, positions).select(*PAIR_COLUMNS)
    out, _ = run_to_table(pairs, "stream_band_join", trigger=jobs.ENRICH_TRIGGER)
    return spark.read.parquet(out).select(*PAIR_COLUMNS)


def enrich_flights_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship enrichment over live feeds: delay limits, watermarks, a 10-second trigger."""
    run = new_run_dir(spark, "enrich_flights_stream")
    q = jobs.enrich_flights_job(_weather_stream(spark, tables_dir), _line_stream(spark, tables_dir),
                                inputs.sites(spark, tables_dir), f"{run}/pairs", f"{run}/checkpoint")
    drain([q])
    return spark.read.parquet(f"{run}/pairs").select(*ENRICHED_COLUMNS)


def enrich_line_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrichment of a feed of bare text lines, where the band is the only limit on lateness."""
    run = new_run_dir(spark, "enrich_line_feed")
    lines = line_sources.line_stream_scan(spark, tables_dir).select("value")
    q = patient.enrich_line_feed_job(_weather_stream(spark, tables_dir), lines, inputs.sites(spark, tables_dir),
                                     f"{run}/store", f"{run}/checkpoint")
    drain([q])
    return patient.read_pairs(spark, f"{run}/store")


def _closed_windows(windows: DataFrame, job: str, beats: Heartbeats) -> DataFrame:
    """What a windowed stream emits over the stored feeds, the last windows closed by a heartbeat at their end."""
    run = new_run_dir(windows.sparkSession, job)
    query = append_sink(windows, f"{run}/windows", f"{run}/checkpoint")
    try:
        query.processAllAvailable()
        beats.beat(END_OF_FEED)
    finally:
        drain([query])
    return windows.sparkSession.read.schema(windows.schema).parquet(f"{run}/windows")


def city_traffic_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions and distinct flights per city in 10-minute windows, as a streaming aggregate."""
    beats = Heartbeats(spark, f"{new_run_dir(spark, 'heartbeats')}/beats")
    positions = position_stream(_line_stream(spark, tables_dir), inputs.sites(spark, tables_dir), watermark=None)
    positions = beats.beside(positions, "flight_time").withWatermark("flight_time", "10 minutes")
    return _closed_windows(jobs.traffic_windows(positions), "city_traffic_windows", beats)


def enriched_city_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and 10-minute window over the live enrichment: pairs, flights, mean and peak wind."""
    beats = Heartbeats(spark, f"{new_run_dir(spark, 'heartbeats')}/beats")
    readings = reading_stream(_weather_stream(spark, tables_dir), max_delay_s=WEATHER_MAX_DELAY_S, watermark=None)
    positions = position_stream(_line_stream(spark, tables_dir), inputs.sites(spark, tables_dir), FLIGHT_MAX_DELAY_S, None)
    feeds = watermark_feeds(beats.beside(readings, "weather_time"), beats.beside(positions, "flight_time"))
    return _closed_windows(jobs.pair_windows(jobs.stream_band_join(*feeds)), "enriched_city_windows", beats)


def dedupe_readings_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resent readings dropped on the live stream with state bounded by a 30-minute watermark."""
    readings = reading_stream(_weather_stream(spark, tables_dir), watermark=None)
    out, _ = run_to_table(jobs.dedupe_reading_stream(readings), "dedupe_readings_stream")
    return spark.read.parquet(out)


def latest_reading_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A current-weather table upserted by city from the live topic."""
    run = new_run_dir(spark, "latest_reading_per_city")
    readings = jobs.city_readings(reading_stream(_weather_stream(spark, tables_dir), watermark=None))
    drain([jobs.upsert_newest(readings, "city", jobs.READING_ORDER, f"{run}/table", f"{run}/checkpoint")])
    return KeyedTable(f"{run}/table").read(spark, readings.schema).drop("timestamp")


def latest_position_per_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A current-positions table upserted by callsign from the live flight feed."""
    run = new_run_dir(spark, "latest_position_per_flight")
    positions = position_stream(_line_stream(spark, tables_dir), inputs.sites(spark, tables_dir), watermark=None)
    positions = jobs.named_positions(positions)
    drain([jobs.upsert_newest(positions, "flight", jobs.POSITION_ORDER, f"{run}/table", f"{run}/checkpoint")])
    return KeyedTable(f"{run}/table").read(spark, positions.schema).drop("line_no", "before_index")


def positions_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines to a labelled positions table, with broken lines quarantined apart."""
    run = new_run_dir(spark, "positions_ingest")
    q = jobs.positions_ingest(_line_stream(spark, tables_dir), inputs.sites(spark, tables_dir),
                              f"{run}/positions", f"{run}/quarantine", f"{run}/checkpoint")
    drain([q])
    cols = ["line_no", "ac_index", "receiver", "flight", "lat", "lon", "alt_baro", "category", "flight_time_raw",
            "flight_time", "station_id", "city", "distance_km"]
    return spark.read.option("recursiveFileLookup", "true").parquet(f"{run}/positions").select(*cols)


def publish_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored weather service replies published as unkeyed JSON reading messages."""
    readings = inputs.response_readings(spark, tables_dir)
    msgs = readings.select("request_id", reading_json(F.col("city"), F.col("weather_time_raw"), F.col("temperature"),
                                                      F.col("wind_speed")).alias("value"))
    path = f"{new_run_dir(spark, 'publish_weather')}/topic"
    write_topic_folder(msgs, path, WEATHER_TOPIC)
    return spark.read.parquet(path).select("request_id", F.col("value").cast("string").alias("value"))


def publish_clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated readings with UTC times republished to a clean topic."""
    clean = dedupe_readings(spark, tables_dir)
    # Zone-free arithmetic: a session zone with summer time would shift the hour it skips.
    utc = F.expr(
        "cast(timestamp_ntz '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, unix_seconds(weather_time)) as string)"
    )
    msgs = clean.select("partition", "offset", F.encode(reading_json(F.col("city"), utc, F.col("temperature"),
                                                                     F.col("wind_speed")), "UTF-8").alias("value"))
    path = f"{new_run_dir(spark, 'publish_clean_readings')}/topic"
    write_topic_folder(msgs, path, CLEAN_TOPIC)
    return spark.read.parquet(path).select("partition", "offset", "value")
