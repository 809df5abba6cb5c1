"""The enrichment: positions paired with the weather of their nearest station's city.

All variants share one plan shape: readings (small, one per city per poll) are
broadcast when proven small, positions stream through a (city, time bucket) hash
probe, and the exact band is checked on whole-second event times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.functions import callsign
from aerowx.operators.bandjoin import (
    BAND_LOWER_S,
    BAND_UPPER_S,
    flag_band_matches,
    join_on_city as city_join,
    time_band_join as band_join,
)
from aerowx.operators.sizing import DEFAULT_BROADCAST_ROWS
from aerowx.plans import inputs

ENRICHED_COLUMNS = [
    "city", "weather_time_raw", "temperature", "wind_speed", "weather_time",
    "flight", "lat", "lon", "alt_baro", "category", "flight_time_raw",
    "station_id", "distance_km", "flight_time", "delta_t",
]
# Tasks that the positions of one city are dealt over where the readings are too many to broadcast.
HUB_SALTS = 64
PAIR_COLUMNS = ["partition", "offset", "line_no", "ac_index", "city", "weather_time", "flight_time", "delta_t"]


def enriched_pairs(
    spark: SparkSession,
    tables_dir: str,
    lower: int = BAND_LOWER_S,
    upper: int = BAND_UPPER_S,
    dedupe: bool = False,
) -> DataFrame:
    """All in-band (reading, position) pairs with both sides' columns.

    With ``dedupe``, redelivered lines count once (per line_no) and readings equal in
    city, time and measures keep only the copy with the smallest (partition, offset).
    """
    readings = inputs.readings(spark, tables_dir)
    positions = inputs.positions(spark, tables_dir, once_per_line=dedupe)
    if dedupe:
        readings = dedupe_reading_copies(readings)
    return band_join(readings, positions, lower, upper, readings_bound=inputs.topic_bound(spark, tables_dir))


def dedupe_reading_copies(readings: DataFrame) -> DataFrame:
    """One reading per (city, weather_time, temperature, wind_speed), NULLs equal, first offset kept."""
    keys = ["city", "weather_time", "temperature", "wind_speed"]
    first = F.min(F.struct("partition", "offset", "weather_time_raw", "timestamp")).alias("first")
    return readings.groupBy(*keys).agg(first, F.count(F.lit(1)).alias("copies")).select(
        *keys, "first.partition", "first.offset", "first.weather_time_raw", "first.timestamp", "copies"
    )


def enrich_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: each position with every in-band reading of its nearest station's city."""
    return enriched_pairs(spark, tables_dir).select(*ENRICHED_COLUMNS)


def enrich_flights_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrichment with the band turned round: weather at most 30 min old, 60 s ahead."""
    return enriched_pairs(spark, tables_dir, lower=-60, upper=1800).select(*ENRICHED_COLUMNS)


def enrich_flights_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrichment after dropping redelivered lines and resent readings."""
    return enriched_pairs(spark, tables_dir, dedupe=True).select(*ENRICHED_COLUMNS)


def enrich_flights_from_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrichment backfilled from stored weather service replies instead of the topic."""
    readings = inputs.response_readings(spark, tables_dir).drop("requested_at")
    positions = inputs.positions(spark, tables_dir)
    bound = inputs.read_table(spark, tables_dir, inputs.RESPONSES)
    pairs = band_join(readings, positions, readings_bound=bound)
    return pairs.select(
        "request_id", "city", "weather_time", "temperature", "wind_speed",
        "line_no", "ac_index", "flight", "station_id", "flight_time", "delta_t",
    )


def join_on_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (reading, position) pair of the same city, with no time condition."""
    readings = inputs.readings(spark, tables_dir).select("partition", "offset", "city")
    positions = inputs.positions(spark, tables_dir).select("line_no", "ac_index", "city")
    small = inputs.topic_bound(spark, tables_dir).count() <= DEFAULT_BROADCAST_ROWS
    pairs = city_join(F.broadcast(readings), positions) if small else city_join(readings, positions, salts=HUB_SALTS)
    return pairs.select("partition", "offset", "line_no", "ac_index", "city")


def time_band_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-city (reading, position) pairs whose times lie in the band [-1800 s, +60 s]."""
    return enriched_pairs(spark, tables_dir).select(*PAIR_COLUMNS)


def closest_reading_per_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per position, the single in-band reading closest in time (earlier one on a tie)."""
    pairs = enriched_pairs(spark, tables_dir)
    best = F.min(
        F.struct(
            F.abs("delta_t").alias("gap"), (-F.col("delta_t")).alias("later_first"), "partition", "offset",
            "flight", "city", "flight_time", "weather_time", "temperature", "wind_speed", "delta_t",
        )
    ).alias("best")
    picked = pairs.groupBy("line_no", "ac_index").agg(best)
    return picked.select(
        "line_no", "ac_index", "best.flight", "best.city", "best.flight_time", "best.partition", "best.offset",
        "best.weather_time", "best.temperature", "best.wind_speed", "best.delta_t",
    )


def unmatched_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions with a city and a time but no in-band reading of that city."""
    flagged = flag_band_matches(inputs.readings(spark, tables_dir), inputs.positions(spark, tables_dir),
                                readings_bound=inputs.topic_bound(spark, tables_dir))
    return flagged.filter(~F.col("has_match")).select("line_no", "ac_index", "flight", "city", "flight_time")


def unused_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with a city and a time that no position matched within the band."""
    readings = inputs.readings(spark, tables_dir).filter(F.col("city").isNotNull() & F.col("weather_time").isNotNull())
    used = enriched_pairs(spark, tables_dir).select("partition", "offset").distinct()
    return readings.join(used, ["partition", "offset"], "left_anti").select("partition", "offset", "city", "weather_time")


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, timed positions nearest to it and how many of them found in-band weather.

    One pass over the positions: each is flagged by a lookup in the readings of its city
    and time bucket, then counted per station.
    """
    flagged = flag_band_matches(inputs.readings(spark, tables_dir), inputs.positions(spark, tables_dir),
                                readings_bound=inputs.topic_bound(spark, tables_dir))
    counts = flagged.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("positions"), F.sum(F.col("has_match").cast("bigint")).alias("matched")
    )
    stations = inputs.read_table(spark, tables_dir, inputs.STATIONS).select("station_id", "city")
    out = stations.join(counts, "station_id", "left")
    pos = F.coalesce("positions", F.lit(0)).cast("bigint")
    hit = F.coalesce("matched", F.lit(0)).cast("bigint")
    return out.select(
        "station_id", "city", pos.alias("positions"), hit.alias("matched"),
        F.when(pos > 0, hit / pos).alias("match_rate"),
    )


def flight_weather_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per callsign, the weather met: pairs, cities, worst wind, lowest temperature, time span."""
    pairs = enriched_pairs(spark, tables_dir).withColumn("flight", callsign(F.col("flight")))
    return pairs.filter(F.col("flight").isNotNull()).groupBy("flight").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("city").alias("cities"),
        F.max("wind_speed").alias("max_wind_speed"),
        F.min("temperature").alias("min_temperature"),
        F.min("flight_time").alias("first_flight_time"),
        F.max("flight_time").alias("last_flight_time"),
    )


def approx_delta_t_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, approximate median and 90th percentile of delta_t over in-band pairs."""
    pairs = enriched_pairs(spark, tables_dir)
    q = F.percentile_approx("delta_t", [0.5, 0.9], 10000)
    return pairs.groupBy("city").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "city", "n", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90")
    )


def station_weather_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, how far in time the weather attached to its traffic lies from the positions.

    Over the in-band pairs labelled with the station: pairs, approximate median and
    95th percentile of delta_t, and the share of pairs whose reading is newer than the
    position (negative delta_t). A station whose city is polled late shows large gaps.
    """
    pairs = enriched_pairs(spark, tables_dir)
    q = F.percentile_approx("delta_t", [0.5, 0.95], 10000)
    return pairs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        q.alias("q"),
        F.avg((F.col("delta_t") < 0).cast("double")).alias("newer_share"),
    ).select("station_id", "pairs", F.col("q")[0].alias("p50_delta_t"), F.col("q")[1].alias("p95_delta_t"), "newer_share")
