"""Jobs that follow single aircraft through the feeds, by the identity they transmit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.functions import callsign, epoch_seconds, floor_to_seconds
from aerowx.operators import flights
from aerowx.operators import landings as ground
from aerowx.operators.asof import asof_join
from aerowx.operators.conflicts import callsign_conflicts
from aerowx.operators.messages import tracked_positions
from aerowx.operators.sites import nearest_site
from aerowx.plans import inputs
from aerowx.sources.lines import read_snapshot_lines
from aerowx.sources.tables import spread, stored

NETWORK = "network_lines"
#: Weather older than this says nothing about a landing.
LANDING_WEATHER_AGE_S = 1800
#: Width of the classes of time left to the landing, in minutes.
MINUTES_LEFT_STEP = 10


def _positions(spark: SparkSession, tables_dir: str, name: str, keep=("line_no",)) -> DataFrame:
    lines = spread(read_snapshot_lines(spark, tables_dir, name), keys=("line_no",))
    return tracked_positions(lines, keep=keep)


def tracked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions of known aircraft in the network feed, parsed once and stored."""
    positions = ground.identified(_positions(spark, tables_dir, NETWORK))
    return stored(positions.drop("category", "flight_time_raw"), "network-positions")


def both_feeds(spark: SparkSession, tables_dir: str, keep=("line_no",)) -> DataFrame:
    """Positions of both flight feeds; ``feed`` is 0 for the snapshot lines and 1 for the network's."""
    feeds = [_positions(spark, tables_dir, name, keep).withColumn("feed", F.lit(i)) for i, name in enumerate((inputs.LINES, NETWORK))]
    return feeds[0].unionByName(feeds[1])


def landing_weather_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing with its station and the last weather reported for that city in the half hour before."""
    landings = ground.landings(tracked(spark, tables_dir), inputs.sites(spark, tables_dir))
    readings = inputs.readings(spark, tables_dir)
    log = asof_join(
        landings, readings, "city", "landing_time", "weather_time", ["temperature", "wind_speed"], ties=("partition", "offset")
    )
    age = epoch_seconds(F.col("landing_time")) - epoch_seconds(F.col("found.weather_time"))
    weather = F.when(age <= LANDING_WEATHER_AGE_S, F.col("found"))
    return log.select(
        "hex", "landing_time", "flight", "station_id", "city",
        *(weather[c].alias(c) for c in ("weather_time", "temperature", "wind_speed")),
    )


def flight_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flight of every aircraft: from which station to which, and when."""
    positions = tracked(spark, tables_dir)
    times = stored(ground.ground_times(positions), "ground-times")
    return flights.flight_log(times, positions, inputs.sites(spark, tables_dir))


def destination_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often an aircraft lands at the city it is nearest to, by the time left to its landing."""
    positions, sites = tracked(spark, tables_dir), inputs.sites(spark, tables_dir)
    landed = ground.landings(positions, sites).select("hex", "landing_time", F.col("city").alias("landed_at"))
    airborne = positions.filter("alt_baro is not null").select("line_no", "ac_index", "hex", "flight_time", "lat", "lon")
    once = nearest_site(airborne.dropDuplicates(["line_no", "ac_index"]), sites)
    bound = asof_join(once, landed, "hex", "flight_time", "landing_time", ["landed_at"], after=True).filter("found is not null")
    minutes = (epoch_seconds(F.col("found.landing_time")) - epoch_seconds(F.col("flight_time"))) / 60
    left = (F.floor(minutes / MINUTES_LEFT_STEP) * MINUTES_LEFT_STEP).alias("minutes_left")
    hit = F.coalesce(F.col("city") == F.col("found.landed_at"), F.lit(False)).cast("long")
    rates = bound.groupBy(left).agg(F.count("*").alias("positions"), F.sum(hit).alias("hits"))
    return rates.withColumn("hit_rate", F.col("hits") / F.col("positions"))


def duplicate_callsign_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Callsigns reported more than 500 km apart within a minute: a forged or a mis-keyed transponder."""
    positions = both_feeds(spark, tables_dir).withColumn("flight", callsign(F.col("flight")))
    named = positions.filter("flight is not null and flight_time is not null and lat is not null and lon is not null")
    once = named.select("feed", "line_no", "ac_index", "flight", "flight_time", "lat", "lon", "hex").dropDuplicates(["feed", "line_no", "ac_index"])
    return callsign_conflicts(stored(once, "named-positions"))


def merged_air_picture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds as one picture: each aircraft's latest position in a minute, and how many receivers saw it.

    Rows are reduced per receiver first, map-side, so that no list of receivers is ever gathered.
    """
    seen = ground.identified(both_feeds(spark, tables_dir, keep=("line_no", "receiver")))
    order = F.struct("flight_time", -F.col("feed"), -F.col("line_no"), -F.col("ac_index"), "flight", "lat", "lon", "alt_baro")
    minute = floor_to_seconds(F.col("flight_time"), 60).alias("minute")
    per_receiver = seen.groupBy("hex", minute, "receiver").agg(F.max(order).alias("latest"))
    merged = per_receiver.groupBy("hex", "minute").agg(F.max("latest").alias("latest"), F.count("*").alias("receivers"))
    columns = ("flight_time", "flight", "lat", "lon", "alt_baro")
    return merged.select("hex", "minute", *(F.col("latest")[c].alias(c) for c in columns), "receivers")
