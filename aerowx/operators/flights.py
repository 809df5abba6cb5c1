"""Flights of single aircraft, put together from reports of standing and flying."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.functions import callsign
from aerowx.operators.asof import asof_join
from aerowx.operators.sites import nearest_site

#: A single report in the air between two on the ground is taken for a stray one.
LEAST_AIRBORNE_TIMES = 2


def _at_station(flights: DataFrame, sites: DataFrame, end: str) -> DataFrame:
    """Names the station at one end of each flight, from the place ``end`` where the aircraft stood."""
    placed = flights.withColumns({"_lat": F.col(end)["lat"], "_lon": F.col(end)["lon"]})
    labelled = nearest_site(placed, sites, lat="_lat", lon="_lon")
    return labelled.withColumnRenamed("station_id", f"{end}_station_id").drop("city", "distance_km", "_lat", "_lon")


def flight_log(times: DataFrame, positions: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per flight: when it was in the air, its callsign, and where and when it left and landed.

    ``times`` are the ``ground_times`` of ``positions``. Airborne times belong to one flight if the aircraft
    last stood at the same time before them, so no aircraft's history is ever sorted as a whole. An end
    without a report from the ground has NULLs. The callsign is that of most positions, the smallest if several.
    """
    stood = times.filter("standing").select("hex", F.col("flight_time").alias("stood_at"), "place.lat", "place.lon")
    airborne = times.filter("not standing").select("hex", "flight_time")
    since = asof_join(airborne, stood, "hex", "flight_time", "stood_at", ["lat", "lon"]).withColumnRenamed("found", "from")

    flown = since.groupBy("hex", "from").agg(
        F.min("flight_time").alias("first_airborne"), F.max("flight_time").alias("last_airborne"), F.count("*").alias("_times")
    )
    flown = flown.filter(F.col("_times") >= LEAST_AIRBORNE_TIMES)
    flown = asof_join(flown, stood, "hex", "last_airborne", "stood_at", ["lat", "lon"], after=True).withColumnRenamed("found", "to")

    named = positions.dropDuplicates(["line_no", "ac_index"]).withColumn("flight", callsign(F.col("flight"))).filter("flight is not null")
    named = named.groupBy("hex", "flight_time", "flight").agg(F.count("*").alias("n")).join(since, ["hex", "flight_time"])
    named = named.groupBy("hex", F.col("from.stood_at").alias("takeoff_time"), "flight").agg(F.sum("n").alias("n"))
    named = named.groupBy("hex", "takeoff_time").agg(F.min(F.struct(-F.col("n"), "flight"))["flight"].alias("flight"))

    log = _at_station(_at_station(flown, sites, "from"), sites, "to").alias("l")
    same = (F.col("l.hex") == F.col("n.hex")) & F.col("l.from.stood_at").eqNullSafe(F.col("n.takeoff_time"))
    return log.join(named.alias("n"), same, "left").select(
        "l.hex", "first_airborne", "last_airborne", "n.flight",
        F.col("l.from.stood_at").alias("takeoff_time"), "from_station_id",
        F.col("l.to.stood_at").alias("landing_time"), "to_station_id",
    )
