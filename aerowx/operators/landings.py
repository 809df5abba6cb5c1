"""When aircraft stand or fly, and where they land, from reports that say "ground" or give an altitude."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.operators.asof import with_previous
from aerowx.operators.sites import nearest_site


def identified(positions: DataFrame) -> DataFrame:
    """Positions of a known aircraft at a known time and place."""
    return positions.filter("hex != '' and flight_time is not null and lat is not null and lon is not null")


def ground_times(positions: DataFrame) -> DataFrame:
    """Per aircraft and time: ``standing``, and then ``place``, its first "ground" report by line and index.

    One report of standing outweighs any altitude; times with neither are left out. Receivers overlap,
    so several rows may tell of one moment; repeated lines change nothing.
    """
    ground = F.when(F.col("on_ground"), F.struct("line_no", "ac_index", "flight", "lat", "lon"))
    times = positions.groupBy("hex", "flight_time").agg(
        F.min(ground).alias("place"), F.count("alt_baro").alias("_altitudes")
    )
    return times.filter("place is not null or _altitudes > 0").select(
        "hex", "flight_time", F.col("place").isNotNull().alias("standing"), "place"
    )


def landings(positions: DataFrame, sites: DataFrame) -> DataFrame:
    """Each time an aircraft stands after it flew: ``hex, landing_time, flight, station_id, city``."""
    times = with_previous(ground_times(positions), "hex", "flight_time", "standing", "stood")
    touched = times.filter("standing and not stood").select(
        "hex", F.col("flight_time").alias("landing_time"), "place.flight", "place.lat", "place.lon"
    )
    return nearest_site(touched, sites).select("hex", "landing_time", "flight", "station_id", "city")
