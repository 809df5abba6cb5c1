"""Callsigns in use at distant places at the same time."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.functions import EARTH_RADIUS_KM, epoch_seconds, haversine_km
from aerowx.operators.sites import cube_of, unit_point

#: Side of the cubes over the unit sphere in which positions are counted, about 50 km.
CUBE = 1 / 128


def distant_pairs(positions: DataFrame, key: str, apart_km: float, within_s: int, columns: list[str]) -> DataFrame:
    """Pairs of positions of one key more than ``apart_km`` apart and at most ``within_s`` seconds, each once.

    Rows have ``key``, ``distance_km`` and the ``columns`` of both positions as structs ``a`` and ``b``.
    Most positions of a key lie near each other. So the cubes that a key visits are compared first, a
    row for each time slot and cube, and only positions in cubes that are far enough apart ever meet.
    """
    slot = F.floor(epoch_seconds(F.col("flight_time")) / max(within_s, 1))
    cube = F.struct(*(c.alias(n) for n, c in zip("ijk", cube_of(unit_point(F.col("lat"), F.col("lon")), CUBE), strict=True)))
    placed = positions.select(key, slot.alias("slot"), cube.alias("cube"), F.struct("flight_time", "lat", "lon", *columns).alias("p"))
    visited = placed.select(key, "slot", "cube").distinct()

    # Two points in cubes whose centres are d apart are at most d and one diagonal apart, in straight lines.
    chord = 2 * math.sin(min(apart_km / (2 * EARTH_RADIUS_KM), math.pi / 2)) - math.sqrt(3) * CUBE - 1e-9
    later = visited.select(key, F.col("slot").alias("slot_b"), F.col("cube").alias("cube_b"))
    later = later.withColumn("slot", F.explode(F.array("slot_b", F.col("slot_b") - 1)))
    steps = sum(((F.col("cube")[c] - F.col("cube_b")[c]) ** 2 for c in "ijk"), F.lit(0))
    far = visited.join(later, [key, "slot"]).filter(
        (F.sqrt(steps) * CUBE > chord) & ((F.col("slot_b") > F.col("slot")) | (F.col("cube") < F.col("cube_b")))
    )
    a, b = placed.withColumnRenamed("p", "a"), placed.select(key, F.col("slot").alias("slot_b"), F.col("cube").alias("cube_b"), F.col("p").alias("b"))
    pairs = far.join(a, [key, "slot", "cube"]).join(b, [key, "slot_b", "cube_b"])
    gap = F.abs(epoch_seconds(F.col("a.flight_time")) - epoch_seconds(F.col("b.flight_time")))
    distance = haversine_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))
    return pairs.filter(gap <= within_s).select(key, distance.alias("distance_km"), "a", "b").filter(F.col("distance_km") > apart_km)


def callsign_conflicts(positions: DataFrame, apart_km: float = 500.0, within_s: int = 60) -> DataFrame:
    """Per callsign used at two such places: number of pairs, their first and last time, largest distance, aircraft."""
    pairs = distant_pairs(positions, "flight", apart_km, within_s, ["hex"])
    times = [F.col("a.flight_time"), F.col("b.flight_time")]
    hexes = F.array_union(F.collect_set("a.hex"), F.collect_set("b.hex"))
    return pairs.groupBy("flight").agg(
        F.count("*").alias("conflicts"),
        F.min(F.least(*times)).alias("first_time"),
        F.max(F.greatest(*times)).alias("last_time"),
        F.max("distance_km").alias("max_distance_km"),
        F.array_sort(F.filter(hexes, lambda h: h != "")).alias("hexes"),
    )
