"""Distant positions of one callsign against all pairs. Positions are made up for the tests."""

import random
from itertools import combinations
from math import asin, cos, radians, sin, sqrt

import pytest
from pyspark.sql import functions as F

from aerowx.operators.conflicts import callsign_conflicts, distant_pairs

SCHEMA = "flight string, t long, lat double, lon double, hex string"


def km(a, b):
    lat1, lon1, lat2, lon2 = map(radians, (*a, *b))
    return 12742 * asin(sqrt(sin((lat2 - lat1) / 2) ** 2 + cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2))


def positions(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumn("flight_time", F.timestamp_seconds("t"))


@pytest.mark.parametrize("apart", [100.0, 500.0, 15000.0])
def test_equals_all_pairs(spark, apart):
    rng = random.Random(apart)
    rows = [
        (rng.choice(["F1", "F1", "F2"]), rng.randrange(300), rng.uniform(-90, 90), rng.uniform(-180, 180), rng.choice(["a", "b", "", None]))
        for _ in range(120)
    ]
    rows += [(f, t + 1, lat + rng.uniform(-6, 6), lon, h) for f, t, lat, lon, h in rows if -80 < lat < 80]
    wanted = {}
    for a, b in combinations(rows, 2):
        if a[0] == b[0] and abs(a[1] - b[1]) <= 60 and km(a[2:4], b[2:4]) > apart:
            wanted.setdefault(a[0], []).append((a, b))
    found = {r.flight: r for r in callsign_conflicts(positions(spark, rows), apart).collect()}
    assert found.keys() == wanted.keys()
    for flight, pairs in wanted.items():
        both, row = [p for pair in pairs for p in pair], found[flight]
        assert row.conflicts == len(pairs)
        assert row.max_distance_km == pytest.approx(max(km(a[2:4], b[2:4]) for a, b in pairs))
        assert row.hexes == sorted({p[4] for p in both if p[4]})
        assert (row.first_time.second, row.last_time.second) == (min(p[1] for p in both) % 60, max(p[1] for p in both) % 60)


def test_near_positions_never_meet(spark):
    """A callsign that thousands of reports share at one place gives no pairs to compare."""
    rows = [("F1", t % 60, 50 + t / 1e5, 9.0, "a") for t in range(20_000)] + [("F1", 30, 10.0, 9.0, "b")]
    pairs = distant_pairs(positions(spark, rows), "flight", 500.0, 60, ["hex"])
    assert pairs.count() == 20_000
