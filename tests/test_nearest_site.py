"""The site index against a comparison with every site, and the number of candidates it leaves."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerowx.operators.sites import _cube_id, cube_of, grid_index, grid_sides, nearest_site, unit_point


def made_up_sites(n, seed=2):
    rng = np.random.default_rng(seed)
    lat, lon = np.degrees(np.arcsin(rng.uniform(-1, 1, n))), rng.uniform(-180, 180, n)
    return [(i, f"city{i}", float(a), float(b), int(i % 3)) for i, (a, b) in enumerate(zip(lat, lon, strict=True))]


@pytest.mark.parametrize("n", [60, 500, 5_000])
def test_equals_every_site_with_few_candidates(spark, n):
    sites = made_up_sites(n)
    rng = np.random.default_rng(3)
    points = [(i, float(a), float(b)) for i, (a, b) in enumerate(zip(np.degrees(np.arcsin(rng.uniform(-1, 1, 2_000))), rng.uniform(-180, 180, 2_000), strict=True))]
    points += [(9_000, -95.0, 10.0), (9_001, -90.5, 200.0), (9_002, 90.0, 0.0), (9_003, None, 1.0), (9_004, float("nan"), 1.0)]
    table = spark.createDataFrame(sites, "station_id long, city string, lat double, lon double, priority int")
    found = nearest_site(spark.createDataFrame(points, "id long, lat double, lon double"), table).collect()
    lat, lon = np.radians([s[2] for s in sites]), np.radians([s[3] for s in sites])
    assert len(found) == len(points)
    for row in found:
        if row.id >= 9_003:
            assert row.station_id is None and row.distance_km is None
            continue
        a, b = np.radians(row.lat), np.radians(row.lon)
        h = np.sin((lat - a) / 2) ** 2 + np.cos(a) * np.cos(lat) * np.sin((lon - b) / 2) ** 2
        assert row.distance_km == pytest.approx(2 * 6371 * np.arcsin(np.sqrt(h.min())), abs=1e-6)
        assert row.station_id is not None
    finest = grid_index(table)[0][1].agg(F.avg(F.size("candidates"))).first()[0]
    assert len(grid_sides(n)) < 10 and finest < 40


def test_crowded_sites_leave_few_candidates(spark):
    """Made-up sites that all lie in one country, each point held by ten of them."""
    rng = np.random.default_rng(5)
    points = [(float(a), float(b)) for a, b in zip(rng.uniform(46, 48, 400), rng.uniform(6, 9, 400), strict=True)]
    sites = [(10 * i + k, f"city{i}", a, b, 10 - k) for i, (a, b) in enumerate(points) for k in range(10)]
    table = spark.createDataFrame(sites, "station_id long, city string, lat double, lon double, priority int")
    finest = grid_index(table)[0][1].agg(F.max(F.size("candidates"))).first()[0]
    assert finest < 60
    at_sites = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(points)], "id long, lat double, lon double")
    assert all(r.station_id == 10 * r.id + 9 for r in nearest_site(at_sites, table).collect())


def test_gaps_between_sites_are_in_the_finest_cubes(spark):
    """Made-up sites in pairs with wide gaps: a position in a gap needs no coarse cube and its many candidates."""
    sites = [(2 * (20 * i + j) + k, "city", 40 + 0.8 * i + 0.05 * k, 0.8 * j, 1) for i in range(20) for j in range(20) for k in range(2)]
    table = spark.createDataFrame(sites, "station_id long, city string, lat double, lon double, priority int")
    side, finest = grid_index(table)[0]
    grid = spark.range(10_000).select((41 + F.col("id") % 100 * 0.13).alias("lat"), (1 + F.floor(F.col("id") / 100) * 0.13).alias("lon"))
    cells = grid.select(_cube_id(cube_of(unit_point(F.col("lat"), F.col("lon")), side)).alias("cell"))
    assert cells.join(finest, "cell", "left_semi").count() > 9_500


def test_positions_meet_few_candidates(spark):
    """Made-up sites all over one region: most positions there have only a few sites to be compared with."""
    rng = np.random.default_rng(7)
    sites = [(i, "city", float(a), float(b), 1) for i, (a, b) in enumerate(zip(rng.uniform(40, 54, 1_000), rng.uniform(-5, 20, 1_000), strict=True))]
    side, finest = grid_index(spark.createDataFrame(sites, "station_id long, city string, lat double, lon double, priority int"))[0]
    points = spark.range(2_500).select((41 + F.col("id") % 50 * 0.24).alias("lat"), (-4 + F.floor(F.col("id") / 50) * 0.46).alias("lon"))
    cells = points.select(_cube_id(cube_of(unit_point(F.col("lat"), F.col("lon")), side)).alias("cell"))
    met = cells.join(finest, "cell").agg(F.count("*"), F.avg(F.size("candidates"))).first()
    assert met[0] > 2_000 and met[1] < 6
