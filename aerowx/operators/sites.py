"""Sites (stations) and the positions' nearest site.

Positions are matched to station airport points by great-circle distance with no
radius limit. Small site lists are inlined into the plan as a constant array, so
labelling is a map-side projection with no join at all. Larger site tables go through
an exact hierarchical index built from the sites alone: cubes over the unit sphere store
the few sites that can be nearest to any point inside them, and positions find their cube
with hash joins, broadcast if the index is small.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.functions import EARTH_RADIUS_KM, haversine_km, valid_point

SITE_COLUMNS = ["station_id", "city", "lat", "lon", "priority"]

# Site lists up to this size are compared one by one inside generated code.
MAX_INLINE_SITES = 48
# A level of the site index is broadcast up to this many candidates, which take about 80 bytes each. They
# lie in far fewer rows, one per cube.
MAX_BROADCAST_CANDIDATES = 500_000
# Side of a cube whose neighbours enclose the unit sphere, so that every position resolves there.
WHOLE_SPHERE = 2.0
# The finest cubes hold about this many sites on average, of those that hold any.
SITES_PER_CUBE = 2.5
# No cubes are smaller, which is about 1.5 km.
FINEST_SIDE = 2.0**-12
# Each site is noted in the cubes up to this many away from its own, so positions this far from all sites still find theirs.
NEIGHBOURS = 3
# Each cube is divided by this in every direction, which leaves a position few of the cube's candidates.
DIVISION = 4
# Safety margin against rounding when comparing distance bounds on the unit sphere.
_EPS = 1e-9


def station_sites(stations: DataFrame) -> DataFrame:
    """Stations with usable airport coordinates: present, not NaN and within range."""
    ok = valid_point(F.col("lat"), F.col("lon")) & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    return stations.filter(ok).select(*SITE_COLUMNS)


def leading_sites(sites: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` sites with the smallest (priority, station_id): a top-n of the dimension."""
    return sites.orderBy("priority", "station_id").limit(n)


def _site_struct(row) -> Column:
    return F.struct(
        F.lit(row["station_id"]).cast("bigint").alias("station_id"),
        F.lit(row["priority"]).cast("int").alias("priority"),
        F.lit(row["lat"]).cast("double").alias("lat"),
        F.lit(row["lon"]).cast("double").alias("lon"),
        F.lit(row["city"]).cast("string").alias("city"),
    )


def _site_rows(sites: DataFrame, max_sites: int):
    """The sites as driver-side rows when there are at most ``max_sites`` of them, else None.

    At most ``max_sites + 1`` rows are ever fetched, so this is a size-checked broadcast of a
    short dimension into the plan as constants.
    """
    rows = sites.select("station_id", "priority", "lat", "lon", "city").limit(max_sites + 1).collect()
    return rows if len(rows) <= max_sites else None


def inline_sites(sites: DataFrame, max_sites: int) -> Column | None:
    """The sites as a constant array column, or None when there are more than ``max_sites``."""
    rows = _site_rows(sites, max_sites)
    if rows is None:
        return None
    if not rows:
        return F.array().cast("array<struct<station_id:bigint,priority:int,lat:double,lon:double,city:string>>")
    return F.array(*[_site_struct(r) for r in rows])


def _site_distance(r, lat: Column, lon: Column, cos_phi: Column) -> Column:
    """Haversine distance (as ``haversine_km``) from a position to one constant site."""
    h = F.pow(F.sin(F.radians(F.lit(float(r["lat"])) - lat) / 2), 2) + cos_phi * F.lit(
        math.cos(math.radians(float(r["lat"])))
    ) * F.pow(F.sin(F.radians(F.lit(float(r["lon"])) - lon) / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _label_constant_sites(df: DataFrame, rows, lat: str, lon: str) -> DataFrame:
    """Labels positions against a short constant site list, inside generated code.

    The sites are ordered by (priority, station_id) and their distances form one array
    per position; the smallest distance and the first site holding it give exactly the
    tie rule. The position's validity is checked once, and each site enters as constants.
    """
    ok = valid_point(F.col(lat), F.col(lon))
    cols = df.columns
    if not rows:
        best = F.lit(None).cast("struct<station_id:bigint,city:string,distance_km:double>")
    else:
        rows = sorted(rows, key=lambda r: (r["priority"], r["station_id"]))
        cos_phi = F.cos(F.radians(F.col(lat)))
        dists = F.array(*[_site_distance(r, F.col(lat), F.col(lon), cos_phi) for r in rows])
        df = df.withColumn("_site_d", F.when(ok, dists))
        near = F.array_min("_site_d")
        pick = F.array_position("_site_d", near) - 1
        ids = F.array(*[F.lit(r["station_id"]).cast("bigint") for r in rows])
        cities = F.array(*[F.lit(r["city"]).cast("string") for r in rows])
        best = F.when(ok, F.struct(F.get(ids, pick).alias("station_id"), F.get(cities, pick).alias("city"),
                                   near.alias("distance_km")))
    staged = df.withColumn("_best", best)
    one = F.array(F.struct(*[F.col("_best")[c].alias(c) for c in ("station_id", "city", "distance_km")]))
    return staged.select(*cols, F.inline(one))


def _candidate_distance(s: Column, lat: Column, lon: Column) -> Column:
    """``haversine_km`` without its checks: candidates are valid, and positions are checked before."""
    h = F.pow(F.sin(F.radians(s["lat"] - lat) / 2), 2) + F.cos(F.radians(lat)) * s["cos_phi"] * F.pow(
        F.sin(F.radians(s["lon"] - lon) / 2), 2
    )
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _finish(df: DataFrame, best: Column, lat: str, lon: str) -> DataFrame:
    # The label passes through a one-row generator so that filters on station or city
    # are not pushed below it, which would repeat the distance computation.
    ok = valid_point(F.col(lat), F.col(lon))
    cols = df.columns
    staged = df.withColumn("_best", F.when(ok, best))
    label = F.col("_best")
    one = F.array(F.struct(
        label["station_id"].alias("station_id"), label["city"].alias("city"), label["distance_km"].alias("distance_km")
    ))
    return staged.select(*cols, F.inline(one))


def unit_point(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """The point's x, y, z on the unit sphere; degrees beyond the usual ranges wrap around."""
    phi, lam = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def cube_of(point: tuple[Column, Column, Column], side: float) -> list[Column]:
    return [F.floor((c + 1.0) / side) for c in point]


def _cube_id(cube: list[Column]) -> Column:
    """One number for a cube; coordinates stay far below 2^20 at the finest level."""
    i, j, k = cube
    return ((i * (1 << 20) + j) * (1 << 20) + k).cast("bigint")


def _can_be_nearest(d: Column, site: Column, nearest: Column, diagonal: Column) -> Column:
    """True if a site may be nearest to some point of a cube with this diagonal.

    ``d`` is its distance from the cube's centre, ``nearest`` the site nearest to the centre, with its own ``d``.
    """
    # The plane halfway between the two sites must reach the ball around the cube.
    apart = F.sqrt(sum(((site[a] - nearest[a]) * (site[a] - nearest[a]) for a in "xyz"), F.lit(0.0)))
    return (d <= nearest["d"] + diagonal + _EPS) & ((d - nearest["d"]) * (d + nearest["d"]) <= diagonal * apart + _EPS)


def _divided(cubes: DataFrame) -> DataFrame:
    """Resolved cubes divided into smaller ones, each with those of the cube's candidates that matter to it.

    A position is compared with all candidates of its cube, and most positions lie in cubes with many. Smaller cubes
    can't be made at once, as few of them have a site so near that they would resolve by themselves.
    """
    parts = F.explode(F.sequence(F.lit(0), F.lit(DIVISION - 1)))
    for name in "ijk":
        cubes = cubes.withColumn("part", parts).withColumn(name, F.col(name) * DIVISION + F.col("part")).drop("part")
    side = F.col("side") / DIVISION
    centre = {a: (F.col(c) + 0.5) * side - 1.0 for a, c in zip("xyz", "ijk", strict=True)}
    diagonal = math.sqrt(3.0) * side
    to_origin = F.sqrt(sum((m * m for m in centre.values()), F.lit(0.0)))

    def distance(s: Column) -> Column:
        return F.sqrt(sum(((s[a] - m) * (s[a] - m) for a, m in centre.items()), F.lit(0.0)))

    nearest = F.array_min(F.transform("block", lambda s: F.struct(distance(s).alias("d"), *[s[a].alias(a) for a in "xyz"])))
    # Bound to a name inside a lambda, the nearest site is looked for once per cube, not once per candidate.
    kept = F.transform(F.array(nearest), lambda n: F.filter("block", lambda s: _can_be_nearest(distance(s), s, n, diagonal)))
    return cubes.filter(F.abs(to_origin - 1.0) <= diagonal / 2 + _EPS).select(
        "level", _cube_id([F.col(c) for c in "ijk"]).alias("cell"),
        F.sort_array(F.transform(F.get(kept, F.lit(0)), lambda s: s["site"])).alias("candidates"),
    )


def _cube_index(sites: DataFrame, sides: list[float]) -> DataFrame:
    """The cubes that resolve at their ``level``, the place of their side in ``sides``, with their candidate sites.

    A cube's points lie within half its diagonal of its centre m. A site nearest to one of
    them is therefore at most D + diagonal from m, D being m's distance to its nearest site.
    The cube resolves when that reach stays inside its ``NEIGHBOURS`` on every side, so that no site
    outside can matter; the sites within reach are the candidates, in the order that breaks ties. Resolved cubes are
    then divided (see ``_divided``). Distances are straight
    lines, which order points as great circles do. Only cubes that the sphere touches and that
    have a site nearby are made, so the index grows with the sites, never with the positions.
    """
    xyz = ["x", "y", "z"]
    x, y, z = unit_point(F.col("lat"), F.col("lon"))
    site = F.struct("priority", "station_id", "lat", "lon", F.cos(F.radians("lat")).alias("cos_phi"), "city").alias("site")
    near = sites.select(site, x.alias("x"), y.alias("y"), z.alias("z"), F.posexplode(F.lit(sides)).alias("level", "side"))
    side = F.col("side")
    near = near.select("*", *[c.alias(n) for n, c in zip("ijk", cube_of([F.col(c) for c in xyz], side), strict=True)])
    for name in "ijk":
        near = near.withColumn(name, F.explode(F.sequence(F.col(name) - NEIGHBOURS, F.col(name) + NEIGHBOURS)))
    near = near.withColumns({f"m{a}": (F.col(c) + 0.5) * side - 1.0 for a, c in zip(xyz, "ijk", strict=True)})
    diagonal = math.sqrt(3.0) * side
    to_origin = F.sqrt(sum((F.col(f"m{a}") * F.col(f"m{a}") for a in xyz), F.lit(0.0)))
    near = near.filter(F.abs(to_origin - 1.0) <= diagonal / 2 + _EPS)
    d = F.sqrt(sum(((F.col(f"m{a}") - F.col(a)) * (F.col(f"m{a}") - F.col(a)) for a in xyz), F.lit(0.0)))
    per_cube = near.groupBy("level", "side", *"ijk").agg(
        F.min(F.struct(d.alias("d"), *xyz)).alias("nearest"), F.collect_list(F.struct(d.alias("d"), *xyz, "site")).alias("block")
    )
    nearest = F.col("nearest")
    resolved = per_cube.filter((side >= WHOLE_SPHERE) | (nearest["d"] + diagonal + _EPS < (NEIGHBOURS + 0.5) * side))
    candidates = F.filter("block", lambda s: _can_be_nearest(s["d"], s, nearest, diagonal))
    return _divided(resolved.select("level", "side", *"ijk", candidates.alias("block")))


def grid_sides(n_sites: int) -> list[float]:
    """Cube sides, finest first: from about the distance between sites up to the whole sphere, in steps of four.

    ``n_sites`` is how many sites the whole sphere holds, or would hold (see ``sites_at_density``).
    """
    finest = WHOLE_SPHERE
    while finest > math.sqrt(4 * math.pi / max(n_sites, 1)) and finest > FINEST_SIDE:
        finest /= 2
    sides = [finest]
    while sides[-1] < WHOLE_SPHERE:
        sides.append(min(4 * sides[-1], WHOLE_SPHERE))
    return sides


def sites_at_density(sites: DataFrame) -> int:
    """How many sites the whole sphere would hold if they lay everywhere as close together as where there are some.

    Sites usually crowd a part of the sphere, where cubes sized by their number alone would hold many of them.
    """
    sides = [WHOLE_SPHERE / 2**k for k in range(round(math.log2(WHOLE_SPHERE / FINEST_SIDE)) + 1)]
    cubes = [F.struct(F.lit(k).alias("level"), _cube_id(cube_of(unit_point(F.col("lat"), F.col("lon")), side)).alias("cell"))
             for k, side in enumerate(sides)]
    occupied = sites.select(F.inline(F.array(*cubes))).groupBy("level", "cell").count()
    levels = occupied.groupBy("level").agg(F.sum("count").alias("sites"), F.count("*").alias("cubes")).collect()
    enough = [sides[r.level] for r in levels if r.sites <= SITES_PER_CUBE * r.cubes]
    return math.floor(4 * math.pi / max(enough, default=FINEST_SIDE) ** 2)


def one_per_point(sites: DataFrame) -> DataFrame:
    """Of the sites at exactly the same point, the one that wins every tie."""
    first = F.min(F.struct("priority", "station_id", "city")).alias("first")
    return sites.groupBy("lat", "lon").agg(first).select("first.*", "lat", "lon")


def grid_index(sites: DataFrame) -> list[tuple[float, DataFrame]]:
    """The exact nearest-site index: one table of resolved cubes per level, all kept in memory together."""
    # What is kept has a partition per core. Else every later shuffle of these few rows would write a file for each
    # pair of shuffle partitions.
    cores = sites.sparkSession.sparkContext.defaultParallelism
    sites = one_per_point(sites).coalesce(cores).persist()
    sides = grid_sides(sites_at_density(sites))
    index = _cube_index(sites, sides).coalesce(cores).persist()
    return [(side / DIVISION, index.filter(F.col("level") == k).drop("level")) for k, side in enumerate(sides)]


def _candidate_counts(index: list[tuple[float, DataFrame]]) -> dict[int, int]:
    """How many candidates each level of the index holds, all counted by one job."""
    sizes = [level.select(F.lit(k).alias("k"), F.size("candidates").alias("n")) for k, (_, level) in enumerate(index)]
    return dict(reduce(DataFrame.unionAll, sizes).groupBy("k").agg(F.sum("n")).collect())


def nearest_site(
    positions: DataFrame,
    sites: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    max_inline_sites: int = MAX_INLINE_SITES,
    max_broadcast_rows: int = MAX_BROADCAST_CANDIDATES,
) -> DataFrame:
    """Adds ``station_id``, ``city`` and ``distance_km`` of each position's nearest site.

    Ties in distance go to the smaller priority, then the smaller station_id. A NULL or
    NaN coordinate gives NULLs. ``sites`` must hold station_id, city, lat, lon, priority
    with valid coordinates (see ``station_sites``).
    """
    rows = _site_rows(sites, max_inline_sites) if max_inline_sites > 0 else None
    if rows is not None:
        return _label_constant_sites(positions, rows, lat, lon)

    ok = valid_point(F.col(lat), F.col(lon))
    point = [F.col("_point")[c] for c in "xyz"]
    unit = F.struct(*[c.alias(n) for n, c in zip("xyz", unit_point(F.col(lat), F.col(lon)), strict=True)])
    out, found = positions.withColumn("_point", unit), F.lit(None)
    index = grid_index(sites)
    counts = _candidate_counts(index)
    for k, (side, level) in enumerate(index):
        key, cand = f"_cell{k}", f"_cand{k}"
        small = counts.get(k, 0) <= max_broadcast_rows
        # Coarser levels are asked only for positions that finer ones left open. The others get
        # negative keys of their own, which match nothing and spread evenly in a shuffle.
        none = -1 - F.pmod(F.xxhash64(F.col(lat), F.col(lon)), F.lit(1 << 30))
        out = out.withColumn(key, F.when(ok & found.isNull(), _cube_id(cube_of(point, side))).otherwise(none))
        level = level.select(F.col("cell").alias(key), F.col("candidates").alias(cand))
        out = out.join(F.broadcast(level) if small else level, key, "left").drop(key)
        if k:
            out = out.withColumn("_found", F.coalesce("_found", cand)).drop(cand)
        else:
            out = out.withColumnRenamed(cand, "_found")
        found = F.col("_found")
    out = out.drop("_point").withColumn("_site_d", F.transform("_found", lambda s: _candidate_distance(s, F.col(lat), F.col(lon))))
    near = F.array_min("_site_d")
    site = F.get("_found", F.array_position("_site_d", near) - 1)
    best = F.struct(site["station_id"].alias("station_id"), site["city"].alias("city"), near.alias("distance_km"))
    return _finish(out, best, lat, lon).drop("_found", "_site_d")


def site_distances(positions: DataFrame, sites: DataFrame, lat: str = "lat", lon: str = "lon", keep=("line_no", "ac_index")) -> DataFrame:
    """One row per position and site with the great-circle distance; ``sites`` is a short list."""
    kept = [c for c in keep if c in positions.columns]
    arr = inline_sites(sites, MAX_INLINE_SITES)
    if arr is None:  # all pairs are the result here, so a longer list is joined with every position
        site = sites.select("station_id", F.col("lat").alias("_site_lat"), F.col("lon").alias("_site_lon"))
        distance = haversine_km(F.col(lat), F.col(lon), F.col("_site_lat"), F.col("_site_lon"))
        return positions.join(site, F.lit(True)).select(*kept, "station_id", distance.alias("distance_km"))
    per = F.transform(
        arr,
        lambda s: F.struct(s["station_id"].alias("station_id"), haversine_km(F.col(lat), F.col(lon), s["lat"], s["lon"]).alias("distance_km")),
    )
    return positions.select(*kept, F.inline(per))


def pairwise_site_label(positions: DataFrame, sites: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Legacy three-site labelling, kept for compatibility; it is not a true minimum.

    With the sites ranked by (priority, station_id) as first, second and third and
    distances d3, d2, d1 respectively: the third-ranked site wins if d1 < d2 or
    d1 < d3, else the second if d2 < d3, else the first. Strict comparisons, so equal
    distances fall through. Adds ``station_id`` and ``city``.
    """
    rows = sites.orderBy("priority", "station_id").limit(3).collect()
    if len(rows) < 3:
        return positions.limit(0).withColumns({"station_id": F.lit(None).cast("bigint"), "city": F.lit(None).cast("string")})
    first, second, third = rows

    def dist(r):
        return haversine_km(F.col(lat), F.col(lon), F.lit(r["lat"]), F.lit(r["lon"]))

    d1, d2, d3 = dist(third), dist(second), dist(first)
    pick = (
        F.when((d1 < d2) | (d1 < d3), F.lit(0))
        .when(d2 < d3, F.lit(1))
        .otherwise(F.lit(2))
    )
    ids = F.array(*[F.lit(r["station_id"]).cast("bigint") for r in (third, second, first)])
    cities = F.array(*[F.lit(r["city"]).cast("string") for r in (third, second, first)])
    ok = valid_point(F.col(lat), F.col(lon))
    return positions.withColumns(
        {"station_id": F.when(ok, ids[pick]), "city": F.when(ok, cities[pick])}
    )


def station_point_offset(stations: DataFrame) -> DataFrame:
    """Distance between each station's airport point and the city point its weather comes from."""
    ok = valid_point(F.col("lat"), F.col("lon")) & valid_point(F.col("city_lat"), F.col("city_lon"))
    return stations.filter(ok).select(
        "station_id", "city", haversine_km(F.col("lat"), F.col("lon"), F.col("city_lat"), F.col("city_lon")).alias("offset_km")
    )
