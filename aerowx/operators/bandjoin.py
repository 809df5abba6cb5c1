"""Joining readings to positions: by city, and by city within a time band.

The band join is an interval join: a reading at time w matches a position at time f
of the same city when ``lower <= f - w <= upper`` (whole seconds). Spark has no range
join, and joining on city alone would test every same-city pair and send all of a busy
city to one task. Time is therefore cut into buckets one band wide: a position falls
in one bucket, a reading is repeated into the (at most two) buckets its band touches,
and the join is an equi-join on (city, bucket) plus the exact band. Each matching pair
meets exactly once, and a busy city spreads over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.functions import epoch_seconds
from aerowx.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small

# Default band: flight time minus weather time from -1800 s to +60 s, both inclusive.
BAND_LOWER_S = -1800
BAND_UPPER_S = 60
# Buckets are one band wide, so a reading's band touches at most two of them.
BUCKETS_PER_READING = 2


def salted(readings: DataFrame, positions: DataFrame, salts: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with a ``_salt`` to join on too: positions are dealt over ``salts``, readings copied to each.

    A hub city holds a large share of all positions but no more readings than any other. Salting
    spreads its positions over that many tasks, and each pair still meets once.
    """
    dealt = F.pmod(F.xxhash64(*positions.columns), F.lit(salts)).cast("int")
    copies = F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    return readings.withColumn("_salt", copies), positions.withColumn("_salt", dealt)


def join_on_city(readings: DataFrame, positions: DataFrame, key: str = "city", salts: int = 1) -> DataFrame:
    """All (reading, position) pairs with equal, non-NULL city text; the key appears once."""
    r = readings.filter(F.col(key).isNotNull())
    p = positions.filter(F.col(key).isNotNull())
    if salts == 1:
        return r.join(p, key, "inner")
    r, p = salted(r, p, salts)
    return r.join(p, [key, "_salt"], "inner").drop("_salt")


def _bucket_width(lower: int, upper: int) -> int:
    if lower > upper:
        raise ValueError("lower bound above upper bound")
    return max(1, upper - lower)


def band_readings(readings: DataFrame, lower: int, upper: int) -> DataFrame:
    """Readings with a time, repeated into every band bucket their band touches."""
    width = _bucket_width(lower, upper)
    ws = epoch_seconds(F.col("weather_time"))
    first = F.floor((ws + lower) / width)
    last = F.floor((ws + upper) / width)
    return (
        readings.filter(F.col("city").isNotNull() & F.col("weather_time").isNotNull())
        .withColumn("_band_bucket", F.explode(F.sequence(first, last)))
    )


def band_positions(positions: DataFrame, lower: int, upper: int) -> DataFrame:
    """Positions with a city and a time, tagged with their band bucket."""
    width = _bucket_width(lower, upper)
    return positions.filter(F.col("city").isNotNull() & F.col("flight_time").isNotNull()).withColumn(
        "_band_bucket", F.floor(epoch_seconds(F.col("flight_time")) / width)
    )


def band_condition(r: DataFrame, p: DataFrame, lower: int, upper: int):
    """Equi-keys plus the exact band, written on the timestamps themselves.

    ``p`` is a positions side from ``band_positions`` with its city and bucket renamed
    (see ``_position_side``). Comparing the event-time columns directly, rather than a
    difference of epoch seconds, lets a streaming join derive how long to keep state
    from the watermarks.
    """
    salt = (r["_salt"] == p["_p_salt"]) if "_salt" in r.columns else F.lit(True)
    return (
        salt
        & (r["city"] == p["_p_city"])
        & (r["_band_bucket"] == p["_p_bucket"])
        & (p["flight_time"] >= r["weather_time"] + F.expr(f"make_dt_interval(0, 0, 0, {lower})"))
        & (p["flight_time"] <= r["weather_time"] + F.expr(f"make_dt_interval(0, 0, 0, {upper})"))
    )


def position_side(p: DataFrame) -> DataFrame:
    return p.withColumnsRenamed({"city": "_p_city", "_band_bucket": "_p_bucket", "_salt": "_p_salt"})


def _restore(p: DataFrame) -> DataFrame:
    return p.withColumnRenamed("_p_city", "city").drop("_p_bucket")


def time_band_join(
    readings: DataFrame,
    positions: DataFrame,
    lower: int = BAND_LOWER_S,
    upper: int = BAND_UPPER_S,
    how: str = "inner",
    readings_bound: DataFrame | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    salts: int = 1,
) -> DataFrame:
    """Reading/position pairs of the same city whose times lie in the band, every match kept.

    ``readings`` needs city and weather_time, ``positions`` city and flight_time (whole
    seconds); apart from city their column names must differ. The inner join returns the
    readings' columns, the positions' other columns and ``delta_t = flight_time -
    weather_time`` in seconds. ``how='left_semi'``/``'left_anti'`` return the positions
    with / without a match. Readings without a match are found from the distinct reading
    keys of the inner join, which keeps the large position side unshuffled.

    The readings side is broadcast when it is proven small, counted directly or bounded
    by ``readings_bound`` (a table with a row per reading, such as the raw topic);
    otherwise both sides shuffle on (city, bucket) and adaptive execution splits skewed
    partitions. Streams have no adaptive execution: there ``salts`` splits the positions of
    each city and bucket (see ``salted``; inner joins only).
    """
    r, p = band_readings(readings, lower, upper), band_positions(positions, lower, upper)
    if salts > 1:
        r, p = salted(r, p, salts)
    p = position_side(p)
    r_side = broadcast_if_small(r, max_broadcast_rows, probe=readings_bound, probe_factor=BUCKETS_PER_READING)
    cond = band_condition(r_side, p, lower, upper)
    if how in ("left_semi", "left_anti"):
        return _restore(p.join(r_side, cond, how))
    pairs = r_side.join(p, cond, "inner")
    delta = (epoch_seconds(p["flight_time"]) - epoch_seconds(r_side["weather_time"])).cast("double")
    return pairs.withColumn("delta_t", delta).drop("_band_bucket", "_p_bucket", "_p_city", "_salt", "_p_salt")


def flag_band_matches(
    readings: DataFrame,
    positions: DataFrame,
    lower: int = BAND_LOWER_S,
    upper: int = BAND_UPPER_S,
    readings_bound: DataFrame | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Positions with a city and a time, each flagged ``has_match`` if some reading lies in its band.

    Readings are first grouped per (city, bucket) into the list of their epoch seconds,
    so every position meets at most one group and keeps exactly one output row; the
    band test is then a lookup in that short list. A group holds the polls of one city
    within about one band width, so its size does not grow with the feed's length.
    """
    r = band_readings(readings, lower, upper).groupBy("city", "_band_bucket").agg(
        F.collect_list(epoch_seconds(F.col("weather_time"))).alias("_band_times")
    )
    p = band_positions(positions, lower, upper)
    r_side = broadcast_if_small(r, max_broadcast_rows, probe=readings_bound, probe_factor=BUCKETS_PER_READING)
    fs = epoch_seconds(F.col("flight_time"))
    hit = F.exists("_band_times", lambda w: (fs - w >= lower) & (fs - w <= upper))
    return (
        p.join(r_side, ["city", "_band_bucket"], "left")
        .withColumn("has_match", F.coalesce(hit, F.lit(False)))
        .drop("_band_times", "_band_bucket")
    )
