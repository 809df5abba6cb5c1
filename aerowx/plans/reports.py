"""Reports and aggregates over the feeds: hourly weather, gaps, sessions, quality, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerowx.functions import callsign, epoch_seconds, floor_to_seconds, is_json_object, utf8_text, valid_point
from aerowx.functions.times import seconds_between
from aerowx.operators import quality
from aerowx.operators.messages import current_weather, parse_snapshot
from aerowx.operators.eventtime import FLIGHT_MAX_DELAY_S, WEATHER_MAX_DELAY_S, with_delay, with_flight_time
from aerowx.plans import inputs
from aerowx.plans.enrichment import dedupe_reading_copies
from aerowx.session import new_run_dir
from aerowx.sources.lines import read_snapshot_lines
from aerowx.sources.tables import stored

# Weather is polled every 15 minutes; a longer silence is a gap in the series.
POLL_INTERVAL_S = 900
# Reports more than 30 minutes apart belong to different sessions of a flight.
SESSION_GAP_S = 1800
# Bucket width used to split long flights before sessionising them.
SESSION_BUCKET_S = 3600


def city_weather_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and UTC hour: readings and mean/min/max temperature, mean wind."""
    r = inputs.readings(spark, tables_dir).filter(F.col("city").isNotNull() & F.col("weather_time").isNotNull())
    return r.groupBy("city", floor_to_seconds(F.col("weather_time"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature").alias("avg_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("wind_speed").alias("avg_wind_speed"),
    )


def dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings sent more than once collapsed to one row, with the number of copies."""
    r = inputs.readings(spark, tables_dir).filter(F.col("city").isNotNull() & F.col("weather_time").isNotNull())
    return dedupe_reading_copies(r).select(
        "city", "weather_time", "temperature", "wind_speed", "copies", "partition", "offset"
    )


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holes longer than one poll interval in each city's series of reading times.

    Times are made distinct first, so each city holds at most one row per poll and the
    per-city window stays small however many copies the topic carries.
    """
    r = inputs.readings(spark, tables_dir).filter(F.col("city").isNotNull() & F.col("weather_time").isNotNull())
    times = r.select("city", "weather_time").distinct()
    nxt = F.lead("weather_time").over(Window.partitionBy("city").orderBy("weather_time"))
    gaps = times.select("city", F.col("weather_time").alias("gap_start"), nxt.alias("gap_end"))
    gap_s = (epoch_seconds(F.col("gap_end")) - epoch_seconds(F.col("gap_start"))).cast("double")
    return gaps.filter(F.col("gap_end").isNotNull()).select("city", "gap_start", "gap_end", gap_s.alias("gap_s")).filter(
        F.col("gap_s") > POLL_INTERVAL_S
    )


def sessionize(points: DataFrame, key: str, t: str, gap_s: int = SESSION_GAP_S, bucket_s: int = SESSION_BUCKET_S) -> DataFrame:
    """Sessions per ``key``: maximal runs whose consecutive times are at most ``gap_s`` apart.

    ``points`` holds (key, t, n) with ``t`` in epoch seconds and ``n`` a row count.
    Islands are first found inside (key, time bucket) groups, so a key holding a large
    share of all rows is spread over many tasks; islands are then stitched per key,
    where each key has only a few islands per bucket. Returns (key, start, end, rows).
    """
    bucket = F.floor(F.col(t) / bucket_s)
    w = Window.partitionBy(key, "_bucket").orderBy(t)
    staged = points.withColumn("_bucket", bucket).withColumn(
        "_new", F.when(F.col(t) - F.lag(t).over(w) <= gap_s, 0).otherwise(1)
    )
    staged = staged.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    islands = staged.groupBy(key, "_bucket", "_island").agg(
        F.min(t).alias("start"), F.max(t).alias("end"), F.sum("n").alias("rows")
    )
    w2 = Window.partitionBy(key).orderBy("start")
    stitched = islands.withColumn("_new", F.when(F.col("start") - F.lag("end").over(w2) <= gap_s, 0).otherwise(1))
    stitched = stitched.withColumn("_session", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    return stitched.groupBy(key, "_session").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("rows").alias("rows")
    ).drop("_session")


def flight_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each callsign's reports split into sessions separated by more than 30 minutes."""
    pos = inputs.raw_positions(spark, tables_dir).filter(F.col("flight_time").isNotNull())
    pts = (
        pos.select(callsign(F.col("flight")).alias("flight"), epoch_seconds(F.col("flight_time")).alias("t"))
        .filter(F.col("flight").isNotNull())
        .groupBy("flight", "t")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    s = sessionize(pts, "flight", "t")
    return s.select(
        "flight",
        F.timestamp_seconds("start").alias("session_start"),
        F.timestamp_seconds("end").alias("session_end"),
        F.col("rows").cast("bigint").alias("positions"),
    )


def response_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored replies per city and status code, and how many yield a usable reading."""
    resp = inputs.read_table(spark, tables_dir, inputs.RESPONSES)
    usable = current_weather(F.col("status_code"), F.col("body")).isNotNull()
    return resp.groupBy("city", "status_code").agg(
        F.count(F.lit(1)).alias("responses"), F.sum(usable.cast("bigint")).alias("usable")
    )


def near_miss_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather city names that match a station city only after trimming and ignoring case."""
    r = inputs.readings(spark, tables_dir).filter(F.col("city").isNotNull())
    counts = r.groupBy("city").agg(F.count(F.lit(1)).alias("messages"))
    st = inputs.read_table(spark, tables_dir, inputs.STATIONS).select("city").distinct()

    def fold(c):
        return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))

    missing = counts.join(st, "city", "left_anti")
    folded = st.select(F.col("city").alias("station_city"), fold(F.col("city")).alias("_k"))
    near = missing.join(folded, fold(missing["city"]) == folded["_k"], "inner")
    return near.groupBy("city").agg(F.min("station_city").alias("station_city"), F.first("messages").alias("messages"))


def snapshot_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per receiver: lines, distinct lines, broken lines, empty lists, positions, missing coordinates, bad clocks."""
    snaps = inputs.snapshots(spark, tables_dir, keep=("line_no", "receiver", "value"))
    ok = is_json_object(F.col("value"))
    n_ac = F.coalesce(F.size("ac"), F.lit(0))
    bad = F.size(F.filter("ac", lambda a: ~valid_point(a["lat"], a["lon"])))
    return snaps.groupBy("receiver").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("line_no").alias("distinct_lines"),
        F.sum((~ok).cast("bigint")).alias("malformed"),
        F.sum((ok & (n_ac == 0)).cast("bigint")).alias("no_aircraft"),
        F.sum(n_ac.cast("bigint")).alias("positions"),
        F.sum(F.coalesce(bad, F.lit(0)).cast("bigint")).alias("no_coordinates"),
        F.sum((ok & F.col("flight_time").isNull()).cast("bigint")).alias("bad_time"),
    )


def snapshot_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed snapshots whose declared total disagrees with the aircraft they carry."""
    snaps = inputs.lines(spark, tables_dir)
    parsed = parse_snapshot(snaps.filter(is_json_object(F.col("value"))), keep=("line_no", "receiver"))
    aircraft = F.coalesce(F.size("ac"), F.lit(0)).cast("int")
    return parsed.select("line_no", "receiver", "total", aircraft.alias("aircraft")).filter(
        F.col("total").isNull() | (F.col("total") != F.col("aircraft"))
    )


def weather_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: messages, broken ones, and missing cities, times and measures; late arrivals."""
    ok = is_json_object(utf8_text(F.col("value")))
    r = with_delay(inputs.readings(spark, tables_dir, keep=("partition", "offset", "timestamp", "value")),
                   "timestamp", "weather_time")

    def count_if(c):
        return F.sum(c.cast("bigint"))

    return r.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        count_if(~ok).alias("malformed"),
        count_if(ok & F.col("city").isNull()).alias("no_city"),
        count_if(ok & F.col("weather_time").isNull()).alias("bad_time"),
        count_if(ok & F.col("temperature").isNull()).alias("null_temperature"),
        count_if(ok & F.col("wind_speed").isNull()).alias("null_wind_speed"),
        F.coalesce(count_if(F.col("delay_s") > WEATHER_MAX_DELAY_S), F.lit(0)).alias("late"),
    )


def _quarantine(judged: DataFrame, job: str, columns: list[str]) -> DataFrame:
    """Writes usable rows unchanged below ``clean`` and the others with their reason below ``quarantine``."""
    run = new_run_dir(judged.sparkSession, job)
    clean, held = quality.split_quarantine(stored(judged, f"{job}-judged"))  # else each part would judge every row again
    clean.write.parquet(f"{run}/clean")
    held.select(*columns).write.parquet(f"{run}/quarantine")
    return judged.sparkSession.read.parquet(f"{run}/quarantine")


def quarantine_weather_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather messages that cannot become a usable reading, written apart with their reason."""
    judged = quality.weather_reasons(inputs.messages(spark, tables_dir))
    return _quarantine(judged, "quarantine_weather_messages", ["partition", "offset", "reason", "value"])


def quarantine_snapshot_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot lines that cannot yield timed positions, written apart with their reason."""
    judged = quality.snapshot_reasons(inputs.lines(spark, tables_dir))
    return _quarantine(judged, "quarantine_snapshot_lines", ["line_no", "receiver", "reason", "value"])


def late_rows_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per feed and UTC hour, with how many broke the delay limit or had no event time."""
    flights = with_delay(inputs.snapshots(spark, tables_dir), "received_at", "flight_time").select(
        F.lit("flight").alias("feed"), F.col("received_at").alias("arrival"), "delay_s",
        F.lit(FLIGHT_MAX_DELAY_S).alias("limit_s"),
    )
    weather = with_delay(inputs.readings(spark, tables_dir), "timestamp", "weather_time").select(
        F.lit("weather").alias("feed"), F.col("timestamp").alias("arrival"), "delay_s",
        F.lit(WEATHER_MAX_DELAY_S).alias("limit_s"),
    )
    rows = flights.unionByName(weather)
    return rows.groupBy("feed", floor_to_seconds(F.col("arrival"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("delay_s") > F.col("limit_s")).cast("bigint")).alias("late"),
        F.sum(F.col("delay_s").isNull().cast("bigint")).alias("no_time"),
    ).select("feed", "hour", "rows", F.coalesce("late", F.lit(0)).alias("late"), "no_time")


def approx_distinct_flights_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct callsigns per nearest city, by theta sketches merged map-side; small counts are exact."""
    pos = inputs.positions(spark, tables_dir).filter(F.col("city").isNotNull())
    named = pos.select("city", callsign(F.col("flight")).alias("flight")).filter(F.col("flight").isNotNull())
    return named.groupBy("city").agg(F.theta_sketch_estimate(F.theta_sketch_agg("flight", 14)).alias("flights_estimate"))


def approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of arrival delay per receiver."""
    d = with_delay(inputs.snapshots(spark, tables_dir), "received_at", "flight_time").filter(F.col("delay_s").isNotNull())
    q = F.percentile_approx("delay_s", [0.5, 0.95, 0.99], 10000)
    return d.groupBy("receiver").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "receiver", "n", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p95", "p99"))]
    )


def category_mix_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position counts per nearest city and emitter category."""
    pos = inputs.positions(spark, tables_dir).filter(F.col("city").isNotNull())
    return pos.groupBy("city", "category").agg(F.count(F.lit(1)).alias("positions"))


def receiver_clock_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per receiver of either flight feed and UTC day of arrival: how far its clock is ahead.

    The median of snapshot clock minus arrival time shows the clock, as most lines arrive at once.
    What the mean lies below it, ``excess_delay_s``, is the network's part.
    """
    feeds = read_snapshot_lines(spark, tables_dir).unionByName(read_snapshot_lines(spark, tables_dir, "network_lines"))
    lines = with_flight_time(parse_snapshot(feeds, keep=("receiver", "received_at")), raw="now")
    day = F.date_from_unix_date(F.floor(epoch_seconds(F.col("received_at")) / 86400).cast("int"))
    skew = seconds_between(F.col("flight_time"), F.col("received_at"))
    found = lines.select("receiver", day.alias("day"), skew.alias("skew")).filter("skew is not null")
    median = F.percentile("skew", 0.5)
    return found.groupBy("receiver", "day").agg(
        F.count("*").alias("lines"), median.alias("median_skew_s"), (median - F.avg("skew")).alias("excess_delay_s")
    )
