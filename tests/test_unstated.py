"""Jobs whose rows cannot be stated exactly in SQL: sketches, serialised messages."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from aerowx.functions import callsign
from aerowx.operators.messages import parse_weather
from aerowx.plans import enrichment, feeds, inputs, live, reports
from aerowx.plans import stations as stations_plan
from tests.compare import assert_same_rows, duck_rows
from tests.conftest import data_dir
from aerowx.plans import reference_sql

SCALES = ["sf0.001", "sf0.01"]


def _rank_ok(values, q, got):
    """The quantile jobs' accuracy rule: some copy of ``got`` has a rank within 0.01 n of ceil(q n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= slack for r in ranks)


@pytest.mark.parametrize("scale", SCALES)
def test_delay_quantiles_within_rank_error(spark, scale):
    tables = data_dir(scale)
    got = {r.receiver: r for r in reports.approx_delay_quantiles(spark, tables).collect()}
    delays = feeds.flight_feed_delay(spark, tables).filter(F.col("delay_s").isNotNull())
    exact = {}
    for r in delays.select("receiver", "delay_s").collect():
        exact.setdefault(r.receiver, []).append(r.delay_s)
    assert set(got) == set(exact)
    for rx, vals in exact.items():
        assert got[rx].n == len(vals)
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert _rank_ok(vals, q, getattr(got[rx], name)), (rx, name)


def test_delta_t_quantiles_within_rank_error(spark):
    tables = data_dir("sf0.01")
    got = {r.city: r for r in enrichment.approx_delta_t_quantiles(spark, tables).collect()}
    exact = {}
    for r in enrichment.time_band_join(spark, tables).select("city", "delta_t").collect():
        exact.setdefault(r.city, []).append(r.delta_t)
    assert set(got) == set(exact)
    for city, vals in exact.items():
        assert got[city].n == len(vals)
        assert _rank_ok(vals, 0.5, got[city].p50) and _rank_ok(vals, 0.9, got[city].p90)


@pytest.mark.parametrize("scale", SCALES + ["odd"])
def test_distinct_flight_estimate(spark, scale):
    tables = data_dir(scale)
    got = {r.city: r.flights_estimate for r in reports.approx_distinct_flights_per_city(spark, tables).collect()}
    pos = inputs.positions(spark, tables).filter(F.col("city").isNotNull())
    exact = {r.city: r.n for r in pos.select("city", callsign(F.col("flight")).alias("f")).filter(F.col("f").isNotNull())
             .groupBy("city").agg(F.count_distinct("f").alias("n")).collect()}
    assert set(got) == set(exact)
    for city, n in exact.items():
        assert (got[city] == n) if n < 20 else abs(got[city] - n) <= 0.05 * n


def test_encode_messages_round_trip(spark):
    tables = data_dir("sf0.01")
    encoded = feeds.encode_messages(spark, tables)
    back = parse_weather(encoded)
    original = feeds.parse_weather(spark, tables).filter(F.col("city").isNotNull())
    assert sorted(back.collect()) == sorted(original.collect())


def _parsed(df, col="value"):
    schema = "ciudad string, timestamp string, temperatura double, velocidad_viento double"
    return df.select("*", F.from_json(F.col(col).cast("string"), schema).alias("p"))


def test_publish_weather_messages(spark):
    tables = data_dir("sf0.01")
    out = _parsed(live.publish_weather(spark, tables))
    got = sorted((r.request_id, r.p.ciudad, r.p.timestamp, r.p.temperatura, r.p.velocidad_viento) for r in out.collect())
    ref = sorted(
        (r[0], r[1], r[3], r[4], r[5]) for r in duck_rows(reference_sql.NORMALIZE_RESPONSES_SQL, tables)[1]
    )
    assert got == ref
    keys = out.select(F.json_object_keys(F.col("value").cast("string")).alias("k")).distinct().collect()
    assert [sorted(r.k) for r in keys] == [["ciudad", "temperatura", "timestamp", "velocidad_viento"]]


def test_publish_clean_readings(spark):
    tables = data_dir("sf0.01")
    out = _parsed(live.publish_clean_readings(spark, tables))
    got = sorted((r.partition, r.offset, r.p.ciudad, r.p.timestamp, r.p.temperatura, r.p.velocidad_viento)
                 for r in out.collect())
    ref = sorted((r.partition, r.offset, r.city, r.weather_time.strftime("%Y-%m-%d %H:%M:%S"), r.temperature,
                  r.wind_speed) for r in reports.dedupe_readings(spark, tables).collect())
    assert got == ref


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_parse_snapshot(spark, scale):
    tables = data_dir(scale)
    assert_same_rows(feeds.parse_snapshot(spark, tables), reference_sql.PARSE_SNAPSHOT_SQL, tables)


def test_station_weather_lag(spark):
    tables = data_dir("sf0.01")
    got = {r.station_id: r for r in enrichment.station_weather_lag(spark, tables).collect()}
    pairs = {}
    for r in enrichment.enriched_pairs(spark, tables).select("station_id", "delta_t").collect():
        pairs.setdefault(r.station_id, []).append(r.delta_t)
    assert set(got) == set(pairs)
    for sid, vals in pairs.items():
        assert got[sid].pairs == len(vals)
        assert got[sid].newer_share == pytest.approx(sum(v < 0 for v in vals) / len(vals))
        assert _rank_ok(vals, 0.5, got[sid].p50_delta_t) and _rank_ok(vals, 0.95, got[sid].p95_delta_t)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_no_station_is_closer_than_the_nearest(spark, scale):
    from aerowx.functions import haversine_km
    from aerowx.operators.sites import inline_sites

    tables = data_dir(scale)
    labelled = stations_plan.nearest_station(spark, tables).filter(F.col("station_id").isNotNull())
    every_site = inline_sites(inputs.sites(spark, tables), 1000)
    closer = labelled.filter(F.exists(
        every_site,
        lambda s: haversine_km(F.col("lat"), F.col("lon"), s["lat"], s["lon"]) < F.col("distance_km") - 1e-9,
    ))
    assert closer.count() == 0
    assert labelled.count() > 0
