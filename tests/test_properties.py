"""Properties over generated inputs: each example is a batch of rows checked in one Spark job."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerowx.functions import haversine_km, parse_event_time
from aerowx.operators import messages as msg

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

# Instants whose epoch milliseconds have exactly 13 digits (2001-09-09 onwards).
instants = st.integers(min_value=1000000000, max_value=4102444799)


@SETTINGS
@given(st.lists(st.tuples(instants, st.integers(0, 999)), min_size=1, max_size=200))
def test_clock_forms_agree(spark, values):
    rows = []
    for sec, ms in values:
        t = EPOCH + dt.timedelta(seconds=sec)
        whole_minute = sec - sec % 60
        m = EPOCH + dt.timedelta(seconds=whole_minute)
        rows.append((sec, t.strftime("%Y-%m-%d %H:%M:%S"), t.strftime("%Y-%m-%dT%H:%M:%S"), str(sec * 1000 + ms),
                     whole_minute, m.strftime("%Y-%m-%dT%H:%M")))
    df = spark.createDataFrame(rows, "sec long, a string, b string, c string, minute long, d string")
    out = df.select(
        "sec", "minute",
        *[F.unix_seconds(parse_event_time(F.col(c))).alias(c) for c in ("a", "b", "c", "d")],
    ).collect()
    for r in out:
        assert r.a == r.b == r.c == r.sec
        assert r.d == r.minute


finite = st.floats(allow_nan=False, allow_infinity=False, width=64)
texts = st.one_of(st.none(), st.text(max_size=12))


@SETTINGS
@given(st.lists(st.tuples(texts, texts, st.one_of(st.none(), finite), st.one_of(st.none(), finite)), min_size=1, max_size=100))
def test_parse_undoes_encode(spark, values):
    rows = [(0, i, *v) for i, v in enumerate(values)]
    readings = spark.createDataFrame(
        rows, "partition int, offset bigint, city string, weather_time_raw string, temperature double, wind_speed double"
    ).filter(F.col("city").isNotNull())
    back = msg.parse_weather(msg.encode_messages(readings))
    assert sorted(back.collect()) == sorted(readings.collect())


coords = st.tuples(st.floats(-90, 90), st.floats(-180, 180))


@SETTINGS
@given(st.lists(st.tuples(coords, coords, coords), min_size=1, max_size=200))
def test_distance_is_a_metric(spark, triples):
    rows = [(a[0], a[1], b[0], b[1], c[0], c[1]) for a, b, c in triples]
    df = spark.createDataFrame(rows, "a1 double, a2 double, b1 double, b2 double, c1 double, c2 double")
    out = df.select(
        haversine_km(F.col("a1"), F.col("a2"), F.col("b1"), F.col("b2")).alias("ab"),
        haversine_km(F.col("b1"), F.col("b2"), F.col("a1"), F.col("a2")).alias("ba"),
        haversine_km(F.col("b1"), F.col("b2"), F.col("c1"), F.col("c2")).alias("bc"),
        haversine_km(F.col("a1"), F.col("a2"), F.col("c1"), F.col("c2")).alias("ac"),
    ).collect()
    for r in out:
        assert not math.isnan(r.ab) and 0 <= r.ab <= 20015.09
        assert math.isclose(r.ab, r.ba, abs_tol=1e-6)
        assert r.ac <= r.ab + r.bc + 1e-6
