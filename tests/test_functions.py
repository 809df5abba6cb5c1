"""Edge cases of the column functions and operators, on small rows built here."""

import math

import pytest
from pyspark.sql import functions as F

from aerowx.functions import callsign, haversine_km, parse_event_time, strict_double
from aerowx.operators import messages as msg
from aerowx.operators.bandjoin import time_band_join
from aerowx.operators.sites import nearest_site, pairwise_site_label

# Three sites invented for the tests, with their tie-break priorities.
SITES = [
    (1, "Arvik", 50.5, 7.0, 3),
    (2, "Belmar", 50.4, 7.8, 2),
    (3, "Corda", 49.6, 6.2, 1),
]
SITE_SCHEMA = "station_id bigint, city string, lat double, lon double, priority int"


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"s {typ}")


def test_event_time_forms(spark):
    same = ["2024-01-01 10:15:00", "2024-01-01T10:15", "2024-01-01T10:15:00", "1704104100000", "1704104100999"]
    bad = ["nope", "2024", "2024-01-01", "1704104100", "2024-01-01 10:15:00.5", " 2024-01-01 10:15:00",
           "2024-02-30 10:15:00", "2024-01-01 24:00:00", "2024-01-01 10:15:60", "2024-01-01 10:15", "", None]
    out = one_col(spark, same + bad).select(F.unix_seconds(parse_event_time(F.col("s"))).alias("t")).collect()
    assert [r.t for r in out[: len(same)]] == [1704104100] * len(same)
    assert all(r.t is None for r in out[len(same):])


def test_event_time_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        t = one_col(spark, ["2024-01-01 10:15:00"]).select(F.unix_seconds(parse_event_time(F.col("s")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert t == 1704104100


def test_strict_double(spark):
    texts = ["12.5", " -3 ", "+1e3", ".5", "7.", "x", "", "None", "NaN", "Infinity", "1,5", None]
    got = [r[0] for r in one_col(spark, texts).select(strict_double(F.col("s"))).collect()]
    assert got == [12.5, -3.0, 1000.0, 0.5, 7.0] + [None] * 7


def test_callsign(spark):
    got = [r[0] for r in one_col(spark, [" AB12 ", "AB12", "ab12", "   ", "", None]).select(callsign(F.col("s"))).collect()]
    assert got == ["AB12", "AB12", "ab12", None, None, None]


@pytest.mark.parametrize(
    "a,b,km",
    [
        ((0, 0), (0, 0), 0.0),
        ((0, 0), (1, 0), 111.195),
        ((0, 179.5), (0, -179.5), 111.195),
        ((0, 0), (0, 180), 20015.087),
        ((50.5, 7.0), (50.4, 7.8), 57.724),
        ((50.5, 7.0), (49.6, 6.2), 115.228),
        ((50.4, 7.8), (49.6, 6.2), 144.878),
    ],
)
def test_haversine(spark, a, b, km):
    df = spark.createDataFrame([tuple(float(x) for x in (*a, *b))], "a double, b double, c double, d double")
    d1 = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    d2 = df.select(haversine_km(F.col("c"), F.col("d"), F.col("a"), F.col("b"))).first()[0]
    assert round(d1, 3) == km and d1 == pytest.approx(d2, abs=1e-9)


def test_haversine_missing_coordinates(spark):
    df = spark.createDataFrame([(None, 1.0), (float("nan"), 1.0)], "a double, b double")
    got = df.select(haversine_km(F.col("a"), F.col("b"), F.lit(0.0), F.lit(0.0))).collect()
    assert [r[0] for r in got] == [None, None]


def _sites(spark):
    return spark.createDataFrame(SITES, SITE_SCHEMA)


def test_nearest_site_rules(spark):
    pts = spark.createDataFrame(
        [(1, 50.5, 7.0), (2, 50.4, 7.8), (3, 49.6, 6.2), (4, None, 1.0), (5, float("nan"), 1.0)],
        "id int, lat double, lon double",
    )
    got = {r.id: r.city for r in nearest_site(pts, _sites(spark)).collect()}
    assert got == {1: "Arvik", 2: "Belmar", 3: "Corda", 4: None, 5: None}


def test_nearest_site_ties_follow_priority_then_id(spark):
    # Made-up sites: two pairs share a point exactly.
    sites = spark.createDataFrame(
        [(10, "A", 10.0, 10.0, 5), (11, "B", 10.0, 10.0, 4), (12, "C", 20.0, 20.0, 1), (13, "D", 20.0, 20.0, 1)],
        SITE_SCHEMA,
    )
    pts = spark.createDataFrame([(1, 10.1, 10.0), (2, 19.9, 20.0)], "id int, lat double, lon double")
    got = {r.id: r.station_id for r in nearest_site(pts, sites).collect()}
    assert got == {1: 11, 2: 12}


def test_grid_index_equals_inline_search(spark):
    import random

    rnd = random.Random(7)
    # Made-up sites: a dense cluster, a few far-away ones, points near the poles and the date line.
    rows = [(i, f"c{i % 17}", rnd.uniform(40, 44), rnd.uniform(0, 4), rnd.randint(1, 3)) for i in range(150)]
    rows += [(1000 + i, "far", rnd.uniform(-89, 89), rnd.uniform(-180, 180), 1) for i in range(40)]
    rows += [(2000, "pole", 89.9, 10.0, 1), (2001, "dateline", 0.0, 179.95, 1), (2002, "twin", 42.0, 2.0, 1),
             (2003, "twin", 42.0, 2.0, 1)]
    sites = spark.createDataFrame(rows, SITE_SCHEMA)
    pts = [(k, rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for k in range(400)]
    pts += [(500 + k, rnd.uniform(39, 45), rnd.uniform(-1, 5)) for k in range(400)]
    pts += [(2000, 42.0, 2.0), (2001, 0.0, -179.99), (2002, -90.0, 0.0), (2003, 90.0, 180.0), (2004, None, 2.0)]
    df = spark.createDataFrame(pts, "id int, lat double, lon double")
    inline = {r.id: (r.station_id, r.distance_km) for r in nearest_site(df, sites, max_inline_sites=1000).collect()}
    grid = {r.id: (r.station_id, r.distance_km) for r in nearest_site(df, sites, max_inline_sites=0).collect()}
    shuffled = {r.id: (r.station_id, r.distance_km) for r in
                nearest_site(df, sites, max_inline_sites=0, max_broadcast_rows=1).collect()}
    assert inline == grid == shuffled
    assert inline[2000][0] == 2002


def test_pairwise_label_is_not_a_minimum(spark):
    # Positions at the three made-up airport points, plus one without coordinates.
    pts = spark.createDataFrame(
        [(1, 50.5, 7.0), (2, 50.4, 7.8), (3, 49.6, 6.2), (4, None, 2.0)], "id int, lat double, lon double"
    )
    got = {r.id: r.city for r in pairwise_site_label(pts, _sites(spark)).collect()}
    assert got == {1: "Arvik", 2: "Arvik", 3: "Arvik", 4: None}


def _band_rows(spark, deltas, lower=-1800, upper=60):
    base = 1704110400
    readings = spark.createDataFrame(
        [("X", i, base - d) for i, d in enumerate(deltas)] + [(None, 99, base), ("X", 98, None)],
        "city string, rid int, w long",
    ).select("city", "rid", F.timestamp_seconds("w").alias("weather_time"))
    positions = spark.createDataFrame([("X", 1, base), (None, 2, base)], "city string, pid int, f long").select(
        "city", "pid", F.timestamp_seconds("f").alias("flight_time")
    )
    return sorted(r.delta_t for r in time_band_join(readings, positions, lower, upper).collect())


def test_band_bounds_are_inclusive(spark):
    assert _band_rows(spark, [-1801, -1800, 0, 60, 61]) == [-1800.0, 0.0, 60.0]


def test_band_direction(spark):
    # A flight at 12:00 with readings at 11:45, 12:00, 12:15 and 12:30.
    deltas = [900, 0, -900, -1800]
    assert _band_rows(spark, deltas) == [-1800.0, -900.0, 0.0]
    assert _band_rows(spark, deltas, lower=-60, upper=1800) == [0.0, 900.0]


def test_band_keeps_repeats(spark):
    assert _band_rows(spark, [0, 0]) == [0.0, 0.0]


def test_band_join_shuffle_path_equals_broadcast(spark):
    base = 1704110400
    readings = spark.range(0, 300).select(
        F.when(F.col("id") % 3 == 0, "A").otherwise("B").alias("city"), F.col("id").alias("rid"),
        F.timestamp_seconds(F.lit(base) + F.col("id") * 97).alias("weather_time"),
    )
    positions = spark.range(0, 3000).select(
        F.when(F.col("id") % 2 == 0, "A").otherwise("B").alias("city"), F.col("id").alias("pid"),
        F.timestamp_seconds(F.lit(base) + F.col("id") * 11).alias("flight_time"),
    )
    a = time_band_join(readings, positions).select("rid", "pid", "delta_t")
    b = time_band_join(readings, positions, max_broadcast_rows=1).select("rid", "pid", "delta_t")
    brute = readings.join(positions, "city").select(
        "rid", "pid", (F.unix_seconds("flight_time") - F.unix_seconds("weather_time")).cast("double").alias("delta_t")
    ).filter(F.col("delta_t").between(-1800, 60))
    assert sorted(a.collect()) == sorted(b.collect()) == sorted(brute.collect())


def _messages(spark, payloads):
    rows = [(0, i, None if p is None else bytearray(p)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "partition int, offset bigint, value binary")


def test_parse_weather_edge_cases(spark):
    payloads = [
        b'{"ciudad": "Lidri", "timestamp": "2026-03-02T00:15", "temperatura": 17.0, "velocidad_viento": "12.5"}',
        b'{"ciudad": "Lidri", "timestamp": 1772409600000, "temperatura": null}',
        b"{}",
        b'{"ciudad": "Lid',
        b"junk",
        b"\xff\xfe{}",
        b'{"Ciudad": "x"}',
    ]
    rows = msg.parse_weather(_messages(spark, payloads)).orderBy("offset").collect()
    assert (rows[0].city, rows[0].temperature, rows[0].wind_speed) == ("Lidri", 17.0, None)
    assert rows[1].weather_time_raw == "1772409600000" and rows[1].temperature is None
    assert all(r.city is None and r.weather_time_raw is None for r in rows[2:])


def test_extract_and_cast_measures(spark):
    payloads = [b'{"ciudad": "A", "temperatura": 17.0, "velocidad_viento": "12.5"}', b'{"temperatura": "n/a"}', b"x"]
    fields = msg.extract_json_fields(_messages(spark, payloads)).orderBy("offset").collect()
    assert fields[0].temperatura == "17.0" and fields[0].velocidad_viento == "12.5"
    cast = msg.cast_measures(msg.extract_json_fields(_messages(spark, payloads))).orderBy("offset").collect()
    assert [(r.temperature, r.wind_speed) for r in cast] == [(17.0, 12.5), (None, None), (None, None)]


def test_snapshot_fields_and_explode(spark):
    lines = spark.createDataFrame(
        [
            (1, "rx", '{"now": 1772409600000, "ac": [{"flight": "A1 ", "lat": 1.0, "lon": 2.0, "alt_baro": "ground"},'
                      ' {"flight": "B2", "lat": "x", "category": 7}]}'),
            (2, "rx", '{"now": "2026-03-02 00:00:00", "ac": []}'),
            (3, "rx", '{"now": "2026-03-02 00:00:00"}'),
            (4, "rx", '{"now": "2026-03-02 00:00:00", "ac": [{"flight": "C3"'),
            (5, "rx", ""),
        ],
        "line_no long, receiver string, value string",
    )
    pos = msg.positions_from_lines(lines).orderBy("line_no", "ac_index").collect()
    assert [(p.line_no, p.ac_index, p.flight) for p in pos] == [(1, 1, "A1 "), (1, 2, "B2")]
    assert pos[0].alt_baro is None and pos[0].lat == 1.0 and pos[1].lat is None and pos[1].category == "7"
    assert pos[0].flight_time_raw == "1772409600000"


def test_encode_then_parse_round_trip(spark):
    readings = spark.createDataFrame(
        [(0, 1, "Lidri", "2026-03-02T00:15", 17.25, None), (0, 2, "Éte", None, None, -3.5)],
        "partition int, offset bigint, city string, weather_time_raw string, temperature double, wind_speed double",
    )
    back = msg.parse_weather(msg.encode_messages(readings))
    assert sorted(back.collect()) == sorted(readings.collect())
    text = msg.encode_messages(readings).select(F.col("value").cast("string")).orderBy(F.lit(1)).collect()
    assert all('"temperatura":null' in r[0] or '"velocidad_viento":null' in r[0] for r in text)


def test_normalize_responses(spark):
    rows = [
        (1, "A", 200, '{"current_weather": {"temperature": 10.5, "windspeed": 3, "time": "2026-03-02T00:00"}}'),
        (2, "A", 200, '{"current_weather": {"temperature": null, "time": "2026-03-02T00:15"}}'),
        (3, "A", 500, '{"current_weather": {"temperature": 1}}'),
        (4, "A", 200, '{"latitude": 1}'),
        (5, "A", 200, '{"current_weather": {"temperature": 1'),
        (6, "A", 200, None),
        (7, "A", 200, '{"current_weather": "none"}'),
    ]
    df = spark.createDataFrame(rows, "request_id long, city string, status_code int, body string")
    got = sorted(msg.normalize_responses(df, keep=("request_id",)).collect())
    assert [(r.request_id, r.temperature, r.wind_speed) for r in got] == [(1, 10.5, 3.0), (2, None, None)]
    assert not math.isnan(got[0].temperature)


def test_time_delta_cuts_fractions_first(spark):
    from aerowx.operators.eventtime import time_delta

    df = spark.createDataFrame([(1704110400.9, 1704110340.2), (1704110400.0, None)], "f double, w double").select(
        F.timestamp_seconds("f").alias("flight_time"), F.timestamp_seconds("w").alias("weather_time")
    )
    assert [r.delta_t for r in time_delta(df).collect()] == [60.0, None]


def test_sessions_stitch_across_hour_buckets(spark):
    from aerowx.plans.reports import sessionize

    # Made-up report times (epoch seconds) for two callsigns; 3600-second buckets cut them.
    rows = [
        ("A", 3000, 1), ("A", 4800, 2), ("A", 6600, 1), ("A", 8401, 1),  # gaps 1800, 1800, 1801
        ("A", 8401, 1), ("A", 20000, 1),                                  # repeat, then a long gap
        ("B", 100, 1),
    ]
    pts = spark.createDataFrame(rows, "flight string, t long, n long")
    got = sorted((r.flight, r.start, r.end, r.rows) for r in sessionize(pts, "flight", "t").collect())
    assert got == [("A", 3000, 6600, 4), ("A", 8401, 8401, 2), ("A", 20000, 20000, 1), ("B", 100, 100, 1)]
