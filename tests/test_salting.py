"""A hub city's positions are spread over tasks without losing or repeating pairs. Rows are made up for the tests."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from aerowx.operators.bandjoin import join_on_city, salted, time_band_join
from aerowx.plans import enrichment


@pytest.fixture(scope="module")
def sides(spark):
    readings = spark.range(40).selectExpr("if(id % 4 = 0, 'B', 'Hub') as city", "id as reading", "timestamp_seconds(id * 300) as weather_time")
    positions = spark.range(600).selectExpr("if(id % 10 = 0, 'B', 'Hub') as city", "id as position", "timestamp_seconds(id * 20) as flight_time")
    return readings, positions


def pairs(df):
    return Counter((r.reading, r.position) for r in df.select("reading", "position").collect())


def test_salted_joins_give_the_same_pairs(sides):
    assert pairs(join_on_city(*sides, salts=7)) == pairs(join_on_city(*sides))
    shuffled = time_band_join(*sides, max_broadcast_rows=0, salts=5)
    assert shuffled.columns == time_band_join(*sides).columns
    assert pairs(shuffled) == pairs(time_band_join(*sides))


def test_a_hub_is_dealt_evenly(sides):
    _, positions = salted(*sides, 8)
    shares = [r["count"] for r in positions.filter("city = 'Hub'").groupBy("_salt").agg(F.count("*").alias("count")).collect()]
    assert len(shares) == 8 and max(shares) < 2 * 540 / 8


def test_many_readings_are_not_sent_through_the_driver(spark, tmp_path):
    message = """encode('{"ciudad": "A"}', 'UTF-8') as value, 'readings' as topic, 0 as partition, id as offset,
                 current_timestamp() as timestamp, 0 as timestampType"""
    spark.range(101_000).selectExpr("cast(null as binary) as key", f"struct({message}) as m").select("key", "m.*").write.parquet(f"{tmp_path}/weather_messages.parquet")
    line = """'{"ac": [{"lat": 1.0, "lon": 1.0}]}' as value"""
    spark.range(1).selectExpr("id as line_no", "'r' as receiver", "current_timestamp() as received_at", line).write.parquet(f"{tmp_path}/snapshot_lines.parquet")
    spark.sql("select 1L as station_id, 'A' as city, 1.0D as lat, 1.0D as lon, 1 as priority").write.parquet(f"{tmp_path}/stations.parquet")
    joined = enrichment.join_on_city(spark, str(tmp_path))
    assert "strategy=broadcast" not in joined._jdf.queryExecution().analyzed().toString()
    assert joined.count() == 101_000
