"""Streaming behaviour over several micro-batches, on small feeds written here.

All rows are made up for the tests: one city with one station, hand-picked clocks.
"""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from aerowx.sources.lines import line_stream_scan
from aerowx.sources.sinks import append_sink
from aerowx.sources.tables import stream_table
from aerowx.streaming import jobs
from aerowx.streaming.feeds import position_stream, reading_stream
from aerowx.streaming.history import KeyedTable
from aerowx.streaming.runner import drain

STATION = [(1, "QX", "Xland Airport", "X", 10.0, 10.0, 10.0, 10.0, 1)]
STATION_SCHEMA = ("station_id bigint, code string, name string, city string, lat double, lon double, "
                  "city_lat double, city_lon double, priority int")
TOPIC_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
                "timestampType int")
LINE_SCHEMA = "line_no bigint, receiver string, received_at timestamp, value string"


def _ts(hhmm: str) -> str:
    return f"2026-03-02 {hhmm}:00"


class Feeds:
    """Folders of stored feed files that grow between runs, as a live feed would."""

    def __init__(self, spark):
        self.spark = spark
        self.root = tempfile.mkdtemp(prefix="aerowx-stream-test-")
        self.offset = 0
        self.line_no = 0
        spark.createDataFrame(STATION, STATION_SCHEMA).write.parquet(f"{self.root}/stations.parquet")

    def readings(self, *clocks, city="X", temp=1.0, on_time=False):
        rows = []
        for clock in clocks:
            value = json.dumps({"ciudad": city, "timestamp": _ts(clock), "temperatura": temp, "velocidad_viento": 2.0})
            arrival = dt.datetime.fromisoformat(_ts(clock) + "+00:00") if on_time else None
            rows.append((None, bytearray(value.encode()), "weather.readings", 0, self.offset, arrival, 0))
            self.offset += 1
        df = self.spark.createDataFrame(rows, TOPIC_SCHEMA)
        if not on_time:
            df = df.withColumn("timestamp", F.current_timestamp())
        df.write.mode("append").parquet(f"{self.root}/weather_messages.parquet")

    def flights(self, *clocks, on_time=False):
        rows = []
        for clock in clocks:
            snap = {"now": _ts(clock), "ac": [{"flight": f"F{clock}", "lat": 10.1, "lon": 10.1}]}
            arrival = dt.datetime.fromisoformat(_ts(clock) + "+00:00") if on_time else None
            rows.append((self.line_no, "rx-qx", arrival, json.dumps(snap)))
            self.line_no += 1
        df = self.spark.createDataFrame(rows, LINE_SCHEMA)
        if not on_time:
            df = df.withColumn("received_at", F.current_timestamp())
        df.write.mode("append").parquet(f"{self.root}/snapshot_lines.parquet")

    def sites(self):
        from aerowx.operators.sites import station_sites

        return station_sites(self.spark.read.parquet(f"{self.root}/stations.parquet"))


def _run_band_join(spark, feeds, sink, checkpoint):
    readings = reading_stream(stream_table(spark, feeds.root, "weather_messages"))
    positions = position_stream(line_stream_scan(spark, feeds.root), feeds.sites())
    pairs = jobs.stream_band_join(readings, positions).select(
        F.date_format("flight_time", "HH:mm").alias("f"), F.date_format("weather_time", "HH:mm").alias("w")
    )
    q = pairs.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink)
    drain([q])
    return q


def _pairs(spark, sink):
    return sorted((r.f, r.w) for r in spark.read.parquet(sink).collect())


def test_band_join_across_batches_with_late_rows(spark):
    feeds = Feeds(spark)
    sink, ckpt = f"{feeds.root}/out", f"{feeds.root}/ckpt"
    feeds.flights("12:00")
    feeds.readings("11:30", "12:00")
    _run_band_join(spark, feeds, sink, ckpt)
    assert _pairs(spark, sink) == [("12:00", "12:00")]
    # The 11:55 flight is five minutes behind but inside the watermark; 11:20 is late and dropped.
    feeds.flights("11:55", "11:20")
    feeds.readings("11:56")
    _run_band_join(spark, feeds, sink, ckpt)
    assert _pairs(spark, sink) == [("11:55", "11:56"), ("11:55", "12:00"), ("12:00", "12:00")]
    # A restart with nothing new adds nothing.
    _run_band_join(spark, feeds, sink, ckpt)
    assert len(_pairs(spark, sink)) == 3


def test_band_join_state_is_evicted(spark):
    feeds = Feeds(spark)
    sink, ckpt = f"{feeds.root}/out", f"{feeds.root}/ckpt"
    feeds.flights("08:00")
    feeds.readings("08:00")
    _run_band_join(spark, feeds, sink, ckpt)
    feeds.flights("12:00")
    feeds.readings("12:00")
    q = _run_band_join(spark, feeds, sink, ckpt)
    feeds.flights("12:01")
    q = _run_band_join(spark, feeds, sink, ckpt)
    state_rows = sum(op.get("numRowsTotal", 0) for p in q.recentProgress for op in p.get("stateOperators", [])[:1])
    assert _pairs(spark, sink) == [("08:00", "08:00"), ("12:00", "12:00"), ("12:01", "12:00")]
    assert state_rows <= 6


def test_weather_ingest_restart_neither_loses_nor_repeats(spark):
    feeds = Feeds(spark)
    sink, ckpt = f"{feeds.root}/readings", f"{feeds.root}/ckpt"
    feeds.readings("10:00", "10:15")

    def run():
        q = jobs.weather_ingest(stream_table(spark, feeds.root, "weather_messages"), sink, ckpt,
                                trigger={"availableNow": True})
        drain([q])

    run()
    feeds.readings("10:30")
    run()
    run()
    offsets = sorted(r.offset for r in spark.read.parquet(sink).select("offset").collect())
    assert offsets == [0, 1, 2]


def test_positions_ingest_restart_adds_no_duplicates(spark):
    feeds = Feeds(spark)
    feeds.flights("10:00")
    spark.createDataFrame([(99, "rx-qx", None, "not json")], LINE_SCHEMA).withColumn(
        "received_at", F.current_timestamp()).write.mode("append").parquet(f"{feeds.root}/snapshot_lines.parquet")
    out, held, ckpt = f"{feeds.root}/positions", f"{feeds.root}/quarantine", f"{feeds.root}/ckpt"

    def run():
        q = jobs.positions_ingest(line_stream_scan(spark, feeds.root), feeds.sites(), out, held, ckpt,
                                  trigger={"availableNow": True})
        drain([q])

    run()
    feeds.flights("10:05")
    run()
    run()
    pos = spark.read.option("recursiveFileLookup", "true").parquet(out)
    assert sorted(r.line_no for r in pos.collect()) == [0, 1]
    assert [r.city for r in pos.collect()] == ["X", "X"]
    assert [r.line_no for r in spark.read.option("recursiveFileLookup", "true").parquet(held).collect()] == [99]


def test_latest_reading_upsert_keeps_newest(spark):
    feeds = Feeds(spark)
    table, ckpt = f"{feeds.root}/current", f"{feeds.root}/ckpt"
    feeds.readings("10:00", temp=1.0)

    def run():
        readings = reading_stream(stream_table(spark, feeds.root, "weather_messages"), watermark=None)
        rows = jobs.city_readings(readings)
        drain([jobs.upsert_newest(rows, "city", jobs.READING_ORDER, table, ckpt, trigger={"availableNow": True})])
        return [(r.city, r.temperature) for r in KeyedTable(table).read(spark, rows.schema).collect()]

    assert run() == [("X", 1.0)]
    feeds.readings("09:00", temp=5.0)
    assert run() == [("X", 1.0)]
    feeds.readings("11:00", temp=7.0)
    assert run() == [("X", 7.0)]
    assert run() == [("X", 7.0)]


def test_dedupe_stream_drops_resends_across_batches(spark):
    feeds = Feeds(spark)
    sink, ckpt = f"{feeds.root}/out", f"{feeds.root}/ckpt"
    feeds.readings("10:00", "10:15")

    def run():
        readings = reading_stream(stream_table(spark, feeds.root, "weather_messages"), watermark=None)
        q = jobs.dedupe_reading_stream(readings).writeStream.format("parquet").option(
            "checkpointLocation", ckpt).trigger(availableNow=True).start(sink)
        drain([q])

    run()
    feeds.readings("10:15", "10:30")
    run()
    assert spark.read.parquet(sink).count() == 3


def test_waiting_on_any_query_stops_the_others(spark):
    from aerowx.streaming.runner import await_any_then_stop

    feeds = Feeds(spark)
    feeds.readings("10:00")
    feeds.flights("10:00")
    finite = jobs.weather_ingest(stream_table(spark, feeds.root, "weather_messages"), f"{feeds.root}/w",
                                 f"{feeds.root}/cw", trigger={"availableNow": True})
    endless = jobs.weather_ingest(stream_table(spark, feeds.root, "weather_messages"), f"{feeds.root}/w2",
                                  f"{feeds.root}/cw2", trigger={"processingTime": "1 second"})
    await_any_then_stop(spark, [finite, endless], timeout_s=120)
    assert not finite.isActive and not endless.isActive
    assert spark.read.parquet(f"{feeds.root}/w").count() == 1


def test_live_enrichment_app_on_stored_feeds(spark):
    from aerowx.streaming.app import start_live_enrichment

    feeds = Feeds(spark)
    feeds.flights("12:00", on_time=True)
    feeds.readings("12:00", "12:20", on_time=True)
    feeds.flights("12:05")  # arrives far too late for the 60-second limit
    sink, ckpt = f"{feeds.root}/pairs", f"{feeds.root}/ckpt"
    q = start_live_enrichment(spark, f"{feeds.root}/stations.parquet", sink, ckpt, stored_feeds=feeds.root,
                              trigger={"availableNow": True})
    drain([q])
    got = sorted((r.city, r.delta_t) for r in spark.read.parquet(sink).collect())
    assert got == [("X", -1200.0), ("X", 0.0)]


def test_text_line_feed_to_positions(spark):
    from aerowx.operators.messages import positions_from_lines

    folder = tempfile.mkdtemp(prefix="aerowx-text-feed-")
    # Two made-up snapshot lines and one keepalive line, as a receiver would write them.
    with open(os.path.join(folder, "part-0.txt"), "w") as fh:
        fh.write('{"now": "2026-03-02 12:00:00", "ac": [{"flight": "A1", "lat": 1.0, "lon": 2.0}]}\n')
        fh.write("# keepalive 1772452800\n")
        fh.write('{"now": 1772452801000, "ac": [{"flight": "B2"}, {"flight": "C3", "lat": 3.0}]}\n')
    lines = line_stream_scan(spark, folder, options={"format": "text"})
    positions = positions_from_lines(lines, keep=())
    work = tempfile.mkdtemp(prefix="aerowx-text-out-")
    sink, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    q = positions.writeStream.format("parquet").option("checkpointLocation", ckpt).trigger(availableNow=True).start(sink)
    drain([q])
    got = sorted((r.flight, r.ac_index, r.flight_time_raw) for r in spark.read.parquet(sink).collect())
    assert got == [("A1", 1, "2026-03-02 12:00:00"), ("B2", 1, "1772452801000"), ("C3", 2, "1772452801000")]


def test_state_parts_follow_the_cores(spark):
    feeds = Feeds(spark)
    feeds.flights("12:00", "12:01")
    positions = position_stream(line_stream_scan(spark, feeds.root), feeds.sites())
    setting, cores = "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    before = spark.conf.get(setting)
    spark.conf.set(setting, 5 * cores)
    try:
        drain([append_sink(jobs.traffic_windows(positions), f"{feeds.root}/windows", f"{feeds.root}/checkpoint")])
        assert spark.conf.get(setting) == str(5 * cores)
    finally:
        spark.conf.set(setting, before)
    parts = [p for p in os.listdir(f"{feeds.root}/checkpoint/state/0") if p.isdigit()]
    assert len(parts) == 2 * cores
