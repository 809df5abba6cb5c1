"""The command-line runner lists the jobs and writes a job's result."""

import os
import tempfile

from aerowx.__main__ import jobs, main
from tests.conftest import data_dir


def test_lists_every_job():
    names = set(jobs())
    assert {"enrich_flights", "nearest_station", "weather_ingest", "flight_sessions"} <= names
    assert len(names) >= 60


def test_writes_a_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="aerowx-cli-"), "hourly")
    assert main(["city_weather_hourly", data_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0
