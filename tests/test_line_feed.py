"""The enrichment without a lateness limit over several batches, late rows, a failure and restarts.

Lines and messages are made up for the tests.
"""

import json
from collections import Counter

import pytest

from aerowx.operators.sites import station_sites
from aerowx.sources.lines import line_stream_scan
from aerowx.streaming import history, patient
from aerowx.streaming.runner import drain

SITES = "station_id long, city string, lat double, lon double, priority int"


@pytest.fixture
def feeds(spark, tmp_path):
    """Folders of both feeds, and a function that runs the job over what they hold."""
    lines, topic = tmp_path / "lines", tmp_path / "topic"
    lines.mkdir()
    topic.mkdir()
    sites = station_sites(spark.createDataFrame([(1, "A", 10.0, 10.0, 1), (2, "B", 50.0, 50.0, 1)], SITES))

    def run():
        text = line_stream_scan(spark, str(lines), options={"format": "text"})
        messages = spark.readStream.schema("value string").option("maxFilesPerTrigger", 1).text(str(topic))
        drain([patient.enrich_line_feed_job(
            messages, text, sites, f"{tmp_path}/store", f"{tmp_path}/checkpoint", trigger={"availableNow": True}
        )])
        rows = patient.read_pairs(spark, f"{tmp_path}/store").select("city", "flight", "wind_speed", "delta_t").collect()
        return Counter(tuple(r) for r in rows)

    return lines, topic, run


def snapshot(now, *flights, lat=10.5):
    return json.dumps({"now": now, "ac": [{"flight": f, "lat": lat, "lon": lat} for f in flights]}) + "\n"


def reading(city, time, wind):
    return json.dumps({"ciudad": city, "timestamp": time, "temperatura": 1.0, "velocidad_viento": wind}) + "\n"


def test_late_rows_meet_all_partners_once(feeds):
    lines, topic, run = feeds
    (lines / "1.txt").write_text(snapshot("2026-03-02 12:00:00", "F1", "F2") + "\n{broken\n" + snapshot("2026-03-02 12:00:00", "F1"))
    (topic / "1.txt").write_text(reading("A", "2026-03-02T12:15", 5.0) + reading("B", "2026-03-02T12:15", 6.0))
    first = Counter({("A", "F1", 5.0, -900.0): 2, ("A", "F2", 5.0, -900.0): 1})
    assert run() == first
    assert run() == first  # nothing new: a restart adds nothing

    # days later: a reading and a position of the same hour come in, and each meets the other side's past
    (lines / "2.txt").write_text(snapshot("2026-03-05 08:00:00", "F9"))
    assert run() == first
    (topic / "2.txt").write_text(reading("A", "2026-03-02 11:59:00", 7.0))
    (topic / "3.txt").write_text(reading("A", "2026-03-02 11:58:59", 8.0))  # one second beyond the band
    (lines / "3.txt").write_text(snapshot("2026-03-02 11:45:00", "F3"))
    late = Counter({("A", "F1", 7.0, 60.0): 2, ("A", "F2", 7.0, 60.0): 1, ("A", "F3", 5.0, -1800.0): 1})
    late += Counter({("A", "F3", 7.0, -840.0): 1, ("A", "F3", 8.0, -839.0): 1})
    assert run() == first + late


def test_a_failure_within_a_batch_leaves_nothing_behind(feeds, monkeypatch):
    lines, topic, run = feeds
    (lines / "1.txt").write_text(snapshot("2026-03-02 12:00:00", "F1"))
    (topic / "1.txt").write_text(reading("A", "2026-03-02T12:00", 5.0))
    publish = history.BatchStore.publish

    def fail_before_the_move(self, batch_id, write):
        def write_and_fail(folder):
            write(folder)
            raise OSError("storage is gone")

        publish(self, batch_id, write_and_fail)

    with monkeypatch.context() as broken:
        broken.setattr(history.BatchStore, "publish", fail_before_the_move)
        with pytest.raises(Exception, match="storage is gone"):
            run()
    assert run() == Counter({("A", "F1", 5.0, 0.0): 1})
