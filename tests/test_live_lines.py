"""The live enrichment on a folder of bare text lines. The line is made up for the test."""

import json
from datetime import UTC, datetime

from aerowx.streaming.app import start_live_enrichment
from aerowx.streaming.runner import drain


def test_text_lines_run_through_the_live_enrichment(spark, small_dir, tmp_path):
    folder = tmp_path / "lines"
    folder.mkdir()
    now = datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S")
    aircraft = [{"flight": "TST1", "lat": 41.0, "lon": 2.0, "alt_baro": 900, "category": "A1"}]
    (folder / "a.txt").write_text(json.dumps({"now": now, "ac": aircraft}) + "\n")
    query = start_live_enrichment(
        spark, f"{small_dir}/stations.parquet", str(tmp_path / "out"), str(tmp_path / "checkpoint"),
        stored_feeds=small_dir, line_options={"format": "text", "path": str(folder)}, trigger={"availableNow": True},
    )
    drain([query])
    assert sum(s["numInputRows"] for p in query.recentProgress for s in p["sources"] if "lines" in s["description"]) == 1
