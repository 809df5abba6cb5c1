"""Clock skew per receiver against the same figures from single lines."""

from collections import defaultdict
from statistics import mean, median

import pytest

from aerowx.functions.times import parse_event_time
from aerowx.operators.messages import parse_snapshot
from aerowx.plans.reports import receiver_clock_skew


def test_medians_equal_single_lines(spark, small_dir):
    skews = defaultdict(list)
    for name in ("snapshot_lines", "network_lines"):
        lines = parse_snapshot(spark.read.parquet(f"{small_dir}/{name}.parquet"), keep=("receiver", "received_at"))
        for r in lines.select("receiver", "received_at", parse_event_time(lines["now"]).alias("t")).filter("t is not null").selectExpr(
            "receiver", "cast(received_at as date) as day", "unix_seconds(t) - unix_seconds(received_at) as skew"
        ).collect():
            skews[r.receiver, r.day].append(r.skew)
    found = {(r.receiver, r.day): tuple(r)[2:] for r in receiver_clock_skew(spark, small_dir).collect()}
    assert found.keys() == skews.keys()
    for key, values in skews.items():
        assert found[key] == pytest.approx((len(values), median(values), median(values) - mean(values)), abs=1e-6)
