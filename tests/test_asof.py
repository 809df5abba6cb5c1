"""The as-of join and the previous value against plain loops. Rows are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from aerowx.operators.asof import asof_join, with_previous


def timed(spark, rows, schema):
    return spark.createDataFrame(rows, schema).withColumn("at", F.timestamp_seconds("t"))


@pytest.mark.parametrize("after", [False, True])
@pytest.mark.parametrize("bucket_s", [1, 7, 1000])
def test_equals_a_plain_search(spark, after, bucket_s):
    rng = random.Random(bucket_s)
    keys = ["a"] * 6 + ["b", "only events", None]
    events = [(i, rng.choice(keys), rng.choice([None, *range(60)])) for i in range(200)]
    marks = [(rng.choice(["a", "b", "only marks", None]), rng.choice([None, *range(0, 60, 3)]), i) for i in range(50)]
    left = timed(spark, events, "id int, k string, t long")
    right = timed(spark, marks, "k string, t long, n int").withColumnRenamed("at", "since")
    found = asof_join(left, right, "k", "at", "since", ["n"], ties=("n",), after=after, bucket_s=bucket_s)
    assert found.columns == [*left.columns, "found"]

    def search(key, t):
        fits = [(m[1], m[2]) for m in marks if None not in (key, t, m[1]) and m[0] == key and (m[1] > t if after else m[1] <= t)]
        if not fits:
            return None
        nearest = (min if after else max)(f[0] for f in fits)
        return min(n for at, n in fits if at == nearest)

    got = {r.id: r.found and r.found.n for r in found.collect()}
    assert got == {i: search(k, t) for i, k, t in events}


def test_previous_value_crosses_buckets(spark):
    times = random.Random(3).sample(range(500), 80)
    rows = timed(spark, [(k, t, t * 2) for k in "ab" for t in times], "k string, t long, v long")
    found = with_previous(rows, "k", "at", "v", "before", bucket_s=20)
    order = sorted(times)
    wanted = {t: None if i == 0 else order[i - 1] * 2 for i, t in enumerate(order)}
    assert {(r.k, r.t): r.before for r in found.collect()} == {(k, t): v for k in "ab" for t, v in wanted.items()}


def test_a_busy_key_is_sorted_in_parts(spark):
    rows = timed(spark, [("a", t, t) for t in range(10)], "k string, t long, v long")
    plan = asof_join(rows, rows.withColumnRenamed("at", "since"), "k", "at", "since", ["v"])._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert len(windows) == 1 and "_bucket" in windows[0]  # only rows per key and bucket are put in order
