"""The mark that applies at the time of an event: the last one before it, or the first one after it.

Sorting all rows of a key in one task would tie a busy key to a single core. Time is cut into buckets
instead: an event looks among the marks of its own bucket, and where none applies it takes the one
carried over from the nearest bucket that has any. Only one row per key and bucket is ever put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerowx.functions import epoch_seconds

HOUR_S = 3600


def asof_join(
    events: DataFrame,
    marks: DataFrame,
    key: str,
    event_time: str,
    mark_time: str,
    columns: list[str],
    ties: tuple[str, ...] = (),
    after: bool = False,
    bucket_s: int = HOUR_S,
) -> DataFrame:
    """Every event with ``found``, a struct of the mark's time and ``columns``, or NULL where no mark applies.

    That is the last mark of the event's key at or before its time, or with ``after`` the first one
    later than it, in whole seconds. Of marks at the same time the smallest in ``ties`` counts. Events
    without a key or a time find nothing.
    """
    at = F.col("_at")
    event_rows = events.withColumn("_at", epoch_seconds(F.col(event_time))).withColumn("_bucket", F.floor(at / bucket_s))
    # One mark per second bounds what a bucket can hold, however often a mark is repeated.
    first = F.min(F.struct(F.struct(F.lit(0), *ties).alias("order"), F.struct(mark_time, *columns).alias("mark")))
    single = (
        marks.filter(F.col(key).isNotNull() & F.col(mark_time).isNotNull())
        .groupBy(key, epoch_seconds(F.col(mark_time)).alias("_at"))
        .agg(first["mark"].alias("mark"))
        .select(key, F.floor(at / bucket_s).alias("_bucket"), F.struct("_at", "mark").alias("m"))
    )
    asked = event_rows.filter(F.col(key).isNotNull() & at.isNotNull()).select(key, "_bucket").distinct()
    nearest_first = F.sort_array(F.collect_list("m"), asc=after)
    buckets = single.unionByName(asked, allowMissingColumns=True).groupBy(key, "_bucket").agg(nearest_first.alias("_marks"))
    order = F.desc("_bucket") if after else F.asc("_bucket")
    passed = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_carried", F.last(F.get("_marks", F.lit(0)), ignorenulls=True).over(passed))
    joined = event_rows.join(buckets, [key, "_bucket"], "left")
    own = F.get(F.filter("_marks", lambda m: m["_at"] > at if after else m["_at"] <= at), F.lit(0))
    found = F.coalesce(own, F.col("_carried"))["mark"]
    return joined.select(*events.columns, found.alias("found"))


def with_previous(rows: DataFrame, key: str, time: str, value: str, name: str, bucket_s: int = 24 * HOUR_S) -> DataFrame:
    """Adds ``name``: the ``value`` of the row before, by time within the key. Times of a key must differ."""
    staged = rows.withColumn("_bucket", F.floor(epoch_seconds(F.col(time)) / bucket_s))
    inside = F.lag(value).over(Window.partitionBy(key, "_bucket").orderBy(time))
    last = staged.groupBy(key, "_bucket").agg(F.max_by(value, time).alias("_last"))
    before = last.select(key, "_bucket", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")).alias("_before"))
    first = F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(time)) == 1
    staged = staged.withColumns({name: inside, "_first": first}).join(before, [key, "_bucket"], "left")
    return staged.select(*rows.columns, F.when(F.col("_first"), F.col("_before")).otherwise(F.col(name)).alias(name))
