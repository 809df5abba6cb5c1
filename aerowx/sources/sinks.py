"""Sinks: append-only stream outputs and topic-shaped message folders."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
#: Parts per core that a stream's state is kept in.
STATE_PARTS_PER_CORE = 2


@contextmanager
def state_parts_by_cores(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in a few parts per core, or fewer if the session says so.

    Every micro-batch opens and writes each part of each stateful step, however few rows it has, and no
    adaptive execution joins small parts. A query restarted from its checkpoint keeps the number it began with.
    """
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    parts = min(int(before), STATE_PARTS_PER_CORE * spark.sparkContext.defaultParallelism)
    spark.conf.set(SHUFFLE_PARTITIONS, parts)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def append_sink(
    df: DataFrame,
    path: str | None,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: dict | None = None,
    query_name: str | None = None,
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start an append-mode streaming query with its own checkpoint.

    ``trigger`` takes the keywords of ``DataStreamWriter.trigger`` (for example
    ``{'processingTime': '10 seconds'}`` or ``{'availableNow': True}``); None keeps
    Spark's default pace. File sinks commit through the checkpoint, so a restart
    neither loses nor repeats output.
    """
    writer = df.writeStream.outputMode("append").format(fmt).option("checkpointLocation", checkpoint)
    if fmt == "console":
        writer = writer.option("truncate", "false")
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    with state_parts_by_cores(df.sparkSession):
        return writer.start(path) if path else writer.start()


def _as_topic_records(df: DataFrame, topic: str) -> DataFrame:
    cols = df.columns
    key = F.col("key").cast("binary") if "key" in cols else F.lit(None).cast("binary")
    return df.select(key.alias("key"), F.col("value").cast("binary").alias("value"), F.lit(topic).alias("topic"),
                     *[c for c in cols if c not in ("key", "value", "topic")])


def kafka_sink(df: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Publish each row's ``value`` (and ``key`` if present) to a topic; needs the Kafka connector.

    A streaming DataFrame starts a query and returns it; a batch DataFrame is written once.
    """
    out = df.select(*([F.col("key")] if "key" in df.columns else []), F.col("value").cast("binary").alias("value"))
    if df.isStreaming:
        return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None


def write_topic_folder(df: DataFrame, path: str, topic: str, checkpoint: str | None = None, trigger: dict | None = None):
    """Write unkeyed messages as topic-shaped Parquet (key, value, topic, plus any id columns).

    This is the file form of a topic that stored-record readers and tests consume.
    """
    records = _as_topic_records(df, topic)
    if df.isStreaming:
        return append_sink(records, path, checkpoint, trigger=trigger)
    records.write.mode("append").parquet(path)
    return None
