"""Weather topic records: a live topic subscription, or stored records with the same columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerowx.sources.tables import read_table, stream_table

TOPIC_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def kafka_scan(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    stream: bool = True,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to one topic from ``starting_offsets``; needs the Kafka connector on the classpath.

    The result has the topic source's columns (key, value, topic, partition, offset,
    timestamp, timestampType). With ``stream=False`` the same records are read once
    as a batch table.
    """
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def topic_scan(spark: SparkSession, tables_dir: str, name: str = "weather_messages", stream: bool = False) -> DataFrame:
    """Stored topic records with the topic source's columns, all of them, from the first offset."""
    df = stream_table(spark, tables_dir, name) if stream else read_table(spark, tables_dir, name)
    return df.select(*TOPIC_COLUMNS)
