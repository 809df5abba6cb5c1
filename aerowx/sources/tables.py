"""Stored tables, read as batch tables or replayed as streams."""

from __future__ import annotations

import glob
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aerowx.session import new_run_dir


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir`` (a Parquet file or folder)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one Parquet table; projections and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def _stream_path(path: str) -> str:
    # The file source lists a folder. A table stored as a single file is named through
    # a one-character class so that the source treats it as a pattern, not a folder.
    local = path.removeprefix("file:")
    if "://" not in path and os.path.isfile(local) and not glob.has_magic(local):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Replay a stored Parquet table as a stream, from its first file.

    The schema is taken from the table itself so that the stream and batch forms agree.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(path))


def inline_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small literal table, such as a hand-made site list or test rows."""
    return spark.createDataFrame(list(rows), schema)


def spread(df: DataFrame, keys=(), partitions: int | None = None) -> DataFrame:
    """``df`` spread over all cores when its scan yields fewer splits than cores.

    Parsing JSON text is CPU-bound; a large file stored as one row group would otherwise
    be parsed by a single task. Rows are hashed on ``keys`` (round-robin without keys).
    A batch table already split at least that finely (the normal case for large inputs)
    is returned unchanged, so no shuffle is added at scale. A stream's splits are not
    known in advance, so it is spread only when ``partitions`` is given.
    """
    if df.isStreaming:
        if not partitions:
            return df
        return df.repartition(partitions, *keys) if keys else df.repartition(partitions)
    cores = partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys) if keys else df.repartition(cores)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again, for steps that need it more than once.

    Parsed rows are far smaller than the lines they come from, and a lost executor costs no second parse.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
