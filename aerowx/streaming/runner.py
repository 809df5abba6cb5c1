"""Running streaming queries to the end of the input that is currently available."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerowx.session import new_run_dir
from aerowx.sources.sinks import append_sink


def drain(queries: Sequence[StreamingQuery], stop: bool = True) -> None:
    """Process everything currently available on each query, then optionally stop them.

    ``processAllAvailable`` works with any trigger, including a fixed processing-time
    trigger, so a job keeps its production trigger and still finishes on stored input.
    """
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        if stop:
            for q in queries:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def await_any_then_stop(spark: SparkSession, queries: Sequence[StreamingQuery], timeout_s: float | None = None) -> None:
    """Block until any of ``queries`` ends (or fails), then stop the others.

    Only the given queries are watched: the session-wide ``awaitAnyTermination`` would also
    return for unrelated queries that ended earlier. Waiting on each query in turn would
    hide a failure of a later one.
    """
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    try:
        while all(q.isActive for q in queries):
            if deadline is not None and time.monotonic() >= deadline:
                break
            for q in queries:
                if q.awaitTermination(0.2):
                    break
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def run_to_table(stream: DataFrame, job: str, trigger: dict | None = None, fmt: str = "parquet") -> tuple[str, StreamingQuery]:
    """Append ``stream`` to a fresh sink with its own checkpoint and drain it.

    Returns the sink folder and the finished query; the caller reads the folder back.
    """
    run = new_run_dir(stream.sparkSession, job)
    q = append_sink(stream, f"{run}/out", f"{run}/checkpoint", fmt, trigger)
    drain([q])
    return f"{run}/out", q


def final_watermark(query: StreamingQuery):
    """The event-time watermark the query reached, as an ISO text, or None."""
    progress = query.lastProgress or {}
    return (progress.get("eventTime") or {}).get("watermark")
