"""Feed quality: which rows cannot become usable readings or timed positions, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.functions import is_json_object, parse_event_time, utf8_text
from aerowx.functions.jsontext import STRICT_JSON
from aerowx.operators.messages import WEATHER_SCHEMA, parse_snapshot


def weather_reasons(messages: DataFrame) -> DataFrame:
    """Adds ``reason``: the first of malformed / no_city / bad_time that applies, else NULL."""
    text = utf8_text(F.col("value"))
    ok = is_json_object(text)
    parsed = F.from_json(text, WEATHER_SCHEMA, STRICT_JSON)
    reason = (
        F.when(~ok, F.lit("malformed"))
        .when(parsed["ciudad"].isNull(), F.lit("no_city"))
        .when(parse_event_time(parsed["timestamp"]).isNull(), F.lit("bad_time"))
    )
    return messages.withColumn("reason", reason)


def snapshot_reasons(lines: DataFrame) -> DataFrame:
    """Adds ``reason``: the first of malformed / no_aircraft_list / bad_time that applies, else NULL.

    An empty aircraft list is not a reason: the line is well formed and simply quiet.
    """
    reason = (
        F.when(~is_json_object(F.col("value")), F.lit("malformed"))
        .when(F.col("ac").isNull(), F.lit("no_aircraft_list"))
        .when(parse_event_time(F.col("now")).isNull(), F.lit("bad_time"))
    )
    return parse_snapshot(lines, keep=lines.columns).select(*lines.columns, reason.alias("reason"))


def split_quarantine(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows passed on unchanged, rows set aside with their reason), from a frame with ``reason``."""
    clean = df.filter(F.col("reason").isNull()).drop("reason")
    held = df.filter(F.col("reason").isNotNull())
    return clean, held
