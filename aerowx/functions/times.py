"""Event-time parsing and whole-second arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted clock texts, all read as UTC:
#   yyyy-MM-dd HH:mm:ss, yyyy-MM-ddTHH:mm, yyyy-MM-ddTHH:mm:ss, and 13-digit epoch milliseconds.
CLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}(:\d{2})?)\z"
EPOCH_MILLIS_PATTERN = r"^\d{13}\z"


def parse_event_time(text: Column) -> Column:
    """Timestamp of a feed clock text, or NULL when the text has none of the known forms.

    Fractions of a second, 10-digit epoch seconds, bare dates, surrounding spaces and
    impossible dates all give NULL. Epoch milliseconds are cut down to the whole second,
    so every accepted form yields whole seconds. One pattern check selects the form;
    the fields then sit at fixed positions, so no further pattern matching is needed.
    """
    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    second = F.when(F.length(text) == 19, part(18, 2)).otherwise(F.lit(0))
    # make_timestamp rolls second 60 over to the next minute; the clock forms do not allow it.
    clock = F.when(
        text.rlike(CLOCK_PATTERN) & (second < 60),
        F.try_make_timestamp(
            part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), second.cast("decimal(8,6)"), F.lit("UTC")
        ),
    )
    millis = F.when(
        text.rlike(EPOCH_MILLIS_PATTERN),
        F.timestamp_seconds(F.floor(text.cast("bigint") / F.lit(1000))),
    )
    return F.coalesce(clock, millis)


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, any fraction cut."""
    return F.unix_seconds(ts)


def floor_to_seconds(ts: Column, seconds: int) -> Column:
    """Timestamp cut down to a multiple of ``seconds`` since the epoch (UTC hours for 3600)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(seconds)) * F.lit(seconds))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Signed difference ``later - earlier`` in whole seconds, as a double."""
    return (epoch_seconds(later) - epoch_seconds(earlier)).cast("double")


def callsign(flight: Column) -> Column:
    """Callsign used for grouping flights: surrounding white space removed, case kept.

    NULL and empty callsigns become NULL so that they drop out of groups and counts.
    """
    trimmed = F.regexp_replace(flight, r"^\s+|\s+$", "")
    return F.when(trimmed != "", trimmed)
