"""Column expressions shared by the operators: JSON, numbers, event time and geometry."""

from aerowx.functions.geo import EARTH_RADIUS_KM, haversine_km, valid_point
from aerowx.functions.jsontext import is_json_object, utf8_text
from aerowx.functions.numbers import strict_double
from aerowx.functions.times import (
    callsign,
    epoch_seconds,
    floor_to_seconds,
    parse_event_time,
    seconds_between,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "callsign",
    "epoch_seconds",
    "floor_to_seconds",
    "haversine_km",
    "is_json_object",
    "parse_event_time",
    "seconds_between",
    "strict_double",
    "utf8_text",
    "valid_point",
]
