"""Parsing and serialising the two feeds' messages.

Weather readings travel as topic records whose ``value`` holds UTF-8 JSON with the keys
``ciudad``, ``timestamp``, ``temperatura`` and ``velocidad_viento``. Aircraft snapshots
travel as one JSON object per text line with an ``ac`` list. Everything here is a
projection or a generator over rows, so it runs map-side on batches and streams alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.functions import is_json_object, parse_event_time, strict_double, utf8_text
from aerowx.functions.jsontext import NUMBER_MARK, STRICT_JSON, quote_numbers, unmark_numbers

# Wire keys of a weather message, in their published order.
WEATHER_KEYS = ("ciudad", "timestamp", "temperatura", "velocidad_viento")

# Keys that are read as text, whatever a message holds there.
WEATHER_TEXT_KEYS = ("ciudad", "timestamp")
SNAPSHOT_TEXT_KEYS = ("ctime", "msg", "now", "hex", "flight", "category")

WEATHER_SCHEMA = "ciudad string, timestamp string, temperatura double, velocidad_viento double"

AIRCRAFT_FIELDS = ("flight", "lat", "lon", "alt_baro", "category")
AIRCRAFT_SCHEMA = "struct<flight:string,lat:double,lon:double,alt_baro:double,category:string>"
# The same with the aircraft's identity, and with an altitude that keeps its kind: a number, or the word "ground".
TRACKED_SCHEMA = "struct<hex:string,flight:string,lat:double,lon:double,alt_baro:variant,category:string>"
SNAPSHOT_FIELDS = "ctime string, msg string, now string, ptime double, total double"

RESPONSE_SCHEMA = "current_weather struct<temperature:double,windspeed:double,time:string>"


def _carry(df: DataFrame, cols) -> list[str]:
    return [c for c in cols if c in df.columns]


def _parsed_once(df: DataFrame, keep, parsed, fields) -> DataFrame:
    """Projects ``keep`` plus the columns that ``fields`` names and takes from ``parsed``, evaluated once per row.

    ``parsed`` gets a column of its own and the fields pass through a one-row generator. A generator
    evaluates its expressions one by one, so a parse inside it would run once per field; without
    one, the optimizer pushes filters on parsed fields below the parse and repeats it there.
    """
    staged = df.withColumn("_parsed", parsed)
    one = F.array(F.struct(*[expr.alias(name) for name, expr in fields(F.col("_parsed")).items()]))
    return staged.select(*_carry(df, keep), F.inline(one))


def decode_value(df: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Payload bytes as UTF-8 text in ``value``; invalid UTF-8 gives NULL. Other source columns drop."""
    return df.select(*_carry(df, keep), utf8_text(F.col("value")).alias("value"))


def extract_json_fields(df: DataFrame, keys=WEATHER_KEYS, keep=("partition", "offset")) -> DataFrame:
    """Top-level keys of each message as text, without a schema.

    Strings keep their text; numbers and booleans give their JSON text; null or a
    missing key gives NULL. A payload that is not valid UTF-8 or not one JSON object
    gives NULL for every key.
    """
    text = utf8_text(F.col("value"))
    valid = F.when(is_json_object(text), quote_numbers(text, keys, NUMBER_MARK))
    fields = df.select(*_carry(df, keep), F.json_tuple(valid, *keys).alias(*keys))
    return fields.select(*_carry(df, keep), *[unmark_numbers(F.col(k)).alias(k) for k in keys])


def cast_measures(fields: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Measures extracted as text, read as doubles under a strict decimal rule; the time stays text."""
    return fields.select(
        *_carry(fields, keep),
        F.col("timestamp").alias("weather_time_raw"),
        strict_double(F.col("temperatura")).alias("temperature"),
        strict_double(F.col("velocidad_viento")).alias("wind_speed"),
    )


def parse_weather(df: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """One reading row per message with the fixed four-field schema.

    ``city`` and ``weather_time_raw`` are text (a JSON number arrives as its text);
    the measures are doubles only when the JSON holds a number, so quoted numbers,
    words and nulls give NULL for that field alone. Anything that is not valid UTF-8
    holding one JSON object gives a row of NULLs.
    """
    text = utf8_text(F.col("value"))
    written = quote_numbers(text, WEATHER_TEXT_KEYS)
    parsed = F.when(is_json_object(text), F.from_json(written, WEATHER_SCHEMA, STRICT_JSON))
    return _parsed_once(
        df,
        keep,
        parsed,
        lambda message: {
            "city": message["ciudad"],
            "weather_time_raw": message["timestamp"],
            "temperature": message["temperatura"],
            "wind_speed": message["velocidad_viento"],
        },
    )


def parse_snapshot(lines: DataFrame, keep=("line_no",), aircraft_schema: str = AIRCRAFT_SCHEMA) -> DataFrame:
    """Each snapshot line parsed with the nested schema; a line that is not one JSON object gives NULLs.

    Aircraft keep only the fields of ``aircraft_schema``, in list order. A word
    in a numeric aircraft field (``"ground"``) nulls that field alone. List elements that
    are not objects are left out. Numbers in text fields stay as written.
    """
    written = quote_numbers(F.col("value"), SNAPSHOT_TEXT_KEYS)
    schema = f"ac array<{aircraft_schema}>, {SNAPSHOT_FIELDS}"
    parsed = F.when(is_json_object(F.col("value")), F.from_json(written, schema, STRICT_JSON))

    def fields(snapshot):
        # One odd element makes the parser give up the whole list; only then is each element parsed alone.
        one_by_one = F.when(snapshot.isNotNull(), _aircraft_one_by_one(written, aircraft_schema))
        aircraft = F.coalesce(F.filter(snapshot["ac"], lambda a: a.isNotNull()), one_by_one)
        return {"ac": aircraft} | {f: snapshot[f] for f in ("ctime", "msg", "now", "ptime", "total")}

    return _parsed_once(lines, keep, parsed, fields)


def _aircraft_one_by_one(snapshot, schema):
    """The objects of a snapshot's aircraft list; NULL when there is no list."""
    elements = F.try_variant_get(F.try_parse_json(snapshot), "$.ac", "array<variant>")
    objects = F.filter(elements, lambda e: F.schema_of_variant(e).startswith("OBJECT"))
    return F.transform(objects, lambda e: F.from_json(F.to_json(e), schema, STRICT_JSON))


def explode_aircraft(snapshots: DataFrame, keep=("line_no", "receiver"), fields=AIRCRAFT_FIELDS) -> DataFrame:
    """One position row per aircraft of each parsed snapshot, numbered from 1 in list order.

    ``flight_time_raw`` carries the snapshot clock text. Empty and NULL lists give no rows.
    """
    # The outer form plus a filter on the generated index avoids the filter Spark would
    # otherwise infer on the array, which repeats the whole JSON parse below the generator.
    exploded = snapshots.select(
        *_carry(snapshots, keep),
        F.col("now").alias("flight_time_raw"),
        F.posexplode_outer("ac").alias("pos", "aircraft"),
    ).filter(F.col("pos").isNotNull())
    kept = _carry(snapshots, keep)
    lead = [c for c in kept if c == "line_no"]
    return exploded.select(
        *lead,
        (F.col("pos") + 1).cast("int").alias("ac_index"),
        *[c for c in kept if c != "line_no"],
        *[F.col("aircraft")[f].alias(f) for f in fields],
        "flight_time_raw",
    )


def positions_from_lines(lines: DataFrame, keep=("line_no", "receiver"), clock=None) -> DataFrame:
    """Feed lines straight to position rows: parse_snapshot followed by explode_aircraft.

    ``clock`` optionally maps the snapshot clock text to a column computed once per line
    (before the aircraft are exploded) and carried as ``flight_time``.
    """
    snaps = parse_snapshot(lines, keep=keep)
    if clock is None:
        return explode_aircraft(snaps, keep=keep)
    snaps = snaps.withColumn("flight_time", clock(F.col("now")))
    return explode_aircraft(snaps, keep=(*keep, "flight_time"))


def tracked_positions(lines: DataFrame, keep=("line_no", "receiver")) -> DataFrame:
    """Feed lines to position rows that tell which aircraft it is and whether it stands.

    Beside the columns of ``explode_aircraft``: ``hex`` in lower case, ``flight_time``, and ``on_ground``,
    true where the altitude is the word "ground". ``alt_baro`` is NULL unless it is a number.
    """
    snaps = parse_snapshot(lines, keep=keep, aircraft_schema=TRACKED_SCHEMA)
    snaps = snaps.withColumn("flight_time", parse_event_time(F.col("now")))
    rows = explode_aircraft(snaps, keep=(*keep, "flight_time"), fields=("hex", *AIRCRAFT_FIELDS))
    altitude, kind = F.col("alt_baro"), F.schema_of_variant("alt_baro")
    return rows.withColumns(
        {
            "hex": F.lower("hex"),
            "on_ground": F.coalesce((kind == "STRING") & (F.try_variant_get(altitude, "$", "string") == "ground"), F.lit(False)),
            "alt_baro": F.when(kind.rlike("^(BIGINT|DOUBLE|DECIMAL)"), F.try_variant_get(altitude, "$", "double")),
        }
    )


def current_weather(status_code, body):
    """The current conditions in a reply of the weather service; NULL if the reply can't be used."""
    current = F.from_json(quote_numbers(body, ["time"]), RESPONSE_SCHEMA, STRICT_JSON)["current_weather"]
    return F.when((status_code == 200) & is_json_object(body), current)


def normalize_responses(responses: DataFrame, keep=("request_id", "city", "requested_at")) -> DataFrame:
    """Readings from stored weather service replies.

    Keeps status 200 replies whose body is one JSON object holding an object under
    ``current_weather``; takes its ``time`` as text and ``temperature``/``windspeed``
    when they are JSON numbers. Other replies drop without error.
    """
    reply = current_weather(F.col("status_code"), F.col("body"))
    staged = _parsed_once(responses, keep, reply, lambda current: {"_cw": current})
    cw = F.col("_cw")
    return staged.filter(cw.isNotNull()).select(
        *_carry(responses, keep),
        cw["time"].alias("weather_time_raw"),
        cw["temperature"].alias("temperature"),
        cw["windspeed"].alias("wind_speed"),
    )


def reading_json(city, time_text, temperature, wind_speed):
    """JSON text of one reading with the four wire keys; NULL fields are written as null."""
    return F.to_json(
        F.struct(
            city.alias("ciudad"),
            time_text.alias("timestamp"),
            temperature.alias("temperatura"),
            wind_speed.alias("velocidad_viento"),
        ),
        {"ignoreNullFields": "false"},
    )


def encode_messages(readings: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Typed readings back to wire form: ``value`` holds the UTF-8 bytes of one JSON object each."""
    text = reading_json(F.col("city"), F.col("weather_time_raw"), F.col("temperature"), F.col("wind_speed"))
    return readings.select(*_carry(readings, keep), F.encode(text, "UTF-8").alias("value"))
