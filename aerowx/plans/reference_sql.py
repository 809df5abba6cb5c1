"""Reference SQL for the jobs, written independently of the Spark plans.

Each constant is a complete DuckDB query over the stored tables registered as views
under their own names (weather_messages, snapshot_lines, stations, api_responses).
They state what the jobs return in the plainest form -- brute-force nearest station,
a plain range join, window ranking -- and the test suite compares the Spark jobs with
them. Timestamps are naive UTC.
"""

# --- shared fragments -------------------------------------------------------------

_TIME_TEMPLATE = """(CASE
    WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN try_strptime({s}, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}') THEN try_strptime({s}, '%Y-%m-%dT%H:%M')
    WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}') THEN try_strptime({s}, '%Y-%m-%dT%H:%M:%S')
    WHEN regexp_full_match({s}, '\\d{{13}}') THEN make_timestamp((CAST({s} AS BIGINT) // 1000) * 1000000)
  END)"""

_NUMBER_TEMPLATE = (
    "(CASE WHEN json_type({j}, '$.{k}') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') "
    "THEN CAST(json_extract_string({j}, '$.{k}') AS DOUBLE) END)"
)

_HAVERSINE_TEMPLATE = (
    "(2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians({lat2} - {lat1}) / 2), 2) "
    "+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))))"
)


def _time(s: str) -> str:
    return _TIME_TEMPLATE.format(s=s)


def _num(j: str, k: str) -> str:
    return _NUMBER_TEMPLATE.format(j=j, k=k)


def _hav(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return _HAVERSINE_TEMPLATE.format(lat1=lat1, lon1=lon1, lat2=lat2, lon2=lon2)


def _valid(lat: str, lon: str) -> str:
    return f"({lat} IS NOT NULL AND {lon} IS NOT NULL AND NOT isnan({lat}) AND NOT isnan({lon}))"


# Weather messages parsed to typed readings with event time and arrival delay.
READINGS_CTE = f"""
msg AS (
  SELECT partition, "offset", "timestamp", value, try(decode(value)) AS txt FROM weather_messages
),
msg_ok AS (
  SELECT *, CASE WHEN json_valid(txt) THEN json_type(txt::JSON) = 'OBJECT' ELSE false END AS ok FROM msg
),
readings AS (
  SELECT partition, "offset", "timestamp", value, ok,
    CASE WHEN ok THEN json_extract_string(txt, '$.ciudad') END AS city,
    CASE WHEN ok THEN json_extract_string(txt, '$.timestamp') END AS weather_time_raw,
    CASE WHEN ok THEN {_num('txt', 'temperatura')} END AS temperature,
    CASE WHEN ok THEN {_num('txt', 'velocidad_viento')} END AS wind_speed
  FROM msg_ok
),
timed_readings AS (
  SELECT *, {_time('weather_time_raw')} AS weather_time FROM readings
),
delayed_readings AS (
  SELECT *, CAST(epoch_us("timestamp") // 1000000 - epoch_us(weather_time) // 1000000 AS DOUBLE) AS delay_s
  FROM timed_readings
)"""

# Snapshot lines parsed, exploded to positions, and labelled with the nearest site by brute force.
POSITIONS_CTE = f"""
ln AS (
  SELECT line_no, receiver, received_at, value,
    CASE WHEN json_valid(value) THEN json_type(value::JSON) = 'OBJECT' ELSE false END AS ok
  FROM snapshot_lines
),
snap AS (
  SELECT line_no, receiver, received_at, value, ok,
    CASE WHEN ok THEN json_extract_string(value, '$.now') END AS now,
    CASE WHEN ok AND json_type(value, '$.ac') = 'ARRAY' THEN json_extract(value, '$.ac') END AS ac,
    CASE WHEN ok THEN {_num('value', 'total')} END AS total
  FROM ln
),
timed_snap AS (
  SELECT *, {_time('now')} AS flight_time FROM snap
),
aircraft AS (
  SELECT s.line_no, s.receiver, s.received_at, s.now AS flight_time_raw, s.flight_time, u.i AS ac_index, u.e AS el
  FROM timed_snap s, unnest(json_extract(s.ac, '$[*]')) WITH ORDINALITY AS u(e, i)
  WHERE s.ac IS NOT NULL
),
positions AS (
  SELECT row_number() OVER () AS rid, line_no, receiver, CAST(ac_index AS INTEGER) AS ac_index,
    json_extract_string(el, '$.flight') AS flight,
    {_num('el', 'lat')} AS lat, {_num('el', 'lon')} AS lon, {_num('el', 'alt_baro')} AS alt_baro,
    json_extract_string(el, '$.category') AS category,
    flight_time_raw, flight_time, received_at
  FROM aircraft
),
sites AS (
  SELECT station_id, city, lat, lon, priority FROM stations
  WHERE {_valid('lat', 'lon')} AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
ranked_sites AS (
  SELECT p.rid, s.station_id, s.city, {_hav('p.lat', 'p.lon', 's.lat', 's.lon')} AS d,
    row_number() OVER (PARTITION BY p.rid ORDER BY {_hav('p.lat', 'p.lon', 's.lat', 's.lon')}, s.priority, s.station_id) AS rn
  FROM positions p JOIN sites s ON {_valid('p.lat', 'p.lon')}
),
labelled AS (
  SELECT p.*, n.station_id, n.city, n.d AS distance_km
  FROM positions p LEFT JOIN (SELECT * FROM ranked_sites WHERE rn = 1) n USING (rid)
)"""

_BAND_PAIRS = """
pairs AS (
  SELECT r.partition, r."offset", r.city, r.weather_time_raw, r.temperature, r.wind_speed, r.weather_time,
    l.rid, l.line_no, l.ac_index, l.flight, l.lat, l.lon, l.alt_baro, l.category, l.flight_time_raw,
    l.station_id, l.distance_km, l.flight_time,
    CAST(epoch_us(l.flight_time) // 1000000 - epoch_us(r.weather_time) // 1000000 AS DOUBLE) AS delta_t
  FROM timed_readings r JOIN labelled l ON r.city = l.city
  WHERE r.weather_time IS NOT NULL AND l.flight_time IS NOT NULL
    AND epoch_us(l.flight_time) // 1000000 - epoch_us(r.weather_time) // 1000000 BETWEEN {lower} AND {upper}
)"""

_ENRICHED_SELECT = """SELECT city, weather_time_raw, temperature, wind_speed, weather_time, flight, lat, lon, alt_baro,
  category, flight_time_raw, station_id, distance_km, flight_time, delta_t FROM pairs"""

_ALL = f"WITH {READINGS_CTE},{POSITIONS_CTE},{_BAND_PAIRS.format(lower=-1800, upper=60)}"

# --- per-job reference queries ----------------------------------------------------

PARSE_WEATHER_SQL = f"WITH {READINGS_CTE} SELECT partition, \"offset\", city, weather_time_raw, temperature, wind_speed FROM readings"

PARSE_WEATHER_TIME_SQL = f"WITH {READINGS_CTE} SELECT partition, \"offset\", weather_time_raw, weather_time FROM timed_readings"

DECODE_VALUE_SQL = 'SELECT partition, "offset", try(decode(value)) AS value FROM weather_messages'

EXTRACT_JSON_FIELDS_SQL = f"""WITH {READINGS_CTE}
SELECT partition, "offset",
  CASE WHEN ok THEN json_extract_string(txt, '$.ciudad') END AS ciudad,
  CASE WHEN ok THEN json_extract_string(txt, '$.timestamp') END AS "timestamp",
  CASE WHEN ok THEN json_extract_string(txt, '$.temperatura') END AS temperatura,
  CASE WHEN ok THEN json_extract_string(txt, '$.velocidad_viento') END AS velocidad_viento
FROM msg_ok"""

_DECIMAL = "'^\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?\\s*$'"

CAST_MEASURES_SQL = f"""WITH f AS ({EXTRACT_JSON_FIELDS_SQL})
SELECT partition, "offset", "timestamp" AS weather_time_raw,
  CASE WHEN regexp_matches(temperatura, {_DECIMAL}) THEN CAST(trim(temperatura) AS DOUBLE) END AS temperature,
  CASE WHEN regexp_matches(velocidad_viento, {_DECIMAL}) THEN CAST(trim(velocidad_viento) AS DOUBLE) END AS wind_speed
FROM f"""

WEATHER_INGEST_SQL = f"""WITH f AS ({EXTRACT_JSON_FIELDS_SQL})
SELECT partition, "offset", ciudad AS city, "timestamp" AS weather_time_raw,
  CASE WHEN regexp_matches(temperatura, {_DECIMAL}) THEN CAST(trim(temperatura) AS DOUBLE) END AS temperature,
  CASE WHEN regexp_matches(velocidad_viento, {_DECIMAL}) THEN CAST(trim(velocidad_viento) AS DOUBLE) END AS wind_speed
FROM f"""

WEATHER_FEED_DELAY_SQL = f"""WITH {READINGS_CTE}
SELECT partition, "offset", city, "timestamp", weather_time, delay_s FROM delayed_readings"""

DROP_DELAYED_WEATHER_SQL = f"""WITH {READINGS_CTE}
SELECT partition, "offset", city, "timestamp", weather_time, delay_s FROM delayed_readings
WHERE delay_s IS NOT NULL AND delay_s <= 1800"""

EXPLODE_AIRCRAFT_SQL = f"""WITH {POSITIONS_CTE}
SELECT line_no, ac_index, receiver, flight, lat, lon, alt_baro, category, flight_time_raw FROM positions"""

PARSE_FLIGHT_TIME_SQL = f"WITH {POSITIONS_CTE} SELECT line_no, now AS flight_time_raw, flight_time FROM timed_snap"

FLIGHT_FEED_DELAY_SQL = f"""WITH {POSITIONS_CTE}
SELECT line_no, receiver, received_at, flight_time,
  CAST(epoch_us(received_at) // 1000000 - epoch_us(flight_time) // 1000000 AS DOUBLE) AS delay_s
FROM timed_snap"""

DROP_DELAYED_FLIGHTS_SQL = f"""WITH d AS ({FLIGHT_FEED_DELAY_SQL})
SELECT * FROM d WHERE delay_s IS NOT NULL AND delay_s <= 60"""

STATION_SITES_SQL = f"WITH {POSITIONS_CTE} SELECT station_id, city, lat, lon, priority FROM sites"

STATION_POINT_OFFSET_SQL = f"""SELECT station_id, city, {_hav('lat', 'lon', 'city_lat', 'city_lon')} AS offset_km
FROM stations WHERE {_valid('lat', 'lon')} AND {_valid('city_lat', 'city_lon')}"""

NEAREST_STATION_SQL = f"""WITH {POSITIONS_CTE}
SELECT line_no, ac_index, flight, lat, lon, station_id, city, distance_km FROM labelled"""

JOIN_ON_CITY_SQL = f"""WITH {READINGS_CTE},{POSITIONS_CTE}
SELECT r.partition, r."offset", l.line_no, l.ac_index, r.city
FROM readings r JOIN labelled l ON r.city = l.city"""

TIME_BAND_JOIN_SQL = f"""{_ALL}
SELECT partition, "offset", line_no, ac_index, city, weather_time, flight_time, delta_t FROM pairs"""

ENRICH_FLIGHTS_SQL = f"{_ALL} {_ENRICHED_SELECT}"

ENRICH_LINE_FEED_SQL = ENRICH_FLIGHTS_SQL

ENRICH_FLIGHTS_RECENT_SQL = (
    f"WITH {READINGS_CTE},{POSITIONS_CTE},{_BAND_PAIRS.format(lower=-60, upper=1800)} {_ENRICHED_SELECT}"
)

CLOSEST_READING_PER_POSITION_SQL = f"""{_ALL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY line_no, ac_index
    ORDER BY abs(delta_t), delta_t DESC, partition, "offset") AS rn
  FROM pairs
)
SELECT line_no, ac_index, flight, city, flight_time, partition, "offset", weather_time, temperature, wind_speed, delta_t
FROM ranked WHERE rn = 1"""

UNMATCHED_POSITIONS_SQL = f"""{_ALL}
SELECT line_no, ac_index, flight, city, flight_time FROM labelled l
WHERE city IS NOT NULL AND flight_time IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pairs p WHERE p.rid = l.rid)"""

UNUSED_READINGS_SQL = f"""{_ALL}
SELECT partition, "offset", city, weather_time FROM timed_readings r
WHERE city IS NOT NULL AND weather_time IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pairs p WHERE p.partition = r.partition AND p."offset" = r."offset")"""

STATION_COVERAGE_SQL = f"""{_ALL},
per AS (
  SELECT station_id, count(*) AS positions,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM pairs p WHERE p.rid = l.rid)) AS matched
  FROM labelled l WHERE station_id IS NOT NULL AND flight_time IS NOT NULL GROUP BY station_id
)
SELECT s.station_id, s.city, coalesce(per.positions, 0) AS positions, coalesce(per.matched, 0) AS matched,
  CASE WHEN coalesce(per.positions, 0) > 0 THEN per.matched / per.positions END AS match_rate
FROM stations s LEFT JOIN per USING (station_id)"""

FLIGHT_WEATHER_EXPOSURE_SQL = f"""{_ALL},
named AS (SELECT *, nullif(regexp_replace(flight, '^\\s+|\\s+$', '', 'g'), '') AS callsign FROM pairs)
SELECT callsign AS flight, count(*) AS pairs, count(DISTINCT city) AS cities, max(wind_speed) AS max_wind_speed,
  min(temperature) AS min_temperature, min(flight_time) AS first_flight_time, max(flight_time) AS last_flight_time
FROM named WHERE callsign IS NOT NULL GROUP BY callsign"""

STATION_TRAFFIC_COUNTS_SQL = f"""WITH {POSITIONS_CTE},
per AS (
  SELECT station_id, count(*) AS positions,
    count(DISTINCT nullif(regexp_replace(flight, '^\\s+|\\s+$', '', 'g'), '')) AS flights
  FROM labelled WHERE station_id IS NOT NULL GROUP BY station_id
)
SELECT s.station_id, s.city, coalesce(per.positions, 0) AS positions, coalesce(per.flights, 0) AS flights
FROM stations s LEFT JOIN per USING (station_id)"""

TOP_BUSY_STATIONS_SQL = f"""WITH t AS ({STATION_TRAFFIC_COUNTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY positions DESC, station_id) AS INTEGER) AS rank, station_id, city, positions
FROM t ORDER BY positions DESC, station_id LIMIT 10"""

CATEGORY_MIX_PER_CITY_SQL = f"""WITH {POSITIONS_CTE}
SELECT city, category, count(*) AS positions FROM labelled WHERE city IS NOT NULL GROUP BY city, category"""

CITY_WEATHER_HOURLY_SQL = f"""WITH {READINGS_CTE}
SELECT city, date_trunc('hour', weather_time) AS hour, count(*) AS readings, avg(temperature) AS avg_temperature,
  min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(wind_speed) AS avg_wind_speed
FROM timed_readings WHERE city IS NOT NULL AND weather_time IS NOT NULL GROUP BY city, date_trunc('hour', weather_time)"""

DEDUPE_READINGS_SQL = f"""WITH {READINGS_CTE}
SELECT city, weather_time, temperature, wind_speed, count(*) AS copies,
  arg_min(partition, (partition, "offset")) AS partition, arg_min("offset", (partition, "offset")) AS "offset"
FROM timed_readings WHERE city IS NOT NULL AND weather_time IS NOT NULL
GROUP BY city, weather_time, temperature, wind_speed"""

READING_GAPS_SQL = f"""WITH {READINGS_CTE},
t AS (SELECT DISTINCT city, weather_time FROM timed_readings WHERE city IS NOT NULL AND weather_time IS NOT NULL),
g AS (SELECT city, weather_time AS gap_start, lead(weather_time) OVER (PARTITION BY city ORDER BY weather_time) AS gap_end FROM t)
SELECT city, gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS DOUBLE) AS gap_s
FROM g WHERE gap_end IS NOT NULL AND epoch(gap_end) - epoch(gap_start) > 900"""

FLIGHT_SESSIONS_SQL = f"""WITH {POSITIONS_CTE},
p AS (
  SELECT nullif(regexp_replace(flight, '^\\s+|\\s+$', '', 'g'), '') AS callsign, flight_time
  FROM positions WHERE flight_time IS NOT NULL
),
t AS (SELECT callsign, flight_time, count(*) AS k FROM p WHERE callsign IS NOT NULL GROUP BY ALL),
s AS (
  SELECT callsign, flight_time, k,
    CASE WHEN epoch(flight_time) - epoch(lag(flight_time) OVER w) <= 1800 THEN 0 ELSE 1 END AS starts
  FROM t WINDOW w AS (PARTITION BY callsign ORDER BY flight_time)
),
n AS (SELECT *, sum(starts) OVER (PARTITION BY callsign ORDER BY flight_time ROWS UNBOUNDED PRECEDING) AS session FROM s)
SELECT callsign AS flight, min(flight_time) AS session_start, max(flight_time) AS session_end, sum(k) AS positions
FROM n GROUP BY callsign, session"""

SHARED_CITY_STATIONS_SQL = """SELECT city, count(*) AS stations, list_sort(list(station_id)) AS station_ids
FROM stations GROUP BY city HAVING count(*) >= 2"""

SILENT_STATIONS_SQL = f"""WITH {READINGS_CTE}
SELECT station_id, city FROM stations s
WHERE NOT EXISTS (SELECT 1 FROM timed_readings r WHERE r.city = s.city AND r.weather_time IS NOT NULL)"""

NEAR_MISS_CITIES_SQL = f"""WITH {READINGS_CTE},
c AS (SELECT city, count(*) AS messages FROM readings WHERE city IS NOT NULL GROUP BY city)
SELECT c.city, min(s.city) AS station_city, any_value(c.messages) AS messages
FROM c JOIN stations s ON lower(trim(c.city, ' \t\n\r\x0b\x0c')) = lower(trim(s.city, ' \t\n\r\x0b\x0c'))
WHERE NOT EXISTS (SELECT 1 FROM stations x WHERE x.city = c.city)
GROUP BY c.city"""

NORMALIZE_RESPONSES_SQL = """WITH r AS (
  SELECT request_id, city, requested_at, body,
    status_code = 200 AND CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT' ELSE false END
      AND coalesce(json_type(body, '$.current_weather') = 'OBJECT', false) AS usable
  FROM api_responses
)
SELECT request_id, city, requested_at,
  json_extract_string(body, '$.current_weather.time') AS weather_time_raw,
  CASE WHEN json_type(body, '$.current_weather.temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
    THEN CAST(json_extract_string(body, '$.current_weather.temperature') AS DOUBLE) END AS temperature,
  CASE WHEN json_type(body, '$.current_weather.windspeed') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
    THEN CAST(json_extract_string(body, '$.current_weather.windspeed') AS DOUBLE) END AS wind_speed
FROM r WHERE usable"""

RESPONSE_STATUS_SUMMARY_SQL = f"""WITH n AS ({NORMALIZE_RESPONSES_SQL}),
u AS (SELECT request_id, count(*) AS k FROM n GROUP BY request_id),
a AS (SELECT city, status_code, request_id, count(*) AS copies FROM api_responses GROUP BY ALL)
SELECT a.city, a.status_code, sum(a.copies) AS responses, sum(CASE WHEN u.k IS NOT NULL THEN a.copies ELSE 0 END) AS usable
FROM a LEFT JOIN u USING (request_id) GROUP BY a.city, a.status_code"""

SNAPSHOT_QUALITY_REPORT_SQL = f"""WITH {POSITIONS_CTE},
per_line AS (
  SELECT line_no, receiver, ok, ac, flight_time,
    CASE WHEN ac IS NULL THEN 0 ELSE json_array_length(ac) END AS n_ac
  FROM timed_snap
),
per_pos AS (
  SELECT receiver, count(*) AS positions, count(*) FILTER (WHERE NOT {_valid('lat', 'lon')}) AS no_coordinates
  FROM positions GROUP BY receiver
)
SELECT l.receiver, count(*) AS lines, count(DISTINCT line_no) AS distinct_lines,
  count(*) FILTER (WHERE NOT ok) AS malformed,
  count(*) FILTER (WHERE ok AND n_ac = 0) AS no_aircraft,
  coalesce(any_value(pp.positions), 0) AS positions, coalesce(any_value(pp.no_coordinates), 0) AS no_coordinates,
  count(*) FILTER (WHERE ok AND flight_time IS NULL) AS bad_time
FROM per_line l LEFT JOIN per_pos pp USING (receiver) GROUP BY l.receiver"""

SNAPSHOT_TOTAL_MISMATCH_SQL = f"""WITH {POSITIONS_CTE}
SELECT line_no, receiver, total, CAST(CASE WHEN ac IS NULL THEN 0 ELSE json_array_length(ac) END AS INTEGER) AS aircraft
FROM snap WHERE ok AND (total IS NULL OR total <> CASE WHEN ac IS NULL THEN 0 ELSE json_array_length(ac) END)"""

WEATHER_QUALITY_REPORT_SQL = f"""WITH {READINGS_CTE}
SELECT partition, count(*) AS messages, count(*) FILTER (WHERE NOT ok) AS malformed,
  count(*) FILTER (WHERE ok AND city IS NULL) AS no_city,
  count(*) FILTER (WHERE ok AND weather_time IS NULL) AS bad_time,
  count(*) FILTER (WHERE ok AND temperature IS NULL) AS null_temperature,
  count(*) FILTER (WHERE ok AND wind_speed IS NULL) AS null_wind_speed,
  count(*) FILTER (WHERE delay_s > 1800) AS late
FROM delayed_readings GROUP BY partition"""

QUARANTINE_WEATHER_MESSAGES_SQL = f"""WITH {READINGS_CTE}
SELECT partition, "offset",
  CASE WHEN NOT ok THEN 'malformed' WHEN city IS NULL THEN 'no_city' ELSE 'bad_time' END AS reason, value
FROM timed_readings WHERE NOT ok OR city IS NULL OR weather_time IS NULL"""

QUARANTINE_SNAPSHOT_LINES_SQL = f"""WITH {POSITIONS_CTE}
SELECT line_no, receiver,
  CASE WHEN NOT ok THEN 'malformed' WHEN ac IS NULL THEN 'no_aircraft_list' ELSE 'bad_time' END AS reason, value
FROM timed_snap WHERE NOT ok OR ac IS NULL OR flight_time IS NULL"""

LATE_ROWS_PER_HOUR_SQL = f"""WITH {READINGS_CTE},{POSITIONS_CTE},
f AS (
  SELECT 'flight' AS feed, received_at AS arrival,
    CAST(epoch_us(received_at) // 1000000 - epoch_us(flight_time) // 1000000 AS DOUBLE) AS delay_s, 60 AS lim
  FROM timed_snap
  UNION ALL
  SELECT 'weather', "timestamp", delay_s, 1800 FROM delayed_readings
)
SELECT feed, make_timestamp((epoch_us(arrival) // 3600000000) * 3600000000) AS hour, count(*) AS rows,
  count(*) FILTER (WHERE delay_s > lim) AS late, count(*) FILTER (WHERE delay_s IS NULL) AS no_time
FROM f GROUP BY ALL"""

# --- streaming jobs: the final result they must reach ------------------------------

TOPIC_SCAN_SQL = 'SELECT topic, partition, "offset", "timestamp", value FROM weather_messages'

LINE_STREAM_SCAN_SQL = "SELECT line_no, receiver, received_at, value FROM snapshot_lines"

STREAM_BAND_JOIN_SQL = TIME_BAND_JOIN_SQL

_DELAY_LIMITED = f"""WITH {READINGS_CTE},{POSITIONS_CTE},
pairs AS (
  SELECT r.city, r.weather_time_raw, r.temperature, r.wind_speed, r.weather_time,
    l.flight, l.lat, l.lon, l.alt_baro, l.category, l.flight_time_raw, l.station_id, l.distance_km, l.flight_time,
    CAST(epoch_us(l.flight_time) // 1000000 - epoch_us(r.weather_time) // 1000000 AS DOUBLE) AS delta_t
  FROM delayed_readings r
  JOIN labelled l ON r.city = l.city
  WHERE r.delay_s IS NOT NULL AND r.delay_s <= 1800 AND l.flight_time IS NOT NULL
    AND epoch_us(l.received_at) // 1000000 - epoch_us(l.flight_time) // 1000000 <= 60
    AND epoch_us(l.flight_time) // 1000000 - epoch_us(r.weather_time) // 1000000 BETWEEN -1800 AND 60
)"""

ENRICH_FLIGHTS_STREAM_SQL = f"{_DELAY_LIMITED} {_ENRICHED_SELECT}"

ENRICHED_CITY_WINDOWS_SQL = f"""{_DELAY_LIMITED}
SELECT city, time_bucket(INTERVAL 10 MINUTE, flight_time) AS window_start, count(*) AS pairs,
  count(DISTINCT nullif(regexp_replace(flight, '^\\s+|\\s+$', '', 'g'), '')) AS flights,
  avg(wind_speed) AS avg_wind_speed, max(wind_speed) AS max_wind_speed
FROM pairs GROUP BY ALL"""

CITY_TRAFFIC_WINDOWS_SQL = f"""WITH {POSITIONS_CTE}
SELECT city, time_bucket(INTERVAL 10 MINUTE, flight_time) AS window_start, count(*) AS positions,
  count(DISTINCT nullif(regexp_replace(flight, '^\\s+|\\s+$', '', 'g'), '')) AS flights
FROM labelled WHERE city IS NOT NULL AND flight_time IS NOT NULL GROUP BY ALL"""

DEDUPE_READINGS_STREAM_SQL = f"""WITH {READINGS_CTE}
SELECT DISTINCT city, weather_time, temperature, wind_speed FROM timed_readings
WHERE city IS NOT NULL AND weather_time IS NOT NULL"""

LATEST_READING_PER_CITY_SQL = f"""WITH {READINGS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY weather_time DESC, "timestamp" DESC, partition DESC, "offset" DESC) AS rn
  FROM timed_readings WHERE city IS NOT NULL AND weather_time IS NOT NULL
)
SELECT city, weather_time, temperature, wind_speed, partition, "offset" FROM ranked WHERE rn = 1"""

LATEST_POSITION_PER_FLIGHT_SQL = f"""WITH {POSITIONS_CTE},
named AS (
  SELECT *, nullif(regexp_replace(flight, '^\\s+|\\s+$', '', 'g'), '') AS callsign FROM labelled
  WHERE {_valid('lat', 'lon')} AND flight_time IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY callsign ORDER BY flight_time DESC, line_no DESC, ac_index) AS rn
  FROM named WHERE callsign IS NOT NULL
)
SELECT callsign AS flight, flight_time, lat, lon, alt_baro, station_id, city FROM ranked WHERE rn = 1"""

POSITIONS_INGEST_SQL = f"""WITH {POSITIONS_CTE}
SELECT line_no, ac_index, receiver, flight, lat, lon, alt_baro, category, flight_time_raw, flight_time,
  station_id, city, distance_km FROM labelled"""

DUAL_FEED_INGEST_SQL = f"""WITH {READINGS_CTE},{POSITIONS_CTE}
SELECT 'weather' AS feed, partition, "offset", city, weather_time_raw, temperature, wind_speed,
  NULL::BIGINT AS line_no, NULL::INTEGER AS ac_index, NULL::VARCHAR AS receiver, NULL::VARCHAR AS flight,
  NULL::DOUBLE AS lat, NULL::DOUBLE AS lon, NULL::DOUBLE AS alt_baro, NULL::VARCHAR AS category, NULL::VARCHAR AS flight_time_raw
FROM readings
UNION ALL
SELECT 'flight', NULL, NULL, NULL, NULL, NULL, NULL, line_no, ac_index, receiver, flight, lat, lon, alt_baro, category, flight_time_raw
FROM positions"""

# --- remaining batch jobs ------------------------------------------------------------

_LEADING = """leading_sites AS (
  SELECT *, row_number() OVER (ORDER BY priority, station_id) AS site_rank FROM sites
  QUALIFY site_rank <= 3
)"""

SITE_DISTANCES_SQL = f"""WITH {POSITIONS_CTE}, {_LEADING}
SELECT p.line_no, p.ac_index, s.station_id,
  CASE WHEN {_valid('p.lat', 'p.lon')} THEN {_hav('p.lat', 'p.lon', 's.lat', 's.lon')} END AS distance_km
FROM positions p CROSS JOIN leading_sites s"""

PAIRWISE_SITE_LABEL_SQL = f"""WITH {POSITIONS_CTE}, {_LEADING},
d AS (
  SELECT p.rid, p.line_no, p.ac_index, {_valid('p.lat', 'p.lon')} AS ok,
    max(CASE WHEN s.site_rank = 3 THEN {_hav('p.lat', 'p.lon', 's.lat', 's.lon')} END) AS d1,
    max(CASE WHEN s.site_rank = 2 THEN {_hav('p.lat', 'p.lon', 's.lat', 's.lon')} END) AS d2,
    max(CASE WHEN s.site_rank = 1 THEN {_hav('p.lat', 'p.lon', 's.lat', 's.lon')} END) AS d3
  FROM positions p CROSS JOIN leading_sites s GROUP BY p.rid, p.line_no, p.ac_index, p.lat, p.lon
  HAVING count(*) = 3
),
pick AS (
  SELECT *, CASE WHEN d1 < d2 OR d1 < d3 THEN 3 WHEN d2 < d3 THEN 2 ELSE 1 END AS site_rank FROM d
)
SELECT pick.line_no, pick.ac_index, CASE WHEN ok THEN l.station_id END AS station_id, CASE WHEN ok THEN l.city END AS city
FROM pick JOIN leading_sites l USING (site_rank)"""

ENRICH_FLIGHTS_DEDUP_SQL = f"""WITH {READINGS_CTE},{POSITIONS_CTE},
kept_readings AS (
  SELECT * FROM timed_readings WHERE city IS NOT NULL AND weather_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city, weather_time, temperature, wind_speed ORDER BY partition, "offset") = 1
),
kept_positions AS (
  SELECT * FROM labelled QUALIFY row_number() OVER (PARTITION BY line_no, ac_index ORDER BY rid) = 1
),
pairs AS (
  SELECT r.city, r.weather_time_raw, r.temperature, r.wind_speed, r.weather_time,
    l.flight, l.lat, l.lon, l.alt_baro, l.category, l.flight_time_raw, l.station_id, l.distance_km, l.flight_time,
    CAST(epoch_us(l.flight_time) // 1000000 - epoch_us(r.weather_time) // 1000000 AS DOUBLE) AS delta_t
  FROM kept_readings r JOIN kept_positions l ON r.city = l.city
  WHERE l.flight_time IS NOT NULL
    AND epoch_us(l.flight_time) // 1000000 - epoch_us(r.weather_time) // 1000000 BETWEEN -1800 AND 60
)
{_ENRICHED_SELECT}"""

ENRICH_FLIGHTS_FROM_RESPONSES_SQL = f"""WITH {POSITIONS_CTE},
n AS ({NORMALIZE_RESPONSES_SQL}),
r AS (SELECT *, {_time('weather_time_raw')} AS weather_time FROM n)
SELECT r.request_id, r.city, r.weather_time, r.temperature, r.wind_speed, l.line_no, l.ac_index, l.flight,
  l.station_id, l.flight_time,
  CAST(epoch_us(l.flight_time) // 1000000 - epoch_us(r.weather_time) // 1000000 AS DOUBLE) AS delta_t
FROM r JOIN labelled l ON r.city = l.city
WHERE r.weather_time IS NOT NULL AND l.flight_time IS NOT NULL
  AND epoch_us(l.flight_time) // 1000000 - epoch_us(r.weather_time) // 1000000 BETWEEN -1800 AND 60"""

PARSE_SNAPSHOT_SQL = f"""WITH {POSITIONS_CTE}
SELECT line_no,
  CASE WHEN ac IS NOT NULL THEN list_transform(json_extract(ac, '$[*]'), lambda e: {{
    'flight': json_extract_string(e, '$.flight'), 'lat': {_num('e', 'lat')}, 'lon': {_num('e', 'lon')},
    'alt_baro': {_num('e', 'alt_baro')}, 'category': json_extract_string(e, '$.category')}}) END AS ac,
  CASE WHEN ok THEN json_extract_string(value, '$.ctime') END AS ctime,
  CASE WHEN ok THEN json_extract_string(value, '$.msg') END AS msg,
  now,
  CASE WHEN ok THEN {_num('value', 'ptime')} END AS ptime,
  total
FROM snap"""
