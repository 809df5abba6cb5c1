"""Reference SQL for the jobs that follow single aircraft, in the plainest form: see ``reference_sql``."""

from aerowx.plans.reference_sql import _hav, _num, _time, _valid, READINGS_CTE

_TRACKED_TEMPLATE = """
{name}_lines AS (
  SELECT DISTINCT line_no, receiver, value FROM {name}
  WHERE CASE WHEN json_valid(value) THEN json_type(value::JSON) = 'OBJECT' AND json_type(value, '$.ac') = 'ARRAY' ELSE false END
),
{name}_positions AS (
  SELECT line_no, CAST(u.i AS INTEGER) AS ac_index, receiver, {time} AS flight_time,
    lower(json_extract_string(u.e, '$.hex')) AS hex, json_extract_string(u.e, '$.flight') AS flight,
    {lat} AS lat, {lon} AS lon, {alt} AS alt_baro,
    coalesce(json_type(u.e, '$.alt_baro') = 'VARCHAR' AND json_extract_string(u.e, '$.alt_baro') = 'ground', false) AS on_ground
  FROM {name}_lines, unnest(json_extract(value, '$.ac[*]')) WITH ORDINALITY AS u(e, i)
)"""


def _tracked(name: str) -> str:
    clock = _time("json_extract_string(value, '$.now')")
    return _TRACKED_TEMPLATE.format(name=name, time=clock, lat=_num("u.e", "lat"), lon=_num("u.e", "lon"), alt=_num("u.e", "alt_baro"))


_NEAREST = f"""(
  SELECT {{column}} FROM stations s WHERE {_valid('s.lat', 's.lon')}
  ORDER BY {_hav('{lat}', '{lon}', 's.lat', 's.lon')}, priority, station_id LIMIT 1
)"""

_LANDINGS = f"""{_tracked('network_lines')},
known AS (
  SELECT * FROM network_lines_positions
  WHERE hex != '' AND flight_time IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
),
states AS (
  SELECT hex, flight_time, bool_or(on_ground) AS standing FROM known
  GROUP BY ALL HAVING bool_or(on_ground) OR count(alt_baro) > 0
),
stood AS (SELECT *, lag(standing) OVER (PARTITION BY hex ORDER BY flight_time) AS before FROM states),
touched AS (
  SELECT s.hex, s.flight_time AS landing_time, arg_min(k, (line_no, ac_index)) AS k
  FROM stood s JOIN known k ON k.hex = s.hex AND k.flight_time = s.flight_time AND k.on_ground
  WHERE standing AND NOT before GROUP BY ALL
),
landings AS (
  SELECT hex, landing_time, k.flight AS flight, {_NEAREST.format(column='station_id', lat='k.lat', lon='k.lon')} AS station_id,
    {_NEAREST.format(column='city', lat='k.lat', lon='k.lon')} AS city
  FROM touched
)"""

LANDING_WEATHER_LOG_SQL = f"""WITH {READINGS_CTE},{_LANDINGS},
ranked AS (
  SELECT l.*, r.weather_time, r.temperature, r.wind_speed,
    row_number() OVER (PARTITION BY hex, landing_time ORDER BY r.weather_time DESC, r.partition, r."offset") AS n
  FROM landings l LEFT JOIN timed_readings r
    ON r.city = l.city AND r.weather_time BETWEEN l.landing_time - INTERVAL 1800 SECOND AND l.landing_time
)
SELECT hex, landing_time, flight, station_id, city, weather_time, temperature, wind_speed FROM ranked WHERE n = 1"""

FLIGHT_LOG_SQL = f"""WITH {_LANDINGS},
legs AS (SELECT *, count(*) FILTER (standing) OVER (PARTITION BY hex ORDER BY flight_time) AS leg FROM states),
flown AS (
  SELECT hex, leg, min(flight_time) FILTER (NOT standing) AS first_airborne, max(flight_time) FILTER (NOT standing) AS last_airborne
  FROM legs GROUP BY ALL HAVING count(*) FILTER (NOT standing) >= 2
),
stands AS (SELECT hex, flight_time, arg_min(k, (line_no, ac_index)) AS k FROM known k WHERE on_ground GROUP BY ALL),
placed AS (
  SELECT hex, leg, flight_time, {_NEAREST.format(column='station_id', lat='k.lat', lon='k.lon')} AS station_id
  FROM stands JOIN legs USING (hex, flight_time)
),
names AS (
  SELECT hex, leg, nullif(regexp_replace(flight, '^\\s+|\\s+$', '', 'g'), '') AS callsign, count(*) AS n
  FROM known JOIN legs USING (hex, flight_time) WHERE NOT standing GROUP BY ALL
),
commonest AS (
  SELECT *, row_number() OVER (PARTITION BY hex, leg ORDER BY n DESC, callsign) AS place FROM names WHERE callsign IS NOT NULL
)
SELECT f.hex, first_airborne, last_airborne, c.callsign AS flight, a.flight_time AS takeoff_time, a.station_id AS from_station_id,
  b.flight_time AS landing_time, b.station_id AS to_station_id
FROM flown f LEFT JOIN placed a ON a.hex = f.hex AND a.leg = f.leg LEFT JOIN placed b ON b.hex = f.hex AND b.leg = f.leg + 1
LEFT JOIN commonest c ON c.hex = f.hex AND c.leg = f.leg AND c.place = 1"""

DESTINATION_HIT_RATE_SQL = f"""WITH {_LANDINGS},
bound AS (
  SELECT k.*, l.landing_time, l.city AS landed_at FROM known k ASOF JOIN landings l ON k.hex = l.hex AND k.flight_time < l.landing_time
  WHERE k.alt_baro IS NOT NULL
),
sorted AS (
  SELECT CAST(epoch(landing_time) - epoch(flight_time) AS BIGINT) // 600 * 10 AS minutes_left,
    CAST(coalesce({_NEAREST.format(column='city', lat='bound.lat', lon='bound.lon')} = landed_at, false) AS BIGINT) AS hit
  FROM bound
)
SELECT minutes_left, count(*) AS positions, sum(hit) AS hits, sum(hit) / count(*) AS hit_rate FROM sorted GROUP BY minutes_left"""

_BOTH_FEEDS = f"""{_tracked('snapshot_lines')},{_tracked('network_lines')},
seen AS (
  SELECT 0 AS feed, * FROM snapshot_lines_positions UNION ALL SELECT 1, * FROM network_lines_positions
)"""

DUPLICATE_CALLSIGN_CONFLICTS_SQL = f"""WITH {_BOTH_FEEDS},
named AS (
  SELECT row_number() OVER () AS id, epoch(flight_time) AS t, nullif(regexp_replace(flight, '^\\s+|\\s+$', '', 'g'), '') AS callsign, *
  FROM seen WHERE flight_time IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
),
pairs AS (
  SELECT a.callsign, a.flight_time AS t1, b.flight_time AS t2, a.hex AS h1, b.hex AS h2, {_hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS km
  FROM named a JOIN named b ON a.callsign = b.callsign AND a.id < b.id AND abs(a.t - b.t) <= 60
)
SELECT callsign AS flight, count(*) AS conflicts, min(least(t1, t2)) AS first_time, max(greatest(t1, t2)) AS last_time,
  max(km) AS max_distance_km, list_sort(list_filter(list_distinct(flatten(list([h1, h2]))), lambda h: h != '')) AS hexes
FROM pairs WHERE km > 500 GROUP BY callsign"""

MERGED_AIR_PICTURE_SQL = f"""WITH {_BOTH_FEEDS},
ranked AS (
  SELECT *, date_trunc('minute', flight_time) AS minute,
    row_number() OVER (PARTITION BY hex, date_trunc('minute', flight_time) ORDER BY flight_time DESC, feed, line_no, ac_index) AS n
  FROM seen WHERE hex != '' AND flight_time IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
),
counted AS (SELECT hex, minute, count(DISTINCT receiver) AS receivers FROM ranked GROUP BY ALL)
SELECT hex, minute, flight_time, flight, lat, lon, alt_baro, receivers FROM ranked JOIN counted USING (hex, minute) WHERE n = 1"""
