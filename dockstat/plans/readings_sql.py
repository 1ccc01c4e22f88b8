"""Reference DuckDB SQL for the reading-level, quality and dimension
reports, written directly from each report's definition (plain windows over
a station's whole history where the Spark plans split the work by day)."""

from ..sources.parse_sql import with_parsed

UTILIZATION = ("CAST(num_bikes_available AS DOUBLE) / "
      "NULLIF(CAST(num_bikes_available AS BIGINT) + num_docks_available, 0)")

READINGS_CTE = """
, R AS (
  SELECT station_id, last_reported, status_date, status_hour, num_bikes_available,
         num_docks_available, num_ebikes_available, num_bikes_disabled, num_docks_disabled,
         first_offset, message_count
  FROM (SELECT *, msg_offset AS first_offset,
               ROW_NUMBER() OVER (PARTITION BY station_id, last_reported
                                  ORDER BY appended_at, msg_offset) AS rn,
               COUNT(*) OVER (PARTITION BY station_id, last_reported) AS message_count
        FROM S WHERE station_id IS NOT NULL AND status_date IS NOT NULL)
  WHERE rn = 1)"""

DIMENSION_CTE = """
, DIM AS (
  SELECT station_id, name, lat, lon, capacity, appended_at AS updated_at, msg_offset
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id
                                     ORDER BY appended_at DESC, msg_offset DESC) AS rn
        FROM I WHERE station_id IS NOT NULL) WHERE rn = 1)"""

_DAILY = """
, D AS (SELECT weather_date, AVG(temperature) AS avg_temperature,
               MAX(precipitation) AS max_precipitation FROM W GROUP BY weather_date)"""

STATUS_POLL_DEDUP_SQL = with_parsed(READINGS_CTE + "\nSELECT * FROM R")

WEATHER_READINGS_DEDUP_SQL = with_parsed("""
SELECT timestamp, weather_date, weather_hour, temperature, wind_speed, precipitation,
       cloudiness, message_count
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY timestamp
                                   ORDER BY appended_at DESC, msg_offset DESC) AS rn,
             COUNT(*) OVER (PARTITION BY timestamp) AS message_count
      FROM W WHERE weather_date IS NOT NULL) WHERE rn = 1""")

STATION_DAILY_PROFILE_SQL = with_parsed(f"""
SELECT station_id, status_date, COUNT(*) AS messages,
       COUNT(DISTINCT last_reported) AS readings, AVG({UTILIZATION}) AS avg_utilization,
       MIN(num_bikes_available) AS min_bikes, MAX(num_bikes_available) AS max_bikes,
       MIN(last_updated) AS first_update, MAX(last_updated) AS last_update
FROM S WHERE station_id IS NOT NULL AND status_date IS NOT NULL
GROUP BY station_id, status_date""")

STATION_HOURLY_UTILIZATION_PROFILE_SQL = with_parsed(READINGS_CTE + f"""
SELECT station_id, status_hour, COUNT(*) AS readings, AVG({UTILIZATION}) AS avg_utilization
FROM R GROUP BY station_id, status_hour""")

SYSTEM_DAILY_LATEST_TOTALS_SQL = with_parsed("""
, L AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (
          PARTITION BY station_id, status_date
          ORDER BY last_reported DESC NULLS LAST, msg_offset DESC) AS rn FROM S) WHERE rn = 1)
SELECT status_date, COUNT(*) AS stations,
       CAST(SUM(num_bikes_available) AS BIGINT) AS total_bikes,
       CAST(SUM(num_docks_available) AS BIGINT) AS total_docks,
       CAST(SUM(num_bikes_available) AS DOUBLE)
         / NULLIF(SUM(num_bikes_available) + SUM(num_docks_available), 0) AS system_utilization
FROM L WHERE station_id IS NOT NULL AND status_date IS NOT NULL GROUP BY status_date""")

STATION_NET_FLOW_HOURLY_SQL = with_parsed(READINGS_CTE + """
SELECT station_id, status_date, status_hour, COUNT(*) AS changes,
       CAST(SUM(CASE WHEN change > 0 THEN change ELSE 0 END) AS BIGINT) AS bikes_returned,
       CAST(SUM(CASE WHEN change < 0 THEN -change ELSE 0 END) AS BIGINT) AS bikes_taken
FROM (SELECT *, num_bikes_available - LAG(num_bikes_available) OVER (
                  PARTITION BY station_id ORDER BY last_reported) AS change
      FROM R WHERE num_bikes_available IS NOT NULL)
WHERE change IS NOT NULL
GROUP BY station_id, status_date, status_hour""")

EMPTY_STATION_EPISODES_SQL = with_parsed(READINGS_CTE + """
, Q AS (SELECT station_id, last_reported, num_bikes_available = 0 AS is_empty,
               ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY last_reported) AS pos
        FROM R WHERE num_bikes_available IS NOT NULL),
G AS (SELECT *, pos - ROW_NUMBER() OVER (PARTITION BY station_id, is_empty
                                         ORDER BY last_reported) AS grp FROM Q),
E AS (SELECT station_id, MIN(last_reported) AS s, MAX(pos) AS last_pos, COUNT(*) AS readings
      FROM G WHERE is_empty GROUP BY station_id, grp)
SELECT E.station_id, to_timestamp(E.s) AS started, to_timestamp(Q.last_reported) AS ended,
       E.readings
FROM E LEFT JOIN Q ON Q.station_id = E.station_id AND Q.pos = E.last_pos + 1""")

EMPTY_FULL_STATION_SHARE_SQL = with_parsed(READINGS_CTE + """
SELECT station_id, status_date, COUNT(*) AS readings,
       AVG(CASE WHEN num_bikes_available = 0 THEN 1.0 ELSE 0.0 END) AS empty_share,
       AVG(CASE WHEN num_docks_available = 0 THEN 1.0 ELSE 0.0 END) AS full_share
FROM R WHERE num_bikes_available IS NOT NULL AND num_docks_available IS NOT NULL
GROUP BY station_id, status_date""")

DISABLED_EQUIPMENT_DAILY_SQL = with_parsed(READINGS_CTE + """
SELECT station_id, status_date, COUNT(*) AS readings,
       COUNT(*) FILTER (WHERE num_bikes_disabled > 0 OR num_docks_disabled > 0)
         AS readings_with_disabled,
       MAX(num_bikes_disabled) AS max_bikes_disabled, MAX(num_docks_disabled) AS max_docks_disabled
FROM R GROUP BY station_id, status_date""")

EBIKE_SHARE_BY_HOUR_SQL = with_parsed(READINGS_CTE + """
SELECT status_date, status_hour, COUNT(*) AS readings,
       CAST(SUM(num_bikes_available) AS BIGINT) AS bikes,
       CAST(SUM(num_ebikes_available) AS BIGINT) AS ebikes,
       CAST(SUM(num_ebikes_available) AS DOUBLE) / NULLIF(SUM(num_bikes_available), 0)
         AS ebike_share
FROM R WHERE num_bikes_available IS NOT NULL AND num_ebikes_available IS NOT NULL
GROUP BY status_date, status_hour""")

UTILIZATION_BY_AREA_SQL = with_parsed(READINGS_CTE + DIMENSION_CTE + f"""
SELECT CAST(floor(CAST(DIM.lat AS DOUBLE) * 100) AS INTEGER) AS cell_lat,
       CAST(floor(CAST(DIM.lon AS DOUBLE) * 100) AS INTEGER) AS cell_lon,
       R.status_date, COUNT(DISTINCT R.station_id) AS stations, COUNT(*) AS readings,
       AVG({UTILIZATION}) AS avg_utilization
FROM R JOIN DIM ON R.station_id = DIM.station_id
WHERE DIM.lat IS NOT NULL AND DIM.lon IS NOT NULL AND {UTILIZATION} IS NOT NULL
GROUP BY 1, 2, 3""")

UTILIZATION_BY_WEATHER_BAND_SQL = with_parsed(READINGS_CTE + _DAILY + f"""
SELECT CAST(floor(D.avg_temperature / 5) * 5 AS INTEGER) AS band,
       COALESCE(D.max_precipitation > 0, false) AS is_wet,
       COUNT(*) AS readings, AVG({UTILIZATION}) AS avg_utilization,
       COUNT(DISTINCT station_id) AS stations
FROM R JOIN D ON R.status_date = D.weather_date
WHERE {UTILIZATION} IS NOT NULL AND D.avg_temperature IS NOT NULL
GROUP BY 1, 2""")

DUPLICATE_MESSAGE_REPORT_SQL = """
SELECT source, COUNT(*) AS row_count, COUNT(DISTINCT msg_offset) AS messages,
       COUNT(DISTINCT msg_offset) FILTER (WHERE msg_value IS NULL) AS null_values,
       COUNT(DISTINCT msg_value) AS distinct_values
FROM (SELECT 'status_log' AS source, msg_offset, msg_value FROM status_log
      UNION ALL SELECT 'info_log', msg_offset, msg_value FROM info_log
      UNION ALL SELECT 'weather_log', msg_offset, msg_value FROM weather_log)
GROUP BY source"""

MESSAGE_VOLUME_BY_HOUR_SQL = """
SELECT source, arrival_hour, COUNT(*) AS messages, CAST(SUM(b) AS BIGINT) AS value_bytes
FROM (SELECT DISTINCT source, msg_offset,
             date_trunc('hour', appended_at) AS arrival_hour,
             COALESCE(octet_length(msg_value), 0) AS b
      FROM (SELECT 'status_log' AS source, * FROM status_log
            UNION ALL SELECT 'info_log', * FROM info_log
            UNION ALL SELECT 'weather_log', * FROM weather_log))
GROUP BY source, arrival_hour"""

LATE_STATUS_AUDIT_SQL = with_parsed("""
SELECT msg_offset, station_id, to_timestamp(last_reported) AS reported_at,
       appended_at AS arrived_at,
       (epoch_us(appended_at) - last_reported * 1000000) / 1e6 AS lag_seconds
FROM S
WHERE last_reported IS NOT NULL AND last_reported < 100000000000
  AND ((epoch_us(appended_at) - last_reported * 1000000) / 1e6 > 3600
       OR (epoch_us(appended_at) - last_reported * 1000000) / 1e6 < -60)""")

ORPHAN_STATUS_STATIONS_SQL = with_parsed("""
SELECT station_id, COUNT(*) AS messages, MIN(last_updated) AS first_update,
       MAX(last_updated) AS last_update
FROM S WHERE station_id IS NOT NULL
  AND station_id NOT IN (SELECT station_id FROM I WHERE station_id IS NOT NULL)
GROUP BY station_id""")

STATIONS_WITHOUT_STATUS_SQL = with_parsed(DIMENSION_CTE + """
SELECT c.station_id, DIM.name, DIM.capacity, c.info_messages
FROM (SELECT station_id, COUNT(*) AS info_messages FROM I
      WHERE station_id IS NOT NULL
        AND station_id NOT IN (SELECT station_id FROM S WHERE station_id IS NOT NULL)
      GROUP BY station_id) c JOIN DIM ON c.station_id = DIM.station_id""")

STALE_STATIONS_SQL = with_parsed("""
, T AS (SELECT MAX(appended_at) AS t FROM status_log),
M AS (SELECT station_id, MAX(CASE WHEN last_reported < 100000000000 THEN last_reported END) AS m
      FROM S WHERE station_id IS NOT NULL GROUP BY station_id)
SELECT station_id, to_timestamp(m) AS last_seen,
       (epoch_us(t) - m * 1000000) / 3.6e9 AS hours_since
FROM M, T
WHERE m IS NULL OR (epoch_us(t) - m * 1000000) / 3.6e9 > 24""")

CAPACITY_MISMATCH_REPORT_SQL = with_parsed(DIMENSION_CTE + """
SELECT S.station_id, status_date, COUNT(*) AS compared,
       COUNT(*) FILTER (WHERE d <> 0) AS mismatched,
       CAST(MAX(abs(d)) AS INTEGER) AS max_abs_difference
FROM (SELECT S.*, CAST(num_bikes_available AS BIGINT) + num_bikes_disabled
                  + num_docks_available + num_docks_disabled - DIM.capacity AS d
      FROM S JOIN DIM ON S.station_id = DIM.station_id
      WHERE DIM.capacity IS NOT NULL AND S.status_date IS NOT NULL
        AND num_bikes_available IS NOT NULL AND num_bikes_disabled IS NOT NULL
        AND num_docks_available IS NOT NULL AND num_docks_disabled IS NOT NULL) S
GROUP BY S.station_id, status_date HAVING COUNT(*) FILTER (WHERE d <> 0) > 0""")

TOP_STATIONS_BY_REPORTS_SQL = with_parsed("""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY messages DESC, station_id) AS INTEGER) AS station_rank,
       station_id, messages
FROM (SELECT station_id, COUNT(*) AS messages FROM S WHERE station_id IS NOT NULL
      GROUP BY station_id)
ORDER BY messages DESC, station_id LIMIT 20""")

STATION_INFO_HISTORY_SQL = with_parsed("""
, M AS (SELECT *, LAG(name) OVER w AS pn, LAG(lat) OVER w AS pla, LAG(lon) OVER w AS plo,
               LAG(capacity) OVER w AS pc, ROW_NUMBER() OVER w AS rn
        FROM I WHERE station_id IS NOT NULL
        WINDOW w AS (PARTITION BY station_id ORDER BY appended_at, msg_offset)),
V AS (SELECT * FROM M
      WHERE rn = 1 OR name IS DISTINCT FROM pn OR lat IS DISTINCT FROM pla
         OR lon IS DISTINCT FROM plo OR capacity IS DISTINCT FROM pc)
SELECT station_id, name, lat, lon, capacity, appended_at AS valid_from,
       LEAD(appended_at) OVER (PARTITION BY station_id ORDER BY appended_at, msg_offset)
         AS valid_to,
       LEAD(appended_at) OVER (PARTITION BY station_id ORDER BY appended_at, msg_offset)
         IS NULL AS is_current
FROM V""")

APPROX_ACTIVE_STATIONS_EXACT_SQL = with_parsed("""
SELECT status_date, status_hour, COUNT(DISTINCT station_id) AS approx_active_stations
FROM S WHERE station_id IS NOT NULL GROUP BY status_date, status_hour""")

STATION_DIMENSION_UPSERT_SQL = with_parsed(DIMENSION_CTE + """
SELECT station_id, name, lat, lon, capacity, updated_at, msg_offset FROM DIM""")

WEEKDAY_HOUR_UTILIZATION_SQL = with_parsed(READINGS_CTE + f"""
SELECT CAST(dayofweek(t) + 1 AS INTEGER) AS day_of_week, CAST(hour(t) AS INTEGER) AS hour_of_day,
       COUNT(*) AS readings, COUNT(DISTINCT station_id) AS stations, AVG(u) AS avg_utilization
FROM (SELECT station_id, {UTILIZATION} AS u,
             TIMESTAMP '1970-01-01' + (last_reported - 14400) * INTERVAL 1 SECOND AS t FROM R)
WHERE u IS NOT NULL GROUP BY 1, 2""")

STATION_SERVICE_DAILY_SQL = with_parsed("""
SELECT station_id, status_date, COUNT(*) AS messages, COUNT(is_renting) AS renting_known,
       AVG(CASE WHEN is_installed IS NOT NULL THEN (is_installed = 0)::DOUBLE END)
         AS not_installed_share,
       AVG(CASE WHEN is_renting IS NOT NULL THEN (is_renting = 0)::DOUBLE END)
         AS not_renting_share,
       AVG(CASE WHEN is_returning IS NOT NULL THEN (is_returning = 0)::DOUBLE END)
         AS not_returning_share
FROM S WHERE station_id IS NOT NULL AND status_date IS NOT NULL
GROUP BY station_id, status_date""")

EMPTY_FULL_MINUTES_DAILY_SQL = with_parsed(READINGS_CTE + """
SELECT station_id, status_date, COUNT(*) AS readings, SUM(m) AS observed_minutes,
       SUM(CASE WHEN num_bikes_available = 0 THEN m ELSE 0.0 END) AS empty_minutes,
       SUM(CASE WHEN num_docks_available = 0 THEN m ELSE 0.0 END) AS full_minutes
FROM (SELECT *, (LEAD(last_reported) OVER (PARTITION BY station_id ORDER BY last_reported)
                 - last_reported) / 60.0 AS m
      FROM R WHERE num_bikes_available IS NOT NULL AND num_docks_available IS NOT NULL)
WHERE m IS NOT NULL
GROUP BY station_id, status_date""")

_STATION_FEEDS = "('station_status', 'station_information')"

FEED_RESPONSE_HEALTH_SQL = f"""
WITH R AS (
  SELECT feed, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, http_status, body,
         feed IN {_STATION_FEEDS} AS is_station,
         COALESCE(json_valid(body), false) AND rtrim(body) LIKE '%}}' AS valid
  FROM feed_responses),
O AS (SELECT *, CASE WHEN valid THEN json_type(body) = 'OBJECT' ELSE false END AS obj FROM R),
U AS (
  SELECT *, http_status = 200 AND obj AND COALESCE(CASE
              WHEN is_station THEN json_type(body, '$.data.stations') = 'ARRAY'
              ELSE json_type(body, '$.current_weather') = 'OBJECT' END, false) AS usable
  FROM O),
N AS (SELECT *, CASE WHEN usable AND is_station THEN json_array_length(body, '$.data.stations')
                     WHEN usable THEN 1 END AS n FROM U)
SELECT feed, fetch_date, COUNT(*) AS responses,
       COUNT(*) FILTER (WHERE http_status <> 200) AS failed,
       COUNT(*) FILTER (WHERE http_status = 200 AND NOT usable) AS unusable,
       COUNT(*) FILTER (WHERE usable AND is_station AND n = 0) AS empty,
       CAST(COALESCE(SUM(n), 0) AS BIGINT) AS records
FROM N GROUP BY feed, fetch_date"""

REPUBLISH_CLEAN_STATUS_SQL = with_parsed("""
SELECT msg_offset,
       encode(CAST(to_json(struct_pack(
         station_id := station_id, num_docks_available := num_docks_available,
         num_ebikes_available := num_ebikes_available,
         num_bikes_available := num_bikes_available, num_bikes_disabled := num_bikes_disabled,
         is_renting := is_renting, num_docks_disabled := num_docks_disabled,
         eightd_has_available_keys := eightd_has_available_keys,
         last_reported := last_reported, is_installed := is_installed,
         is_returning := is_returning)) AS VARCHAR)) AS msg_value
FROM S WHERE station_id IS NOT NULL AND status_date IS NOT NULL""")

STATION_REBALANCING_CANDIDATES_SQL = with_parsed(READINGS_CTE + DIMENSION_CTE + """
, H AS (
  SELECT R.station_id, R.status_date, R.status_hour, R.num_bikes_available AS bikes,
         R.num_docks_available AS docks,
         CAST(floor(CAST(DIM.lat AS DOUBLE) * 100) AS INTEGER) AS cell_lat,
         CAST(floor(CAST(DIM.lon AS DOUBLE) * 100) AS INTEGER) AS cell_lon
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id, status_date, status_hour
                                     ORDER BY last_reported DESC) AS rn
        FROM R WHERE num_bikes_available IS NOT NULL AND num_docks_available IS NOT NULL) R
  JOIN DIM ON R.station_id = DIM.station_id
  WHERE rn = 1 AND DIM.lat IS NOT NULL AND DIM.lon IS NOT NULL)
SELECT e.station_id, e.status_date, e.status_hour, 'empty' AS kind, e.cell_lat, e.cell_lon,
       COUNT(*) AS donors, CAST(SUM(d.bikes) AS BIGINT) AS spare
FROM H e JOIN H d ON d.cell_lat = e.cell_lat AND d.cell_lon = e.cell_lon
     AND d.status_date = e.status_date AND d.status_hour = e.status_hour AND d.bikes >= 3
WHERE e.bikes = 0
GROUP BY ALL
UNION ALL
SELECT f.station_id, f.status_date, f.status_hour, 'full', f.cell_lat, f.cell_lon,
       COUNT(*), CAST(SUM(d.docks) AS BIGINT)
FROM H f JOIN H d ON d.cell_lat = f.cell_lat AND d.cell_lon = f.cell_lon
     AND d.status_date = f.status_date AND d.status_hour = f.status_hour AND d.docks >= 3
WHERE f.docks = 0
GROUP BY ALL""")

WEATHER_EFFECT_ON_RENTALS_SQL = f"""
WITH H AS (SELECT weather_date, weather_hour, AVG(CAST(temperature AS DOUBLE)) AS degrees, MAX(precipitation) AS rain
           FROM ({WEATHER_READINGS_DEDUP_SQL}) GROUP BY weather_date, weather_hour),
F AS (SELECT *, CAST(status_date AS TIMESTAMP) + (status_hour - 4) * INTERVAL 1 HOUR AS clock
      FROM ({STATION_NET_FLOW_HOURLY_SQL})),
J AS (SELECT * FROM F JOIN H ON weather_date = CAST(clock AS DATE) AND weather_hour = hour(clock)
      WHERE degrees IS NOT NULL),
E AS (SELECT station_id, status_hour, AVG(bikes_taken) AS usual FROM J GROUP BY station_id, status_hour)
SELECT CAST(floor(degrees / 5) * 5 AS INTEGER) AS band, COALESCE(rain > 0, false) AS is_wet, COUNT(*) AS station_hours,
       CAST(SUM(bikes_taken) AS BIGINT) AS bikes_taken, SUM(usual) AS expected_bikes,
       SUM(bikes_taken) / NULLIF(SUM(usual), 0) AS demand_index
FROM J JOIN E USING (station_id, status_hour) GROUP BY 1, 2"""

NIGHTLY_REPORT_REVISIONS_SQL = with_parsed(READINGS_CTE + f"""
, A AS (SELECT R.*, CAST(S.appended_at AS DATE) AS run_date FROM R JOIN S ON S.msg_offset = R.first_offset),
N AS (SELECT status_date, run_date, COUNT(*) AS new_readings FROM A GROUP BY status_date, run_date)
SELECT N.status_date, N.run_date, N.new_readings, COUNT(*) AS readings, COUNT(DISTINCT station_id) AS active_stations,
       AVG({UTILIZATION}) AS avg_utilization
FROM N JOIN A ON A.status_date = N.status_date AND A.run_date <= N.run_date
GROUP BY N.status_date, N.run_date, N.new_readings""")
