"""Reference DuckDB SQL for the analytics reports, written in the literal
join-then-aggregate form (status paired with every weather message of its
date), so that tests check the pre-aggregated Spark plans against it."""

from ..sources.parse_sql import with_parsed

_U = ("CAST(num_bikes_available AS DOUBLE) / "
      "NULLIF(CAST(num_bikes_available AS BIGINT) + num_docks_available, 0)")

PARSE_STATUS_MESSAGES_SQL = with_parsed("""
SELECT msg_offset, station_id, num_docks_available, num_ebikes_available, num_bikes_available,
       num_bikes_disabled, is_renting, num_docks_disabled, eightd_has_available_keys,
       last_reported, is_installed, is_returning, last_updated, status_hour, status_date
FROM S""")

PARSE_WEATHER_MESSAGES_SQL = with_parsed("""
SELECT msg_offset, location_name, timestamp, longitude, latitude, cloudiness, precipitation,
       wind_speed, temperature, weather_hour, weather_date
FROM W""")

PARSE_STATION_INFO_MESSAGES_SQL = with_parsed("""
SELECT msg_offset, appended_at, station_id, name, lat, lon, capacity FROM I""")

HOURLY_USAGE_SUMMARY_SQL = with_parsed("""
SELECT status_hour, status_date,
       COUNT(DISTINCT station_id) AS active_stations,
       CAST(SUM(num_bikes_available) AS BIGINT) AS total_bikes_available,
       CAST(SUM(num_docks_available) AS BIGINT) AS total_docks_available,
       AVG(temperature) AS avg_temperature,
       AVG(wind_speed) AS avg_wind_speed
FROM S JOIN W ON S.status_date = W.weather_date
GROUP BY status_hour, status_date
ORDER BY status_date, status_hour""")

HOURLY_USAGE_NO_FANOUT_SQL = with_parsed("""
, D AS (SELECT weather_date, AVG(temperature) AS t, AVG(wind_speed) AS w
        FROM W WHERE weather_date IS NOT NULL GROUP BY weather_date)
SELECT status_hour, status_date,
       COUNT(DISTINCT station_id) AS active_stations,
       CAST(SUM(num_bikes_available) AS BIGINT) AS total_bikes_available,
       CAST(SUM(num_docks_available) AS BIGINT) AS total_docks_available,
       ANY_VALUE(t) AS avg_temperature, ANY_VALUE(w) AS avg_wind_speed
FROM S JOIN D ON S.status_date = D.weather_date
GROUP BY status_hour, status_date
ORDER BY status_date, status_hour""")

HOURLY_USAGE_LOCAL_TIME_SQL = with_parsed("""
SELECT status_hour, status_date,
       COUNT(DISTINCT station_id) AS active_stations,
       CAST(SUM(num_bikes_available) AS BIGINT) AS total_bikes_available,
       CAST(SUM(num_docks_available) AS BIGINT) AS total_docks_available,
       AVG(temperature) AS avg_temperature,
       AVG(wind_speed) AS avg_wind_speed
FROM (SELECT station_id, num_bikes_available, num_docks_available,
             CAST(hour(TIMESTAMP '1970-01-01' + (last_reported - 14400) * INTERVAL 1 SECOND)
                  AS INTEGER) AS status_hour,
             CAST(TIMESTAMP '1970-01-01' + (last_reported - 14400) * INTERVAL 1 SECOND AS DATE)
                  AS status_date
      FROM S WHERE last_reported < 100000000000) L
JOIN W ON L.status_date = W.weather_date
GROUP BY status_hour, status_date
ORDER BY status_date, status_hour""")

SYSTEM_UTILIZATION_SQL = with_parsed(f"""
SELECT AVG(u) AS avg_utilization_rate, MAX(u) AS max_utilization_rate,
       MIN(u) AS min_utilization_rate, AVG(temperature) AS avg_temperature,
       AVG(wind_speed) AS avg_wind_speed, AVG(cloudiness) AS avg_cloudiness
FROM (SELECT {_U} AS u, temperature, wind_speed, cloudiness
      FROM S JOIN W ON S.status_date = W.weather_date)""")

SYSTEM_UTILIZATION_NO_FANOUT_SQL = with_parsed(f"""
SELECT * FROM
 (SELECT AVG(u) AS avg_utilization_rate, MAX(u) AS max_utilization_rate,
         MIN(u) AS min_utilization_rate
  FROM (SELECT {_U} AS u FROM S
        WHERE status_date IN (SELECT weather_date FROM W WHERE weather_date IS NOT NULL))),
 (SELECT AVG(temperature) AS avg_temperature, AVG(wind_speed) AS avg_wind_speed,
         AVG(cloudiness) AS avg_cloudiness
  FROM W WHERE weather_date IN (SELECT status_date FROM S WHERE status_date IS NOT NULL))""")

STATION_WEATHER_DETAIL_SQL = with_parsed(f"""
SELECT DISTINCT S.station_id, I.name AS station_name, I.lat AS latitude, I.lon AS longitude,
       I.capacity, S.num_bikes_available AS available_bikes,
       S.num_docks_available AS docks_available, {_U} AS utilization_rate,
       S.last_updated, W.temperature, W.wind_speed, W.cloudiness
FROM S JOIN I ON S.station_id = I.station_id
       JOIN W ON S.status_date = W.weather_date""")

DAILY_WEATHER_SQL = with_parsed("""
SELECT weather_date, AVG(temperature) AS avg_temperature, AVG(wind_speed) AS avg_wind_speed,
       AVG(cloudiness) AS avg_cloudiness, MAX(precipitation) AS max_precipitation
FROM W GROUP BY weather_date""")

_LATEST = """
L AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id, status_date
                                     ORDER BY last_reported DESC NULLS LAST,
                                              msg_offset DESC) AS rn FROM S) WHERE rn = 1)"""

LATEST_STATUS_PER_DAY_SQL = with_parsed(f"""
, {_LATEST}
SELECT msg_offset, station_id, num_docks_available, num_ebikes_available, num_bikes_available,
       num_bikes_disabled, is_renting, num_docks_disabled, eightd_has_available_keys,
       last_reported, is_installed, is_returning, last_updated, status_hour, status_date
FROM L""")

_SNAPSHOT = f"""
, {_LATEST},
D AS (SELECT weather_date, AVG(temperature) AS avg_temperature,
             AVG(wind_speed) AS avg_wind_speed, AVG(cloudiness) AS avg_cloudiness
      FROM W GROUP BY weather_date),
SNAP AS (
SELECT L.station_id, I.name AS station_name, I.lat AS latitude, I.lon AS longitude,
       I.capacity, L.num_bikes_available AS available_bikes,
       L.num_docks_available AS docks_available,
       CAST(L.num_bikes_available AS DOUBLE) /
           NULLIF(CAST(L.num_bikes_available AS BIGINT) + L.num_docks_available, 0)
           AS utilization_rate,
       L.last_updated, L.status_date, D.avg_temperature AS temperature,
       D.avg_wind_speed AS wind_speed, D.avg_cloudiness AS cloudiness,
       L.status_hour AS hour_of_day, I.msg_offset AS info_offset
FROM L JOIN I ON L.station_id = I.station_id JOIN D ON L.status_date = D.weather_date)"""

DAILY_STATION_SNAPSHOT_SQL = with_parsed(f"""{_SNAPSHOT}
SELECT * EXCLUDE (info_offset) FROM SNAP""")

DAILY_UTILIZATION_SUMMARY_SQL = with_parsed(f"""{_SNAPSHOT}
SELECT status_date,
       AVG(utilization_rate) AS average_docking_station_utilisation,
       MAX(utilization_rate) AS max_docking_station_utilisation,
       MIN(utilization_rate) AS min_docking_station_utilisation,
       STDDEV_SAMP(utilization_rate) AS std_dev_docking_station_utilisation
FROM SNAP GROUP BY status_date""")

WEATHER_GAP_DAYS_SQL = with_parsed("""
SELECT status_date, COUNT(*) AS status_messages FROM S
WHERE status_date IS NOT NULL
  AND status_date NOT IN (SELECT weather_date FROM W WHERE weather_date IS NOT NULL)
GROUP BY status_date""")

HOURLY_USAGE_WITH_HOURLY_WEATHER_SQL = with_parsed("""
, WR AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY timestamp
                                 ORDER BY appended_at DESC, msg_offset DESC) AS rn
                        FROM W WHERE weather_date IS NOT NULL) WHERE rn = 1),
H AS (SELECT weather_date, weather_hour, AVG(temperature) AS t, AVG(wind_speed) AS w,
             COUNT(*) AS n FROM WR GROUP BY weather_date, weather_hour),
L AS (SELECT station_id, num_bikes_available, num_docks_available,
             CAST(hour(TIMESTAMP '1970-01-01' + (last_reported - 14400) * INTERVAL 1 SECOND)
                  AS INTEGER) AS status_hour,
             CAST(TIMESTAMP '1970-01-01' + (last_reported - 14400) * INTERVAL 1 SECOND AS DATE)
                  AS status_date
      FROM S WHERE last_reported < 100000000000)
SELECT L.status_date, L.status_hour, COUNT(DISTINCT station_id) AS active_stations,
       CAST(SUM(num_bikes_available) AS BIGINT) AS total_bikes_available,
       CAST(SUM(num_docks_available) AS BIGINT) AS total_docks_available,
       ANY_VALUE(t) AS avg_temperature, ANY_VALUE(w) AS avg_wind_speed,
       ANY_VALUE(n) AS weather_readings
FROM L JOIN H ON L.status_date = H.weather_date AND L.status_hour = H.weather_hour
GROUP BY L.status_date, L.status_hour
ORDER BY L.status_date, L.status_hour""")
