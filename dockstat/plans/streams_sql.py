"""Reference DuckDB SQL for the final results of the streaming reports, as
batch statements over the whole logs."""

from ..sources.parse_sql import with_parsed

STREAMING_HOURLY_STATION_COUNTS_SQL = with_parsed("""
SELECT status_date, status_hour, COUNT(*) AS messages,
       COUNT(DISTINCT station_id) AS active_stations,
       CAST(SUM(num_bikes_available) AS BIGINT) AS total_bikes_available,
       CAST(SUM(num_docks_available) AS BIGINT) AS total_docks_available
FROM S WHERE status_date IS NOT NULL GROUP BY status_date, status_hour""")

STREAMING_LATEST_STATION_STATE_SQL = with_parsed("""
SELECT station_id, last_reported, num_bikes_available, num_docks_available,
       CAST(num_bikes_available AS DOUBLE)
         / NULLIF(CAST(num_bikes_available AS BIGINT) + num_docks_available, 0) AS utilization_rate,
       msg_offset
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id
        ORDER BY last_reported DESC NULLS LAST, msg_offset DESC) AS rn
      FROM S WHERE station_id IS NOT NULL) WHERE rn = 1""")


def _number(path: str, sql_type: str) -> str:
    return (f"CASE WHEN json_type(body, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(json_extract_string(body, '{path}') AS {sql_type}) END")


WEATHER_FEED_INGEST_STREAM_SQL = f"""
WITH V AS (
  SELECT response_id, body FROM feed_responses
  WHERE feed = 'weather' AND http_status = 200
    AND CASE WHEN COALESCE(json_valid(body), false) AND rtrim(body) LIKE '%}}'
             THEN json_type(body) = 'OBJECT'
                  AND json_type(body, '$.current_weather') = 'OBJECT' ELSE false END)
SELECT response_id, 'Port Aldwin' AS location_name,
       CASE WHEN json_type(body, '$.current_weather.time') = 'VARCHAR'
            THEN json_extract_string(body, '$.current_weather.time') END AS timestamp,
       {_number('$.longitude', 'FLOAT')} AS longitude,
       {_number('$.latitude', 'FLOAT')} AS latitude,
       CASE WHEN COALESCE(json_array_length(body, '$.hourly.cloudcover'), 0) > 0
            THEN CASE WHEN json_type(body, '$.hourly.cloudcover[0]') IN ('BIGINT', 'UBIGINT')
                      THEN TRY_CAST(json_extract_string(body, '$.hourly.cloudcover[0]')
                                    AS INTEGER) END END AS cloudiness,
       CASE WHEN COALESCE(json_array_length(body, '$.hourly.precipitation'), 0) > 0
            THEN {_number('$.hourly.precipitation[0]', 'FLOAT')}
            ELSE CAST(0 AS FLOAT) END AS precipitation,
       {_number('$.current_weather.windspeed', 'FLOAT')} AS wind_speed,
       {_number('$.current_weather.temperature', 'FLOAT')} AS temperature
FROM V"""

STATION_OUTAGES_SQL = with_parsed("""
, O AS (SELECT DISTINCT station_id, last_reported FROM S
        WHERE station_id IS NOT NULL AND status_date IS NOT NULL
          AND (is_installed = 0 OR is_renting = 0 OR is_returning = 0)),
G AS (SELECT *, CASE WHEN last_reported - LAG(last_reported) OVER w <= 3600 THEN 0 ELSE 1 END AS begins
      FROM O WINDOW w AS (PARTITION BY station_id ORDER BY last_reported)),
N AS (SELECT *, SUM(begins) OVER (PARTITION BY station_id ORDER BY last_reported) AS outage FROM G)
SELECT station_id, to_timestamp(MIN(last_reported)) AS started, to_timestamp(MAX(last_reported)) AS last_seen,
       COUNT(*) AS readings
FROM N GROUP BY station_id, outage""")

STATUS_WITH_WEATHER_SQL = with_parsed("""
, Q AS (SELECT *, TIMESTAMP '1970-01-01' + last_reported * INTERVAL 1 SECOND AS t FROM S
        WHERE station_id IS NOT NULL AND status_date IS NOT NULL),
V AS (SELECT *, TRY_CAST(timestamp AS TIMESTAMP) + INTERVAL 4 HOUR AS t FROM W WHERE weather_date IS NOT NULL)
SELECT Q.msg_offset, Q.station_id, Q.last_reported, V.temperature, V.wind_speed, V.precipitation
FROM Q LEFT JOIN V ON V.t <= Q.t AND V.t >= Q.t - INTERVAL 1 HOUR
  AND epoch_us(V.appended_at) - epoch_us(V.t) BETWEEN -3600000000 AND 345600000000
  AND epoch_us(Q.appended_at) - epoch_us(Q.t) BETWEEN -3600000000 AND 345600000000
QUALIFY ROW_NUMBER() OVER (PARTITION BY Q.msg_offset ORDER BY V.t DESC, V.appended_at DESC, V.msg_offset DESC) = 1""")
