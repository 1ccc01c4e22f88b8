"""Reference DuckDB SQL for the planning jobs, written from their definitions
with plain joins of all readings and all records."""

from ..sources.parse_sql import with_parsed
from .readings_sql import DIMENSION_CTE, EMPTY_STATION_EPISODES_SQL, READINGS_CTE, STATION_INFO_HISTORY_SQL, UTILIZATION

_KM = """2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
  + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))"""

STATION_READING_FACTS_SQL = with_parsed(READINGS_CTE + f"""
, H AS ({STATION_INFO_HISTORY_SQL}),
V AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY valid_from, valid_to NULLS LAST) AS n FROM H),
WR AS (SELECT *, TRY_CAST(timestamp AS TIMESTAMP) AS t
       FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY timestamp ORDER BY appended_at DESC, msg_offset DESC) AS rn
             FROM W WHERE weather_date IS NOT NULL) WHERE rn = 1),
RI AS (SELECT R.*, V.name, V.capacity
       FROM R LEFT JOIN V ON V.station_id = R.station_id AND (V.n = 1 OR V.valid_from <= to_timestamp(R.last_reported))
       QUALIFY ROW_NUMBER() OVER (PARTITION BY R.station_id, R.last_reported ORDER BY V.n DESC) = 1),
RC AS (SELECT *, TIMESTAMP '1970-01-01' + (last_reported - 14400) * INTERVAL 1 SECOND AS clock FROM RI)
SELECT RC.station_id, RC.last_reported, RC.status_date, RC.num_bikes_available, RC.num_docks_available,
       {UTILIZATION} AS utilization_rate, RC.name, RC.capacity, WR.timestamp AS weather_timestamp,
       WR.temperature, WR.wind_speed, WR.precipitation, WR.cloudiness
FROM RC LEFT JOIN WR ON WR.t <= RC.clock AND WR.t >= RC.clock - INTERVAL 3 HOUR
QUALIFY ROW_NUMBER() OVER (PARTITION BY RC.station_id, RC.last_reported ORDER BY WR.t DESC, WR.timestamp DESC) = 1""")

UTILIZATION_BREAKDOWN_SQL = with_parsed(READINGS_CTE + DIMENSION_CTE + f"""
, B AS (SELECT R.station_id, {UTILIZATION} AS u,
               {{'lat': CAST(floor(CAST(lat AS DOUBLE) * 100) AS INTEGER),
                 'lon': CAST(floor(CAST(lon AS DOUBLE) * 100) AS INTEGER)}} AS cell,
               CAST(dayofweek(TIMESTAMP '1970-01-01' + (last_reported - 14400) * INTERVAL 1 SECOND) + 1 AS INTEGER) AS weekday,
               CAST(hour(TIMESTAMP '1970-01-01' + (last_reported - 14400) * INTERVAL 1 SECOND) AS INTEGER) AS hour_of_day
        FROM R JOIN DIM ON R.station_id = DIM.station_id WHERE lat IS NOT NULL AND lon IS NOT NULL)
SELECT cell.lat AS cell_lat, cell.lon AS cell_lon, weekday, hour_of_day, COUNT(DISTINCT station_id) AS stations,
       COUNT(*) AS readings, AVG(u) AS avg_utilization
FROM B WHERE u IS NOT NULL GROUP BY CUBE (cell, weekday, hour_of_day) HAVING COUNT(*) > 0""")

WALKING_ALTERNATIVES_SQL = with_parsed(READINGS_CTE + DIMENSION_CTE + f"""
, E AS ({EMPTY_STATION_EPISODES_SQL}),
L AS (SELECT station_id, CAST(lat AS DOUBLE) AS lat, CAST(lon AS DOUBLE) AS lon FROM DIM
      WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
N AS (SELECT a.station_id, b.station_id AS other, {_KM} AS km
      FROM L a JOIN L b ON a.station_id <> b.station_id AND {_KM} <= 0.5),
A AS (SELECT E.station_id, E.started, N.other, N.km, R.num_bikes_available > 0 AS had
      FROM E JOIN N ON E.station_id = N.station_id
      LEFT JOIN R ON R.station_id = N.other AND R.num_bikes_available IS NOT NULL
        AND to_timestamp(R.last_reported) BETWEEN E.started - INTERVAL 24 HOUR AND E.started
      QUALIFY ROW_NUMBER() OVER (PARTITION BY E.station_id, E.started, N.other ORDER BY R.last_reported DESC) = 1)
SELECT E.station_id, E.started, COUNT(A.other) AS neighbours, COUNT(*) FILTER (WHERE A.had) AS alternatives,
       arg_min(A.other, {{'km': A.km, 'id': A.other}}) FILTER (WHERE A.had) AS nearest_id,
       MIN(A.km) FILTER (WHERE A.had) AS nearest_km
FROM E JOIN L ON E.station_id = L.station_id LEFT JOIN A ON A.station_id = E.station_id AND A.started = E.started
GROUP BY E.station_id, E.started""")
