"""Reference DuckDB SQL for the labelled training rows and the stable split,
written with plain per-station windows over the whole snapshot."""

from ..sources.parse_sql import with_parsed

_LATEST = """
, L AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (
          PARTITION BY station_id, status_date
          ORDER BY last_reported DESC NULLS LAST, msg_offset DESC) AS rn FROM S) WHERE rn = 1)"""

_HOURLY = """
, L AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (
          PARTITION BY station_id, status_date, status_hour
          ORDER BY last_reported DESC NULLS LAST, msg_offset DESC) AS rn FROM S) WHERE rn = 1)"""

_NEWEST_INFO = """
, INFO AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id
                                       ORDER BY appended_at DESC, msg_offset DESC) AS rn
                          FROM I WHERE station_id IS NOT NULL) WHERE rn = 1)"""

_ALL_INFO = """
, INFO AS (SELECT * FROM I)"""

_SNAP = """
, D AS (SELECT weather_date, AVG(temperature) AS t, AVG(wind_speed) AS w, AVG(cloudiness) AS c
        FROM W GROUP BY weather_date),
SNAP AS (
  SELECT L.station_id, INFO.name AS station_name, INFO.capacity, L.last_updated,
         L.last_reported, L.status_hour AS hour_of_day, INFO.msg_offset AS info_offset,
         CAST(L.num_bikes_available AS DOUBLE) /
           NULLIF(CAST(L.num_bikes_available AS BIGINT) + L.num_docks_available, 0) AS u,
         D.t, D.w, D.c
  FROM L JOIN INFO ON L.station_id = INFO.station_id JOIN D ON L.status_date = D.weather_date),
NX AS (
  SELECT *, LEAD(u) OVER win AS nu, LEAD(t) OVER win AS nt, LEAD(w) OVER win AS nw,
         LEAD(c) OVER win AS nc, LEAD(1) OVER win AS has_next,
         LEAD(floor(last_reported / 3600)) OVER win AS next_hour
  FROM SNAP WINDOW win AS (PARTITION BY station_id ORDER BY last_updated, info_offset))"""

_OUT = """
SELECT nt AS temperature, nw AS wind_speed, nc AS cloudiness, hour_of_day, capacity,
       nu AS utilization_rate, station_id, station_name AS name
FROM NX WHERE has_next IS NOT NULL AND nu IS NOT NULL"""

TRAINING_SET_SQL = with_parsed(_LATEST + _ALL_INFO + _SNAP + _OUT)

TRAINING_SET_DEDUP_INFO_SQL = with_parsed(_LATEST + _NEWEST_INFO + _SNAP + _OUT)

TRAINING_SET_HOURLY_GRAIN_SQL = with_parsed(
    _HOURLY + _NEWEST_INFO + _SNAP + _OUT + " AND next_hour = floor(last_reported / 3600) + 1")

_SPLIT = f"""
, T AS ({_OUT}),
SPLIT AS (
  SELECT *, CASE WHEN CAST(('0x' || substr(md5(station_id), 1, 8)) AS BIGINT) % 100 < 80
                 THEN 'train' ELSE 'test' END AS split
  FROM T
  WHERE temperature IS NOT NULL AND wind_speed IS NOT NULL AND cloudiness IS NOT NULL
    AND hour_of_day IS NOT NULL AND capacity IS NOT NULL AND utilization_rate IS NOT NULL)"""

HASH_TRAIN_TEST_SPLIT_SQL = with_parsed(_LATEST + _NEWEST_INFO + _SNAP + _SPLIT + """
SELECT * FROM SPLIT""")

SPLIT_COUNTS_SQL = with_parsed(_LATEST + _NEWEST_INFO + _SNAP + _SPLIT + """
SELECT sides.split, COUNT(SPLIT.split) AS row_count
FROM (VALUES ('train'), ('test')) sides(split) LEFT JOIN SPLIT ON SPLIT.split = sides.split
GROUP BY sides.split""")
