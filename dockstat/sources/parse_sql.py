"""The message parsers restated as DuckDB SQL, used as reference queries in
tests: each builds the parsed rows of one log from the raw ``msg_value``
bytes with explicit JSON type checks, independently of Spark's JSON reader.

The views ``status_log``, ``info_log`` and ``weather_log`` must exist.
"""

from __future__ import annotations

from pyspark.sql import types as T

from .schemas import INFO_FIELDS, STATUS_FIELDS, WEATHER_FIELDS

_INTEGER_JSON = "('BIGINT', 'UBIGINT')"
_NUMBER_JSON = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _field_sql(name: str, dtype, id_field: str | None) -> str:
    kind = f"json_type(j, '$.{name}')"
    text = f"json_extract_string(j, '$.{name}')"
    if isinstance(dtype, T.StringType):
        allowed = ("('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')" if name == id_field
                   else "('VARCHAR')")
        return f"CASE WHEN {kind} IN {allowed} THEN {text} END AS {name}"
    if isinstance(dtype, T.IntegerType):
        return f"CASE WHEN {kind} IN {_INTEGER_JSON} THEN TRY_CAST({text} AS INTEGER) END AS {name}"
    if isinstance(dtype, T.LongType):
        return f"CASE WHEN {kind} IN {_INTEGER_JSON} THEN TRY_CAST({text} AS BIGINT) END AS {name}"
    if isinstance(dtype, T.FloatType):
        return f"CASE WHEN {kind} IN {_NUMBER_JSON} THEN TRY_CAST({text} AS FLOAT) END AS {name}"
    if isinstance(dtype, T.BooleanType):
        return f"CASE WHEN {kind} = 'BOOLEAN' THEN {text} = 'true' END AS {name}"
    raise TypeError(dtype)


def _objects_sql(log: str) -> str:
    # One row per msg_offset; j is the text when it is one JSON object.
    return f"""
    SELECT msg_offset, appended_at,
           CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
    FROM (SELECT msg_offset, any_value(appended_at) AS appended_at,
                 any_value(TRY(decode(msg_value))) AS t
          FROM {log} GROUP BY msg_offset)"""


def _fields_sql(fields, id_field=None) -> str:
    return ",\n           ".join(_field_sql(n, t, id_field) for n, t in fields)


PARSED_STATUS_SQL = f"""
SELECT *,
       CASE WHEN last_reported < 100000000000 THEN
            strftime(TIMESTAMP '1970-01-01 00:00:00' + last_reported * INTERVAL 1 SECOND,
                     '%Y-%m-%d %H:%M:%S') END AS last_updated,
       CASE WHEN last_reported < 100000000000 THEN
            CAST(hour(TIMESTAMP '1970-01-01 00:00:00' + last_reported * INTERVAL 1 SECOND)
                 AS INTEGER) END AS status_hour,
       CASE WHEN last_reported < 100000000000 THEN
            CAST(TIMESTAMP '1970-01-01 00:00:00' + last_reported * INTERVAL 1 SECOND AS DATE)
            END AS status_date
FROM (SELECT msg_offset, appended_at,
           {_fields_sql(STATUS_FIELDS, 'station_id')}
      FROM ({_objects_sql('status_log')}))
"""

_LOCAL_TS = ("COALESCE(TRY_STRPTIME(timestamp, '%Y-%m-%dT%H:%M'), "
             "TRY_STRPTIME(timestamp, '%Y-%m-%dT%H:%M:%S'), "
             "TRY_STRPTIME(timestamp, '%Y-%m-%dT%H:%M:%S.%f'))")

PARSED_WEATHER_SQL = f"""
SELECT *, CAST(hour({_LOCAL_TS}) AS INTEGER) AS weather_hour,
       CAST({_LOCAL_TS} AS DATE) AS weather_date
FROM (SELECT msg_offset, appended_at,
           {_fields_sql(WEATHER_FIELDS)}
      FROM ({_objects_sql('weather_log')}))
"""

PARSED_INFO_SQL = f"""
SELECT msg_offset, appended_at,
       {_fields_sql(INFO_FIELDS, 'station_id')}
FROM ({_objects_sql('info_log')})
"""


def with_parsed(body: str) -> str:
    """``body`` preceded by CTEs S, W and I holding the parsed status,
    weather and information rows."""
    return (f"WITH S AS ({PARSED_STATUS_SQL}),\n W AS ({PARSED_WEATHER_SQL}),\n"
            f" I AS ({PARSED_INFO_SQL})\n{body}")
