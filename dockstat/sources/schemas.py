"""Record schemas of the three topics and the two feed-response shapes.

Schemas are fixed and applied on read; every field is nullable.  Field order
is that of the records as the producers publish them.
"""

from pyspark.sql import types as T

# Station status record, one per station per poll.
STATUS_FIELDS = [
    ("station_id", T.StringType()),
    ("num_docks_available", T.IntegerType()),
    ("num_ebikes_available", T.IntegerType()),
    ("num_bikes_available", T.IntegerType()),
    ("num_bikes_disabled", T.IntegerType()),
    ("is_renting", T.IntegerType()),
    ("num_docks_disabled", T.IntegerType()),
    ("eightd_has_available_keys", T.BooleanType()),
    ("last_reported", T.LongType()),
    ("is_installed", T.IntegerType()),
    ("is_returning", T.IntegerType()),
]

# Current weather of the city, one per poll.
WEATHER_FIELDS = [
    ("location_name", T.StringType()),
    ("timestamp", T.StringType()),
    ("longitude", T.FloatType()),
    ("latitude", T.FloatType()),
    ("cloudiness", T.IntegerType()),
    ("precipitation", T.FloatType()),
    ("wind_speed", T.FloatType()),
    ("temperature", T.FloatType()),
]

# Station information record; the whole list is re-sent on every poll.
INFO_FIELDS = [
    ("station_id", T.StringType()),
    ("name", T.StringType()),
    ("lat", T.FloatType()),
    ("lon", T.FloatType()),
    ("capacity", T.IntegerType()),
]


def struct_of(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STATUS_SCHEMA = struct_of(STATUS_FIELDS)
WEATHER_SCHEMA = struct_of(WEATHER_FIELDS)
INFO_SCHEMA = struct_of(INFO_FIELDS)

STATUS_COLUMNS = [n for n, _ in STATUS_FIELDS]

# Parsed status rows: offset, the record fields and the derived UTC fields.
PARSED_STATUS_COLUMNS = ["msg_offset", *STATUS_COLUMNS, "last_updated", "status_hour",
                         "status_date"]
PARSED_STATUS_DDL = (
    "msg_offset BIGINT, station_id STRING, num_docks_available INT, num_ebikes_available INT, "
    "num_bikes_available INT, num_bikes_disabled INT, is_renting INT, num_docks_disabled INT, "
    "eightd_has_available_keys BOOLEAN, last_reported BIGINT, is_installed INT, "
    "is_returning INT, last_updated STRING, status_hour INT, status_date DATE")
WEATHER_COLUMNS = [n for n, _ in WEATHER_FIELDS]
INFO_COLUMNS = [n for n, _ in INFO_FIELDS]

# Columns of a landed topic record (the columns a Kafka source yields, with
# the names the file-backed logs use).
LOG_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType(), True),
    T.StructField("appended_at", T.TimestampType(), True),
    T.StructField("msg_key", T.BinaryType(), True),
    T.StructField("msg_value", T.BinaryType(), True),
])

# One HTTP response of a feed poll, before flattening.
FEED_RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType(), True),
    T.StructField("feed", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
])

# The parts of a station feed body we read: each station element is kept as
# its own JSON value so that every key survives.
STATION_RESPONSE_DDL = "data STRUCT<stations: ARRAY<VARIANT>>"

# The parts of a weather feed body we read.
WEATHER_RESPONSE_DDL = (
    "latitude FLOAT, longitude FLOAT, "
    "current_weather STRUCT<temperature: FLOAT, windspeed: FLOAT, time: STRING>, "
    "hourly STRUCT<precipitation: ARRAY<FLOAT>, cloudcover: ARRAY<INT>>"
)
