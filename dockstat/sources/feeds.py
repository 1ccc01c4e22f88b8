"""Feed responses to topic records.

A station feed response carries the whole station list in
``data.stations``; each element becomes one record with all its keys.  A
weather response carries the current weather and hourly arrays; it becomes
one weather record.  Both work on batch and streaming DataFrames alike, and
a failed, truncated or incomplete response yields no record and no error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_json_object, json_object, local_datetime
from .schemas import STATION_RESPONSE_DDL, WEATHER_RESPONSE_DDL

STATION_FEEDS = ("station_status", "station_information")

# City name written into weather records (the weather feed does not carry it).
DEFAULT_LOCATION = "Port Aldwin"


def usable(responses: DataFrame) -> DataFrame:
    """Responses with HTTP status 200 whose body is one JSON object."""
    return responses.where((F.col("http_status") == 200) & is_json_object(F.col("body")))


def flatten_station_feed(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``data.stations`` element of usable station responses:
    ``response_id``, ``feed``, ``element_index`` (0-based) and
    ``station_record``, the element's JSON text with all keys kept, after the
    response's columns ``keep``."""
    stations = F.from_json("body", STATION_RESPONSE_DDL).getField("data").getField("stations")
    return (usable(responses.where(F.col("feed").isin(*STATION_FEEDS)))
            .select(*keep, "response_id", "feed", F.posexplode(stations).alias("element_index",
                                                                               "station_record"))
            .select(*keep, "response_id", "feed", F.col("element_index").cast("int"),
                    F.to_json("station_record").alias("station_record")))


def normalize_weather(responses: DataFrame, location: str = DEFAULT_LOCATION) -> DataFrame:
    """One weather record per usable weather response holding a
    ``current_weather`` object.

    Hourly values are the first element of each array: precipitation is 0
    when the hourly part or its array is absent or empty and NULL when the
    element is null; cloudiness is NULL when absent or empty.
    """
    body = F.from_json("body", WEATHER_RESPONSE_DDL)
    current_kind = F.schema_of_variant(
        F.from_json("body", "current_weather VARIANT").getField("current_weather"))
    precip = body.getField("hourly").getField("precipitation")
    cloud = body.getField("hourly").getField("cloudcover")
    cw = body.getField("current_weather")
    return (usable(responses.where(F.col("feed") == "weather"))
            .where(F.coalesce(current_kind.startswith("OBJECT"), F.lit(False)))
            .select(
                "response_id",
                F.lit(location).alias("location_name"),
                cw.getField("time").alias("timestamp"),
                body.getField("longitude").alias("longitude"),
                body.getField("latitude").alias("latitude"),
                F.when(F.size(cloud) > 0, cloud.getItem(0)).cast("int").alias("cloudiness"),
                F.when(F.coalesce(F.size(precip), F.lit(-1)) > 0, precip.getItem(0))
                .otherwise(F.lit(0.0)).cast("float").alias("precipitation"),
                cw.getField("windspeed").cast("float").alias("wind_speed"),
                cw.getField("temperature").cast("float").alias("temperature")))


def weather_outlook(responses: DataFrame) -> DataFrame:
    """Precipitation and cloud cover of every hour in the weather responses,
    one row per hour: the values of the response fetched last that has the
    hour, and how many responses have it.  Values that aren't numbers (for
    cloud cover, whole numbers) are NULL."""
    hourly = json_object("body", "hourly: STRUCT<time: ARRAY<VARIANT>, precipitation: VARIANT, cloudcover: VARIANT>")["hourly"]

    def number(values: F.Column) -> F.Column:
        value = F.get(F.try_variant_get(values, "$", "array<variant>"), F.col("place"))
        kind = F.schema_of_variant(value)
        return F.when(~kind.rlike("^(STRING|BOOLEAN|VOID|OBJECT|ARRAY)"), F.try_variant_get(value, "$", "double"))

    entries = (usable(responses.where(F.col("feed") == "weather")).withColumn("hourly", hourly)
               .select("response_id", "fetched_at", "hourly", F.posexplode("hourly.time").alias("place", "time"))
               .withColumn("weather_timestamp", F.when(F.schema_of_variant("time") == "STRING",
                                                       F.try_variant_get("time", "$", "string")))
               .where(local_datetime("weather_timestamp").isNotNull())
               .withColumns({"p": number(F.col("hourly.precipitation")), "c": number(F.col("hourly.cloudcover"))}))
    newest = F.max_by(F.struct("p", "c", "fetched_at"), F.struct("fetched_at", "response_id", "place"))
    clock = local_datetime("weather_timestamp")
    return (entries.groupBy("weather_timestamp")
            .agg(newest.alias("e"), F.countDistinct("response_id").alias("responses"))
            .select("weather_timestamp", F.to_date(clock).alias("weather_date"), F.hour(clock).alias("weather_hour"),
                    F.col("e.p").cast("float").alias("precipitation"),
                    F.when(F.col("e.c") == F.floor("e.c"), F.col("e.c")).cast("int").alias("cloudiness"),
                    F.col("e.fetched_at").alias("fetched_at"), "responses"))


def as_messages(records: DataFrame, value_col: str, offset: F.Column) -> DataFrame:
    """Records as topic messages: ``msg_offset`` and UTF-8 ``msg_value``."""
    return records.select(offset.cast("long").alias("msg_offset"),
                          F.encode(F.col(value_col), "UTF-8").alias("msg_value"))
