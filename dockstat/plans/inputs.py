"""Typed inputs of the jobs, read from a folder of message-log tables.

Every job takes the folder holding ``status_log``, ``info_log``,
``weather_log`` and ``feed_responses`` and reads only the columns it needs;
the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.logs import INFO_LOG, STATUS_LOG, WEATHER_LOG, read_log
from ..sources.parse import parse_station_info, parse_status, parse_weather


def status_rows(spark: SparkSession, tables_dir: str, keep_arrival: bool = False) -> DataFrame:
    """Parsed status messages, one row per ``msg_offset``."""
    return parse_status(read_log(spark, tables_dir, STATUS_LOG), keep_arrival=keep_arrival)


def weather_rows(spark: SparkSession, tables_dir: str, keep_arrival: bool = False) -> DataFrame:
    """Parsed weather messages, one row per ``msg_offset``."""
    return parse_weather(read_log(spark, tables_dir, WEATHER_LOG), keep_arrival=keep_arrival)


def info_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed station information messages, one row per ``msg_offset``."""
    return parse_station_info(read_log(spark, tables_dir, INFO_LOG))


# The city's offset from UTC throughout the data (local summer time, four
# hours behind); jobs that report in local time take it as their default.
CITY_OFFSET_HOURS = -4

# View names of the parsed inputs, for SQL over them.
VIEW_NAMES = {"status": "station_status_rows", "weather": "weather_rows",
              "info": "station_info_rows"}


def register_views(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """Register the parsed status, weather and information rows as
    temporary views and return their names, so that reports can also be
    written in SQL: ``spark.sql("SELECT ... FROM station_status_rows")``."""
    status_rows(spark, tables_dir).createOrReplaceTempView(VIEW_NAMES["status"])
    weather_rows(spark, tables_dir).createOrReplaceTempView(VIEW_NAMES["weather"])
    info_rows(spark, tables_dir).createOrReplaceTempView(VIEW_NAMES["info"])
    return dict(VIEW_NAMES)
