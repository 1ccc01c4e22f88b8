"""Analytics and snapshot reports over a folder of message logs.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports
from ..sources.schemas import PARSED_STATUS_COLUMNS
from ..operators.readings import weather_readings_dedup
from .inputs import CITY_OFFSET_HOURS, info_rows, status_rows, weather_rows
from .loads import land_status_table, table_folder

DEFAULT_CITY_OFFSET_HOURS = CITY_OFFSET_HOURS


def parse_status_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status messages as typed rows with UTC update time, hour and date,
    landed as the typed status table partitioned by status date."""
    table = table_folder(spark, "parsed_status", tables_dir)
    return land_status_table(spark, table, status_rows(spark, tables_dir))


def parse_weather_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather messages as typed rows with the local reading hour and date."""
    return weather_rows(spark, tables_dir)


def parse_station_info_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station information messages as typed rows, every re-sent poll kept."""
    return info_rows(spark, tables_dir)


def hourly_usage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly usage as the analytics job reports it (weather fan-out kept)."""
    return reports.hourly_usage(status_rows(spark, tables_dir), weather_rows(spark, tables_dir),
                                fanout=True)


def hourly_usage_no_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly usage with each status message counted once."""
    return reports.hourly_usage(status_rows(spark, tables_dir), weather_rows(spark, tables_dir),
                                fanout=False)


def hourly_usage_local_time(spark: SparkSession, tables_dir: str,
                            offset_hours: int = DEFAULT_CITY_OFFSET_HOURS) -> DataFrame:
    """Hourly usage with status times in the city's local time, so that
    status and weather dates agree (weather fan-out kept)."""
    status = reports.with_local_time(status_rows(spark, tables_dir), offset_hours)
    return reports.hourly_usage(status, weather_rows(spark, tables_dir), fanout=True)


def system_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """System-wide statistics over status paired with same-day weather."""
    return reports.system_utilization(status_rows(spark, tables_dir),
                                      weather_rows(spark, tables_dir), fanout=True)


def system_utilization_no_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """System-wide statistics with every status and weather message once."""
    return reports.system_utilization(status_rows(spark, tables_dir),
                                      weather_rows(spark, tables_dir), fanout=False)


def station_weather_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct status rows enriched with station information and weather."""
    return reports.station_weather_detail(status_rows(spark, tables_dir),
                                          info_rows(spark, tables_dir),
                                          weather_rows(spark, tables_dir))


def daily_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weather means and largest precipitation."""
    return reports.daily_weather(weather_rows(spark, tables_dir))


def latest_status_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's last status message of each day."""
    return reports.latest_status_per_day(
        status_rows(spark, tables_dir).select(*PARSED_STATUS_COLUMNS))


def daily_station_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-day snapshots as the forecast job builds them (every
    information message joined, so re-sent polls repeat a snapshot)."""
    latest = reports.latest_status_per_day(status_rows(spark, tables_dir))
    daily = reports.daily_weather(weather_rows(spark, tables_dir))
    return reports.daily_station_snapshot(latest, info_rows(spark, tables_dir), daily)


def daily_utilization_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: mean, extremes and spread of snapshot utilization, every
    repeat of a snapshot counted, computed from weighted station-day rows."""
    latest = reports.latest_status_per_day(status_rows(spark, tables_dir))
    daily = reports.daily_weather(weather_rows(spark, tables_dir))
    return reports.daily_utilization_summary_weighted(latest, info_rows(spark, tables_dir), daily)


def weather_gap_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with status but no weather, whose status the weather joins drop."""
    status = status_rows(spark, tables_dir).where(F.col("status_date").isNotNull())
    weather_days = (weather_rows(spark, tables_dir).where(F.col("weather_date").isNotNull())
                    .select(F.col("weather_date").alias("status_date")).distinct())
    return (status.groupBy("status_date").agg(F.count(F.lit(1)).alias("status_messages"))
            .join(weather_days, "status_date", "left_anti"))


def hourly_usage_with_hourly_weather(spark: SparkSession, tables_dir: str,
                                     offset_hours: int = DEFAULT_CITY_OFFSET_HOURS) -> DataFrame:
    """Hourly usage in local time with the weather readings of the same hour."""
    readings = weather_readings_dedup(weather_rows(spark, tables_dir, keep_arrival=True))
    return reports.hourly_usage_with_hourly_weather(status_rows(spark, tables_dir), readings,
                                                    offset_hours)
