"""Jobs for planning and analysis over a folder of message logs: readings with
their circumstances, subtotals, stored summaries, trips between stations and
groups of stations.  Each function takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import clusters, in_force, nearby, readings, summaries
from ..operators.dimension import info_history, merge_dimension
from ..sources import sinks
from .inputs import CITY_OFFSET_HOURS, info_rows, status_rows, weather_rows
from .loads import table_folder


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.status_poll_dedup(status_rows(spark, tables_dir, keep_arrival=True))


def _stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_dimension(None, info_rows(spark, tables_dir))


def station_reading_facts_job(spark: SparkSession, tables_dir: str,
                              offset_hours: int = CITY_OFFSET_HOURS) -> DataFrame:
    """Build the fact table, partitioned by date: every distinct reading with
    the station's information and the weather in force at that moment."""
    weather = readings.weather_readings_dedup(weather_rows(spark, tables_dir, keep_arrival=True))
    facts = in_force.reading_facts(_readings(spark, tables_dir), info_history(info_rows(spark, tables_dir)),
                                   weather, offset_hours)
    path = sinks.write_version(facts, table_folder(spark, "reading_facts", tables_dir), ["status_date"])
    return spark.read.schema(facts.schema).parquet(path).select(*in_force.FACT_COLUMNS)


def utilization_breakdown(spark: SparkSession, tables_dir: str, offset_hours: int = CITY_OFFSET_HOURS) -> DataFrame:
    """Utilization by area, weekday and hour, with all subtotals."""
    return summaries.utilization_breakdown(_readings(spark, tables_dir), _stations(spark, tables_dir), offset_hours)


def usage_summary_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store hourly sketches of stations and utilization, and answer days,
    weeks, months and the whole time from them."""
    hours = summaries.hourly_summaries(_readings(spark, tables_dir))
    path = sinks.write_version(hours, table_folder(spark, "hourly_summaries", tables_dir))
    return summaries.period_usage(spark.read.schema(hours.schema).parquet(path))


def walking_alternatives_report(spark: SparkSession, tables_dir: str, km: float = 0.5) -> DataFrame:
    """For every time a station ran out of bikes, the stations within walking
    distance and those of them that had some."""
    rows = _readings(spark, tables_dir)
    return nearby.walking_alternatives(readings.empty_station_episodes(rows), rows, _stations(spark, tables_dir), km)


def rebalancing_trip_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly trips that refill each empty station from the nearest station
    with bikes to spare."""
    return nearby.rebalancing_trips(_readings(spark, tables_dir), _stations(spark, tables_dir))


def station_usage_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Groups of stations with a similar daily rhythm of utilization."""
    return clusters.usage_clusters(readings.station_hourly_utilization_profile(_readings(spark, tables_dir)), k)
