"""Reading-level, data-quality and dimension reports over a folder of
message logs.  Each function takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dimension, quality, readings, reports
from ..sources.feeds import weather_outlook
from ..sources.logs import INFO_LOG, STATUS_LOG, WEATHER_LOG, read_feed_responses, read_log
from ..sources.schemas import INFO_COLUMNS, STATUS_COLUMNS, WEATHER_COLUMNS
from .inputs import CITY_OFFSET_HOURS, info_rows, status_rows, weather_rows
from .loads import merge_into_history


def _poll_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.status_poll_dedup(status_rows(spark, tables_dir, keep_arrival=True))


def _dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimension.merge_dimension(None, info_rows(spark, tables_dir))


def status_poll_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct station reading, re-sent polls collapsed."""
    return _poll_dedup(spark, tables_dir)


def weather_readings_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per weather reading, repeated polls collapsed."""
    return readings.weather_readings_dedup(weather_rows(spark, tables_dir, keep_arrival=True))


def station_daily_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day: counts, mean utilization, bike range, updates."""
    return readings.station_daily_profile(status_rows(spark, tables_dir))


def station_hourly_utilization_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's typical utilization by hour of day."""
    return readings.station_hourly_utilization_profile(_poll_dedup(spark, tables_dir))


def system_daily_latest_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily system totals from each station's last report of the day."""
    return readings.system_daily_latest_totals(
        reports.latest_status_per_day(status_rows(spark, tables_dir)))


def station_net_flow_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes taken from and returned to each station per hour."""
    return readings.station_net_flow_hourly(_poll_dedup(spark, tables_dir))


def empty_station_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods during which a station had no bike available."""
    return readings.empty_station_episodes(_poll_dedup(spark, tables_dir))


def empty_full_station_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day, shares of empty and of full readings."""
    return readings.empty_full_station_share(_poll_dedup(spark, tables_dir))


def disabled_equipment_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day, equipment reported out of service."""
    return readings.disabled_equipment_daily(_poll_dedup(spark, tables_dir))


def ebike_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """System-wide electric share of available bikes per hour."""
    return readings.ebike_share_by_hour(_poll_dedup(spark, tables_dir))


def utilization_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily utilization per small map cell."""
    return readings.utilization_by_area(_poll_dedup(spark, tables_dir),
                                        _dimension(spark, tables_dir))


def utilization_by_weather_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Utilization by the day's temperature band and wet or dry."""
    return readings.utilization_by_weather_band(
        _poll_dedup(spark, tables_dir), reports.daily_weather(weather_rows(spark, tables_dir)))


def approx_active_stations_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting stations per date and hour."""
    return readings.approx_active_stations_per_hour(status_rows(spark, tables_dir))


def approx_utilization_quantiles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily median and 90th percentile of utilization."""
    return readings.approx_utilization_quantiles_daily(status_rows(spark, tables_dir))


def _logs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_log(spark, tables_dir, name) for name in (STATUS_LOG, INFO_LOG, WEATHER_LOG)}


def duplicate_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed copies, re-sent identical messages and empty messages per log."""
    return quality.duplicate_message_report(_logs(spark, tables_dir))


def message_volume_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message counts and bytes per log and arrival hour."""
    return quality.message_volume_by_hour(_logs(spark, tables_dir))


def late_status_audit(spark: SparkSession, tables_dir: str,
                      threshold_seconds: int = 3600) -> DataFrame:
    """Status messages that arrived long after, or before, their reading."""
    return quality.late_status_audit(status_rows(spark, tables_dir, keep_arrival=True),
                                     threshold_seconds)


def orphan_status_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations reporting status without any information record."""
    return quality.orphan_status_stations(status_rows(spark, tables_dir),
                                          info_rows(spark, tables_dir))


def stations_without_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations in the information feed that never report status."""
    info = info_rows(spark, tables_dir)
    return quality.stations_without_status(info, status_rows(spark, tables_dir),
                                           reports.newest_info(info))


def stale_stations(spark: SparkSession, tables_dir: str, as_of=None,
                   age_hours: float = 24.0) -> DataFrame:
    """Stations whose latest reading is old at ``as_of`` (default: the last
    arrival in the status log), or that never gave a usable reading."""
    if as_of is None:
        log = read_log(spark, tables_dir, STATUS_LOG)
        as_of = log.select(F.max("appended_at")).scalar()
    elif not hasattr(as_of, "alias"):
        as_of = F.lit(as_of).cast("timestamp")
    return quality.stale_stations(status_rows(spark, tables_dir), as_of, age_hours)


def capacity_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-days whose counts do not add up to the current capacity."""
    return quality.capacity_mismatch_report(status_rows(spark, tables_dir),
                                            _dimension(spark, tables_dir))


def feed_response_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and day: failed, unusable and empty polls and records."""
    return quality.feed_response_health(read_feed_responses(spark, tables_dir))


def top_stations_by_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty stations sending the most status messages."""
    return quality.top_stations_by_reports(status_rows(spark, tables_dir), 20)


HISTORY_COLUMNS = ["station_id", "name", "lat", "lon", "capacity", "valid_from", "valid_to",
                   "is_current"]


def station_info_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of each station's information with validity periods, kept
    in a history table that each run merges new messages into."""
    return merge_into_history(spark, tables_dir).select(*HISTORY_COLUMNS)


def weekday_hour_utilization(spark: SparkSession, tables_dir: str,
                             offset_hours: int = CITY_OFFSET_HOURS) -> DataFrame:
    """Typical utilization by local day of week and hour."""
    return readings.weekday_hour_utilization(_poll_dedup(spark, tables_dir), offset_hours)


def station_service_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day, shares of messages reporting the station not
    installed, not renting or not returning."""
    return readings.station_service_daily(status_rows(spark, tables_dir))


def arrival_lag_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival-lag statistics of status messages per reading hour."""
    return quality.arrival_lag_by_hour(status_rows(spark, tables_dir, keep_arrival=True))


def empty_full_minutes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day, minutes observed, empty and full."""
    return readings.empty_full_minutes_daily(_poll_dedup(spark, tables_dir))


def station_rebalancing_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty or full station-hours whose map cell has spare bikes or docks."""
    return readings.station_rebalancing_candidates(_poll_dedup(spark, tables_dir),
                                                   _dimension(spark, tables_dir))


def lost_rentals_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day, rentals probably lost while no bike was there."""
    return readings.lost_rentals_daily(_poll_dedup(spark, tables_dir))


def network_availability_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole city's bikes and docks at every quarter hour."""
    return readings.network_availability_timeline(_poll_dedup(spark, tables_dir))


def weather_hourly_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-by-hour precipitation and cloud cover from the weather polls."""
    return weather_outlook(read_feed_responses(spark, tables_dir))


def message_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and value types that the messages of each log really carry."""
    logs = {STATUS_LOG: STATUS_COLUMNS, INFO_LOG: INFO_COLUMNS, WEATHER_LOG: WEATHER_COLUMNS}
    parts = [quality.message_fields(read_log(spark, tables_dir, name), known).select(F.lit(name).alias("source"), "*")
             for name, known in logs.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def weather_effect_on_rentals(spark: SparkSession, tables_dir: str,
                              offset_hours: int = CITY_OFFSET_HOURS) -> DataFrame:
    """How rain and temperature change the number of bikes taken."""
    return readings.weather_effect_on_rentals(station_net_flow_hourly(spark, tables_dir),
                                              weather_readings_dedup(spark, tables_dir), offset_hours)
