"""Streaming jobs over a folder of landed logs and feed responses.

Each function takes ``(spark, tables_dir)``, runs its stream until all
landed input is consumed (available-now trigger) and returns the resulting
table.  Output and checkpoint folders live under the shared folder and are
keyed by the input folder, so calling a job again resumes from its
checkpoint: it picks up only newly landed files and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dimension, forecast, reports
from ..session import keyed_folder
from ..streaming import boards, current_weather, streams
from .forecast import ForestRun, latest_model_folder, save_model
from .inputs import CITY_OFFSET_HOURS, info_rows, weather_rows

STATION_RECORD_COLUMNS = ["response_id", "feed", "element_index", "station_record"]
WEATHER_RECORD_COLUMNS = ["response_id", "location_name", "timestamp", "longitude", "latitude",
                          "cloudiness", "precipitation", "wind_speed", "temperature"]


def _folders(spark: SparkSession, job: str, tables_dir: str) -> tuple[str, str]:
    base = keyed_folder(spark, f"streams/{job}", tables_dir)
    return f"{base}/output", f"{base}/checkpoint"


def station_feed_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station feed responses flattened to one record per station."""
    out, ckpt = _folders(spark, "station_feed_ingest", tables_dir)
    return streams.station_feed_ingest(spark, tables_dir, out, ckpt) \
        .select(*STATION_RECORD_COLUMNS)


def weather_feed_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather feed responses turned into weather records."""
    out, ckpt = _folders(spark, "weather_feed_ingest", tables_dir)
    return streams.weather_feed_ingest(spark, tables_dir, out, ckpt) \
        .select(*WEATHER_RECORD_COLUMNS)


def streaming_status_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status messages parsed continuously into a typed table."""
    out, ckpt = _folders(spark, "status_landing", tables_dir)
    return streams.status_landing(spark, tables_dir, out, ckpt)


def streaming_latest_station_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every station, maintained from the status stream."""
    out, ckpt = _folders(spark, "latest_station_state", tables_dir)
    return streams.latest_station_state(spark, tables_dir, out, ckpt)


def streaming_hourly_station_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly reporting stations and totals, kept up to date."""
    out, ckpt = _folders(spark, "hourly_station_counts", tables_dir)
    return streams.hourly_station_counts(spark, tables_dir, out, ckpt)


def streaming_daily_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weather means kept up to date from the weather stream."""
    out, ckpt = _folders(spark, "daily_weather", tables_dir)
    return streams.daily_weather_stream(spark, tables_dir, out, ckpt)


def windowed_utilization_with_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly event-time windows of mean utilization per station, emitted
    once final."""
    out, ckpt = _folders(spark, "windowed_utilization", tables_dir)
    return streams.windowed_utilization(spark, tables_dir, out, ckpt)


def stream_scoring_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving status messages scored with the saved utilization model.

    Uses the model folder written by the persist-and-reload job, fitting
    and saving the model first when the folder does not exist yet.
    """
    model_path = latest_model_folder(spark, tables_dir)
    if model_path is None:
        model_path = save_model(spark, ForestRun(spark, tables_dir).model, tables_dir)
    model = forecast.load(model_path)
    stations = dimension.merge_dimension(None, info_rows(spark, tables_dir))
    daily = reports.daily_weather(weather_rows(spark, tables_dir))
    out, ckpt = _folders(spark, "status_scoring", tables_dir)
    return streams.score_status_stream(spark, tables_dir, model, stations, daily, out, ckpt) \
        .select("msg_offset", "station_id", F.col("prediction").cast("double"))


def live_station_board_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station's newest counts, name and capacity, kept up to date from
    the landing feed responses."""
    return boards.station_board(spark, tables_dir, *_folders(spark, "station_board", tables_dir))


def station_outages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations' outages, kept up to date while status messages arrive."""
    return boards.station_outages(spark, tables_dir, *_folders(spark, "station_outages", tables_dir))


def status_with_weather_stream(spark: SparkSession, tables_dir: str,
                               offset_hours: int = CITY_OFFSET_HOURS) -> DataFrame:
    """Every status message with the weather of the hour before it, joined
    while both logs arrive."""
    return current_weather.status_with_weather(
        spark, tables_dir, *_folders(spark, "status_with_weather", tables_dir), offset_hours)
