"""Jobs over logs that keep growing: status with weather, and the nightly
report.  Logs landed part by part end with the result of the whole log."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from dockstat.plans.streams_sql import STATUS_WITH_WEATHER_SQL
from dockstat.session import job_folder
from dockstat.streaming import current_weather

from .compare import assert_same_rows

COUNTS = ("new_readings", "readings", "active_stations")


def _by_arrival(tables: str, name: str, parts: int):
    """A log in the order of its arrival, cut into ``parts``."""
    log = pq.read_table(f"{tables}/{name}.parquet").sort_by("appended_at")
    cuts = [log.num_rows * i // parts for i in range(parts + 1)]
    return [log.slice(a, b - a) for a, b in zip(cuts, cuts[1:])]


def test_weather_join_part_by_part(spark, odd):
    """Weather comes a part later than the status messages of its time."""
    folder = tempfile.mkdtemp(prefix="run-weather-")
    table, checkpoint = (job_folder(spark, f"test-weather/{x}", fresh=True) for x in ("table", "checkpoint"))
    status, weather = (_by_arrival(odd, name, 3) for name in ("status_log", "weather_log"))
    for i in range(4):
        if i < 3:
            pq.write_table(status[i], f"{folder}/status_log_part{i}.parquet")
        if i > 0:
            pq.write_table(weather[i - 1], f"{folder}/weather_log_part{i}.parquet")
        found = current_weather.status_with_weather(spark, folder, table, checkpoint, -4)
    assert_same_rows(found, odd, STATUS_WITH_WEATHER_SQL)
    settled = spark.read.parquet(f"{table}/settled")
    assert 0 < settled.count() == settled.select("msg_offset").distinct().count() < found.count()


def test_a_repeated_batch_adds_nothing(spark, odd):
    table = job_folder(spark, "test-weather/repeated", fresh=True)
    join = current_weather.WeatherJoin(spark, table, -4)
    logs = [spark.read.parquet(f"{odd}/{name}.parquet").selectExpr("*", f"'{name}' AS log") for name in ("status_log", "weather_log")]
    for number in (0, 0, 1):
        join.update(logs[0].unionByName(logs[1]), number)
    assert_same_rows(join.result(), odd, STATUS_WITH_WEATHER_SQL)
