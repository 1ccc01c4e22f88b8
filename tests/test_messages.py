"""Hand-made messages that must neither stop a job nor be taken for others."""

import datetime as dt
import os
import subprocess
import sys

from pyspark.sql import functions as F

from dockstat.operators import reports
from dockstat.sources.feeds import flatten_station_feed
from dockstat.sources.parse import parse_status, parse_weather
from dockstat.streaming import streams

from .compare import rows_of_spark

LOG = "msg_offset long, appended_at timestamp, msg_key binary, msg_value binary"
START = dt.datetime(2025, 10, 6)
EPOCH = 1_759_708_800  # START

NOT_OBJECTS = ["{'station_id':'A'}", '{"station_id":"A"} trailing', '{"station_id":"A"}{"station_id":"B"}',
               '{"station_id":"A"},{"station_id":"B"}', "", "null", "[]", "[1]", '"x"', "{bad"]
EXTREMES = [-2 ** 63, -10 ** 13, -62_135_596_801, 2 ** 63 - 1, 10 ** 11]


def _log(spark, values, start=START, offset=0):
    rows = [(offset + i, start + dt.timedelta(minutes=i), None, None if v is None else v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LOG)


def _status(epoch, bikes=3, docks=1, station="A"):
    return (f'{{"station_id":"{station}","num_bikes_available":{bikes},"num_docks_available":{docks},'
            f'"last_reported":{epoch}}}')


def _write(frame, folder, name):
    path = os.path.join(folder, name)
    frame.repartition(3).write.parquet(path)
    return path


def test_feed_elements_stay_json(spark):
    body = '{"data":{"stations":[{"a":1,"b":null},"A",null,3]}}'
    rows = spark.createDataFrame([(1, "station_status", 200, body)], "response_id long, feed string, http_status int, body string")
    found = flatten_station_feed(rows).orderBy("element_index").collect()
    assert [r.station_record for r in found] == ['{"a":1,"b":null}', '"A"', "null", "3"]


def test_streams_read_logs_of_several_files_and_go_on(spark, tmp_path):
    """The log is a folder; later files hold new, repeated and late messages."""
    first = _log(spark, [_status(EPOCH + 60 * i, bikes=i) for i in range(20)])
    more = _log(spark, [_status(EPOCH + 86_400), _status(EPOCH + 60, station="B")], offset=20).unionByName(first.limit(5))
    path = _write(first, tmp_path, "status_log.parquet")
    _write(first, tmp_path, "status_log_old.parquet")  # another table, not to be read
    run = lambda: streams.hourly_station_counts(spark, str(tmp_path), str(tmp_path / "table"), str(tmp_path / "checkpoint"))

    def batch():
        return parse_status(spark.read.parquet(path)).groupBy("status_date", "status_hour").agg(
            F.count(F.lit(1)), F.countDistinct("station_id"), F.sum("num_bikes_available"), F.sum("num_docks_available"))

    assert sorted(rows_of_spark(run())) == sorted(rows_of_spark(batch()))
    more.write.mode("append").parquet(path)
    for _ in range(2):
        assert sorted(rows_of_spark(run())) == sorted(rows_of_spark(batch()))


def test_feed_messages_are_numbered_apart(spark, tmp_path):
    kind = "response_id long, feed string, fetched_at timestamp, http_status int, body string"
    body = '{"data":{"stations":[{"station_id":"A"},{"station_id":"B"}]}}'
    ids = [[2 ** 43 + 5, 1], [2 ** 62]]
    for k, own in enumerate(ids):
        spark.createDataFrame([(i, "station_status", START, 200, body) for i in own], kind) \
            .write.mode("append").parquet(str(tmp_path / "feed_responses.parquet"))
        found = streams.station_feed_ingest(spark, str(tmp_path), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        assert found.count() == 2 * sum(map(len, ids[:k + 1]))
    offsets = [r.msg_offset for r in spark.read.parquet(str(tmp_path / "out/status_log")).collect()]
    assert sorted(offsets) == list(range(6))


def test_one_fast_clock_hides_no_later_windows(spark, tmp_path):
    log = _log(spark, [_status(EPOCH), _status(EPOCH + 50 * 365 * 86_400)])
    path = _write(log, tmp_path, "status_log.parquet")
    run = lambda: streams.windowed_utilization(spark, str(tmp_path), str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    run()
    for day in range(1, 4):
        _log(spark, [_status(EPOCH + day * 86_400)], START + dt.timedelta(days=day), offset=10 * day).write.mode("append").parquet(path)
        found = run()
    assert {r.window_start.date() for r in found.collect()} >= {START.date(), (START + dt.timedelta(days=1)).date()}


class _Half:
    """A stand-in for a fitted model."""

    def transform(self, rows):
        return rows.withColumn("prediction", F.lit(0.5))


def test_messages_before_their_weather_are_scored_later(spark, tmp_path):
    _write(_log(spark, [_status(EPOCH), _status(EPOCH + 86_400), _status(EPOCH, station="B")]), tmp_path, "status_log.parquet")
    stations = spark.createDataFrame([("A", 10)], "station_id string, capacity int")

    def weather(days):
        values = ['{"timestamp":"2025-10-%02dT08:00","temperature":9.5,"wind_speed":3.5,"cloudiness":40}' % d for d in days]
        return reports.daily_weather(parse_weather(_log(spark, values)))

    def run(days, known):
        found = streams.score_status_stream(spark, str(tmp_path), _Half(), known, weather(days), str(tmp_path / "t"), str(tmp_path / "c"))
        return sorted(r.msg_offset for r in found.collect())

    assert run([6], stations) == [0]
    assert run([6, 7], stations) == [0, 1]
    both = stations.unionByName(spark.createDataFrame([("B", 5)], stations.schema))
    assert run([6, 7], both) == [0, 1, 2]
    assert run([6, 7], both) == [0, 1, 2]


def test_equal_values_deviate_by_zero(spark):
    status = parse_status(_log(spark, [_status(EPOCH + i, bikes=1, docks=2, station=f"s{i}") for i in range(7)]))
    info = spark.createDataFrame([(f"s{i}",) for i in range(7) for _ in range(i + 1)], "station_id string")
    daily = spark.createDataFrame([(START.date(),)], "weather_date date")
    row = reports.daily_utilization_summary_weighted(reports.latest_status_per_day(status), info, daily).first()
    assert row.std_dev_docking_station_utilisation == 0 and row.average_docking_station_utilisation == 1 / 3


def test_submitted_settings_survive():
    code = ("from dockstat.session import build_session; s = build_session(); "
            "print(s.sparkContext.master, s.conf.get('spark.sql.shuffle.partitions'))")
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.sql.shuffle.partitions=77 pyspark-shell"}
    found = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=120)
    assert found.stdout.split()[-2:] == ["local[2]", "77"]
