"""Reports on a small hand-built set of messages whose results are worked out
by hand: a repeated poll, an offline station (0 bikes, 0 docks), a station
without information, a day without weather, a malformed message, repeated
information and weather polls.  All rows are made up for the test."""

import datetime as dt
import json
import math

import pytest

from dockstat.operators import features, reports
from dockstat.sources.parse import parse_station_info, parse_status, parse_weather
from dockstat.sources.schemas import LOG_SCHEMA

T0 = dt.datetime(2025, 2, 16, 12, 0, 0)

STATUS = [  # offset, station, bikes, docks, last_reported
    (1, "A", 5, 15, 1739517000), (2, "A", 5, 15, 1739517000), (3, "A", 10, 10, 1739521200),
    (4, "B", 0, 0, 1739520300), (5, "C", 9, 3, 1739521800), (6, "A", 15, 5, 1739610000),
    (7, "B", 2, 8, 1739611800), (8, "A", 4, 16, 1739700000)]
INFO = [(1, "A", "Alder St", 20), (2, "A", "Alder St", 20), (3, "B", "Birch Av", 10),
        (4, "D", "Dock Rd", 30)]
WEATHER = [(1, "2025-02-14T07:00", 1, 10, None, 0), (2, "2025-02-14T07:00", 1, 10, None, 0),
           (3, "2025-02-14T08:00", 4, 16, 50, 0.5), (4, "2025-02-15T09:00", 6, 8, 100, 0)]


def _log(spark, rows):
    data = [(off, T0 + dt.timedelta(seconds=off), None, body) for off, body in rows]
    return spark.createDataFrame(data, LOG_SCHEMA)


@pytest.fixture(scope="module")
def logs(spark):
    status = [(o, json.dumps({"station_id": s, "num_bikes_available": b,
                              "num_docks_available": d, "last_reported": t}).encode())
              for o, s, b, d, t in STATUS] + [(9, b"{bad")]
    # Copies of a landed batch repeat an offset exactly.
    status.append(status[0])
    info = [(o, json.dumps({"station_id": s, "name": n, "capacity": c, "lat": 40.7,
                            "lon": -74.0}).encode()) for o, s, n, c in INFO]
    weather = [(o, json.dumps({"location_name": "Test City", "timestamp": ts, "temperature": t,
                               "wind_speed": w, "cloudiness": c, "precipitation": p}).encode())
               for o, ts, t, w, c, p in WEATHER]
    return (parse_status(_log(spark, status), keep_arrival=True),
            parse_station_info(_log(spark, info)),
            parse_weather(_log(spark, weather), keep_arrival=True))


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def _rows_close(got, want):
    assert len(got) == len(want), (got, want)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)


def test_copies_count_once_and_bad_message_is_all_null(logs):
    status, _, _ = logs
    rows = status.collect()
    assert sorted(r.msg_offset for r in rows) == list(range(1, 10))
    bad = [r for r in rows if r.msg_offset == 9][0]
    assert all(bad[c] is None for c in bad.asDict() if c not in ("msg_offset", "appended_at"))


def test_hourly_usage_weights_by_weather_messages(logs):
    status, _, weather = logs
    got = [tuple(r) for r in reports.hourly_usage(status, weather).collect()]
    _rows_close(got, [(7, dt.date(2025, 2, 14), 1, 30, 90, 2.0, 12.0),
                      (8, dt.date(2025, 2, 14), 3, 57, 39, 2.0, 12.0),
                      (9, dt.date(2025, 2, 15), 2, 17, 13, 6.0, 8.0)])


def test_system_utilization(logs):
    status, _, weather = logs
    got = [tuple(r) for r in reports.system_utilization(status, weather).collect()]
    _rows_close(got, [(0.442857, 0.75, 0.2, 2.470588, 11.529412, 64.285714)])


def test_system_utilization_without_common_dates_is_one_null_row(spark, logs):
    status, _, weather = logs
    none = weather.where("weather_date > DATE'2030-01-01'")
    got = [tuple(r) for r in reports.system_utilization(status, none).collect()]
    assert got == [(None,) * 6]


def test_daily_weather(logs):
    _, _, weather = logs
    got = sorted(tuple(r) for r in reports.daily_weather(weather).collect())
    _rows_close(got, [(dt.date(2025, 2, 14), 2.0, 12.0, 50.0, 0.5),
                      (dt.date(2025, 2, 15), 6.0, 8.0, 100.0, 0.0)])


def test_station_weather_detail(logs):
    status, info, weather = logs
    rows = reports.station_weather_detail(status, info, weather).collect()
    assert len(rows) == 8
    assert sum(r.station_id == "A" for r in rows) == 5
    b = [r for r in rows if r.station_id == "B"]
    assert len(b) == 3 and sum(r.utilization_rate is None for r in b) == 2


def test_latest_status_per_day(logs):
    status, _, _ = logs
    rows = reports.latest_status_per_day(status).collect()
    assert sorted(r.msg_offset for r in rows) == [3, 4, 5, 6, 7, 8, 9]


def test_snapshot_and_daily_summary(logs):
    status, info, weather = logs
    latest = reports.latest_status_per_day(status)
    snap = reports.daily_station_snapshot(latest, info, reports.daily_weather(weather))
    rows = snap.collect()
    assert len(rows) == 6
    assert sorted(r.utilization_rate for r in rows if r.station_id == "A") == [0.5, 0.5, 0.75, 0.75]
    got = sorted(tuple(r) for r in reports.daily_utilization_summary(snap).collect())
    _rows_close(got, [(dt.date(2025, 2, 14), 0.5, 0.5, 0.5, 0.0),
                      (dt.date(2025, 2, 15), 0.566667, 0.75, 0.2, 0.317543)])


def test_training_set_pairs_next_snapshot(logs):
    status, info, weather = logs
    got = sorted(tuple(r)[:7] for r in features.training_set(status, info, weather).collect())
    _rows_close(got, sorted([(2.0, 12.0, 50.0, 8, 20, 0.5, "A"),
                             (6.0, 8.0, 100.0, 8, 20, 0.75, "A"),
                             (6.0, 8.0, 100.0, 9, 20, 0.75, "A"),
                             (6.0, 8.0, 100.0, 8, 10, 0.2, "B")]))


def test_training_set_with_newest_info_uses_next_day(logs):
    status, info, weather = logs
    got = sorted(tuple(r)[:7] for r in
                 features.training_set_dedup_info(status, info, weather).collect())
    _rows_close(got, sorted([(6.0, 8.0, 100.0, 8, 20, 0.75, "A"),
                             (6.0, 8.0, 100.0, 8, 10, 0.2, "B")]))


def test_field_types_are_checked(spark):
    # Made-up messages with values of the wrong JSON type.
    status = [(1, b'{"station_id": 100006, "num_bikes_available": "7", "is_renting": true}'),
              (2, b'{"station_id": true, "num_bikes_available": 3}'),
              (3, b'{"station_id": {"id": "x"}, "num_docks_available": 4}'),
              (4, b'{"station_id": "true", "last_reported": 1739517000}'),
              (5, b'{"station_id": "[not json]", "eightd_has_available_keys": "false"}'),
              (6, b'  {"station_id": " spaced  id "}  ')]
    rows = {r.msg_offset: r for r in parse_status(_log(spark, status)).collect()}
    assert rows[1].station_id == "100006" and rows[1].num_bikes_available is None
    assert rows[1].is_renting is None
    assert rows[2].station_id is None and rows[2].num_bikes_available == 3
    assert rows[3].station_id is None and rows[3].num_docks_available == 4
    assert rows[4].station_id == "true" and rows[4].status_date == dt.date(2025, 2, 14)
    assert rows[5].station_id == "[not json]" and rows[5].eightd_has_available_keys is None
    assert rows[6].station_id == " spaced  id "
    info = [(1, b'{"station_id": "A", "name": 42, "lat": "40.7", "lon": -74, "capacity": 20}'),
            (2, b'{"station_id": "B", "name": "1st Ave & Main", "capacity": 19.5}')]
    rows = {r.msg_offset: r for r in parse_station_info(_log(spark, info)).collect()}
    assert rows[1].name is None and rows[1].lat is None and rows[1].lon == -74.0
    assert rows[2].name == "1st Ave & Main" and rows[2].capacity is None
