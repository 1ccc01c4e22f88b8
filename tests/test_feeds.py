"""Feed flattening and weather normalisation on made-up responses, and a few
single-rule cases of the reports."""

import datetime as dt
import json

from dockstat.operators import reports
from dockstat.sources.feeds import flatten_station_feed, normalize_weather
from dockstat.sources.parse import parse_status, parse_weather
from dockstat.sources.schemas import FEED_RESPONSE_SCHEMA, LOG_SCHEMA

T0 = dt.datetime(2025, 10, 6, 12, 0, 0)


def _responses(spark, rows):
    # Made-up feed responses: (id, feed, status, body).
    return spark.createDataFrame([(i, f, T0, s, b) for i, f, s, b in rows], FEED_RESPONSE_SCHEMA)


def test_station_feed_keeps_every_key_and_skips_bad_bodies(spark):
    rows = [(1, "station_status", 200, '{"data":{"stations":[{"a":1,"z":[1,2]},{"a":2}]}}'),
            (2, "station_status", 200, "{}"), (3, "station_status", 200, '{"data":{}}'),
            (4, "station_status", 200, '{"data":{"stations":[]}}'),
            (5, "station_information", 502, "<html>bad gateway</html>"),
            (6, "station_information", 200, '{"data":{"stations":[{"a":3}'),
            (7, "weather", 200, '{"data":{"stations":[{"a":4}]}}')]
    got = sorted((r.response_id, r.element_index, json.loads(r.station_record))
                 for r in flatten_station_feed(_responses(spark, rows)).collect())
    assert got == [(1, 0, {"a": 1, "z": [1, 2]}), (1, 1, {"a": 2})]


def test_weather_normalisation_rules(spark):
    cw = '"current_weather":{"temperature":9.5,"windspeed":12,"time":"2025-10-06T08:15"}'
    rows = [(1, "weather", 200, '{"latitude":41.1,"longitude":-72.8}'),
            (2, "weather", 200, "{" + cw + "}"),
            (3, "weather", 200, '{"latitude":41.1,' + cw + ',"hourly":{"precipitation":[],'
                                '"cloudcover":[]}}'),
            (4, "weather", 200, "{" + cw + ',"hourly":{"precipitation":[null,2],'
                                '"cloudcover":[10,90]}}'),
            (5, "weather", 429, "{" + cw + "}")]
    got = {r.response_id: r for r in normalize_weather(_responses(spark, rows), "Test City")
           .collect()}
    assert sorted(got) == [2, 3, 4]
    assert got[2].precipitation == 0.0 and got[2].cloudiness is None
    assert got[2].timestamp == "2025-10-06T08:15" and got[2].wind_speed == 12.0
    assert got[3].precipitation == 0.0 and got[3].cloudiness is None
    assert abs(got[3].latitude - 41.1) < 1e-5 and got[3].location_name == "Test City"
    assert got[4].precipitation is None and got[4].cloudiness == 10


def _log(spark, rows):
    return spark.createDataFrame([(o, T0, None, b) for o, b in rows], LOG_SCHEMA)


def test_latest_per_day_breaks_ties_by_highest_offset(spark):
    body = '{{"station_id": "A", "num_bikes_available": {}, "last_reported": 1759752000}}'
    status = parse_status(_log(spark, [(1, body.format(3).encode()), (2, body.format(7).encode())]))
    rows = reports.latest_status_per_day(status).collect()
    assert [(r.msg_offset, r.num_bikes_available) for r in rows] == [(2, 7)]


def test_one_reading_day_has_null_deviation_and_junk_times_are_null(spark):
    snap = spark.createDataFrame([(dt.date(2025, 10, 6), 0.5)],
                                 "status_date date, utilization_rate double")
    row = reports.daily_utilization_summary(snap).first()
    assert row.average_docking_station_utilisation == 0.5
    assert row.std_dev_docking_station_utilisation is None
    texts = ["", "N/A", "2025-10-05T24:00", "junk", "2025-10-05T20:15:30"]
    weather = parse_weather(_log(spark, [(i, json.dumps({"timestamp": t}).encode())
                                         for i, t in enumerate(texts)]))
    got = {r.msg_offset: (r.weather_hour, r.weather_date) for r in weather.collect()}
    assert got[4] == (20, dt.date(2025, 10, 5))
    assert all(got[i] == (None, None) for i in range(4))
