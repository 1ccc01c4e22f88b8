"""Lost rentals, the city's timeline, the weather outlook, the field inventory
and the validated load, against plain Python over the odd tables."""

import json
import re
from collections import Counter, defaultdict

import pytest
from dockstat.plans import readings
from dockstat.sources.schemas import INFO_COLUMNS, STATUS_COLUMNS, WEATHER_COLUMNS

KEYS = {"status_log": STATUS_COLUMNS, "info_log": INFO_COLUMNS, "weather_log": WEATHER_COLUMNS}


@pytest.fixture(scope="module")
def stations(spark, odd):
    found = defaultdict(list)
    for r in readings.status_poll_dedup(spark, odd).collect():
        if r.num_bikes_available is not None and r.num_docks_available is not None:
            found[r.station_id].append(r)
    return {s: sorted(rows, key=lambda r: r.last_reported) for s, rows in found.items()}


def test_lost_rentals(spark, odd, stations):
    want = {}
    for station, rows in stations.items():
        rows = [r for r in rows if r.num_bikes_available or r.num_docks_available]
        held = [(a, (b.last_reported - a.last_reported) / 3600, max(0, a.num_bikes_available - b.num_bikes_available))
                for a, b in zip(rows, rows[1:]) if b.last_reported - a.last_reported <= 86_400]
        taken, hours = Counter(), Counter()
        for r, lasts, n in held:
            if r.num_bikes_available:
                taken[r.status_hour] += n
                hours[r.status_hour] += lasts
        for r, lasts, _ in held:
            own = want.setdefault((station, r.status_date), [0, 0, 0])
            own[0] += lasts
            if not r.num_bikes_available:
                own[1] += lasts
                own[2] += lasts * (taken[r.status_hour] / hours[r.status_hour] if hours[r.status_hour] else 0)
    got = {(r.station_id, r.status_date): [r.hours_observed, r.hours_empty, r.lost_rentals]
           for r in readings.lost_rentals_daily(spark, odd).collect()}
    assert set(got) == set(want) and all(got[k] == pytest.approx(want[k]) for k in want)


def test_timeline(spark, odd, stations):
    rows = {s: [r for r in own if r.last_reported > 0] for s, own in stations.items()}
    newest = max(r.last_reported for own in rows.values() for r in own)
    want = defaultdict(lambda: [0] * 6)
    for own in rows.values():
        for r, after in zip(own, [*own[1:], None]):
            end = min(r.last_reported + 86_400, newest, after.last_reported - 1 if after else newest)
            for at in range(-(-r.last_reported // 900) * 900, end + 1, 900):
                b, d = r.num_bikes_available, r.num_docks_available
                want[at] = [x + y for x, y in zip(want[at], [1, b, d, b == 0 != d, d == 0 != b, b == d == 0])]
    frame = readings.network_availability_timeline(spark, odd)
    got = {r[0]: list(r[1:]) for r in frame.selectExpr("unix_seconds(instant)", *frame.columns[1:]).collect()}
    assert got == dict(want)


def _objects(spark, odd, name):
    seen = {r.msg_offset: r for r in spark.read.parquet(f"{odd}/{name}.parquet").selectExpr("msg_offset", "unix_micros(appended_at) at", "msg_value").collect()}
    for r in seen.values():
        try:
            found = json.loads(bytes(r.msg_value or b"").decode())
        except ValueError:
            continue
        if isinstance(found, dict):
            yield r.at, found


def test_field_inventory(spark, odd):
    kinds = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array", int: "number", float: "number"}
    want = defaultdict(list)
    for name in KEYS:
        for at, found in _objects(spark, odd, name):
            for key, value in found.items():
                want[name, key, kinds[type(value)]].append(at)
    rows = readings.message_field_inventory(spark, odd).selectExpr(
        "source", "field", "json_type", "messages", "unix_micros(first_seen) low", "unix_micros(last_seen) high", "in_schema").collect()
    assert {tuple(r) for r in rows} == {(s, f, t, len(x), min(x), max(x), f in KEYS[s]) for (s, f, t), x in want.items()}


def test_weather_outlook(spark, odd):
    want = defaultdict(list)
    for r in spark.read.parquet(f"{odd}/feed_responses.parquet").where("feed = 'weather' and http_status = 200").collect():
        try:
            hourly = (json.loads(r.body) or {}).get("hourly") or {}
        except (ValueError, TypeError, AttributeError):
            continue
        for k, text in enumerate(hourly.get("time") or []):
            if isinstance(text, str) and re.match(r"\d{4}-\d\d-\d\dT\d\d:\d\d$", text):
                at = lambda name: (hourly.get(name) or [])[k:k + 1]
                want[text].append((r.fetched_at, r.response_id, k, at("precipitation"), at("cloudcover")))
    rows = readings.weather_hourly_outlook(spark, odd).collect()
    assert {r.weather_timestamp for r in rows} == set(want)
    for r in rows:
        last = max(want[r.weather_timestamp], key=lambda x: x[:3])
        assert (r.fetched_at, r.responses) == (last[0], len({x[1] for x in want[r.weather_timestamp]}))
        assert r.precipitation == (None if last[3] in ([], [None]) else pytest.approx(last[3][0], rel=1e-6))
        assert r.cloudiness == (last[4][0] if last[4] else None)
