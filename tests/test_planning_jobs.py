"""Facts, trips, subtotals, stored summaries and station groups against plain
versions.  The small networks of stations are made up for the tests."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dockstat.operators import clusters, in_force, nearby
from dockstat.plans import planning, planning_sql
from dockstat.plans.readings_sql import READINGS_CTE, UTILIZATION
from dockstat.sources.parse_sql import with_parsed

from .compare import assert_same_rows, rows_of_spark, rows_of_sql

DAY = dt.date(2025, 10, 6)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("job, sql", [
    ("station_reading_facts_job", planning_sql.STATION_READING_FACTS_SQL),
    ("utilization_breakdown", planning_sql.UTILIZATION_BREAKDOWN_SQL),
    ("walking_alternatives_report", planning_sql.WALKING_ALTERNATIVES_SQL)])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(getattr(planning, job)(spark, tables), tables, sql)


def test_latest_record_of_each_moment(spark):
    """Against a walk through all records, with equal times, gaps of days and
    one entity that has most rows."""
    pick = random.Random(1)
    at = lambda hours: dt.datetime(2025, 10, 6) + dt.timedelta(hours=hours)
    records = {(e, pick.randrange(200)) for e in "aaab" for _ in range(25)}
    moments = [(pick.choice("aaabc"), pick.randrange(-5, 220)) for _ in range(300)]
    left = spark.createDataFrame([(e, at(h), i) for i, (e, h) in enumerate(moments)], "id string, at timestamp, n int")
    right = spark.createDataFrame([(e, at(h), h) for e, h in records], "id string, at timestamp, hour int")
    got = {r.n: r.latest and r.latest.hour for r in in_force.with_latest(left, right, "id", "at").collect()}
    assert got == {i: max((h for e, h in records if e == entity and h <= moment), default=None)
                   for i, (entity, moment) in enumerate(moments)}


def _plain_trips(stations):
    """All pairs of an hour from nearest to farthest."""
    def km(a, b):
        (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
        part = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        return round(2 * 6371 * math.asin(math.sqrt(min(part, 1))), 9)

    trips, hours = set(), defaultdict(list)
    for hour, name, place, bikes, docks in stations:
        hours[hour].append((name, place, bikes, (bikes + docks) // 2))
    for hour, rows in hours.items():
        spare = {n: b - t for n, _, b, t in rows if b > t}
        pairs = sorted((km(p, q), r, d, t) for r, p, b, t in rows if b == 0 and t >= 1 for d, q, *_ in rows if d in spare)
        served = set()
        for far, receiver, donor, target in pairs:
            if receiver not in served and spare[donor]:
                moved = min(target, spare[donor])
                spare[donor] -= moved
                served.add(receiver)
                trips.add((hour, receiver, donor, moved, round(far, 6)))
    return trips


@pytest.mark.parametrize("seed, side, first_km", [(1, 4, 1.0), (2, 12, 0.2), (3, 3, 50.0)])
def test_trips_follow_the_sequential_rule(spark, seed, side, first_km):
    """On a grid, where many distances are equal."""
    pick = random.Random(seed)
    places = {f"s{i}": (40 + pick.randrange(side) / 128, -74 + pick.randrange(side) / 128) for i in range(40)} | {"far": (-41.0, 174.0)}
    rows = [(hour, name, place, pick.choice([0, 0, 2, 9, 20]), pick.choice([0, 1, 7, 20]))
            for hour in range(3) for name, place in places.items()]
    start = int(dt.datetime(2025, 10, 6, tzinfo=dt.timezone.utc).timestamp())
    readings = spark.createDataFrame(
        [(n, start + h * 3600 + 60, DAY, h, b, d) for h, n, _, b, d in rows] + [(n, start + h * 3600, DAY, h, 5, 5) for h, n, *_ in rows],
        "station_id string, last_reported long, status_date date, status_hour int, num_bikes_available int, num_docks_available int")
    stations = spark.createDataFrame([(n, *p) for n, p in places.items()] + [("unplaced", None, 0.0)], "station_id string, lat double, lon double")
    got = nearby.rebalancing_trips(readings, stations, first_km).collect()
    assert {(r.status_hour, r.receiver_id, r.donor_id, r.bikes_moved, round(r.distance_km, 6)) for r in got} == _plain_trips(rows)
    assert len(got) == len({(r.status_hour, r.receiver_id) for r in got})


def test_trips_over_the_tables(spark, odd):
    got = rows_of_spark(planning.rebalancing_trip_plan(spark, odd))
    assert got and len({r[:3] for r in got}) == len(got)


def test_near_pairs_equal_all_pairs(spark):
    pick = random.Random(2)
    points = [(str(i), pick.uniform(51.4, 51.6), pick.uniform(-0.1, 0.1)) for i in range(150)]
    points += [("pole", 90.0, 10.0), ("pole too", 89.999, -170.0), ("date line", 0.0, 180.0), ("date line too", 0.0, -179.999)]
    df = spark.createDataFrame(points, "station_id string, lat double, lon double")
    both = df.toDF("a", "lat1", "lon1").crossJoin(df.toDF("b", "lat2", "lon2"))
    want = both.where(nearby.distance_km(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2")) <= 2).select("a", "b")
    got = nearby.pairs_within(df, df, 2.0).select("left.station_id", "right.station_id")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert {("pole", "pole too"), ("date line", "date line too")} <= set(map(tuple, got.collect()))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_stored_summaries_answer_within_their_error(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows, _ = rows_of_sql(tables, with_parsed(READINGS_CTE + f"""
        SELECT * FROM (SELECT station_id, status_date, {UTILIZATION} AS u FROM R) WHERE u IS NOT NULL"""))
    exact, first = defaultdict(list), min(r[1] for r in rows)
    for station, day, u in rows:
        for key in (("day", day), ("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1)), ("all", first)):
            exact[key].append((u, station))
    got = {r[:2]: r[2:] for r in rows_of_spark(planning.usage_summary_store_job(spark, tables))}
    assert set(got) == set(exact)
    for key, (readings, stations, *quantiles) in got.items():
        values = sorted(u for u, _ in exact[key])
        count = len({s for _, s in exact[key]})
        assert readings == len(values) and abs(stations - count) <= max(1, 0.05 * count)
        for share, value in zip((0.5, 0.9), quantiles):
            ranks = [i for i, u in enumerate(values, 1) if u == value]
            assert min(abs(rank - share * readings) for rank in ranks) <= 0.03 * readings + 1


def _cluster_laws(rows, profiles, k):
    assert {r.cluster for r in rows} == set(range(k)) and {r.station_id for r in rows} == set(profiles)
    groups = defaultdict(list)
    for r in rows:
        groups[r.cluster].append(profiles[r.station_id])
    means = {c: [sum(v) / len(v) for v in zip(*own)] for c, own in groups.items()}
    assert [sum(means[c]) for c in range(k)] == sorted(sum(means[c]) for c in range(k))
    far = lambda p, c: math.dist(p, means[c])
    for r in rows:
        assert r.cluster_stations == len(groups[r.cluster]) and abs(r.distance - far(profiles[r.station_id], r.cluster)) < 1e-9
    total = sum(r.distance ** 2 for r in rows)
    assert sum(min(far(p, c) for c in means) ** 2 for p in profiles.values()) >= 0.99 * total - 1e-12


def test_station_clusters_over_the_tables(spark, odd):
    profile = planning.readings.station_hourly_utilization_profile(planning._readings(spark, odd))
    _cluster_laws(planning.station_usage_clusters(spark, odd).collect(),
                  {r.station_id: r.profile for r in clusters.hour_profiles(profile).collect()}, 4)


@pytest.mark.parametrize("levels, k", [([], 0), ([0.5], 1), ([0.1, 0.9], 2), ([0.1, 0.1001, 0.1002, 0.9, 0.9], 4)])
def test_station_clusters_with_few_profiles(spark, levels, k):
    rows = [(f"{level}-{i}", hour, None if hour == 3 else level) for i, level in enumerate(levels) for hour in range(5)]
    hourly = spark.createDataFrame(rows + [("silent", 1, None)], "station_id string, status_hour int, avg_utilization double")
    found = clusters.usage_clusters(hourly, 4).collect()
    _cluster_laws(found, {f"{level}-{i}": [level] * 24 for i, level in enumerate(levels)}, k)
