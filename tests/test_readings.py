"""Reading-level, quality and dimension reports against reference SQL."""

import pytest

from dockstat.plans import readings, readings_sql

from .compare import assert_same_rows, rows_of_spark, rows_of_sql

CASES = [
    "status_poll_dedup", "weather_readings_dedup", "station_daily_profile",
    "station_hourly_utilization_profile", "system_daily_latest_totals",
    "station_net_flow_hourly", "empty_station_episodes", "empty_full_station_share",
    "disabled_equipment_daily", "ebike_share_by_hour", "utilization_by_area",
    "utilization_by_weather_band", "duplicate_message_report", "message_volume_by_hour",
    "late_status_audit", "orphan_status_stations", "stations_without_status",
    "stale_stations", "capacity_mismatch_report", "top_stations_by_reports",
    "station_info_history", "weekday_hour_utilization", "station_service_daily",
    "feed_response_health", "station_rebalancing_candidates",
    "empty_full_minutes_daily", "weather_effect_on_rentals",
]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    sql = getattr(readings_sql, name.upper() + "_SQL")
    assert_same_rows(getattr(readings, name)(spark, tables), tables, sql)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_approx_active_stations_within_bound(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {(r[0], r[1]): r[2] for r in
           rows_of_spark(readings.approx_active_stations_per_hour(spark, tables))}
    want, _ = rows_of_sql(tables, readings_sql.APPROX_ACTIVE_STATIONS_EXACT_SQL)
    assert set(got) == {(r[0], r[1]) for r in want}
    for d, h, exact in want:
        assert abs(got[(d, h)] - exact) <= max(1, 0.05 * exact)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_approx_quantiles_within_rank_bound(spark, request, folder):
    tables = request.getfixturevalue(folder)
    sql = readings_sql.with_parsed("""
        SELECT status_date, LIST(u ORDER BY u) FROM (
          SELECT status_date, CAST(num_bikes_available AS DOUBLE) /
                 NULLIF(CAST(num_bikes_available AS BIGINT) + num_docks_available, 0) AS u FROM S)
        WHERE status_date IS NOT NULL AND u IS NOT NULL GROUP BY status_date""")
    exact = {d: values for d, values in rows_of_sql(tables, sql)[0]}
    got = rows_of_spark(readings.approx_utilization_quantiles_daily(spark, tables))
    assert {r[0] for r in got} == set(exact)
    for day, n, p50, p90 in got:
        values = exact[day]
        assert n == len(values)
        for q, v in ((0.5, p50), (0.9, p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def _feed_expectation(rows):
    import datetime as dt
    import json as js
    out = {}
    for r in rows:
        key = (r["feed"], r["fetched_at"].astimezone(dt.timezone.utc).date())
        acc = out.setdefault(key, [0, 0, 0, 0, 0])
        acc[0] += 1
        if r["http_status"] != 200:
            acc[1] += 1
            continue
        try:
            body = js.loads(r["body"])
        except ValueError:
            body = None
        if r["feed"] in ("station_status", "station_information"):
            data = body.get("data") if isinstance(body, dict) else None
            stations = data.get("stations") if isinstance(data, dict) else None
            if not isinstance(stations, list):
                acc[2] += 1
            else:
                acc[3] += not stations
                acc[4] += len(stations)
        else:
            if isinstance(body, dict) and isinstance(body.get("current_weather"), dict):
                acc[4] += 1
            else:
                acc[2] += 1
    return {(f, d, *v) for (f, d), v in out.items()}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_feed_response_health_matches_plain_python(spark, request, folder):
    import pyarrow.parquet as pq
    tables = request.getfixturevalue(folder)
    want = _feed_expectation(pq.read_table(f"{tables}/feed_responses.parquet").to_pylist())
    got = set(rows_of_spark(readings.feed_response_health(spark, tables)))
    assert got == want


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_arrival_lag_counts_exact_and_percentiles_within_rank(spark, request, folder):
    tables = request.getfixturevalue(folder)
    sql = readings_sql.with_parsed("""
        SELECT status_date, status_hour, LIST(lag ORDER BY lag), COUNT(*) FILTER (WHERE lag > 3600)
        FROM (SELECT status_date, status_hour,
                     (epoch_us(appended_at) - last_reported * 1000000) / 1e6 AS lag
              FROM S WHERE last_reported IS NOT NULL AND last_reported < 100000000000)
        GROUP BY status_date, status_hour""")
    exact = {(d, h): (lags, late) for d, h, lags, late in rows_of_sql(tables, sql)[0]}
    got = rows_of_spark(readings.arrival_lag_by_hour(spark, tables))
    assert {(r[0], r[1]) for r in got} == set(exact)
    for d, h, n, late, mx, p50, p95 in got:
        lags, want_late = exact[(d, h)]
        assert n == len(lags) and late == want_late and abs(mx - lags[-1]) < 1e-6
        for q, v in ((0.5, p50), (0.95, p95)):
            ranks = [i + 1 for i, x in enumerate(lags) if abs(x - v) < 1e-6]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
