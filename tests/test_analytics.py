"""Analytics and snapshot reports against their literal SQL statements."""

import pytest

from dockstat.plans import analytics, analytics_sql

from .compare import assert_same_rows

CASES = [
    ("parse_status_messages", analytics_sql.PARSE_STATUS_MESSAGES_SQL),
    ("parse_weather_messages", analytics_sql.PARSE_WEATHER_MESSAGES_SQL),
    ("parse_station_info_messages", analytics_sql.PARSE_STATION_INFO_MESSAGES_SQL),
    ("hourly_usage_summary", analytics_sql.HOURLY_USAGE_SUMMARY_SQL),
    ("hourly_usage_no_fanout", analytics_sql.HOURLY_USAGE_NO_FANOUT_SQL),
    ("hourly_usage_local_time", analytics_sql.HOURLY_USAGE_LOCAL_TIME_SQL),
    ("system_utilization", analytics_sql.SYSTEM_UTILIZATION_SQL),
    ("system_utilization_no_fanout", analytics_sql.SYSTEM_UTILIZATION_NO_FANOUT_SQL),
    ("station_weather_detail", analytics_sql.STATION_WEATHER_DETAIL_SQL),
    ("daily_weather", analytics_sql.DAILY_WEATHER_SQL),
    ("latest_status_per_day", analytics_sql.LATEST_STATUS_PER_DAY_SQL),
    ("daily_station_snapshot", analytics_sql.DAILY_STATION_SNAPSHOT_SQL),
    ("daily_utilization_summary", analytics_sql.DAILY_UTILIZATION_SUMMARY_SQL),
    ("weather_gap_days", analytics_sql.WEATHER_GAP_DAYS_SQL),
    ("hourly_usage_with_hourly_weather", analytics_sql.HOURLY_USAGE_WITH_HOURLY_WEATHER_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(getattr(analytics, name)(spark, tables), tables, sql)


def test_views_support_sql(spark, sf0001):
    from dockstat.plans.inputs import register_views
    names = register_views(spark, sf0001)
    sql = f"SELECT COUNT(*) FROM {names['status']} WHERE status_date IS NOT NULL"
    parsed = analytics.parse_status_messages(spark, sf0001)
    assert spark.sql(sql).first()[0] == parsed.where("status_date IS NOT NULL").count()
