"""Backtest, tuning and day-ahead forecast."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dockstat.operators import evaluation
from dockstat.plans import forecast

FIRST = dt.date(2025, 10, 1)
ROWS = ("temperature double, wind_speed double, cloudiness double, hour_of_day int, capacity int, utilization_rate double, "
        "station_id string, name string, label_date date, now double, split string")


def _rows(spark, days, stations=12):
    """Made-up stations that are fuller at night, the larger the more."""
    return spark.createDataFrame(
        [(10.0 + day, 5.0, 50.0, hour, 10 + s, 0.2 + (hour < 6) * 0.5 + s / 100, f"s{s}", None, FIRST + dt.timedelta(day), 0.4,
          "test" if s % 5 == 0 else "train") for day in range(days) for hour in range(12) for s in range(stations)], ROWS)


def test_later_dates_change_no_earlier_result(spark):
    short = evaluation.backtest(_rows(spark, 5), 3).collect()
    long = evaluation.backtest(_rows(spark, 7).repartition(3), 3).collect()
    assert len(short) == 2 and len(long) == 4
    for one, other in zip(short, long):  # sums may be taken in another order
        assert one[:3] == other[:3] and list(one[3:]) == pytest.approx(list(other[3:]), rel=1e-9)
    assert [(r.test_date, r.train_rows, r.test_rows) for r in short] == [
        (FIRST + dt.timedelta(3), 432, 144), (FIRST + dt.timedelta(4), 576, 144)]
    assert all(r.mae <= r.rmse < r.mean_rmse for r in long)
    assert evaluation.backtest(_rows(spark, 3), 3).count() == 0


def test_tuning_chooses_the_smallest_error(spark):
    scores, model = evaluation.tune(_rows(spark, 3), (5, 10), (1, 4))
    rows = scores.collect()
    best = min(rows, key=lambda r: (r.cv_rmse, r.trees, r.max_depth))
    assert len(rows) == 4 and [r for r in rows if r.chosen] == [best] == [r for r in rows if r.test_rmse is not None]
    assert model.stages[-1].getNumTrees == best.trees
    assert evaluation.tune(_rows(spark, 1, stations=1), (5,), (1,))[1] is None


def test_day_ahead_forecast(spark, odd):
    got = forecast.day_ahead_forecast_job(spark, odd)
    labels = forecast._hourly_rows(spark, odd).agg(F.min("utilization_rate"), F.max("utilization_rate")).first()
    rows = got.join(forecast.merge_dimension(None, forecast.info_rows(spark, odd)).select("station_id", "capacity"), "station_id").collect()
    assert len(rows) == got.count() and len({(r.station_id, r.forecast_hour) for r in rows}) == len(rows)
    values = {}
    for r in rows:
        assert labels[0] <= r.predicted_utilization <= labels[1]
        assert values.setdefault((r.capacity, r.forecast_hour), r.predicted_utilization) == r.predicted_utilization
        assert abs(r.predicted_bikes - r.predicted_utilization * r.capacity) < 1e-9
    assert forecast.day_ahead_forecast_job(spark, odd, "1999-01-01").count() == 0
