"""How good the utilization forecast is on days and stations that it has not
seen, and the forecast of the coming day."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ..functions.columns import md5_bucket
from . import forecast
from .features import FEATURES, LABEL

BACKTEST_DDL = ("test_date date, train_rows long, test_rows long, rmse double, mae double, "
                "persistence_rmse double, mean_rmse double")
TUNING_DDL = "trees int, max_depth int, cv_rmse double, chosen boolean, test_rmse double"
DAY_AHEAD_DDL = ("station_id string, forecast_date date, forecast_hour int, predicted_utilization double, "
                 "predicted_bikes double")
FOLDS = 4


def _rmse(guess: Column) -> Column:
    return F.sqrt(F.avg(F.pow(guess - F.col(LABEL), 2)))


def _in_fixed_order(rows: DataFrame) -> DataFrame:
    """The same rows always in the same tasks and order, since the forest
    draws from them by position.  What else the table holds has no influence."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *FEATURES, LABEL).sortWithinPartitions(*FEATURES, LABEL)


def backtest(rows: DataFrame, min_dates: int = 7) -> DataFrame:
    """For each date that at least ``min_dates`` dates with rows precede, the
    errors of a forest trained on all earlier dates.

    ``rows`` are complete labelled rows with ``label_date`` and ``now``.  Two
    simple forecasts stand beside the forest: that nothing changes, and the
    mean training label.  A date's result depends on it and earlier dates only.
    """
    dates = [r[0] for r in rows.select("label_date").distinct().orderBy("label_date").collect()]
    out = []
    for date in dates[min_dates:]:
        train = rows.where(F.col("label_date") < F.lit(date))
        count, mean = train.agg(F.count(F.lit(1)), F.avg(LABEL)).first()
        model = forecast.train(_in_fixed_order(train))
        errors = model.transform(rows.where(F.col("label_date") == F.lit(date))).agg(
            F.count(F.lit(1)), _rmse(F.col("prediction")), F.avg(F.abs(F.col("prediction") - F.col(LABEL))),
            _rmse(F.col("now")), _rmse(F.lit(mean))).first()
        out.append((date, count, *errors))
    return rows.sparkSession.createDataFrame(out, BACKTEST_DDL)


def tune(rows: DataFrame, trees: tuple[int, ...], depths: tuple[int, ...]) -> tuple[DataFrame, PipelineModel | None]:
    """Cross-validate a forest for each pair of settings and train the best.

    ``rows`` have the ``split`` 'train' or 'test'.  All rows of a station are
    in the same fold, so each is scored by a model that never saw its station.
    Ties go to fewer trees, then to less depth.  Returns the scores and the
    chosen model; no score and no model with rows in fewer than two folds.
    """
    spark = rows.sparkSession
    train = rows.where("split = 'train'").withColumn("fold", md5_bucket("station_id") % FOLDS)
    folds = [r[0] for r in train.select("fold").distinct().orderBy("fold").collect()]
    if len(folds) < 2:
        return spark.createDataFrame([], TUNING_DDL), None
    scores = []
    for count in trees:
        for depth in depths:
            total, wrong = 0, 0.0
            for fold in folds:
                model = forecast.train(_in_fixed_order(train.where(F.col("fold") != fold)), numTrees=count, maxDepth=depth)
                scored = model.transform(train.where(F.col("fold") == fold))
                n, error = scored.agg(F.count(F.lit(1)), F.sum(F.pow(F.col("prediction") - F.col(LABEL), 2))).first()
                total, wrong = total + n, wrong + error
            scores.append(((wrong / total) ** 0.5, count, depth))
    best = min(scores)
    model = forecast.train(_in_fixed_order(train), numTrees=best[1], maxDepth=best[2])
    test = model.transform(rows.where("split = 'test'")).agg(_rmse(F.col("prediction"))).first()[0]
    table = [(count, depth, error, (error, count, depth) == best, test if (error, count, depth) == best else None)
             for error, count, depth in scores]
    return spark.createDataFrame(table, TUNING_DDL), model


def day_ahead(model: PipelineModel, stations: DataFrame, weather: Row) -> DataFrame:
    """Each station's utilization in every UTC hour of the day after that of
    ``weather``, a day's means, which the next day is taken to repeat.

    The model forecasts from the hour before.  Stations without a capacity get
    no forecast.
    """
    hours = (stations.where("capacity is not null")
             .select("station_id", "capacity", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("forecast_hour"))
             .withColumns({"temperature": F.lit(weather.avg_temperature), "wind_speed": F.lit(weather.avg_wind_speed),
                           "cloudiness": F.lit(weather.avg_cloudiness), "hour_of_day": (F.col("forecast_hour") + 23) % 24}))
    return model.transform(hours).select(
        "station_id", F.date_add(F.lit(weather.weather_date), 1).alias("forecast_date"), "forecast_hour",
        F.col("prediction").alias("predicted_utilization"),
        (F.col("prediction") * F.col("capacity")).alias("predicted_bikes"))
