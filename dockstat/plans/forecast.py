"""Forecasting jobs over a folder of message logs: labelled training rows,
the stable split, the utilization forest and its evaluation and exports.

Each public function takes ``(spark, tables_dir)``.  Jobs that write
(exports, model folders) place their output under the shared folder named
by ``spark.checkpoint.dir``; see :mod:`dockstat.session`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation, features, forecast, reports
from ..operators.dimension import merge_dimension
from ..session import keyed_folder, run_folder
from ..sources import sinks
from .inputs import info_rows, status_rows, weather_rows

PREDICTION_SCHEMA = ("features STRING, utilization_rate DOUBLE, prediction DOUBLE, "
                     "station_id STRING, name STRING")


def _inputs(spark: SparkSession, tables_dir: str):
    return status_rows(spark, tables_dir), info_rows(spark, tables_dir), \
        weather_rows(spark, tables_dir)


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows as the forecast job builds them (every information
    message joined)."""
    return features.training_set(*_inputs(spark, tables_dir))


def training_set_dedup_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows built with each station's newest information only."""
    return features.training_set_dedup_info(*_inputs(spark, tables_dir))


def training_set_hourly_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows at hourly grain (label exactly one hour later)."""
    return features.training_set_hourly_grain(*_inputs(spark, tables_dir))


def hash_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete labelled rows (newest information) with a stable split by
    station."""
    rows = features.complete_rows(training_set_dedup_info(spark, tables_dir))
    return features.hash_split(rows)


def split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each side of the stable split."""
    return features.split_counts(hash_train_test_split(spark, tables_dir))


MODEL_ROOT = "forecast/model"


def save_model(spark: SparkSession, model, tables_dir: str, root: str = MODEL_ROOT) -> str:
    """Save a fitted pipeline in a new folder for its input folder and mark
    the save complete; returns the folder."""
    path = run_folder(spark, root, tables_dir)
    forecast.save(model, f"{path}/pipeline")
    spark.createDataFrame([("saved",)], "state string").coalesce(1) \
        .write.mode("errorifexists").text(f"{path}/saved")
    return f"{path}/pipeline"


def latest_model_folder(spark: SparkSession, tables_dir: str) -> str | None:
    """The most recently completed model save for an input folder."""
    found = sinks.current_version(spark, keyed_folder(spark, MODEL_ROOT, tables_dir),
                                  prefix="run-", marker="saved")
    return None if found is None else f"{found}/pipeline"


class ForestRun:
    """The utilization forest trained on the stable split's 'train' side.

    The split rows are materialized once in the shared checkpoint folder, so
    training passes, scoring and metrics read them instead of re-running
    the parse and join plan.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, seed: int = forecast.DEFAULT_SEED):
        self.spark = spark
        self.rows = sinks.cut_lineage(hash_train_test_split(spark, tables_dir))
        self.train_rows = self.rows.where(F.col("split") == "train").drop("split")
        self.test_rows = self.rows.where(F.col("split") == "test").drop("split")
        self.model = forecast.train(self.train_rows, seed=seed)

    def predictions(self) -> DataFrame:
        return forecast.score(self.model, self.test_rows)

    def mean_train_label(self) -> float | None:
        return self.train_rows.agg(F.avg(features.LABEL)).first()[0]


def utilization_forest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the stable 'train' side and score the 'test' side."""
    return ForestRun(spark, tables_dir).predictions()


def prediction_error_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE and MAE on the 'test' side, and the RMSE of always predicting
    the mean training label."""
    run = ForestRun(spark, tables_dir)
    return forecast.error_metrics(run.predictions(), baseline=run.mean_train_label())


def feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of each feature; also exported as CSV Feature,Importance."""
    run = ForestRun(spark, tables_dir)
    return export_importances(spark, run.model,
                              run_folder(spark, "forecast/feature_importances", tables_dir))


def model_persist_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the fitted pipeline, load it back and score the 'test' side with
    both; the two predictions must be equal on every row."""
    run = ForestRun(spark, tables_dir)
    loaded = forecast.load(save_model(spark, run.model, tables_dir))
    keyed = run.test_rows.withColumn("_row", F.monotonically_increasing_id())
    keyed = sinks.cut_lineage(keyed)
    original = run.model.transform(keyed).select("_row", "station_id", "name",
                                                 features.LABEL, "prediction")
    reloaded = loaded.transform(keyed).select(
        "_row", F.col("prediction").alias("reloaded_prediction"))
    return original.join(reloaded, "_row").drop("_row")


def prediction_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                      n: int = 20) -> DataFrame:
    """About ``fraction`` of the scored rows at random, distinct, at most
    ``n``: a sampling report, so the limit is the feature."""
    return ForestRun(spark, tables_dir).predictions().sample(fraction=fraction).distinct().limit(n)


def export_importances(spark: SparkSession, model, path: str) -> DataFrame:
    """Write the importances as one CSV file ``Feature,Importance``."""
    table = forecast.importances_frame(spark, model)
    sinks.write_single_csv(table, path)
    return table


def export_run_report(report: DataFrame, path: str) -> None:
    """Write the one-row run report as JSON (a one-row file)."""
    sinks.write_json(report, path, single_file=True)


def export_predictions(scored: DataFrame, path: str) -> None:
    """Write scored rows as CSV, the feature vector as JSON array text."""
    sinks.write_csv(scored.withColumn("features", F.to_json("features")), path)


def prediction_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the scored 'test' rows to a CSV folder and return them as read
    back from it."""
    path = run_folder(spark, "forecast/predictions", tables_dir)
    export_predictions(ForestRun(spark, tables_dir).predictions(), path)
    return sinks.read_csv(spark, path, PREDICTION_SCHEMA)


def _hourly_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = features.training_set_hourly_grain(*_inputs(spark, tables_dir), keep_times=True)
    return sinks.cut_lineage(features.complete_rows(rows))


def forecast_backtest_job(spark: SparkSession, tables_dir: str, min_dates: int = 7) -> DataFrame:
    """Test the forecast on each day by a model trained on earlier days only."""
    return evaluation.backtest(_hourly_rows(spark, tables_dir).where("now is not null"), min_dates)


def day_ahead_forecast_job(spark: SparkSession, tables_dir: str, base_date=None) -> DataFrame:
    """Forecast every station's hours of the day after ``base_date`` (default:
    the last day with status and full weather), save the model and write the
    forecast to a table."""
    status, info, weather = _inputs(spark, tables_dir)
    daily = (reports.daily_weather(weather)
             .where("avg_temperature is not null and avg_wind_speed is not null and avg_cloudiness is not null")
             .join(status.select(F.col("status_date").alias("weather_date")).distinct(), "weather_date", "left_semi"))
    if base_date is not None:
        daily = daily.where(F.col("weather_date") == F.lit(base_date).cast("date"))
    last = daily.orderBy(F.desc("weather_date")).first()
    rows = _hourly_rows(spark, tables_dir)
    if last is None or rows.isEmpty():
        return spark.createDataFrame([], evaluation.DAY_AHEAD_DDL)
    model = forecast.train(rows)
    save_model(spark, model, tables_dir, "forecast/day_ahead_model")
    table = evaluation.day_ahead(model, merge_dimension(None, info), last)
    path = run_folder(spark, "forecast/day_ahead", tables_dir)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def forecast_tuning_job(spark: SparkSession, tables_dir: str, trees: tuple[int, ...] = (20, 60),
                        depths: tuple[int, ...] = (3, 5, 8)) -> DataFrame:
    """Choose the forest's settings by cross-validation over stations and save
    the best model."""
    rows = sinks.cut_lineage(hash_train_test_split(spark, tables_dir))
    scores, best = evaluation.tune(rows, trees, depths)
    if best is not None:
        save_model(spark, best, tables_dir, "forecast/tuned_model")
    return scores
