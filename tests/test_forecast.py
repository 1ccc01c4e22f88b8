"""Forecasting features against reference SQL, and the model by its laws:
stable split, predictions within the training label range, importances,
persistence and exports."""

import hashlib
import json
import math

import pytest
from pyspark.sql import functions as F

from dockstat.functions import md5_bucket
from dockstat.operators import features
from dockstat.plans import forecast as plans
from dockstat.plans import forecast_sql

from .compare import assert_same_rows, rows_of_spark

SQL_CASES = ["training_set", "training_set_dedup_info", "training_set_hourly_grain",
             "hash_train_test_split", "split_counts"]


@pytest.mark.parametrize("name", SQL_CASES)
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    sql = getattr(forecast_sql, name.upper() + "_SQL")
    assert_same_rows(getattr(plans, name)(spark, tables), tables, sql)


def test_md5_bucket_matches_python(spark):
    keys = ["a", "100006", "e76799d2-0000-400b-839f-3eb3ff44e49f", "Grünhof"]
    got = [r[0] for r in spark.createDataFrame([(k,) for k in keys], "k string")
           .select(md5_bucket("k")).collect()]
    want = [int(hashlib.md5(k.encode("utf-8")).hexdigest()[:8], 16) % 100 for k in keys]
    assert got == want


@pytest.fixture(scope="module")
def run(spark, odd):
    return plans.ForestRun(spark, odd)


def test_split_keeps_each_station_on_one_side(run):
    sides = run.rows.groupBy("station_id").agg(F.countDistinct("split").alias("n")).collect()
    assert all(r.n == 1 for r in sides)


def test_predictions_keep_test_rows_and_label_range(run):
    scored = run.predictions()
    lo, hi = run.train_rows.agg(F.min(features.LABEL), F.max(features.LABEL)).first()
    rows = scored.collect()
    assert all(lo - 1e-12 <= r.prediction <= hi + 1e-12 for r in rows)
    test = sorted(tuple(r) for r in run.test_rows.select(*features.FEATURES, features.LABEL,
                                                         "station_id", "name").collect())
    back = sorted(tuple(r.features) + (r.utilization_rate, r.station_id, r.name) for r in rows)
    assert [tuple(float(x) for x in t[:5]) + t[5:] for t in test] == back


def test_model_persist_reload_scores_identically(spark, odd):
    rows = plans.model_persist_reload(spark, odd).collect()
    assert rows and all(r.prediction == r.reloaded_prediction for r in rows)


def test_prediction_export_round_trip(spark, odd):
    back = plans.prediction_export(spark, odd)
    orig = plans.utilization_forest_predictions(spark, odd)
    got = sorted((tuple(json.loads(r.features)), r.utilization_rate, r.prediction, r.station_id,
                  r.name) for r in back.collect())
    want = sorted((tuple(r.features), r.utilization_rate, r.prediction, r.station_id, r.name)
                  for r in orig.collect())
    assert got == want


def test_prediction_sample_laws(spark, odd):
    sample = rows_of_spark(plans.prediction_sample(spark, odd))
    universe = set(rows_of_spark(plans.utilization_forest_predictions(spark, odd)))
    assert len(sample) <= 20 and len(set(sample)) == len(sample)
    assert set(sample) <= universe
