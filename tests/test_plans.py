"""Plan guards for the reports: no cartesian products or nested-loop joins
(no pairwise work), no Python UDF evaluation, and log scans that read only
the offset, time and message columns they need."""

import inspect

import pytest

from dockstat.plans import analytics, forecast, readings

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython")
SIDE_EFFECTS = {"parse_status_messages", "station_info_history"}


def _reports():
    for module in (analytics, readings):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"] \
                    and not name.startswith("_") \
                    and name not in SIDE_EFFECTS:
                yield name, fn
    for name in ("training_set", "training_set_dedup_info", "training_set_hourly_grain",
                 "hash_train_test_split", "split_counts"):
        yield name, getattr(forecast, name)


@pytest.mark.parametrize("name,fn", list(_reports()), ids=[n for n, _ in _reports()])
def test_plan_has_no_pairwise_or_python_work(spark, sf0001, name, fn):
    plan = fn(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan], plan
    for line in plan.splitlines():
        if "FileScan parquet" in line and "msg_value" in line:
            read = line.split("FileScan parquet", 1)[1].split("]", 1)[0]
            assert "msg_key" not in read, line
