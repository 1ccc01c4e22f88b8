"""Incremental loads: results against reference SQL or a plain-Python
classification, and reruns or batch-wise runs ending with the same table."""

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dockstat.operators import dimension
from dockstat.plans.inputs import info_rows
from dockstat.session import job_folder

from .compare import rows_of_spark

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$")


def _expected_reason(value, key):
    if value is None:
        return "null_value"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_encoding"
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json_object"
    if not isinstance(obj, dict):
        return "not_json_object"
    v = obj.get(key)
    if key == "station_id":
        ok = isinstance(v, (str, int, float)) and not isinstance(v, bool)
    else:
        ok = isinstance(v, str) and bool(ISO.match(v))
        if ok:
            try:
                dt.datetime.fromisoformat(v)
            except ValueError:
                ok = False
    return None if ok else "missing_key"


def test_history_merged_in_any_order_equals_full(spark, odd):
    info = info_rows(spark, odd).cache()
    cols = ["station_id", "name", "lat", "lon", "capacity", "valid_from", "valid_to", "is_current"]
    full = sorted(rows_of_spark(dimension.info_history(info).select(cols)), key=repr)
    late = F.col("msg_offset") % 3 == 0
    for parts in ([~late, late], [late, ~late]):
        first = info.where(parts[0])
        history = dimension.merge_history(None, first, first)
        merged = dimension.merge_history(history, info.where(parts[1]), info)
        rerun = dimension.merge_history(merged, info, info)
        assert sorted(rows_of_spark(merged.select(cols)), key=repr) == full
        assert sorted(rows_of_spark(rerun.select(cols)), key=repr) == full


def test_late_message_between_two_versions(spark):
    kind = "station_id string, name string, lat float, lon float, capacity int, appended_at timestamp, msg_offset long"
    at = lambda hour: dt.datetime(2025, 10, 6 + hour // 24, hour % 24)
    rows = [("s", name, 1.0, 2.0, 5, at(hour), i) for i, (name, hour) in
            enumerate([("x", 0), ("x", 3), ("y", 30), ("z", 1)])]
    info = spark.createDataFrame(rows, kind)
    early = info.where("msg_offset < 3")
    merged = dimension.merge_history(dimension.merge_history(None, early, early), info.where("msg_offset = 3"), info)
    assert [(r.name, r.valid_from, r.valid_to) for r in merged.orderBy("valid_from").collect()] == [
        ("x", at(0), at(1)), ("z", at(1), at(3)), ("x", at(3), at(30)), ("y", at(30), None)]


def test_kafka_records_map_to_log_columns(spark):
    from dockstat.sources.logs import PARTITION_SHIFT, as_log
    # Made-up Kafka source rows: the same offset in two partitions.
    rows = [(None, b"{}", "t", 0, 5, dt.datetime(2025, 1, 1)),
            (None, b"{}", "t", 1, 5, dt.datetime(2025, 1, 1))]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                     "offset long, timestamp timestamp")
    out = as_log(df).collect()
    assert [r.msg_offset for r in out] == [5, (1 << PARTITION_SHIFT) + 5]
    assert out[0].msg_value == bytearray(b"{}")


def test_write_once_skips_a_completed_batch(spark):
    from dockstat.sources import sinks
    path = job_folder(spark, "test-write-once", fresh=True)
    df = spark.range(5)
    spark.range(3).write.parquet(f"{path}/_attempt-broken")  # what a lost attempt leaves
    sinks.write_once(df, f"{path}/batch=0")
    sinks.write_once(df, f"{path}/batch=0")
    assert spark.read.parquet(path).count() == 5


def test_publish_records_appends_each_offset_once(spark):
    from dockstat.sources import sinks
    # Made-up rows published as JSON messages to a file-backed log.
    df = spark.createDataFrame([(1, "A", None), (2, "B", 3)],
                               "msg_offset long, station_id string, n int")
    log = job_folder(spark, "test-publish", fresh=True)
    sinks.publish_records(df, ["station_id", "n"], log_path=log)
    out = sinks.publish_records(df, ["station_id", "n"], log_path=log)
    got = {r.msg_offset: json.loads(bytes(r.msg_value).decode("utf-8")) for r in out.collect()}
    assert got == {1: {"station_id": "A", "n": None}, 2: {"station_id": "B", "n": 3}}
