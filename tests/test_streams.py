"""Streaming jobs: the final result equals the batch result, landed copies
count once, and a restart from the checkpoint neither loses nor repeats."""

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from dockstat.operators import dimension, reports
from dockstat.plans import analytics_sql, streams_sql
from dockstat.plans import streams as plans
from dockstat.plans.forecast import ForestRun
from dockstat.plans.inputs import info_rows, weather_rows
from dockstat.session import job_folder
from dockstat.streaming import streams

from .compare import assert_same_rows, rows_of_spark


def _land_in_two_parts(src_dir: str, name: str) -> str:
    """Copy a log into a fresh folder as two files; the second also repeats
    some rows of the first, as a batch landed twice would."""
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    half = table.num_rows // 2
    folder = tempfile.mkdtemp(prefix="run-landing-")
    pq.write_table(table.slice(0, half), os.path.join(folder, f"{name}_part1.parquet"))
    second = pa.concat_tables([table.slice(half), table.slice(0, min(50, half))])
    return folder, second


def test_status_landing_survives_restart_and_copies(spark, odd):
    folder, second = _land_in_two_parts(odd, "status_log")
    table = job_folder(spark, "test-landing/table", fresh=True)
    ckpt = job_folder(spark, "test-landing/ckpt", fresh=True)
    streams.status_landing(spark, folder, table, ckpt)
    pq.write_table(second, os.path.join(folder, "status_log_part2.parquet"))
    streams.status_landing(spark, folder, table, ckpt)
    final = streams.status_landing(spark, folder, table, ckpt)
    assert_same_rows(final, odd, analytics_sql.PARSE_STATUS_MESSAGES_SQL)


def test_daily_weather_stream_equals_batch(spark, odd):
    assert_same_rows(plans.streaming_daily_weather(spark, odd), odd,
                     analytics_sql.DAILY_WEATHER_SQL)


def test_hourly_counts_stream_equals_batch(spark, odd):
    assert_same_rows(plans.streaming_hourly_station_counts(spark, odd), odd,
                     streams_sql.STREAMING_HOURLY_STATION_COUNTS_SQL)


def test_latest_state_stream_equals_batch(spark, odd):
    assert_same_rows(plans.streaming_latest_station_state(spark, odd), odd,
                     streams_sql.STREAMING_LATEST_STATION_STATE_SQL)


def _feed_rows(tables):
    return pq.read_table(f"{tables}/feed_responses.parquet").to_pylist()


def test_station_feed_ingest_equals_plain_python(spark, sf0001):
    want = set()
    for r in _feed_rows(sf0001):
        if r["feed"] not in ("station_status", "station_information") or r["http_status"] != 200:
            continue
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        stations = body.get("data", {}).get("stations") if isinstance(body, dict) and \
            isinstance(body.get("data"), dict) else None
        if isinstance(stations, list):
            for i, s in enumerate(stations):
                want.add((r["response_id"], r["feed"], i, json.dumps(s, sort_keys=True)))
    got = {(a, b, c, json.dumps(json.loads(d), sort_keys=True))
           for a, b, c, d in rows_of_spark(plans.station_feed_ingest_stream(spark, sf0001))}
    assert got == want


def test_numbers_go_on_from_the_newest_batch_with_messages(spark):
    log = job_folder(spark, "test-numbers", fresh=True) + "/log"
    assert streams.last_number(spark, log, 0) is None
    for batch, numbers in enumerate([range(3), range(3, 9), (), (), (), range(9, 12)]):
        spark.createDataFrame([(n,) for n in numbers], "msg_offset long").write.parquet(f"{log}/batch={batch}")
    assert [streams.last_number(spark, log, batch) for batch in range(7)] == [None, 2, 8, 8, 8, 8, 11]


def test_weather_feed_ingest_equals_plain_python(spark, sf0001):
    want = set()
    for r in _feed_rows(sf0001):
        if r["feed"] != "weather" or r["http_status"] != 200:
            continue
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("current_weather"), dict):
            continue
        cw, hourly = body["current_weather"], body.get("hourly") or {}
        precip = hourly.get("precipitation") or []
        cloud = hourly.get("cloudcover") or []
        want.add((r["response_id"], cw.get("time"), precip[0] if precip else 0.0,
                  cloud[0] if cloud else None))
    got = {(r[0], r[2], None if r[6] is None else round(r[6], 4), r[5])
           for r in rows_of_spark(plans.weather_feed_ingest_stream(spark, sf0001))}
    assert got == {(a, b, None if c is None else round(float(c), 4), d) for a, b, c, d in want}


def test_scoring_stream_equals_batch_scoring(spark, odd):
    model = ForestRun(spark, odd).model
    stations = dimension.merge_dimension(None, info_rows(spark, odd))
    daily = reports.daily_weather(weather_rows(spark, odd))
    table = job_folder(spark, "test-scoring/table", fresh=True)
    ckpt = job_folder(spark, "test-scoring/ckpt", fresh=True)
    got = streams.score_status_stream(spark, odd, model, stations, daily, table, ckpt)
    again = streams.score_status_stream(spark, odd, model, stations, daily, table, ckpt)
    assert got.count() == again.count()
    rows = rows_of_spark(got)
    assert len({r[0] for r in rows}) == len(rows)


def test_weather_feed_ingest_matches_reference_sql(spark, sf0001):
    assert_same_rows(plans.weather_feed_ingest_stream(spark, sf0001), sf0001,
                     streams_sql.WEATHER_FEED_INGEST_STREAM_SQL)


def test_streams_accept_a_prepared_source(spark, odd):
    # A stream of topic records built by the caller (here: the landed files).
    source = streams.read_log_stream(spark, odd, "status_log")
    table = job_folder(spark, "test-source/table", fresh=True)
    ckpt = job_folder(spark, "test-source/ckpt", fresh=True)
    got = streams.status_landing(spark, "/unused", table, ckpt, source=source)
    assert_same_rows(got, odd, analytics_sql.PARSE_STATUS_MESSAGES_SQL)


def test_continuous_ingest_runs_until_stopped(spark, sf0001):
    out = job_folder(spark, "test-continuous/out", fresh=True)
    ckpt = job_folder(spark, "test-continuous/ckpt", fresh=True)
    query = streams.station_feed_ingest(spark, sf0001, out, ckpt, processing_time="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    landed = spark.read.parquet(f"{out}/records").count()
    assert landed == plans.station_feed_ingest_stream(spark, sf0001).count()


def test_windowed_utilization_emits_closed_windows_like_batch(spark, odd):
    from pyspark.sql import functions as F

    from dockstat.functions import epoch_to_timestamp, utilization_rate
    from dockstat.plans.inputs import status_rows
    got = plans.windowed_utilization_with_watermark(spark, odd)
    # Readings at the epoch itself (last_reported 0) are never later than the
    # initial watermark, so the stream drops them as late, and readings from
    # clocks that run fast are left out.
    rows = (status_rows(spark, odd, keep_arrival=True).where(F.col("station_id").isNotNull())
            .withColumn("reported_at", epoch_to_timestamp("last_reported"))
            .where(F.col("last_reported") > 0)
            .where(F.col("reported_at") <= F.col("appended_at") + F.expr("INTERVAL 60 SECONDS")))
    watermark = rows.agg(F.max("reported_at")).first()[0]
    batch = (rows.groupBy(F.window("reported_at", "1 hour"), "station_id")
             .agg(F.count(F.lit(1)).alias("readings"),
                  F.avg(utilization_rate()).alias("avg_utilization"))
             .select("station_id", F.col("window.start").alias("window_start"),
                     F.col("window.end").alias("window_end"), "readings", "avg_utilization"))
    import datetime as dt
    closed = batch.where(F.col("window_end") <= F.lit(watermark - dt.timedelta(hours=2)))
    want = {r[:4]: r[4] for r in rows_of_spark(closed)}
    have = {r[:4]: r[4] for r in rows_of_spark(got)}
    assert set(have) == set(want)
    assert all(abs(have[k] - want[k]) < 1e-9 for k in want if want[k] is not None)


def test_stream_scores_equal_batch_scores(spark, odd):
    from pyspark.sql import functions as F

    from dockstat.plans.inputs import status_rows
    model = ForestRun(spark, odd).model
    stations = dimension.merge_dimension(None, info_rows(spark, odd))
    daily = reports.daily_weather(weather_rows(spark, odd))
    table = job_folder(spark, "test-scoring-eq/table", fresh=True)
    ckpt = job_folder(spark, "test-scoring-eq/ckpt", fresh=True)
    streamed = streams.score_status_stream(spark, odd, model, stations, daily, table, ckpt)
    day = daily.where(F.col("avg_temperature").isNotNull() & F.col("avg_wind_speed").isNotNull()
                      & F.col("avg_cloudiness").isNotNull()).select(
        F.col("weather_date").alias("status_date"), F.col("avg_temperature").alias("temperature"),
        F.col("avg_wind_speed").alias("wind_speed"), F.col("avg_cloudiness").alias("cloudiness"))
    rows = (status_rows(spark, odd).where(F.col("station_id").isNotNull()
                                          & F.col("status_date").isNotNull())
            .join(stations.where(F.col("capacity").isNotNull()).select("station_id", "capacity"),
                  "station_id")
            .join(day, "status_date")
            .select("msg_offset", "station_id", "temperature", "wind_speed", "cloudiness",
                    F.col("status_hour").alias("hour_of_day"), "capacity"))
    batch = model.transform(rows).select("msg_offset", "station_id", "prediction")
    want = {r[0]: r for r in rows_of_spark(batch)}
    have = {r[0]: r for r in rows_of_spark(streamed)}
    assert set(have) == set(want)
    assert all(have[k][1] == want[k][1] and abs(have[k][2] - want[k][2]) < 1e-12 for k in want)
