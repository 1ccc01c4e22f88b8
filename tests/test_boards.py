"""The live board and the table of outages: any landing order and any restart
ends with the result of one run over everything."""

import json
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dockstat.plans import streams as plans
from dockstat.plans.streams_sql import STATION_OUTAGES_SQL
from dockstat.session import job_folder
from dockstat.streaming import boards

from .compare import assert_same_rows, rows_of_spark


def _land(table: pa.Table, folder: str, name: str, part: int) -> None:
    pq.write_table(table, os.path.join(folder, f"{name}_part{part}.parquet"))


def _shuffled(table: pa.Table, seed: int) -> pa.Table:
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    return table.take(order)


def _plain_board(responses):
    """The board from all responses at once."""
    whole = lambda v: v if isinstance(v, int) and not isinstance(v, bool) and abs(v) < 1 << 31 else None
    status, info = {}, {}
    for r in responses:
        try:
            body = json.loads(r["body"]) if r["http_status"] == 200 else None
        except ValueError:
            continue
        data = body.get("data") if isinstance(body, dict) else None
        stations = data.get("stations") if isinstance(data, dict) else None
        if r["feed"] == "weather" or not isinstance(stations, list):
            continue
        for i, s in enumerate(stations):
            if s.get("station_id") is None:
                continue
            poll = (r["fetched_at"], r["response_id"], i)
            if r["feed"] == "station_status":
                time = s.get("last_reported") if isinstance(s.get("last_reported"), int) else None
                rank = time if time is not None and time < 10 ** 11 else float("-inf")
                values = (time, *[whole(s.get(c)) for c in boards.STATUS_VALUES[1:]])
                status.setdefault(str(s["station_id"]), []).append((rank, poll, values))
            else:
                name = s.get("name") if isinstance(s.get("name"), str) else None
                info.setdefault(str(s["station_id"]), []).append((poll, (name, whole(s.get("capacity")))))
    newest = lambda rows: max(rows, key=lambda x: x[:-1])[-1]
    return {(k, *(newest(info[k]) if k in info else (None, None)), *newest(v)) for k, v in status.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_board_in_any_landing_order(spark, odd, seed):
    responses = pq.read_table(f"{odd}/feed_responses.parquet")
    mixed = _shuffled(responses, seed)
    folder = tempfile.mkdtemp(prefix="run-board-")
    table, checkpoint = (job_folder(spark, f"test-board/{x}", fresh=True) for x in ("table", "checkpoint"))
    third = mixed.num_rows // 3
    for part, start in enumerate((0, third, 2 * third)):
        _land(mixed.slice(start, third if part < 2 else None), folder, "feed_responses", part)
        board = boards.station_board(spark, folder, table, checkpoint)
    assert set(rows_of_spark(board)) == _plain_board(responses.to_pylist())
    again = boards.station_board(spark, folder, table, checkpoint)
    assert again.count() == len(_plain_board(responses.to_pylist()))


def test_board_takes_information_that_comes_later(spark):
    """The two stations and their records are made up for the test."""
    folder = tempfile.mkdtemp(prefix="run-board-")
    table, checkpoint = (job_folder(spark, f"test-board/{x}", fresh=True) for x in ("table", "checkpoint"))

    def land(number, feed, hour, **record):
        body = json.dumps({"data": {"stations": [{"station_id": "a", **record}]}})
        row = spark.createDataFrame([(number, feed, f"2025-10-06 {hour}:00:00", 200, body)],
                                    "response_id long, feed string, fetched_at string, http_status int, body string")
        row.withColumn("fetched_at", row.fetched_at.cast("timestamp")).coalesce(1).write.parquet(f"{folder}/feed_responses_part{number}.parquet")
        return rows_of_spark(boards.station_board(spark, folder, table, checkpoint))

    assert land(1, "station_status", 10, last_reported=500, num_bikes_available=3) == [("a", None, None, 500, 3, None, None)]
    assert land(2, "station_information", 9, name="Pier", capacity=9) == [("a", "Pier", 9, 500, 3, None, None)]
    # An older reading and one in milliseconds replace nothing.
    land(3, "station_status", 11, last_reported=400, num_bikes_available=8)
    assert land(4, "station_status", 12, last_reported=500_000_000_000, num_bikes_available=8) == [("a", "Pier", 9, 500, 3, None, None)]


@pytest.mark.parametrize("seed", [3, 4])
def test_outages_in_any_landing_order(spark, odd, seed):
    log = _shuffled(pq.read_table(f"{odd}/status_log.parquet"), seed)
    folder = tempfile.mkdtemp(prefix="run-outages-")
    table, checkpoint = (job_folder(spark, f"test-outages/{x}", fresh=True) for x in ("table", "checkpoint"))
    third = log.num_rows // 3
    for part, start in enumerate((0, third, 2 * third)):
        _land(log.slice(start, third + 200), folder, "status_log", part)  # some messages land twice
        found = boards.station_outages(spark, folder, table, checkpoint)
    assert_same_rows(found, odd, STATION_OUTAGES_SQL)
    assert_same_rows(boards.station_outages(spark, folder, table, checkpoint), odd, STATION_OUTAGES_SQL)


def test_streams_over_the_tables(spark, sf0001):
    assert_same_rows(plans.station_outages_stream(spark, sf0001), sf0001, STATION_OUTAGES_SQL)
    want = _plain_board(pq.read_table(f"{sf0001}/feed_responses.parquet").to_pylist())
    assert set(rows_of_spark(plans.live_station_board_stream(spark, sf0001))) == want


def test_a_late_reading_joins_two_outages(spark):
    parts = spark.createDataFrame([("a", 0, 100, 5), ("a", 7300, 7400, 2), ("a", 3700, 3700, 1), ("b", 0, 0, 1), ("b", 3601, 3601, 1)],
                                  "station_id string, started long, last_seen long, readings long")
    got = {tuple(r) for r in boards.as_outages(parts, 3600).collect()}
    assert got == {("a", 0, 7400, 8), ("b", 0, 0, 1), ("b", 3601, 3601, 1)}
