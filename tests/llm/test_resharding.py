"""Resharding: equal shards, nothing lost, and no more moved than needed."""

import itertools
import random

import pytest

from dockstat.llm.folders import new_folder
from dockstat.llm.resharding import min_cost_flow, new_ranges, reshard


def _table(spark, files):
    path = new_folder(spark, "test-reshard")
    for rows in files:
        spark.createDataFrame(rows, "doc_id long, text string, slot string, line long").coalesce(1).write.mode("append").parquet(path)
    return path


@pytest.mark.parametrize("sizes, shards", [([50], 4), ([3, 0, 40, 7], 4), ([5, 5, 5], 7), ([2], 5), ([9, 1, 8, 2, 7, 3], 3)])
def test_every_row_gets_one_place(spark, sizes, shards):
    ids = itertools.count()
    text = lambda i: [None, "", "x" * 2000, "é"][i % 4]
    files = [[(i // 2, text(i), "own", 1) for i in itertools.islice(ids, size)] for size in sizes]  # repeated ids
    path = _table(spark, files)
    got = reshard(spark, path, new_folder(spark, "test-reshard"), shards)
    assert got.columns == ["doc_id", "text", "line", "shard", "slot"]
    rows = got.collect()
    key = lambda r: (r[0], str(r[1]))
    assert sorted(((r.doc_id, r.text) for r in rows), key=key) == sorted(((r[0], r[1]) for f in files for r in f), key=key)
    places = {n: sorted(r.slot for r in rows if r.shard == n) for n in range(shards)}
    assert all(slots == list(range(len(slots))) for slots in places.values())
    assert max(map(len, places.values())) - min(map(len, places.values())) <= 1


def test_even_shards_stay_where_they_are(spark):
    path = _table(spark, [[(i, "text", "", 0) for i in range(8)]] * 3)
    out = new_folder(spark, "test-reshard")
    assert reshard(spark, path, out, 3).count() == 24
    assert spark.read.schema("doc_id long").parquet(out).count() == 0


def test_an_empty_table_stays_empty(spark):
    assert reshard(spark, _table(spark, [[]]), new_folder(spark, "test-reshard"), 4).count() == 0


def test_flow_is_the_cheapest():
    """Against all ways to send whole blocks of one row."""
    pick = random.Random(5)
    for _ in range(20):
        sums = [(pick.randrange(3), block, 1, pick.randrange(1, 50)) for block in range(6)]
        sums = sorted({s[:2]: s for s in sums}.values())
        moved = sum(size for (old, _, _, size), r in zip(sums, new_ranges(sums, 3)) if r[4] != old)
        least = min(sum(s[3] for s, shard in zip(sums, ways) if s[0] != shard)
                    for ways in itertools.product(range(3), repeat=6) if all(ways.count(n) == 2 for n in range(3)))
        assert moved == least


def test_flow_can_be_sent_back():
    # The cheapest first path has to be given up for the largest flow.
    arcs = [(0, 1, 1, 1), (0, 2, 1, 5), (1, 2, 1, 0), (1, 3, 1, 6), (2, 3, 1, 1)]
    assert min_cost_flow(arcs, 0, 3) == [1, 1, 0, 1, 1]
