"""The day-bucketed sequence helpers against a plain-Python walk over each
entity's ordered rows, on made-up readings where one entity is far hotter
than the others and sequences cross many day boundaries."""

import random

from pyspark.sql import functions as F

from dockstat.operators.sequences import with_next, with_previous, with_running_counts


def _rows():
    rng = random.Random(7)
    rows = []
    for entity, n in (("hot", 3000), ("a", 40), ("b", 1)):
        times = sorted(rng.sample(range(0, 10 * 86400), n))
        rows += [(entity, t // 86400, t, rng.choice([0, 0, 1, 5])) for t in times]
    return rows


def test_previous_next_and_running_counts_match_a_plain_walk(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "entity string, day long, t long, v int")
    prev = with_previous(df, "entity", "day", "t", ["v"])
    nxt = with_next(prev, "entity", "day", "t", ["v"])
    counted = with_running_counts(nxt, "entity", "day", "t", {"zeros": F.col("v") == 0})
    got = {(r.entity, r.t): (r.prev_v, r.next_v, r.position, r.zeros, r.entity_rows)
           for r in counted.collect()}
    want = {}
    for entity in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == entity), key=lambda r: r[2])
        zeros = 0
        for i, (_, _, t, v) in enumerate(seq):
            zeros += v == 0
            want[(entity, t)] = (seq[i - 1][3] if i else None,
                                 seq[i + 1][3] if i + 1 < len(seq) else None,
                                 i, zeros, len(seq))
    assert got == want
