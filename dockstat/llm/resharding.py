"""Changing the number of shards of a table while moving as little as possible.

The table's files, in the order of their names, form the old shards, and each
row has a fixed place among its shard's rows.  A minimum-cost flow sends blocks
of rows from the old shards to the new ones: staying costs nothing, moving
costs the rows' mean bytes, and the new shards take equal numbers of rows.  As
a flow splits a shard into a few ranges of places, a row's new shard and place
follow from its old place alone; texts are neither joined nor shuffled.  Only
files that lose rows are written anew.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .folders import written

RANGES = "old int, block int, start long, stop long, shard int, first_slot long"


def reshard(spark: SparkSession, path: str, out: str, shards: int, blocks: int = 32) -> DataFrame:
    """Lay the Parquet table at ``path`` (with a column ``text``) out in
    ``shards`` shards whose numbers of rows differ by one at most.

    Returns the table's rows with ``shard`` and ``slot``, their place in the
    shard, without gaps from 0 (columns of these names are replaced).  Rows of
    files that lose rows are read from ``out``, a new folder with one part per
    shard, the others from where they are.  A row's bytes are those of its
    text, plus one; a null text has none.  All rows are kept, repeated ones
    too; an empty table stays empty.  ``blocks`` is the number of pieces into
    which the flow may cut an old shard (a piece may be split once more); what
    meets in one place are sums for shards times blocks.
    """
    rows = spark.read.parquet(path)
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    rows = rows.select(F.struct(*columns).alias("row"), F.col("_metadata.file_path").alias("file"),
                       F.col("_metadata.row_index").alias("line"))
    files = written(_old_shards(rows.groupBy("file").agg(F.count(F.lit(1)).alias("lines")), shards), "reshard-files")
    place = F.col("before") + F.col("line")
    placed = (rows.join(files, "file").withColumn("place", place)
              .withColumn("block", F.floor(F.col("place") * blocks / F.col("held")).cast("int")))
    size = F.coalesce(F.octet_length("row.text"), F.lit(0)) + 1
    sums = placed.groupBy("old", "block").agg(F.count(F.lit(1)).alias("rows"), F.sum(size).alias("bytes")).collect()
    ranges = spark.createDataFrame(new_ranges([tuple(r) for r in sums], shards), RANGES)
    found = (placed.join(ranges, ["old", "block"]).where("place >= start and place < stop")
             .withColumn("slot", F.col("first_slot") + F.col("place") - F.col("start")))
    losing = written(found.where("shard != old").select("file").distinct(), "reshard-losing")
    (found.join(losing, "file", "left_semi").select("row.*", "slot", "shard")
     .write.partitionBy("shard").option("compression", "zstd").parquet(out))
    names = [*columns, "shard", "slot"]
    kept = found.join(losing, "file", "left_anti").select("row.*", "shard", "slot")
    return kept.unionByName(spark.read.schema(kept.schema).parquet(out).select(names))


def _old_shards(files: DataFrame, shards: int) -> DataFrame:
    """Each file's old shard, the rows before it there and all rows there.
    One small row per file meets in one task."""
    by_name = Window.orderBy("file")
    number = F.row_number().over(by_name) - 1
    files = files.withColumn("old", F.floor(number * shards / F.greatest(F.count(F.lit(1)).over(Window.partitionBy()),
                                                                       F.lit(shards))).cast("int"))
    own = Window.partitionBy("old")
    return files.select("file", "old", (F.sum("lines").over(own.orderBy("file")) - F.col("lines")).alias("before"),
                        F.sum("lines").over(own).alias("held"))


def new_ranges(sums: list[tuple[int, int, int, int]], shards: int) -> list[tuple]:
    """Where the rows of each block go, given (old shard, block, rows, bytes):
    ranges of places (old, block, start, stop, shard, first_slot)."""
    sums = sorted(sums)
    total = sum(rows for _, _, rows, _ in sums)
    source, sink, spare, moving = range(4)
    new = lambda shard: 4 + shard
    arcs = [(spare, sink, total % shards, 0)]
    for shard in range(shards):
        arcs += [(new(shard), sink, total // shards, 0), (new(shard), spare, 1, 0), (moving, new(shard), total, 0)]
    for i, (old, _, rows, size) in enumerate(sums, 4 + shards):
        arcs += [(source, i, rows, 0), (i, new(old), rows, 0), (i, moving, rows, -(-size // rows))]
    flow = min_cost_flow(arcs, source, sink)

    # Whatever moves fills the free places of the new shards in turn.
    free = [[shard, amount] for (a, b, _, _), amount in zip(arcs, flow) if a == moving and amount for shard in [b - 4]]
    moved = {a: amount for (a, b, _, _), amount in zip(arcs, flow) if b == moving}
    filled, out, place = [0] * shards, [], {}
    for i, (old, block, rows, _) in enumerate(sums, 4 + shards):
        parts, left = [(old, rows - moved[i])], moved[i]
        while left:
            taken = min(left, free[0][1])
            parts.append((free[0][0], taken))
            left, free[0][1] = left - taken, free[0][1] - taken
            if not free[0][1]:
                free.pop(0)
        for shard, taken in parts:
            if taken:
                start = place.get(old, 0)
                place[old] = start + taken
                out.append((old, block, start, start + taken, shard, filled[shard]))
                filled[shard] += taken
    return out


def min_cost_flow(arcs: list[tuple[int, int, int, int]], source: int, sink: int) -> list[int]:
    """The cheapest of the largest flows through ``arcs`` (from, to, capacity,
    cost of a unit, not negative): the amount on each arc.

    Sends as much as fits along the cheapest path until none is left.  Prices
    of the nodes keep the costs of sending flow back from being negative.
    """
    size = max(max(a, b) for a, b, _, _ in arcs) + 1
    ends, room, cost, out = [], [], [], [[] for _ in range(size)]
    for a, b, capacity, price in arcs:
        for start, end, amount, unit in ((a, b, capacity, price), (b, a, 0, -price)):
            out[start].append(len(ends))
            ends.append(end)
            room.append(amount)
            cost.append(unit)
    prices = [0] * size
    while True:
        best, came, queue = {source: 0}, {}, [(0, source)]
        while queue:
            far, node = heapq.heappop(queue)
            if far > best[node]:
                continue
            for arc in out[node]:
                end = ends[arc]
                if room[arc]:
                    there = far + cost[arc] + prices[node] - prices[end]
                    if there < best.get(end, there + 1):
                        best[end], came[end] = there, arc
                        heapq.heappush(queue, (there, end))
        if sink not in came:
            return room[1::2]
        farthest = max(best.values())
        prices = [price + best.get(node, farthest) for node, price in enumerate(prices)]
        path, node = [], sink
        while node != source:
            path.append(came[node])
            node = ends[came[node] ^ 1]
        amount = min(room[arc] for arc in path)
        for arc in path:
            room[arc] -= amount
            room[arc ^ 1] += amount
