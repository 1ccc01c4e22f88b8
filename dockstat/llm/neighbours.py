"""Nearest neighbours by inner product, with vantage-point trees.

Vectors are lifted by one component so that all have the same length; the
nearest by distance is then the one with the largest inner product.  Every
shard of vectors gets a tree: a node splits its vectors at the median of
their distances from one of them.  By the triangle inequality a search skips
a branch that can't hold anything nearer than what it has; a factor above one
skips branches that are unlikely to, and a factor of one is exact.

Equal vectors are indexed once, and equal queries searched once, so a vector
may have any number of copies.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .folders import written

LEAF = 128            # vectors that are compared directly
SHARD = 16_384        # vectors in a tree
QUERIES = 4_096       # queries that are searched together


class VantageTree:
    """``points`` in the order of the leaves, and per node: first and last
    point, the vantage point's place, and the nearest and farthest distance of
    both halves from it."""

    def __init__(self, points: np.ndarray, order: np.ndarray, nodes: np.ndarray):
        self.points, self.order, self.nodes = points, order, nodes

    @classmethod
    def build(cls, points: np.ndarray, seed: int = 5) -> VantageTree:
        random, order, nodes = np.random.default_rng(seed), np.arange(len(points)), []

        def split(low: int, high: int) -> None:
            place = len(nodes)
            nodes.append([low, high, -1, 0, 0, 0, 0, 0])
            if high - low <= LEAF:
                return
            vantage = order[random.integers(low, high)]
            away = _distances(points[vantage][None], points[order[low:high]])[0]
            near = np.argsort(away, kind="stable")
            order[low:high], away = order[low:high][near], away[near]
            middle = (high - low) // 2
            split(low, low + middle)
            nodes[place][2:] = [vantage, len(nodes), away[0], away[middle - 1], away[middle], away[-1]]
            split(low + middle, high)

        split(0, len(points))
        nodes = np.array(nodes, float)
        at = np.empty(len(order))
        at[order] = np.arange(len(order))
        inner = nodes[:, 2] >= 0
        nodes[inner, 2] = at[nodes[inner, 2].astype(int)]
        return cls(points[order], order, nodes)

    def search(self, queries: np.ndarray, k: int, factor: float) -> np.ndarray:
        """Positions in the given points of the ``k`` nearest found to each
        query (-1 where there are fewer)."""
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), -1)

        def visit(node: int, active: np.ndarray) -> None:
            if not len(active):
                return
            low, high, vantage, outer, *bounds = self.nodes[node]
            low, high = int(low), int(high)
            if vantage < 0:
                away = _distances(queries[active], self.points[low:high])
                every = np.concatenate([best[active], away], axis=1)
                places = np.concatenate([found[active], np.broadcast_to(np.arange(low, high), away.shape)], axis=1)
                first = np.argsort(every, axis=1, kind="stable")[:, :k]
                best[active] = np.take_along_axis(every, first, axis=1)
                found[active] = np.take_along_axis(places, first, axis=1)
                return
            away = _distances(queries[active], self.points[int(vantage)][None])[:, 0]
            inside = away <= (bounds[1] + bounds[2]) / 2
            inner, outer = node + 1, int(outer)
            visit(inner, active[inside])
            visit(outer, active[~inside])
            for other, rest, nearest, farthest in ((inner, ~inside, *bounds[:2]), (outer, inside, *bounds[2:])):
                gap = np.maximum(away - farthest, nearest - away)[rest] * factor
                mine = active[rest]
                # Rounding must not hide a vector that is just as near.
                visit(other, mine[gap <= best[mine, -1] * (1 + 1e-9) + 1e-9])

        visit(0, np.arange(len(queries)))
        return np.where(found >= 0, self.order[found], -1)


def _distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    squares = (one * one).sum(axis=1)[:, None] + (other * other).sum(axis=1) - 2 * one @ other.T
    return np.sqrt(np.maximum(squares, 0))


def _packed(**arrays: np.ndarray) -> bytes:
    held = io.BytesIO()
    np.savez(held, **arrays)
    return held.getvalue()


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, factor: float = 1.2) -> DataFrame:
    """For each query row of ``vectors`` (vec_id, embedding) its ``k`` nearest
    other rows found: query_id, rank from 1, vec_id, score (inner product).

    Ties go to the smaller vec_id.  Rows without vec_id, and vectors that are
    null, all zero, or hold a null or a number that isn't finite, take no
    part; vectors are compared with those of their own length.  Rows that
    repeat the query's vec_id don't count as others.  Other columns are
    ignored, and an empty table gives no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = written(
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("asks"))
        .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).distinct(), "vectors")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    longest = usable.agg(F.max(length)).first()[0] or 1.0

    # Of equal vectors, only the first k + 1 can be among anyone's k nearest others.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = (usable.select("embedding", "vec_id").withColumn("copy", F.row_number().over(copies))
                .where(F.col("copy") <= k + 1).groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    distinct = written(distinct.withColumn("width", F.size("embedding")), "distinct-vectors")
    shards = -(-distinct.count() // SHARD)

    def lifted(points: np.ndarray) -> np.ndarray:
        rest = longest ** 2 - (points * points).sum(axis=1)
        return np.column_stack([points, np.sqrt(np.maximum(rest, 0))])

    def tree(rows: pa.Table) -> pa.Table:
        points = _matrix(rows["embedding"])
        own, ids = VantageTree.build(lifted(points)), rows["ids"].combine_chunks()
        held = _packed(points=points, order=own.order, nodes=own.nodes, ids=ids.flatten().to_numpy(),
                       ends=np.cumsum([0, *ids.value_lengths().to_pylist()]))
        return pa.table({"width": rows["width"][:1], "shard": rows["shard"][:1], "tree": pa.array([held])})

    index = written(distinct.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(max(shards, 1))).cast("int"))
                    .groupBy("width", "shard").applyInArrow(tree, "width int, shard int, tree binary"), "trees")

    asked = written(usable.where("asks").select("embedding").distinct()
                    .withColumn("number", F.monotonically_increasing_id()), "queries")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)
            for width in np.unique(widths):
                own = batch.filter(pa.array(widths == width))
                for i in range(0, len(own), QUERIES):
                    part = own.slice(i, QUERIES)
                    held = _packed(points=_matrix(part.column(0)), numbers=part.column(1).to_numpy())
                    yield pa.RecordBatch.from_arrays([pa.array([width], pa.int32()), pa.array([held])], ["width", "asked"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for held, block in zip(batch.column(0), batch.column(1)):
                own, asked = np.load(io.BytesIO(held.as_py())), np.load(io.BytesIO(block.as_py()))
                points, ids, ends, queries = own["points"], own["ids"], own["ends"], asked["points"]
                searched = VantageTree(lifted(points)[own["order"]], own["order"], own["nodes"])
                scale = longest / np.sqrt((queries * queries).sum(axis=1))
                places = searched.search(np.column_stack([queries * scale[:, None], np.zeros(len(queries))]), k + 1, factor)
                out = []
                for number, query, near in zip(asked["numbers"].tolist(), queries, places):
                    near = near[near >= 0]
                    scores = (points[near] * query).sum(axis=1).tolist()
                    rows = [(-s, i) for s, p in zip(scores, near) for i in ids[ends[p]:ends[p + 1]].tolist()]
                    out += [(number, i, -s) for s, i in sorted(rows)[:k + 1]]
                numbers, found, scores = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers, pa.int64()), pa.array(found, pa.int64()), pa.array(scores, pa.float64())],
                    ["number", "vec_id", "score"])

    # Each block of queries meets each tree of its width.  Tasks read both from
    # their files: a broadcast or shuffle would hold every block once per tree.
    asked_blocks = written(asked.mapInArrow(blocks, "width int, asked binary"), "query-blocks")
    found = (asked_blocks.join(index.hint("shuffle_replicate_nl"), "width").select("tree", "asked")
             .mapInArrow(search, "number long, vec_id long, score double"))
    first = Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")
    best = (found.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1).groupBy("number")
            .agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near")))
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (usable.where("asks").select(F.col("vec_id").alias("query_id"), "embedding")
            .join(asked, "embedding").join(best, "number")
            .select("query_id", F.posexplode(others).alias("place", "near"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", "near.score"))
