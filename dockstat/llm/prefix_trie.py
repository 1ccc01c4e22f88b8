"""The tree of all openings that conversations share.

A node is a distinct sequence of first turns; the conversations that start
with it are its members.  Conversations are sorted by their turns, so a
node's members stand next to each other: they are the widest interval in
which neighbours agree on at least as many turns as the node has.  A sparse
table of those agreements gives the minimum of any interval at once, and each
node finds its interval by binary search, independently of all others.

The sorted conversations lie in chunks of bounded size, which are worked on
apart.  Only the nodes on a chunk's edges, at most one path for each, have
members in several chunks; their parts are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .folders import written

MARK = 16  # bytes that stand for a turn
CHUNKS = ("part int, chunk int, conv_ids array<long>, lengths array<int>, chars array<int>, marks binary, "
          "first binary, last binary")
CHUNK_SCHEMA = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("conv_ids", pa.list_(pa.int64())),
                          ("lengths", pa.list_(pa.int32())), ("chars", pa.list_(pa.int32())),
                          ("marks", pa.binary()), ("first", pa.binary()), ("last", pa.binary())])
NUMBERS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = (", ".join(f"{name} long" for name in NUMBERS)
         + ", ends_sha256 string, key binary, parent_key binary, ends binary, part int, chunk int")
NODE_SCHEMA = pa.schema([*[(name, pa.int64()) for name in NUMBERS], ("ends_sha256", pa.string()),
                         ("key", pa.binary()), ("parent_key", pa.binary()), ("ends", pa.binary()),
                         ("part", pa.int32()), ("chunk", pa.int32())])
NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id of ``turns`` (conv_id, turn, role, text) with its
    ``turns`` in order: a digest of role and text, and the text's length.

    A null role or text is empty; a null turn comes first; rows with the same
    turn are all kept, ordered by digest; rows without conv_id belong to no
    conversation.  Texts are digested before they are grouped, so a long
    conversation stays small.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    mark = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    own = F.struct("turn", mark.alias("mark"), F.length(text).alias("chars"))
    return (turns.where(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(own)).alias("turns"))
            .withColumn("turns", F.transform("turns", lambda t: F.struct(t["mark"], t["chars"]))))


def prefix_trie(convs: DataFrame, chunk_turns: int = 250_000) -> DataFrame:
    """The nodes of ``convs``, which has one row per conversation: conv_id and
    ``turns`` as :func:`conversations` gives them (none is allowed).

    Returns per node: conv_id, its smallest member; depth, its number of
    turns; parent_conv_id, the parent's conv_id (null for the root); n_convs,
    its members; n_children; n_leaves, the nodes without children in its
    subtree, itself included; saved_tokens, the characters that its subtree
    saves by holding each shared turn once; and ends_sha256, the digest of the
    members that end there, in ascending order with commas.  No conversation
    gives no node.  A digest is computed in one pass over its members, a chunk
    at a time, however many they are.
    """
    sorted_by = ["marks", "conv_id"]
    rows = (convs.select("conv_id", F.col("turns.mark").alias("marks"), F.col("turns.chars").alias("chars"))
            .repartitionByRange(*sorted_by).sortWithinPartitions(*sorted_by))
    chunks = written(rows.mapInArrow(lambda batches: _chunks(batches, chunk_turns), CHUNKS), "prefix-chunks")
    # One row per chunk meets here, with two conversations each.
    order = Window.orderBy("part", "chunk")
    edges = chunks.select("part", "chunk", F.lag("last").over(order).alias("before"),
                          F.lead("first").over(order).alias("after"))
    nodes = written(chunks.drop("first", "last").join(edges, ["part", "chunk"]).mapInArrow(_nodes, NODES), "prefix-nodes")
    names = [*NUMBERS, "ends_sha256"]
    shared = written(_merged(nodes.where("key is not null")), "prefix-shared")
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    inner = nodes.where("key is null")
    below = inner.where("parent_key is not null").unionByName(shared, allowMissingColumns=True)
    return (inner.where("parent_key is null").select(names)
            .unionByName(below.drop("parent_conv_id").join(parents, "parent_key", "left").select(names)))


def _merged(parts: DataFrame) -> DataFrame:
    """Nodes whose members lie in several chunks, one row each."""
    ends = (parts.where("ends is not null").select("key", "part", "chunk", "ends")
            .repartition("key").sortWithinPartitions("key", "part", "chunk")
            .mapInArrow(_digests, "key binary, ends_sha256 string"))
    nodes = parts.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    return (nodes.join(ends, "key", "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each key's texts, which follow each other, joined by commas."""
    schema = pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())])
    row = lambda: pa.RecordBatch.from_pylist([{"key": held, "ends_sha256": digest.hexdigest()}], schema=schema)
    held = digest = None
    for batch in batches:
        for key, ends in zip(batch["key"].to_pylist(), batch["ends"].to_pylist()):
            if key == held:
                digest.update(b",")
            else:
                if digest:
                    yield row()
                held, digest = key, hashlib.sha256()
            digest.update(ends)
    if digest:
        yield row()


def _chunks(batches: Iterator[pa.RecordBatch], chunk_turns: int) -> Iterator[pa.RecordBatch]:
    """Consecutive conversations as one row for about every ``chunk_turns``."""
    part, number, size = TaskContext.get().partitionId(), 0, 0
    ids, lengths, chars, marks = [], [], [], []

    def row():
        flat, sizes = b"".join(marks), np.concatenate(lengths)
        return pa.RecordBatch.from_pylist([{
            "part": part, "chunk": number, "conv_ids": np.concatenate(ids), "lengths": sizes,
            "chars": np.concatenate(chars), "marks": flat, "first": flat[:sizes[0] * MARK],
            "last": flat[len(flat) - sizes[-1] * MARK:]}], schema=CHUNK_SCHEMA)

    for batch in batches:
        turns = np.asarray(batch["marks"].value_lengths())
        # Conversations of a batch that still fit into the chunk go there together.
        while len(turns):
            take = int(np.searchsorted(np.cumsum(turns + 1), max(chunk_turns - size, 1))) + 1
            own, batch = batch.slice(0, take), batch.slice(take)
            ids.append(own["conv_id"].to_numpy())
            lengths.append(turns[:take])
            chars.append(own["chars"].flatten().to_numpy())
            marks.append(b"".join(own["marks"].flatten().to_pylist()))
            size, turns = size + int((lengths[-1] + 1).sum()), turns[take:]
            if size >= chunk_turns:
                yield row()
                number, size = number + 1, 0
                ids, lengths, chars, marks = [], [], [], []
    if ids:
        yield row()


class _Minimum:
    """Minimum of any interval of ``values``: a sparse table."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << len(self.levels) - 1 <= len(values):
            half = 1 << len(self.levels) - 1
            self.levels.append(np.minimum(self.levels[-1][:-half], self.levels[-1][half:]))

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The minima from ``left`` to ``right``, both included."""
        out, level = np.empty(len(left), self.levels[0].dtype), np.frexp(right - left + 1)[1] - 1
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self.levels[k][left[own]], self.levels[k][right[own] + 1 - (1 << k)])
        return out

    def reach(self, start: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How far from ``start`` on (to the right with ``step`` 1, to the left
        with -1) no value is below ``least``: the number of such values."""
        count = np.zeros(len(start), np.int64)
        for k in reversed(range(len(self.levels))):
            first = start + count if step > 0 else start - count - (1 << k) + 1
            inside = (first >= 0) & (first < len(self.levels[k]))
            found = self.levels[k][np.where(inside, first, 0)] >= least if len(self.levels[k]) else inside
            count += np.where(inside & found, 1 << k, 0)
        return count


def _agreement(one: bytes | None, other: bytes | None) -> int:
    """First turns that two conversations have in common; -1 without one."""
    if one is None or other is None:
        return -1
    size = min(len(one), len(other)) // MARK
    a, b = (np.frombuffer(x, "V16", size) for x in (one, other))
    differ = np.flatnonzero(a != b)
    return int(differ[0]) if len(differ) else size


def _agreements(marks: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """First turns that each conversation but the first has in common with the one before."""
    least = np.minimum(lengths[:-1], lengths[1:])
    pair = np.repeat(np.arange(len(least)), least)
    turn = np.arange(len(pair)) - np.repeat(np.cumsum(least) - least, least)
    differ = marks[starts[pair] + turn] != marks[starts[pair + 1] + turn]
    np.minimum.at(least, pair[differ], turn[differ])
    return least


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            found = _nodes_of(row)
            for i in range(0, len(found), 50_000):
                yield found.slice(i, 50_000)


def _nodes_of(row: dict) -> pa.RecordBatch:
    """The nodes with members in a chunk, as far as it holds them."""
    ids, lengths = np.array(row["conv_ids"], np.int64), np.array(row["lengths"], np.int64)
    starts, last = np.cumsum(lengths) - lengths, len(ids) - 1
    marks = np.frombuffer(row["marks"], "V16")
    path = [row["marks"][:lengths[0] * MARK], row["marks"][len(row["marks"]) - lengths[-1] * MARK:]]
    total = np.concatenate([[0], np.cumsum(np.array(row["chars"], np.int64))])
    size = lambda at, depth: total[starts[at] + np.maximum(depth, 0)] - total[starts[at]]
    inner = _agreements(marks, starts, lengths)
    common = np.concatenate([[_agreement(row["before"], path[0])], inner, [_agreement(path[1], row["after"])]])
    shared = _Minimum(inner)

    # A conversation adds the nodes beyond what it has in common with the one before.
    low = common[:-1] + 1
    low[0] = 0
    count = lengths - low + 1
    base = np.cumsum(count) - count
    left = np.repeat(np.arange(len(ids)), count)
    depth = np.arange(len(left)) - np.repeat(base - low, count)
    right = left + shared.reach(left, depth, 1)

    parent = np.arange(len(left)) - 1
    branch = np.flatnonzero((depth == low[left]) & (left > 0))
    top = left[branch] - shared.reach(left[branch] - 1, depth[branch] - 1, -1)
    parent[branch] = base[top] + depth[branch] - 1 - low[top]
    begun = (depth > 0) & ((left > 0) | (depth > common[0]))
    leaves = np.concatenate([[0], np.cumsum(common[1:] < lengths)])
    repeated = np.concatenate([[0], np.cumsum(size(np.arange(len(ids)), common[:-1]))])
    members = right - left + 1
    saved = (repeated[right + 1] - repeated[left + 1] + size(left, np.maximum(common[left], depth - 1))
             - members * size(left, depth - 1))

    # Nodes that reach over the chunk's edges carry a key.
    keys = np.full(len(left), None, object)
    for own, bytes_of in (((left == 0) & (depth <= common[0]), path[0]), ((right == last) & (depth <= common[-1]), path[1])):
        prefix = _prefix_digests(bytes_of, int(depth[own].max(initial=-1)))
        keys[own] = [prefix[d] for d in depth[own]]
    smallest = _Minimum(ids).of(left, right)
    open_parent = np.where(depth > 0, keys[parent], None)
    parent_id = [None if d == 0 or key else p for d, key, p in zip(depth.tolist(), open_parent, smallest[parent].tolist())]

    # Copies of a conversation follow it without adding a node.
    ends = {}
    firsts = np.flatnonzero(count)
    for first, until in zip(firsts.tolist(), [*firsts[1:].tolist(), len(ids)]):
        ends[int(base[first] + count[first] - 1)] = ",".join(map(str, ids[first:until].tolist())).encode()
    digests = [None if key else hashlib.sha256(ends[i]).hexdigest() if i in ends else NO_ENDS for i, key in enumerate(keys)]
    columns = [smallest, depth, pa.array(parent_id, pa.int64()), members, np.bincount(parent[begun], minlength=len(left)),
               leaves[right + 1] - leaves[left], saved, pa.array(digests, pa.string()), pa.array(keys, pa.binary()),
               pa.array(open_parent, pa.binary()), pa.array([ends.get(i) if key else None for i, key in enumerate(keys)], pa.binary()),
               np.full(len(left), row["part"], np.int32), np.full(len(left), row["chunk"], np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=NODE_SCHEMA)


def _prefix_digests(path: bytes, depth: int) -> list[bytes]:
    """A digest for each of a conversation's first 0 to ``depth`` turns."""
    digest, out = hashlib.sha256(), []
    for d in range(depth + 1):
        digest.update(path[(d - 1) * MARK:d * MARK] if d else b"")
        out.append(digest.digest())
    return out
