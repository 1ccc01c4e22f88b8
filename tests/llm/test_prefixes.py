"""The tree of shared openings against one that is built turn by turn.
Its chat turns are made up for the test."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from dockstat.llm.prefix_trie import conversations, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain(convs):
    members, children = {}, {}
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        inner = [below[c] for c in children.get(node, [])]
        below[node] = sum(leaves for leaves, _ in inner) or 1, own + sum(saved for _, saved in inner)
    digest = lambda node: hashlib.sha256(",".join(str(c) for c in sorted(members[node]) if len(convs[c]) == len(node)).encode()).hexdigest()
    return sorted(((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children.get(node, [])),
                    *below[node], digest(node)) for node, m in members.items()), key=str)


@pytest.mark.parametrize("chunk_turns", [3, 40, 10_000])
def test_tree_equals_a_plain_one(spark, chunk_turns):
    pick = random.Random(chunk_turns)
    said = [("user", "hi"), ("user", "hello there"), ("assistant", "é" * 9), ("", ""), ("us", "erhi")]
    convs = {c: pick.choices(said, weights=[9, 2, 2, 1, 1], k=pick.choice([1, 2, 3, 6])) for c in range(-5, 120)}
    convs |= {c: [said[0]] * 4 for c in range(200, 260)} | {300: [said[2]] * 70}
    rows = [(c, None if turn == 0 else turn, role or None, text or None, "x")
            for c, turns in convs.items() for turn, (role, text) in enumerate(turns)]
    given = conversations(spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], TURNS).repartition(4))
    silent = spark.createDataFrame([(400,), (7000,)], "conv_id long").withColumn("turns", F.slice(
        F.array(F.struct(F.lit(b"").alias("mark"), F.lit(0).alias("chars"))), 1, 0))
    got = prefix_trie(given.unionByName(silent), chunk_turns).collect()
    assert sorted((tuple(r) for r in got), key=str) == plain(convs | {400: [], 7000: []})


def test_small_tables(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(conversations(none)).count() == 0
    same = conversations(spark.createDataFrame([(1, 1, "user", "again", "")] * 3, TURNS))
    assert sorted((r.depth, r.n_convs, r.saved_tokens) for r in prefix_trie(same).collect()) == [(d, 1, 0) for d in range(4)]
