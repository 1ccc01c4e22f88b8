"""Exact copies, repeated lines and near copies, against plain versions."""

import random

import pytest
from pyspark.sql import functions as F

from dockstat.llm.components import connected_components
from dockstat.llm.exact_dedup import exact_duplicates, update_digests
from dockstat.llm.folders import new_folder
from dockstat.llm.line_dedup import remove_repeated_lines
from dockstat.llm.near_dedup import near_duplicates

WORDS = [f"w{i}" for i in range(400)]


@pytest.mark.parametrize("digest", [None, lambda text: F.substring(F.sha2(text, 256), 1, 1)])
def test_exact_copies(spark, digest):
    """Also with a digest that many different texts share."""
    rows = [(i, f"text {i % 17}") for i in range(60)] + [(70, None), (71, ""), (72, " "), (None, "text 1"), (80, "alone")]
    path = new_folder(spark, "test-exact")
    spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, digest string").repartition(5).write.parquet(path)
    found = exact_duplicates(spark, path, *([digest] if digest else [])).collect()
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(-1 if i is None else i)
    want = [(i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""])) for i, t in rows]
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found), key=key) == sorted(want, key=key)


def test_one_of_fully_repeated_rows_stays(spark):
    path = new_folder(spark, "test-exact")
    spark.createDataFrame([(1, "same")] * 5, "doc_id long, text string").write.parquet(path)
    assert sum(r.kept for r in exact_duplicates(spark, path).collect()) == 1


def test_digests_go_on_where_the_stream_stood(spark):
    path, work = new_folder(spark, "test-exact"), new_folder(spark, "test-exact-work")
    rows = lambda *xs: spark.createDataFrame(xs, "doc_id long, text string")
    rows((1, "a"), (2, "b")).write.parquet(path)
    assert {(r.n, r.kept.doc_id) for r in update_digests(spark, path, work).collect()} == {(1, 1), (1, 2)}
    rows((9, "a"), (0, "b")).write.mode("append").parquet(path)
    for _ in range(2):  # nothing new the second time
        assert {(r.n, r.kept.doc_id) for r in update_digests(spark, path, work).collect()} == {(2, 9), (2, 2)}


def test_repeated_lines_equal_a_search_of_all_runs(spark):
    source = random.Random(5)
    lines = [" ".join(source.choices(WORDS, k=source.randint(1, 9))) for _ in range(60)]
    passages = [source.choices(lines, k=source.randint(2, 7)) for _ in range(8)]
    docs = {}
    for i in range(80):
        own = []
        for _ in range(source.randint(0, 6)):
            own += source.choice(passages) if source.random() < 0.5 else [source.choice(lines + ["", "  "])]
        docs[i] = "\n".join(own)
    docs |= {100: None, 101: "", 102: "\n\n", 103: docs[5]}
    docs |= {104: "head " + "0 " * 40 + "tail", 105: "a b c " * 9 + "then " + "a b c " * 9, 106: "0 " * 30 + "again"}
    # Passages that start and end within lines, too.
    words = " ".join(lines).split()
    for i in range(80, 99):
        at = source.randrange(len(words) - 30)
        docs[i] = f"own{i} text{i} " + " ".join(words[at:at + source.randint(8, 30)]) + f" end{i}\nlast{i}"
    first, want = {}, {}
    for i, text in sorted(docs.items()):
        own, gone, from_docs, last = (text or "").split(), set(), set(), {}
        for a in range(len(own) - 11):
            run = tuple(own[a:a + 12])
            # What overlaps its own first occurrence, step by step, belongs to it.
            if run in first and not (first[run] == i and a - last.get(run, a) < 12):
                gone |= set(range(a, a + 12))
                from_docs.add(first[run])
            elif run in first or run not in last:
                last[run] = a
            first.setdefault(run, i)
        want[i] = [word for k, word in enumerate(own) if k not in gone], sorted(from_docs)
    table = spark.createDataFrame([(i, t, "x") for i, t in docs.items()], "doc_id long, text string, first string")
    for r in remove_repeated_lines(table, min_words=12).collect():
        assert ((r.text or "").split(), r.first_docs) == want[r.doc_id], r.doc_id
        if not r.removed_lines:
            assert r.text == docs[r.doc_id]
    assert remove_repeated_lines(table.limit(0)).count() == 0


def test_a_passage_is_cut_at_its_true_ends(spark):
    passage = [f"p{i}" for i in range(50)]
    one = "a b " + " ".join(passage[:20]) + "\n" + " ".join(passage[20:]) + " c\nd"
    other = "e\n\nf " + " ".join(passage[:35]) + "\n" + " ".join(passage[35:]) + " g\nh"
    short = "i " + " ".join(passage[1:]) + " j"
    rows = remove_repeated_lines(spark.createDataFrame([(1, one), (2, other), (3, short)], "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.removed_lines, r.first_docs) for r in rows.collect()} == {
        1: (one, 0, []), 2: ("e\n\nf g\nh", 2, [1]), 3: (short, 0, [])}


def _near_copies(source):
    docs, base = {}, source.choices(WORDS, k=150)
    for i in range(60):  # one large group, whose copies resemble the first text more than each other
        own = list(base)
        for _ in range(source.randint(0, 3)):
            own[source.randrange(len(own))] = "new"
        docs[i] = " ".join(own)
    for i in range(60, 120):
        docs[i] = " ".join(source.choices(WORDS, k=source.choice([1, 3, 5, 40])))
    return docs | {200: None, 201: "", 202: " \n", 203: "a b", 204: "A  b", 205: "a b c"}


def test_near_copies_equal_all_pairs(spark):
    docs = _near_copies(random.Random(8))
    sets = {}
    for i, text in docs.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in docs}
    find = lambda i: i if root[i] == i else find(root[i])
    for a in docs:
        for b in docs:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    table = spark.createDataFrame([(i, t, 0) for i, t in docs.items()], "doc_id long, text string, band long")
    found = near_duplicates(table).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {
        (i, len(sets[i]), find(i), find(i) == i) for i in docs}
    assert near_duplicates(table.limit(0)).count() == 0


def test_components_of_a_path_a_star_and_a_pair(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 201), (300, 300), (None, 7)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.root, set()).add(r.node)
    assert sorted(map(sorted, groups.values())) == [list(range(61)), list(range(100, 140)), [200, 201]]
