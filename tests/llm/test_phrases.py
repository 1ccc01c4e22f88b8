"""Phrases against a count of all word sequences."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from dockstat.llm.phrases import find_phrases, first_phrases, next_places

SCHEMA = "doc_id long, lang string, text string, word string, id long"


def plain(rows, min_count, max_words, share=50):
    counts, words = defaultdict(Counter), Counter()
    small = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(small)):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            for size in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(own[i:i + size]) for i in range(len(own) - size + 1))
    out = set()
    for lang, count in counts.items():
        known = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        covered = {p[i:j] for p, a in known.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * a >= share * count[p[i:j]]}
        for p, a in known.items():
            if p not in covered:
                score, cut = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                out.add((lang, " ".join(p), a, count[p[:cut]], count[p[cut:]], words[lang], score))
    return out


@pytest.mark.parametrize("max_words, shard_bytes", [(2, 1 << 20), (3, 300), (5, 1000)])
def test_phrases_equal_a_plain_count(spark, max_words, shard_bytes):
    pick = random.Random(max_words)
    words = ["a", "A", "b", "ç", "d e", "a a a", "b, b", "x\ty", "end.\nNext", "\x01", "?!", " "]
    rows = [(pick.choice(["en", "fr", None]), " ".join(pick.choices(words, k=pick.randrange(40)))) for _ in range(80)]
    rows += [("en", None), ("fr", ""), ("none", " , "), *[("de", "so it goes " * 30)] * 3]
    docs = spark.createDataFrame([(1, *r, "extra", 1) for r in rows], SCHEMA).repartition(3)
    found = find_phrases(docs, min_count=4, max_words=max_words, shard_bytes=shard_bytes)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, 4, max_words)


def test_first_phrases_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "en", "b a. a b. c d. c d. " * 10, "", 1)], SCHEMA)
    first = first_phrases(find_phrases(docs), 2).collect()
    assert [(r["rank"], r["phrase"], r["a"]) for r in sorted(first)] and \
        {r["rank"]: r["phrase"] for r in first} == {1: "c d", 2: "a b"}
    assert find_phrases(docs.limit(0)).count() == find_phrases(docs.select("lang", "doc_id", "word", docs.word.alias("text"))).count() == 0


def test_next_places_follow_the_text():
    # "banana" with an end mark: its BWT is "annb$aa".
    assert next_places(np.array([1, 3, 3, 2, 0, 1, 1])).tolist() == [4, 0, 5, 6, 3, 1, 2]
