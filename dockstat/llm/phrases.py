"""Word sequences that stand together more often than their parts suggest.

Texts become shards, each with a BWT of its word ids: all places of the text,
sorted by the words that follow, and for each the word before it.  The places
of a phrase are one interval there.  Phrases grow a word at a time.  An interval
is extended to the left through the BWT; where that leads must lie in the
interval of a frequent phrase too, namely the new one without its last word, so
each phrase grows from both of its ends.  The shards' counts are summed, and
only phrases that are frequent over all shards go back to grow on.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .folders import written

INDEX = "shard long, lang string, words array<string>, starts array<int>, counts array<int>, bwt binary"
INDEX_SCHEMA = pa.schema([("shard", pa.int64()), ("lang", pa.string()), ("words", pa.list_(pa.string())),
                          ("starts", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32())), ("bwt", pa.binary())])
GROWN = "shard long, start int, n int, head long, rest long"
GROWN_SCHEMA = pa.schema([("shard", pa.int64()), ("start", pa.int32()), ("n", pa.int32()),
                          ("head", pa.int64()), ("rest", pa.int64())])
PLACE_BITS, NUMBER_BITS = 31, 11  # a shard's places, and shards of one task

# Capitals become small, a tab a space, and what ends a piece a line feed.
ENDS = b".,;:!?\n\x0b\x0c\r"
FOLDED = bytes.maketrans(string.ascii_uppercase.encode() + b"\t" + ENDS,
                         string.ascii_lowercase.encode() + b" " + b"\n" * len(ENDS))


def find_phrases(docs: DataFrame, min_count: int = 10, max_words: int = 3, min_share: int = 50,
                 shard_bytes: int = 16 << 20) -> DataFrame:
    """Phrases of 2 to ``max_words`` words that occur at least ``min_count``
    times in the texts of their language.

    ``docs`` has ``lang`` (null: "und") and ``text`` (null: empty); other
    columns are ignored, and repeated rows count each time.  A-Z become small.
    Phrases don't reach over ``. , ; : ! ?`` or line ends; words are what
    spaces and tabs separate.  Returns lang, phrase, a (its occurrences,
    overlapping ones too), l and r (those of the parts of its weakest cut), n
    (all words of the language) and score, the whole part of
    1,000,000 * a * a / (l * r).  A phrase inside a longer one that makes up
    ``min_share`` percent of its occurrences is left out.  No words, no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    index = written(texts.mapInArrow(lambda batches: _index(batches, max_words, shard_bytes), INDEX), "phrase-index")
    total = index.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y)).alias("n"))

    words = (index.select("shard", "lang", F.inline(F.arrays_zip("words", "starts", "counts")))
             .toDF("shard", "lang", "word", "start", "n"))
    frequent = _frequent(words, ["lang", "word"], min_count)
    none = F.array().cast("array<long>")
    phrases = written(frequent.where("first").select(
        "id", "lang", F.array("word").alias("words"), "a", none.alias("heads"), none.alias("tails")), "phrases")
    found = phrases.limit(0)
    for length in range(2, max_words + 1):
        known = frequent.groupBy("shard").agg(F.collect_list(F.struct("start", "n", "id")).alias("known"))
        grown = (index.select("shard", "bwt").join(known, "shard")
                 .select("shard", "bwt", *[F.col(f"known.{c}").alias(c) for c in ("start", "n", "id")])
                 .mapInArrow(_grown, GROWN))
        frequent = _frequent(grown, ["head", "rest"], min_count)
        longer = frequent.where("first").select("id", "head", "rest", "a")
        if length > 2:
            found = found.unionByName(_not_covered(phrases, longer, min_share))
        phrases = written(_joined(longer, phrases), "phrases")
    return (_scored(found.unionByName(phrases)).join(total, "lang")
            .select("lang", "phrase", "a", "l", "r", "n", "score"))


def first_phrases(found: DataFrame, top: int) -> DataFrame:
    """Each language's ``top`` phrases, with their ``rank`` from 1: by score,
    then occurrences, then the phrase's bytes."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .withColumn("rank", F.col("rank").cast("long")))


def _frequent(places: DataFrame, phrase: list[str], min_count: int) -> DataFrame:
    """The intervals of phrases that occur often enough over all shards, with
    ``a``, the phrase's occurrences, and ``id``, which one row per phrase
    (``first``) gives it.  A phrase has one row per shard at most."""
    every, own = Window.partitionBy(*phrase), F.col("shard") * (1 << PLACE_BITS) + F.col("start")
    return written(places.withColumn("own", own).withColumns({"a": F.sum("n").over(every), "id": F.min("own").over(every)})
                   .where(F.col("a") >= min_count).withColumn("first", F.col("own") == F.col("id")).drop("own"),
                   "phrase-places")


def _joined(longer: DataFrame, parts: DataFrame) -> DataFrame:
    """Phrases with the words and the occurrences of their first (``heads``)
    and last (``tails``) words, from those of the phrases one word shorter."""
    part = lambda key: parts.select(F.col("id").alias(key), F.struct("*").alias(f"_{key}"))
    return longer.join(part("head"), "head").join(part("rest"), "rest").select(
        "id", "_head.lang", F.concat("_head.words", F.slice("_rest.words", -1, 1)).alias("words"), "a",
        F.concat("_head.heads", F.array("_head.a")).alias("heads"),
        F.concat("_rest.tails", F.array("_rest.a")).alias("tails"))


def _not_covered(phrases: DataFrame, longer: DataFrame, min_share: int) -> DataFrame:
    """Phrases without a longer one that makes up ``min_share`` percent of
    them.  If any does, so does one with just one more word on either side."""
    for side in ("head", "rest"):
        most = longer.groupBy(F.col(side).alias("id")).agg(F.max("a").alias("most"))
        phrases = phrases.join(most, "id", "left").where(
            F.coalesce(F.col("most") * 100 < F.col("a") * min_share, F.lit(True))).drop("most")
    return phrases


def _scored(phrases: DataFrame) -> DataFrame:
    """Phrases with the lowest score of their cuts."""
    exact = lambda value: value.cast("decimal(18,0)")
    score = F.call_function("div", exact(F.lit(1_000_000)) * (exact(F.col("a")) * exact(F.col("a"))),
                            exact(F.col("l")) * exact(F.col("r")))
    cuts = F.arrays_zip(F.col("heads").alias("l"), F.reverse("tails").alias("r"))
    return (phrases.select("id", "lang", F.array_join("words", " ").alias("phrase"), "a", F.posexplode(cuts).alias("cut", "of"))
            .select("id", "lang", "phrase", "a", "cut", "of.*").withColumn("score", score)
            .groupBy("id", "lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
            .select("lang", "phrase", "a", "least.l", "least.r", "least.score"))


def _index(batches: Iterator[pa.RecordBatch], depth: int, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """The indexes of a task's texts, each of about ``shard_bytes`` in one language."""
    first, number, held, sizes = TaskContext.get().partitionId() << NUMBER_BITS, 0, {}, {}
    for batch in batches:
        for i, lang in enumerate(batch["lang"].to_pylist()):
            text = batch["text"][i].as_py() or b""
            held.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sum(sizes.values()) >= shard_bytes:
                # The language with the most text makes room for the others.
                full = max(sizes, key=sizes.get)
                yield from _shard(first + number, full, held.pop(full), depth)
                del sizes[full]
                number += 1
    for lang, texts in held.items():
        yield from _shard(first + number, lang, texts, depth)
        number += 1
    if number > 1 << NUMBER_BITS:
        raise ValueError("a task has too many texts to number its shards; read the table in smaller splits")


def _shard(shard: int, lang: str, texts: list[bytes], depth: int) -> Iterator[pa.RecordBatch]:
    words, ids = word_ids(texts)
    if words:
        counts = np.bincount(ids, minlength=len(words) + 1)
        yield pa.RecordBatch.from_pylist([{
            "shard": shard, "lang": lang, "words": words, "starts": np.cumsum(counts)[:-1], "counts": counts[1:],
            "bwt": bwt(ids, depth).astype("<i4").tobytes()}], schema=INDEX_SCHEMA)


def word_ids(texts: list[bytes]) -> tuple[list[str], np.ndarray]:
    """The different words of ``texts``, and all their words in order as ids
    from 1, with 0 after every piece."""
    pieces = b"\n".join([*texts, b""]).translate(FOLDED).replace(b"\n", b" \n ")
    found = pa.array(pieces.split(b" "), pa.binary()).dictionary_encode()
    words = found.dictionary.to_pylist()
    ids, kept = np.empty(len(words), np.int64), [w for w in words if w not in (b"", b"\n")]
    number = {w: i for i, w in enumerate(kept, 1)} | {b"\n": 0, b"": -1}
    ids[:] = [number[w] for w in words]
    ids = ids[found.indices.to_numpy()]
    return [w.decode() for w in kept], ids[ids >= 0]


def bwt(ids: np.ndarray, depth: int) -> np.ndarray:
    """The id before each place, with the places sorted by their first ``depth`` ids."""
    kinds, key = int(ids.max()) + 1, ids
    for i in range(1, depth):
        if (int(key.max()) + 1) * kinds >= 1 << 62:
            key = np.unique(key, return_inverse=True)[1]
        key = key * kinds + np.roll(ids, -i)
    return ids[np.argsort(key) - 1]


def next_places(before: np.ndarray) -> np.ndarray:
    """For each place in order, where the text goes on: the n-th occurrence of
    a word in the BWT leads to the n-th place that begins with it."""
    return np.sort((before.astype(np.int64) << 32) + np.arange(len(before))) & 0xFFFFFFFF


def _grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases of each shard that are one word longer than the known ones."""
    for batch in batches:
        for i in range(len(batch)):
            before = np.frombuffer(batch["bwt"][i].as_py(), "<i4")
            start, n, known = (batch[c][i].values.to_numpy() for c in ("start", "n", "id"))
            found = grow(before, start, n, known)
            shard = np.full(len(found[0]), batch["shard"][i].as_py())
            row = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((shard, *found), GROWN_SCHEMA)],
                                             schema=GROWN_SCHEMA)
            for at in range(0, len(row), 100_000):
                yield row.slice(at, 100_000)


def grow(before: np.ndarray, start: np.ndarray, n: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, ...]:
    """Extend the intervals of known phrases by a word: the new intervals'
    starts and sizes, and the known phrases that they begin and end with."""
    phrase = np.full(len(before), -1, np.int64)
    inside = np.arange(n.sum()) + np.repeat(start - (np.cumsum(n) - n), n)
    phrase[inside] = np.repeat(known, n)
    rest = phrase[next_places(before)]
    places = np.flatnonzero((phrase >= 0) & (rest >= 0))
    head, rest = phrase[places], rest[places]
    begins = np.flatnonzero(np.r_[True, (head[1:] != head[:-1]) | (rest[1:] != rest[:-1])][:len(places)])
    return places[begins], np.diff(np.r_[begins, len(places)]), head[begins], rest[begins]
