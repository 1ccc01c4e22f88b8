"""Near-duplicate documents: MinHash bands, odd sketches, exact confirmation.

A document is the set of its distinct five-word sequences.  Documents with
the same set form a class, and only classes are compared:

1. MinHash samples of each class are cut into bands; classes that share a
   band are candidates.  Each is compared with one class of the band, the one
   that shares most with others.  That is likely the text that the others are
   copies of, so thousands of near copies cost thousands of comparisons.
2. Components of the links so far are found.  In bands that still hold
   several components, blocks of classes are compared across components.

A comparison starts with odd sketches, the parity of how many samples fall on
each bit: the bits in which two sketches differ give a close estimate of a
high similarity.  A second such sketch folds the whole set; it can't differ in
more bits than the sets have different members, so it rules out pairs for
certain.  What passes is confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from .components import connected_components
from .folders import written
from .memory import releasing

WIDTH = 5          # words in a sequence
ROWS = 6           # samples in a band
BITS = 1024        # of the sketch of the samples
SET_BITS = 2048    # of the sketch of the whole set
BLOCK = 512        # classes compared together
MISSED = 1e-7      # chance that two documents just similar enough share no band
PRIME = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct sequences of five words; all
    words as one sequence if they are fewer.  Words are separated by white
    space, and A to Z count as a to z."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    own = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WIDTH, len(own))
    mixed = own[:len(own) - width + 1] + np.uint64(width)
    for k in range(1, width):
        mixed = (mixed ^ mixed >> np.uint64(29)) * PRIME + own[k:len(own) - width + 1 + k]
    mixed = (mixed ^ mixed >> np.uint64(32)) * PRIME
    return np.unique(mixed ^ mixed >> np.uint64(29))


class Sampler:
    """MinHash samples, and the bands and sketches made of them."""

    def __init__(self, percent: int):
        self.percent, similarity = percent, percent / 100
        self.bands = math.ceil(math.log(MISSED) / math.log(1 - similarity ** ROWS))
        self.samples = self.bands * ROWS
        random = np.random.default_rng(11)
        self.factors = random.integers(0, 1 << 31, (self.samples, 1), np.uint32) * np.uint32(2) + np.uint32(1)
        self.terms = random.integers(0, 1 << 32, (self.samples, 1), np.uint32)
        self.salts = random.integers(0, 1 << 63, self.samples, np.uint64)
        # Six deviations of the estimate below the similarity asked for.
        lowest = similarity - 6 * math.sqrt(similarity * (1 - similarity) / self.samples)
        self.most_bits = BITS / 2 * (1 - (1 - 2 / BITS) ** (2 * self.samples * (1 - lowest)))
        self.most_bits += 3 * math.sqrt(self.most_bits)

    def sample(self, hashes: np.ndarray) -> np.ndarray:
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        least = None
        for i in range(0, len(short), 1024):
            own = (self.factors * short[i:i + 1024] + self.terms).min(axis=1)
            least = own if least is None else np.minimum(least, own)
        return least

    def describe(self, hashes: np.ndarray) -> tuple[list[int], bytes]:
        """Band keys of a set, and its sketches and size in one."""
        mixed = (self.sample(hashes).astype(np.uint64) + self.salts) * PRIME
        mixed ^= mixed >> np.uint64(31)
        bands = np.bitwise_xor.reduce((mixed * PRIME).reshape(self.bands, ROWS), axis=1)
        parts = [_parity(mixed, BITS), _parity(hashes, SET_BITS), len(hashes).to_bytes(8, "little")]
        return bands.view(np.int64).tolist(), b"".join(parts)

    def close(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Whether sets may be similar enough, by their sketches (rows of
        64-bit words)."""
        apart = np.bitwise_count(one[..., :-1] ^ other[..., :-1])
        samples = apart[..., :BITS // 64].sum(axis=-1, dtype=np.int64)
        members = apart[..., BITS // 64:].sum(axis=-1, dtype=np.int64)
        sizes = (one[..., -1] + other[..., -1]).astype(np.int64)
        return (samples <= self.most_bits) & (members * (100 + self.percent) <= sizes * (100 - self.percent))


def _parity(hashes: np.ndarray, bits: int) -> bytes:
    places = (hashes >> np.uint64(7)).astype(np.int64) & bits - 1
    return np.packbits((np.bincount(places, minlength=bits) & 1).astype(bool)).tobytes()


DESCRIBED = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("class", pa.binary()),
                       ("bands", pa.list_(pa.int64())), ("sketch", pa.binary())])
PAIR = pa.schema([("a", pa.binary()), ("b", pa.binary())])


def _class(hashes: np.ndarray) -> bytes | None:
    return blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None


def _describe(docs: DataFrame, sampler: Sampler) -> DataFrame:
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 1024):
                own, rows = batch.slice(i, 1024), []
                for text in own.column(1).to_pylist():
                    hashes = shingles(text or "")
                    rows.append((len(hashes), _class(hashes),
                                 *(sampler.describe(hashes) if len(hashes) else (None, None))))
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), *(pa.array(c, f.type) for c, f in zip(zip(*rows), list(DESCRIBED)[1:]))],
                    schema=DESCRIBED)

    return docs.mapInArrow(releasing(described), "doc_id long, n long, class binary, bands array<long>, sketch binary")


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The full set of each wanted class (doc_id, class), from that document."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 1024):
                own = batch.slice(i, 1024).to_pydict()
                found = [(c, shingles(t or "")) for c, t in zip(own["class"], own["text"])]
                # Rows may repeat a doc_id with other texts.
                found = [(c, h.tobytes()) for c, h in found if _class(h) == c]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c for c, _ in found], pa.binary()), pa.array([h for _, h in found], pa.binary())],
                    ["class", "hashes"])

    of = wanted.select(F.col("doc_id").alias("of"), "class")
    return (docs.join(of, F.col("doc_id").eqNullSafe(F.col("of"))).select("class", "text")
            .mapInArrow(releasing(sets), "class binary, hashes binary").dropDuplicates(["class"]))


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.to_pydict()
            keep = []
            for one, other in zip(own["one"], own["other"]):
                one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = sets.select(F.col("class").alias("a"), F.col("hashes").alias("one"))
    other = sets.select(F.col("class").alias("b"), F.col("hashes").alias("other"))
    return pairs.join(one, "a").join(other, "b").mapInArrow(releasing(confirmed), "a binary, b binary")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): n_shingles (size of its
    set), component_id (smallest doc_id among the documents reachable over
    links, itself included) and kept (whether it has that doc_id).

    Documents are linked if their sets have at least ``percent`` percent of
    their union in common.  Null texts and texts without words are linked
    with nothing.  Rows that repeat a doc_id stay or go together; among rows
    without doc_id, those in a group with a known one go and others stay.
    An empty table gives no rows; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sampler = Sampler(percent)
    rows = written(_describe(docs, sampler), "near-dedup-rows")
    classes = written(rows.where("n > 0").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands"),
        F.any_value("sketch").alias("sketch")), "near-dedup-classes")

    # A band's hub is the class that the others are compared with.
    members = classes.select("class", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = written(members.join(sizes, "band"), "near-dedup-members")
    members = members.join(members.groupBy("class").agg(F.sum("size").alias("weight")), "class")
    hubs = members.groupBy("band").agg(F.max(F.struct("weight", "class")).alias("most"))
    members = written(members.join(hubs.select("band", F.col("most.class").alias("hub")), "band")
                      .select("class", "band", "size", "hub"), "near-dedup-members")
    pairs = members.where("class != hub").select(F.col("class").alias("a"), F.col("hub").alias("b")).distinct()

    sketches = classes.select("class", "sketch")
    candidates = written(_close_pairs(pairs, sketches, sampler), "near-dedup-candidates")
    wanted = members.select("class").distinct().join(classes.select("class", "doc_id"), "class")
    sets = written(_sets(docs, wanted), "near-dedup-sets")
    links = written(_confirm(candidates, sets, percent), "near-dedup-links")
    roots = connected_components(links)

    # Pairs of a band without its hub haven't been compared yet.
    open_pairs = written(_across_components(members.where("size > 2"), roots, sketches, sampler), "near-dedup-open")
    if not open_pairs.isEmpty():
        more = written(_confirm(open_pairs, sets, percent), "near-dedup-links")
        roots = connected_components(links.unionByName(more))

    grouped = (rows.select("doc_id", "n", "class").join(roots.withColumnRenamed("node", "class"), "class", "left")
               .withColumn("root", F.coalesce("root", "class")))
    smallest = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(smallest, "root", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _close_pairs(pairs: DataFrame, sketches: DataFrame, sampler: Sampler) -> DataFrame:
    """The pairs (a, b) whose sketches are close."""
    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                one, other = (_words(batch.column(c).to_pylist()) for c in ("one", "other"))
                yield batch.select(["a", "b"]).filter(pa.array(sampler.close(one, other)))

    one = sketches.select(F.col("class").alias("a"), F.col("sketch").alias("one"))
    other = sketches.select(F.col("class").alias("b"), F.col("sketch").alias("other"))
    return pairs.join(one, "a").join(other, "b").mapInArrow(releasing(close), "a binary, b binary")


def _words(sketches: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)


def _across_components(members: DataFrame, roots: DataFrame, sketches: DataFrame, sampler: Sampler) -> DataFrame:
    """Pairs with close sketches that share a band but no component yet."""
    labelled = (members.join(roots.withColumnRenamed("node", "class"), "class", "left")
                .withColumn("root", F.coalesce("root", "class")))
    mixed = labelled.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    hubs = labelled.where("class = hub").select("band", F.col("root").alias("hub_root"))
    rows = (labelled.join(mixed.select("band"), "band").join(hubs, "band").join(sketches, "class")
            .withColumn("block", F.pmod(F.xxhash64("class"), F.ceil(F.col("size") / BLOCK))))
    entry = F.collect_list(F.struct("class", "root", "sketch"))
    every = rows.groupBy("band", "block").agg(entry.alias("every")).select("band", "every")
    # Of two classes in different components, one isn't in the hub's.
    apart = (rows.where("root != hub_root").groupBy("band", "block").agg(entry.alias("apart"))
             .select("band", "apart"))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                own = batch.slice(row, 1).to_pydict()
                every, apart = own["every"][0], own["apart"][0]
                theirs, roots = _words([x["sketch"] for x in every]), np.array([x["root"].hex() for x in every])
                found = [(min(one["class"], every[i]["class"]), max(one["class"], every[i]["class"]))
                         for one in apart
                         for i in np.flatnonzero(sampler.close(_words([one["sketch"]]), theirs)
                                                 & (roots != one["root"].hex()))]
                yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.binary()) for k in (0, 1)],
                                                 schema=PAIR)

    return every.join(apart, "band").mapInArrow(releasing(close), "a binary, b binary").distinct()
