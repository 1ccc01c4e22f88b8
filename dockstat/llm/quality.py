"""Text quality by a convolutional network over bytes, in numpy.

A filter looks at a few bytes in a row and has a weight for each byte value
at each place.  Filters slide over overlapping chunks that cover the whole
document; each filter's largest response anywhere in the document goes into
one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1024          # positions at which filters are applied, per chunk
STEP_CHUNKS = 64      # chunks computed together
SCHEMA = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])


@dataclass
class ByteNetwork:
    """``weights[place, byte, filter]``, and the layer that combines the
    filters' largest responses."""

    weights: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: float = 0.0

    @classmethod
    def new(cls, filters: int = 16, places: int = 6, seed: int = 7) -> ByteNetwork:
        random = np.random.default_rng(seed)
        return cls(random.normal(0, 0.1, (places, 256, filters)).astype(np.float32),
                   np.zeros(filters, np.float32), random.normal(0, 0.3, filters).astype(np.float32))

    def responses(self, chunk: np.ndarray) -> np.ndarray:
        """Responses at each position of ``chunk`` that has all its bytes."""
        places = len(self.weights)
        n = chunk.shape[-1] - places + 1
        total = self.weights[0][chunk[..., :n]]
        for k in range(1, places):
            total += self.weights[k][chunk[..., k:k + n]]
        return total

    def chunks(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The chunks of all texts, each overlapping the next by a filter's
        width less one, and the number of chunks of each text."""
        extra = len(self.weights) - 1
        raw = [t.encode("utf-8", "replace") for t in texts]
        counts = np.array([max(1, -(-len(r) // CHUNK)) for r in raw])
        flat = np.frombuffer(b"".join(r.ljust(n * CHUNK, b"\0") for r, n in zip(raw, counts)), np.uint8)
        rows = np.zeros((len(flat) // CHUNK, CHUNK + extra), np.uint8)
        rows[:, :CHUNK] = flat.reshape(-1, CHUNK)
        rows[:-1, CHUNK:] = rows[1:, :extra]
        rows[np.cumsum(counts) - 1, CHUNK:] = 0
        return rows, counts

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of good quality, per text."""
        rows, counts = self.chunks(texts)
        most = np.concatenate([self.responses(rows[i:i + STEP_CHUNKS]).max(axis=1)
                               for i in range(0, len(rows), STEP_CHUNKS)])
        pooled = np.maximum.reduceat(most, np.cumsum(counts) - counts, axis=0)
        return self.combine(pooled)

    def combine(self, pooled: np.ndarray) -> np.ndarray:
        raised = np.maximum(pooled + self.bias, 0).astype(np.float64)
        return 1 / (1 + np.exp(-np.clip(raised @ self.out + self.out_bias, -30, 30)))

    def train(self, texts: list[str], labels: list[int], epochs: int = 12, batch: int = 32,
              rate: float = 0.01, seed: int = 7) -> ByteNetwork:
        """Fit by Adam on the logistic loss.  Only the position of a filter's
        largest response passes the gradient on to its weights."""
        random, places = np.random.default_rng(seed), len(self.weights)
        raw = [np.frombuffer(t.encode("utf-8", "replace") + bytes(places), np.uint8) for t in texts]
        labels = np.array(labels, np.float64)
        values = [self.weights, self.bias, self.out, np.array([self.out_bias])]
        first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
        filters = np.arange(len(self.bias))
        for _ in range(epochs):
            order = random.permutation(len(raw))
            for at in range(0, len(order), batch):
                own = order[at:at + batch]
                pooled, windows = np.empty((len(own), len(filters)), np.float32), []
                for i, doc in enumerate(own):
                    found = self.responses(raw[doc])
                    place = found.argmax(axis=0)
                    pooled[i] = found[place, filters]
                    windows.append(raw[doc][place + np.arange(places)[:, None]])
                off = (self.combine(pooled) - labels[own]) / len(own)
                raised = np.maximum(pooled + self.bias, 0)
                back = off[:, None] * self.out * (pooled + self.bias > 0)
                slopes = [np.zeros_like(self.weights), back.sum(axis=0), off @ raised, off.sum()[None]]
                for window, b in zip(windows, back):
                    slopes[0][np.arange(places)[:, None], window, filters] += b
                step += 1
                for k, (v, g) in enumerate(zip(values, slopes)):
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    v -= (rate * (first[k] / (1 - 0.9 ** step))
                          / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(v.dtype)
                self.out_bias = float(values[3][0])
        return self


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = 800, sample_chars: int = 6_000) -> ByteNetwork:
    """Train on ``docs`` (doc_id, text) with ``labels`` (doc_id, quality):
    up to ``sample`` documents of each label, taken in an order set by a hash,
    of which longer ones count with an excerpt of ``sample_chars`` characters,
    from a place set by the hash.
    Rows without text or quality don't count; without any row the network
    keeps its first, random weights."""
    order = F.xxhash64("doc_id"), "doc_id"
    bad, good = (labels.where(F.col("quality") == label).select("doc_id", "quality").distinct().orderBy(*order).limit(sample)
                 for label in (0, 1))
    size = F.length("text")
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(size - sample_chars, F.lit(0)) + 1).cast("int") + 1
    # At most twice ``sample`` small rows.
    rows = (docs.where(size > 0).select("doc_id", F.substring("text", start, F.lit(sample_chars)).alias("text"))
            .join(F.broadcast(bad.unionByName(good)), "doc_id").orderBy(*order, "quality", "text").collect())
    network = ByteNetwork.new()
    return network.train([r.text for r in rows], [r.quality for r in rows]) if rows else network


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its score from 0 to 1.

    A null text scores as the empty one.  Missing and repeated doc_ids are
    kept, other columns are ignored, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 512):
                own = batch.slice(i, 512)
                scores = shared.value.score([t or "" for t in own.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([own.column(0), pa.array(scores)], schema=SCHEMA)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")
