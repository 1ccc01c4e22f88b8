"""Token ids of a corpus as compressed, searchable shards.

Documents are laid out in ascending order of their id.  Each range of
documents becomes a few shards of about a million ids; a shard is one row of
a Parquet table holding a wavelet matrix (:mod:`.wavelet`) and the ids and
lengths of its documents.  Spark commits the files, so a lost task leaves
nothing half written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .wavelet import WaveletMatrix, build
from .word_encoder import ID_TYPE, slices, word_encoder

SHARDS = ("part int, shard int, before long, n_tokens long, doc_ids array<long>, "
          "lengths array<long>, tokens binary")


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                       shard_tokens: int = 1 << 20) -> None:
    """Encode ``docs`` (doc_id, text) and write the shards to a new folder.

    Every document's ids are followed by ``end_id``.  A null text is empty;
    rows without doc_id come first; rows that repeat a doc_id are all kept.
    An empty table gives an empty one.  Other columns are ignored.
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, end = TaskContext.get().partitionId(), 0, np.array([end_id], ID_TYPE).tobytes()
        ids, held, total, before = [], [], 0, 0

        def row():
            flat = np.frombuffer(b"".join(held), ID_TYPE)
            return pa.RecordBatch.from_pylist([{
                "part": part, "shard": number, "before": before, "n_tokens": len(flat), "doc_ids": ids,
                "lengths": [len(x) // 4 for x in held], "tokens": build(flat)}], schema=SCHEMA)

        encoder = word_encoder(tokenizer)
        for batch in batches:
            # The larger a slice, the fewer words recur in the next one.
            for part_of_batch in slices(batch, size=1 << 23):
                own = part_of_batch.to_pydict()
                for doc, found in zip(own["doc_id"], encoder.encode([t or "" for t in own["text"]])):
                    ids.append(doc)
                    held.append(found + end)
                    total += len(held[-1]) // 4
                    if total >= shard_tokens:
                        yield row()
                        ids, held, total, number, before = [], [], 0, number + 1, before + total
        if held:
            yield row()

    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(shards, SHARDS).write.option("compression", "zstd").parquet(path))


SCHEMA = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("before", pa.int64()),
                    ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("lengths", pa.list_(pa.int64())), ("tokens", pa.binary())])
READ = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                  ("ids", pa.binary())])


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """One row per document from the shards: doc_id, start (ids of all
    documents before it), n_tokens, and ids as little-endian unsigned 32-bit
    integers."""
    shards = spark.read.schema(SHARDS).parquet(path)
    # One row per range of documents, that is per task that wrote shards.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("own"))
    starts = parts.select("part", (F.sum("own").over(Window.orderBy("part")) - F.col("own")).alias("start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = batch.slice(row, 1).to_pydict()
                flat = WaveletMatrix(one["tokens"][0]).decode().astype(ID_TYPE).tobytes()
                lengths = one["lengths"][0]
                at = np.concatenate([[0], np.cumsum(lengths)]).tolist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(one["doc_ids"][0], pa.int64()),
                     pa.array([one["start"][0] + a for a in at[:-1]], pa.int64()),
                     pa.array(lengths, pa.int64()),
                     pa.array([flat[4 * a:4 * b] for a, b in zip(at, at[1:])], pa.binary())],
                    schema=READ)

    return (shards.join(F.broadcast(starts), "part")
            .select((F.col("start") + F.col("before")).alias("start"), "doc_ids", "lengths", "tokens")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary"))


def count_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Occurrences of one id per shard, counted on the packed planes."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.to_pydict()
            found = [WaveletMatrix(x).count(token) for x in own["tokens"]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(own["part"], pa.int32()), pa.array(own["shard"], pa.int32()),
                 pa.array(found, pa.int64())], ["part", "shard", "n"])

    return (spark.read.schema(SHARDS).parquet(path).select("part", "shard", "tokens")
            .mapInArrow(counts, "part int, shard int, n long"))
