"""Exact duplicates of texts, found by a stream with keyed state.

The stream keeps one entry per digest for ever, on disk: how many rows had
it, and of the row to keep its identifier and where its content lies.  Rows
that hit an existing entry are then compared with the kept row's full text,
so two texts that share a digest are never taken for copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .folders import new_folder, written

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Else every partition reserves megabytes for a few kilobytes of state.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # All partitions of an executor share this memory, and give it back soon
    # after the stream has ended.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.maintenanceInterval": "10s",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _rows(table: DataFrame, digest) -> DataFrame:
    """Rows with a digest of their text, and what decides which one stays."""
    text = F.coalesce("text", F.lit(""))
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return table.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                        digest(text).alias("digest"), place.alias("place"))


def _last() -> Column:
    """Identifier and place of the row that stays of those grouped."""
    return F.max(F.struct("doc_id", "place"))


def update_digests(spark: SparkSession, table: str, work: str, digest=sha256) -> DataFrame:
    """Run the stream over the rows of the Parquet table at ``table`` that it
    hasn't read yet, and return its entries: digest, n, and kept (doc_id and
    place of the row that stays).

    ``work`` holds the stream's state and its entries as they changed; a run
    that was broken off goes on where it stood.
    """
    session = spark.newSession()
    for key, value in STATE_STORE.items():
        session.conf.set(key, value)
    # As a pattern, the path may name a file as well as a folder of files.
    pattern = f"{table[:-1]}[{table[-1]}]"
    stream = session.readStream.schema(spark.read.parquet(table).schema).parquet(pattern)
    entries = (_rows(stream, digest).groupBy("digest")
               .agg(F.count(F.lit(1)).alias("n"), _last().alias("kept")))

    def save(changed: DataFrame, batch: int) -> None:
        # A batch that is repeated after a failure replaces its own folder.
        changed.write.mode("overwrite").parquet(f"{work}/entries/batch={batch}")

    (entries.writeStream.outputMode("update").foreachBatch(save).trigger(availableNow=True)
     .option("checkpointLocation", f"{work}/stream").start().awaitTermination())
    # Counts and kept rows only grow, so an entry's latest state is its largest.
    kinds = "digest string, n long, kept struct<doc_id:long,place:struct<file:string,row:long>>, batch int"
    return (spark.read.schema(kinds).parquet(f"{work}/entries").groupBy("digest")
            .agg(F.max("n").alias("n"), F.max("kept").alias("kept")))


def exact_duplicates(spark: SparkSession, table: str, digest=sha256) -> DataFrame:
    """One row per row of the Parquet table at ``table`` (doc_id, text): the
    doc_id of the row that stays of its equal texts, their number, whether it
    stays itself, and its digest.

    Texts are equal if identical; null counts as empty.  The row with the
    largest doc_id stays; a missing doc_id is the smallest; among repeated
    doc_ids the row that lies last stays.  An empty table gives no rows, and
    other columns are ignored.
    """
    work = new_folder(spark, "exact-dedup")
    entries = update_digests(spark, table, work, digest)
    rows = _rows(spark.read.parquet(table), digest)
    alone = (rows.select("doc_id", "digest", "place").join(entries.where("n = 1"), "digest")
             .select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                     F.lit(True).alias("kept"), "digest"))

    hits = rows.join(entries.where("n > 1").select("digest", "kept"), "digest")
    originals = hits.where(F.col("place") == F.col("kept.place")).select("digest", F.col("text").alias("original"))
    # A text that isn't the kept one's after all forms a group of its own.
    checked = written(hits.join(originals, "digest").select(
        "doc_id", "digest", "place",
        F.when(F.col("text") != F.col("original"), F.col("text")).alias("other")), "exact-dedup-hits")
    groups = (checked.groupBy("digest", "other").agg(F.count(F.lit(1)).alias("group_size"), _last().alias("stays"))
              .withColumnsRenamed({"digest": "of", "other": "of_other"}))
    shared = (checked.join(groups, (F.col("digest") == F.col("of")) & F.col("other").eqNullSafe(F.col("of_other")))
              .select("doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size",
                      (F.col("place") == F.col("stays.place")).alias("kept"), "digest"))
    return alone.unionByName(shared)
