"""Folders for what a job writes and reads back while it runs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import work_root

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the cluster's shared folder (spark.checkpoint.dir)."""
    return f"{work_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str, codec: str = "zstd") -> DataFrame:
    """Write ``df`` to a new shared folder and return it as read from there.

    Later steps then neither repeat its work nor depend on the executors
    that did it, so what it shuffled is removed from their disks.
    """
    spark = df.sparkSession
    path, before = new_folder(spark, name), spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.option("compression", codec).parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)
