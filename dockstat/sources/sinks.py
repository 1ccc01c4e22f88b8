"""Sinks: CSV folders, one-file CSV reports, JSON, catalog or JDBC tables,
and message logs.

CSV is written with a header, quotes escaped by a backslash and no trimming
of leading or trailing spaces (Spark trims on write by default), so reading
a folder back with :func:`read_csv` returns the text unchanged.

Writers never remove existing data: file outputs go to new folders (a
writer fails rather than replace a folder), and a table that is "replaced"
gets a new version folder, its newest complete version being the current
one (:func:`write_version`, :func:`current_version`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

import time
import uuid

from ..session import work_root

CSV_OPTIONS = {
    "header": "true",
    "escape": "\\",
    "quote": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

READ_CSV_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Multi-part CSV folder with a header, in a new folder ``path``.  With a
    ``compression`` such as "gzip", each part is compressed on its own."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS, compression=compression).csv(path)


def write_single_csv(df: DataFrame, path: str) -> None:
    """One-part CSV with a header, in a new folder ``path``.

    Funnels the rows through one task: for small reports only (a daily or
    hourly summary, five importances), never for row-level data.
    """
    df.coalesce(1).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv`; infers types when no
    schema is given."""
    reader = spark.read.options(**READ_CSV_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def write_json(df: DataFrame, path: str, single_file: bool = False) -> None:
    """JSON lines in a new folder; NULL fields are written as null."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def write_table(df: DataFrame, name: str, path: str | None = None, jdbc_url: str | None = None,
                jdbc_properties: dict | None = None, partition_by: list[str] | None = None) -> None:
    """Replace a table's contents.

    With ``jdbc_url`` the table is replaced in that database; otherwise it
    is a Parquet table registered in the session catalog at ``path``, a new
    folder (the catalog entry is re-pointed; earlier files are left alone).
    """
    if jdbc_url:
        df.write.jdbc(jdbc_url, name, mode="overwrite", properties=jdbc_properties or {})
        return
    if path is None:
        raise ValueError("a catalog table needs a new folder for its files")
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"table {name} owns its files; refusing to drop it")
        spark.sql(f"DROP TABLE `{name}`")
    spark.catalog.createTable(name, path=path, source="parquet")


def encode_records(df: DataFrame, columns: list[str], key_col: str = "msg_offset",
                   keep: list[str] | None = None) -> DataFrame:
    """Rows as keyless topic records: ``msg_offset`` and ``msg_value``, the
    UTF-8 JSON object of ``columns`` with NULL fields written as null, then
    the columns to ``keep``."""
    body = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return df.select(F.col(key_col).alias("msg_offset"), F.encode(body, "UTF-8").alias("msg_value"), *(keep or []))


def append_to_log(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Append records to a file-backed message log, skipping offsets the log
    already holds, so a rerun or a restart after a failure adds no copies.

    Returns the log as it stands after the append.
    """
    existing = _read_parquet_or_none(spark, path)
    fresh = records
    if existing is not None:
        fresh = records.join(existing.select("msg_offset"), "msg_offset", "left_anti")
    fresh.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def publish_records(df: DataFrame, columns: list[str], log_path: str | None = None,
                    bootstrap_servers: str | None = None, topic: str | None = None):
    """Publish rows as keyless UTF-8 JSON messages (NULL fields kept), to a
    Kafka topic when servers and topic are given, else appended to the
    file-backed log at ``log_path``."""
    records = encode_records(df, columns)
    if bootstrap_servers and topic:
        publish_to_kafka(records, bootstrap_servers, topic)
        return None
    return append_to_log(df.sparkSession, records, log_path)


def publish_to_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send records to a Kafka topic (needs the Kafka connector)."""
    (records.select(F.lit(None).cast("binary").alias("key"), F.col("msg_value").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


def _read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # a missing folder is the first run
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def read_parquet_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written yet."""
    df = _read_parquet_or_none(spark, path)
    if df is not None and schema is not None:
        df = spark.read.schema(schema).parquet(path)
    return df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return a
    DataFrame reading it back, so later stages neither recompute its plan
    nor depend on executors that held it."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{work_root(df.sparkSession)}/checkpoints")
    return df.checkpoint(eager=True)


def preview(df: DataFrame, n: int = 20) -> None:
    """Print the schema and the first ``n`` rows, untruncated."""
    df.printSchema()
    df.show(n, truncate=False)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a write job finished in ``path`` (its success marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def batch_numbers(spark: SparkSession, path: str) -> list[int]:
    """The numbers of the batches in a folder of ``batch=<number>`` folders."""
    if not path_exists(spark, path):
        return []
    fs, hpath = _fs(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(hpath)]
    return [int(name.removeprefix("batch=")) for name in names if name.startswith("batch=")]


def new_version_path(root: str) -> str:
    """A new, sortable version folder under a table root."""
    return f"{root.rstrip('/')}/version-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, root: str, prefix: str = "version-",
                    marker: str = "") -> str | None:
    """The newest complete version folder (named ``<prefix>...``) under
    ``root``; complete means ``<folder>/<marker>/_SUCCESS`` exists."""
    if not path_exists(spark, root):
        return None
    fs, hpath = _fs(spark, root)
    names = sorted(st.getPath().getName() for st in fs.listStatus(hpath)
                   if st.isDirectory() and st.getPath().getName().startswith(prefix))
    for name in reversed(names):
        candidate = f"{root.rstrip('/')}/{name}"
        if is_complete(spark, f"{candidate}/{marker}" if marker else candidate):
            return candidate
    return None


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the new current version of a versioned table and
    return its folder; earlier versions are left in place."""
    path = new_version_path(root)
    # Few files per partition folder, however many tasks there are.
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The current version of a versioned table, or None before the first."""
    path = current_version(spark, root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path`` unless an earlier attempt already completed
    it (a replayed stream batch), so a replay neither repeats nor removes.

    Each attempt writes to a folder of its own, which readers skip, and takes
    its final name once it is whole; what a broken attempt left is never read.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        return
    parent, _, _ = path.rstrip("/").rpartition("/")
    attempt = f"{parent}/_attempt-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(attempt)
    fs, source = _fs(spark, attempt)
    if not fs.rename(source, _fs(spark, path)[1]):
        raise OSError(f"could not rename {attempt} to {path}")
