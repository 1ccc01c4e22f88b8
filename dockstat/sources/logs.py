"""Reading the message logs.

A message log is a table of topic records with the columns ``msg_offset``,
``appended_at``, ``msg_key`` and ``msg_value``.  Offline it is a Parquet
table per topic; online it is a Kafka topic, which :func:`read_topic` maps
to the same columns, so every parser and report runs unchanged on both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import FEED_RESPONSE_SCHEMA, LOG_SCHEMA

STATUS_LOG = "status_log"
INFO_LOG = "info_log"
WEATHER_LOG = "weather_log"
FEED_RESPONSES = "feed_responses"

# Label written into archives and reports for each log.
TOPIC_LABELS = {
    STATUS_LOG: "station_status",
    INFO_LOG: "station_information",
    WEATHER_LOG: "weather_data",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_log(spark: SparkSession, base_dir: str, name: str, spread: int | None = None) -> DataFrame:
    """A file-backed message log with the topic-record columns.

    Scans follow the files' splits.  A caller that knows a log to lie in a few
    large row groups can deal its rows over ``spread`` partitions before they
    are parsed.
    """
    log = spark.read.schema(LOG_SCHEMA).parquet(table_path(base_dir, name))
    return log.repartition(spread) if spread else log


def read_feed_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(FEED_RESPONSE_SCHEMA).parquet(table_path(base_dir, FEED_RESPONSES))


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               min_partitions: int | None = None, **options) -> DataFrame:
    """Bounded scan of a whole Kafka topic, earliest to latest offsets.

    Needs the Kafka connector on the classpath.  Offsets are unique per
    partition only, so :func:`as_log` folds the partition into ``msg_offset``.
    """
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("endingOffsets", "latest"))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for key, value in options.items():
        reader = reader.option(key, value)
    return as_log(reader.load())


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest", **options) -> DataFrame:
    """A Kafka topic as a stream with the message-log columns (needs the
    Kafka connector); pass it as ``source`` to the streaming jobs."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    return as_log(reader.load())


# Bits of msg_offset holding the Kafka offset; the partition number fills
# the bits above, so offsets stay unique across a topic's partitions.
PARTITION_SHIFT = 44


def as_log(kafka_df: DataFrame) -> DataFrame:
    """Kafka source columns as message-log columns; ``msg_offset`` combines
    partition and offset (``partition * 2^44 + offset``)."""
    return kafka_df.select(
        (F.col("partition").cast("long") * F.lit(1 << PARTITION_SHIFT) + F.col("offset"))
        .alias("msg_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )
