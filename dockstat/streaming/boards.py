"""Tables for serving that streams keep up to date: the live board of stations
and the stations' outages.

A batch touches only the stations that it brings news of.  What it writes has
its own folder, taken once it is whole, so a batch that is repeated after a
failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import MAX_EPOCH_SECONDS
from ..sources.feeds import flatten_station_feed
from ..sources.parse import parse_records, parse_status
from ..sources.schemas import INFO_FIELDS, STATUS_FIELDS
from ..sources.sinks import read_parquet_or_none, write_once
from .streams import read_feed_stream, read_log_stream, run_to_end

BOARD_DDL = ("station_id STRING, name STRING, capacity INT, last_reported BIGINT, num_bikes_available INT, "
             "num_docks_available INT, is_renting INT")
STATUS_VALUES = ["last_reported", "num_bikes_available", "num_docks_available", "is_renting"]
OUTAGE_DDL = "station_id STRING, started BIGINT, last_seen BIGINT, readings BIGINT, batch INT"
OUT_OF_SERVICE_DDL = "station_id STRING, last_reported BIGINT, status_date DATE, batch INT"


def newest_per_station(table: DataFrame) -> DataFrame:
    """Of a table whose batches each hold all rows of the stations that they
    changed, the rows that stand now."""
    newest = Window.partitionBy("station_id").orderBy(F.desc("batch"))
    return table.withColumn("_age", F.rank().over(newest)).where("_age = 1").drop("_age", "batch")


def station_board(spark: SparkSession, responses_folder: str, table: str, checkpoint: str,
                  processing_time: str | None = None, source: DataFrame | None = None):
    """Keep every station's newest counts with its name and capacity, from the
    status and information responses of one stream.

    The stream's state holds, per station, the newest status record (by
    reading time, then poll) and the newest information record (by poll), so
    responses may land in any order, and information may come before or after
    the first status.  Reading times that can't be seconds count as oldest.
    Each batch writes the stations that changed.  Returns the board, or, with
    ``processing_time``, the running query.
    """
    responses = source if source is not None else read_feed_stream(spark, responses_folder)
    records = flatten_station_feed(responses, keep=("fetched_at",))
    wanted = {"station_id", *STATUS_VALUES, "name", "capacity"}
    fields = [*STATUS_FIELDS, *[f for f in INFO_FIELDS if f[0] != "station_id"]]
    parsed = parse_records(records.withColumn("msg_value", F.encode("station_record", "UTF-8")),
                           ["fetched_at", "response_id", "feed", "element_index"],
                           [f for f in fields if f[0] in wanted], id_field="station_id")
    time = F.when(F.col("last_reported") < MAX_EPOCH_SECONDS, F.col("last_reported"))
    poll = ["fetched_at", "response_id", "element_index"]
    status = F.when(F.col("feed") == "station_status",
                    F.struct(time.isNotNull().alias("timed"), time.alias("time"), *poll, *STATUS_VALUES))
    info = F.when(F.col("feed") == "station_information", F.struct(*poll, "name", "capacity"))
    state = (parsed.where("station_id is not null").groupBy("station_id")
             .agg(F.max(status).alias("status"), F.max(info).alias("info")).where("status is not null")
             .select("station_id", "info.name", "info.capacity", *[f"status.{c}" for c in STATUS_VALUES]))
    query = run_to_end(state.writeStream.outputMode("update").foreachBatch(
        lambda batch, number: write_once(batch, f"{table}/batch={number}")), checkpoint, processing_time)
    return query if processing_time else read_board(spark, table)


def read_board(spark: SparkSession, table: str) -> DataFrame:
    """The live board as it stands."""
    return newest_per_station(spark.read.schema(f"{BOARD_DDL}, batch INT").parquet(table))


def station_outages(spark: SparkSession, logs_folder: str, table: str, checkpoint: str, gap_seconds: int = 3600,
                    source: DataFrame | None = None) -> DataFrame:
    """Keep a table of outages: times in which a station kept reporting itself
    not installed, not renting or not returning, with at most ``gap_seconds``
    from one such reading to the next.

    However late a message comes, it counts.  Each batch adds the readings that
    are new to those that the table has, and joins them with the outages of
    their stations; an outage and a reading are sessions alike, so a late
    reading can extend an outage or connect two.  Only the batch's dates are
    searched for readings that are known already.
    """
    log = source if source is not None else read_log_stream(spark, logs_folder, "status_log")
    off = F.lit(False)
    for flag in ("is_installed", "is_renting", "is_returning"):
        off = off | F.coalesce(F.col(flag) == 0, F.lit(False))
    rows = (parse_status(log, distinct=False).where(off & F.col("station_id").isNotNull() & F.col("status_date").isNotNull())
            .select("station_id", "last_reported", "status_date"))

    def update(batch: DataFrame, number: int) -> None:
        seen = batch.distinct().persist()
        days = [r[0] for r in seen.select("status_date").distinct().collect()]
        earlier = _before(spark, f"{table}/readings", OUT_OF_SERVICE_DDL, number)
        fresh = seen
        if earlier is not None:
            fresh = seen.join(earlier.where(F.col("status_date").isin(days)), ["station_id", "last_reported"], "left_anti")
        write_once(fresh, f"{table}/readings/batch={number}", ["status_date"])
        seen.unpersist()
        fresh = spark.read.schema(OUT_OF_SERVICE_DDL).parquet(f"{table}/readings").where(F.col("batch") == number)
        parts = fresh.select("station_id", F.col("last_reported").alias("started"), F.col("last_reported").alias("last_seen"),
                             F.lit(1).cast("long").alias("readings"))
        known = _before(spark, f"{table}/outages", OUTAGE_DDL, number)
        if known is not None:
            parts = parts.unionByName(newest_per_station(known).join(fresh, "station_id", "left_semi"))
        write_once(as_outages(parts, gap_seconds), f"{table}/outages/batch={number}")

    run_to_end(rows.writeStream.foreachBatch(update), checkpoint)
    return newest_per_station(spark.read.schema(OUTAGE_DDL).parquet(f"{table}/outages")).select(
        "station_id", F.timestamp_seconds("started").alias("started"), F.timestamp_seconds("last_seen").alias("last_seen"),
        "readings")


def _before(spark: SparkSession, table: str, schema: str, number: int) -> DataFrame | None:
    found = read_parquet_or_none(spark, table, schema)
    return None if found is None else found.where(F.col("batch") < number)


def as_outages(parts: DataFrame, gap_seconds: int) -> DataFrame:
    """Join parts of outages (station_id, started, last_seen, readings) that lie
    at most ``gap_seconds``, a second at least, apart."""
    # A session also takes in what begins at its very end.
    lasting = F.concat((F.col("last_seen") - F.col("started") + gap_seconds).cast("string"), F.lit(" seconds"))
    return (parts.groupBy("station_id", F.session_window(F.timestamp_seconds("started"), lasting))
            .agg(F.min("started").alias("started"), F.max("last_seen").alias("last_seen"), F.sum("readings").alias("readings"))
            .drop("session_window"))
