"""Structured Streaming jobs over landed message logs and feed responses.

Sources are file-backed logs read as streams, or any stream with the same
columns passed as ``source`` (a Kafka topic through
:func:`dockstat.sources.logs.read_topic_stream`).  Every job keeps
a checkpoint, so a stop and restart neither loses nor repeats input:

* stateless jobs write through the file sink, whose commit log makes each
  micro-batch land exactly once;
* jobs that also publish messages use ``foreachBatch`` and write each batch
  to its own folder once; a replayed batch whose folder is complete is
  skipped, so nothing is repeated or removed;
* landed copies of a message (same ``msg_offset``) are dropped by comparing
  each batch with the landed table's days that it touches, and daily summaries
  are computed from that table, so no stream keeps the offsets it has seen.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import epoch_to_timestamp, utilization_rate
from ..operators import reports
from ..sources.feeds import DEFAULT_LOCATION, as_messages, flatten_station_feed, normalize_weather
from ..sources.parse import parse_status, parse_weather
from ..sources.sinks import batch_numbers, read_parquet_or_none, write_once
from ..sources.schemas import (FEED_RESPONSE_SCHEMA, LOG_SCHEMA, PARSED_STATUS_COLUMNS,
                               PARSED_STATUS_DDL)

SCORES_DDL = "msg_offset LONG, station_id STRING, prediction DOUBLE, status_date DATE"


def read_table_stream(spark: SparkSession, folder: str, name: str, schema,
                      max_files: int | None = None) -> DataFrame:
    """Stream what lands in ``folder`` for a table: the file or folder of part
    files ``<name>.parquet``, and further ones named ``<name>_part*.parquet``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(f"{folder.rstrip('/')}/{name}{{,_part*}}.parquet")


def read_log_stream(spark: SparkSession, folder: str, name: str, **kw) -> DataFrame:
    return read_table_stream(spark, folder, name, LOG_SCHEMA, **kw)


def read_feed_stream(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return read_table_stream(spark, folder, "feed_responses", FEED_RESPONSE_SCHEMA, **kw)


def run_to_end(writer, checkpoint: str, processing_time: str | None = None):
    """Start ``writer`` and return the query.

    Without ``processing_time`` it runs with an available-now trigger and
    returns once everything available is consumed; with it (such as
    "2 seconds") it keeps running at that cadence and the caller stops it.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _batch_writer(path: str, partition_by: list[str] | None = None):
    """foreachBatch function writing each batch to ``<path>/batch=<id>``
    once; a replay of a completed batch writes nothing."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{path}/batch={batch_id}", partition_by)
    return write


# ----------------------------------------------------------------- feed ingest

def station_feed_ingest(spark: SparkSession, responses_folder: str, output: str,
                        checkpoint: str, processing_time: str | None = None):
    """Flatten landed station feed responses into per-station records and
    append them, as JSON messages, to the status and information logs.

    Writes ``<output>/records`` (response_id, feed, element_index,
    station_record) and ``<output>/status_log`` / ``<output>/info_log``
    message logs, whose messages are numbered in the order of their
    responses, batch after batch.  Returns the landed records, or, with
    ``processing_time`` (the feed's poll cadence, such as "2 seconds"), the
    running query.
    """
    records = flatten_station_feed(read_feed_stream(spark, responses_folder))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_once(batch, f"{output}/records/batch={batch_id}")
        for feed, log_name in (("station_status", "status_log"),
                               ("station_information", "info_log")):
            own = batch.where(F.col("feed") == feed)
            msgs = as_messages(_numbered(own, f"{output}/{log_name}", batch_id), "station_record",
                               F.col("number"))
            write_once(msgs.withColumn("appended_at", F.current_timestamp())
                       .withColumn("msg_key", F.lit(None).cast("binary"))
                       .select("msg_offset", "appended_at", "msg_key", "msg_value"),
                       f"{output}/{log_name}/batch={batch_id}")
        batch.unpersist()

    query = run_to_end(records.writeStream.foreachBatch(write), checkpoint, processing_time)
    if processing_time:
        return query
    return spark.read.parquet(f"{output}/records").drop("batch")


def _numbered(records: DataFrame, log: str, batch_id: int) -> DataFrame:
    """Records with a ``number`` that goes on from the log's earlier batches.

    A batch that is written again after a failure gets the same numbers.
    Only one row per response of the batch meets in one task.
    """
    last = last_number(records.sparkSession, log, batch_id)
    sizes = records.groupBy("response_id").agg((F.max("element_index") + 1).alias("size"))
    start = F.sum("size").over(Window.orderBy("response_id")) - F.col("size")
    starts = sizes.select("response_id", (start + F.lit(0 if last is None else last + 1)).alias("start"))
    return records.join(starts, "response_id").withColumn("number", F.col("start") + F.col("element_index"))


def last_number(spark: SparkSession, log: str, batch_id: int) -> int | None:
    """The greatest ``msg_offset`` in the log's batches before ``batch_id``.

    Numbers grow from batch to batch, so the newest batch with messages has
    it; where that one lies behind empty ones, twice as many are read each time.
    """
    earlier = sorted((b for b in batch_numbers(spark, log) if b < batch_id), reverse=True)
    size = 1
    while earlier:
        newest = spark.read.schema("msg_offset LONG").parquet(*[f"{log}/batch={b}" for b in earlier[:size]])
        last = newest.agg(F.max("msg_offset")).first()[0]
        if last is not None:
            return last
        earlier, size = earlier[size:], size * 2
    return None


def weather_feed_ingest(spark: SparkSession, responses_folder: str, output: str,
                        checkpoint: str, location: str = DEFAULT_LOCATION,
                        processing_time: str | None = None):
    """Turn landed weather responses into weather records and append them,
    as JSON messages, to a weather log.  Returns the landed records, or,
    with ``processing_time`` (such as "10 seconds"), the running query."""
    records = normalize_weather(read_feed_stream(spark, responses_folder), location)
    fields = ["location_name", "timestamp", "longitude", "latitude", "cloudiness",
              "precipitation", "wind_speed", "temperature"]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_once(batch, f"{output}/records/batch={batch_id}")
        body = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
        write_once(batch.select(F.col("response_id").alias("msg_offset"),
                                F.current_timestamp().alias("appended_at"),
                                F.lit(None).cast("binary").alias("msg_key"),
                                F.encode(body, "UTF-8").alias("msg_value")),
                   f"{output}/weather_log/batch={batch_id}")
        batch.unpersist()

    query = run_to_end(records.writeStream.foreachBatch(write), checkpoint, processing_time)
    if processing_time:
        return query
    return spark.read.parquet(f"{output}/records").drop("batch")


# ------------------------------------------------------------- status streams

def _source(spark: SparkSession, logs_folder: str, name: str,
            source: DataFrame | None) -> DataFrame:
    # A prepared stream (such as a Kafka topic) or the landed log files.
    return source if source is not None else read_log_stream(spark, logs_folder, name)


def append_new_rows(batch: DataFrame, table: str, day: str) -> list:
    """Append the rows of one micro-batch whose offsets the table lacks, and
    return the batch's days.  Copies have the same day, so only the table's
    partitions of those days are consulted (a few, whatever the table's size);
    rows without a day are checked against the NULL partition."""
    spark = batch.sparkSession
    batch = batch.distinct().persist()
    days = [r[0] for r in batch.select(day).distinct().collect()]
    existing = read_parquet_or_none(spark, table, batch.schema)
    fresh = batch
    if existing is not None:
        seen = existing.where(_on_days(day, days)).select("msg_offset")
        fresh = batch.join(seen, "msg_offset", "left_anti")
    # Few files per date, however many tasks there are.
    fresh.hint("rebalance", day).write.mode("append").partitionBy(day).parquet(table)
    batch.unpersist()
    return days


def _on_days(day: str, days: list) -> Column:
    """Rows of the given days, among which may be NULL."""
    known = F.col(day).isin([d for d in days if d is not None])
    return known | F.col(day).isNull() if None in days else known


def append_new_status_rows(batch: DataFrame, table: str) -> list:
    """:func:`append_new_rows` for parsed status rows."""
    return append_new_rows(batch.select(*PARSED_STATUS_COLUMNS), table, "status_date")


def keep_daily_summary(spark: SparkSession, rows: DataFrame, day: str, summarise, table: str,
                       checkpoint: str) -> DataFrame:
    """Maintain a summary whose every row belongs to one day.

    Each batch lands its new rows and computes the summary of the days that it
    touches anew, from the landed table.  Copies and late messages are thus
    counted right without any state in memory.  Returns the newest summary of
    each day.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        days = append_new_rows(batch, f"{table}/landed", day)
        landed = spark.read.schema(batch.schema).parquet(f"{table}/landed").where(_on_days(day, days))
        write_once(summarise(landed), f"{table}/summary/batch={batch_id}")

    run_to_end(rows.writeStream.foreachBatch(update), checkpoint)
    newest = Window.partitionBy(day).orderBy(F.desc("batch"))
    return (spark.read.parquet(f"{table}/summary").withColumn("_age", F.rank().over(newest))
            .where("_age = 1").drop("_age", "batch"))


def status_landing(spark: SparkSession, logs_folder: str, table: str,
                   checkpoint: str, source: DataFrame | None = None) -> DataFrame:
    """Parse arriving status messages into a typed table partitioned by
    status date; malformed messages land as all-NULL rows.  A copy of a
    message, in the same or a later batch, in any arrival order, adds no
    row, and a replayed batch skips what it already wrote.  ``source`` is an
    optional stream of topic records (default: the landed log files)."""
    log = _source(spark, logs_folder, "status_log", source)
    parsed = parse_status(log, distinct=False).select(*PARSED_STATUS_COLUMNS)
    run_to_end(parsed.writeStream.foreachBatch(
        lambda batch, _id: append_new_status_rows(batch, table)), checkpoint)
    return spark.read.schema(PARSED_STATUS_DDL).parquet(table).select(*PARSED_STATUS_COLUMNS)


def latest_station_state(spark: SparkSession, logs_folder: str, table: str,
                         checkpoint: str, source: DataFrame | None = None) -> DataFrame:
    """Current state of every station: its reading with the greatest
    ``last_reported`` (NULL lowest), then greatest offset.  A late message
    never replaces a newer reading, and copies change nothing (newest-wins
    is idempotent, so no de-duplication is needed).  The state (one entry
    per station) is checkpointed; each batch rewrites the serving table."""
    parsed = parse_status(_source(spark, logs_folder, "status_log", source), distinct=False) \
        .where(F.col("station_id").isNotNull())
    # Structs compare field by field: a reading with a time beats one
    # without, then the later time, then the greater offset.
    newest = F.max(F.struct(F.col("last_reported").isNotNull().alias("has_time"),
                            "last_reported", "msg_offset",
                            "num_bikes_available", "num_docks_available"))
    state = parsed.groupBy("station_id").agg(newest.alias("s")).select(
        "station_id", "s.last_reported", "s.num_bikes_available", "s.num_docks_available",
        utilization_rate("s.num_bikes_available", "s.num_docks_available")
        .alias("utilization_rate"), "s.msg_offset")
    run_to_end(state.writeStream.outputMode("complete").foreachBatch(_batch_writer(table)),
               checkpoint)
    return _latest_batch(spark, table)


def _latest_batch(spark: SparkSession, table: str) -> DataFrame:
    """The newest batch of a table that each batch rewrites whole."""
    df = spark.read.parquet(table)
    return df.where(F.col("batch") == df.select(F.max("batch")).scalar()).drop("batch")


def hourly_station_counts(spark: SparkSession, logs_folder: str, table: str, checkpoint: str,
                          source: DataFrame | None = None) -> DataFrame:
    """Per status date and hour: messages, distinct reporting stations and
    bike and dock totals, kept up to date however late messages arrive."""
    def summarise(rows: DataFrame) -> DataFrame:
        return rows.groupBy("status_date", "status_hour").agg(
            F.count(F.lit(1)).alias("messages"),
            F.countDistinct("station_id").alias("active_stations"),
            F.sum(F.col("num_bikes_available").cast("long")).alias("total_bikes_available"),
            F.sum(F.col("num_docks_available").cast("long")).alias("total_docks_available"))

    rows = (parse_status(_source(spark, logs_folder, "status_log", source), distinct=False)
            .where(F.col("status_date").isNotNull()).select(*PARSED_STATUS_COLUMNS))
    return keep_daily_summary(spark, rows, "status_date", summarise, table, checkpoint)


def daily_weather_stream(spark: SparkSession, logs_folder: str, table: str, checkpoint: str,
                         source: DataFrame | None = None) -> DataFrame:
    """Daily weather means and largest precipitation, kept up to date from
    the weather stream; late readings count."""
    rows = parse_weather(_source(spark, logs_folder, "weather_log", source), distinct=False)
    return keep_daily_summary(spark, rows, "weather_date", reports.daily_weather, table, checkpoint)


def windowed_utilization(spark: SparkSession, logs_folder: str, table: str, checkpoint: str,
                         window: str = "1 hour", watermark: str = "2 hours",
                         source: DataFrame | None = None) -> DataFrame:
    """Mean utilization per station and event-time window, emitted once the
    watermark (on the reading time) has passed the window's end; readings
    later than the watermark are dropped (copies of a message, which share
    its reading time, are dropped within the same watermark).  A reading
    stamped at the epoch itself (``last_reported`` 0) is never later than
    the initial watermark and is dropped as late.  Readings stamped more than
    a minute after they arrived come from a clock that runs fast; they are
    left out, since one of them could move the watermark past all others."""
    log = _source(spark, logs_folder, "status_log", source)
    parsed = (parse_status(log, keep_arrival=True, distinct=False)
              .where(F.col("station_id").isNotNull())
              .withColumn("reported_at", epoch_to_timestamp("last_reported"))
              .where(F.col("reported_at") <= F.col("appended_at") + F.expr("INTERVAL 60 SECONDS"))
              .withWatermark("reported_at", watermark)
              .dropDuplicatesWithinWatermark(["msg_offset"]))
    windows = (parsed
               .groupBy(F.window("reported_at", window), "station_id")
               .agg(F.count(F.lit(1)).alias("readings"),
                    F.avg(utilization_rate()).alias("avg_utilization"))
               .select("station_id", F.col("window.start").alias("window_start"),
                       F.col("window.end").alias("window_end"), "readings", "avg_utilization"))
    run_to_end(windows.writeStream.outputMode("append").format("parquet").option("path", table),
               checkpoint)
    return spark.read.parquet(table)


def score_status_stream(spark: SparkSession, logs_folder: str, model: PipelineModel,
                        stations: DataFrame, daily: DataFrame, table: str, checkpoint: str,
                        source: DataFrame | None = None) -> DataFrame:
    """Score arriving status messages with a fitted utilization model.

    Features are the date's mean weather and the station's capacity from
    static tables (one row per day and per station) and the reading's UTC
    hour.  Messages land first; each batch scores the landed messages of its
    dates that have no score yet and whose date and station are known.  A run
    does so for all dates once, at its end, so messages that came before their
    weather or station aren't lost.  A score stays as it was first given, also
    if later readings change the date's mean weather.
    """
    landed, scores = f"{table}/landed", f"{table}/scores"
    cap = stations.where(F.col("capacity").isNotNull()).select("station_id", "capacity")
    day = daily.where(F.col("weather_date").isNotNull()
                      & F.col("avg_temperature").isNotNull()
                      & F.col("avg_wind_speed").isNotNull()
                      & F.col("avg_cloudiness").isNotNull()).select(
        F.col("weather_date").alias("status_date"),
        F.col("avg_temperature").alias("temperature"),
        F.col("avg_wind_speed").alias("wind_speed"),
        F.col("avg_cloudiness").alias("cloudiness"))

    def score_open(days: list | None = None) -> None:
        def wanted(path: str, schema: str) -> DataFrame | None:
            rows = read_parquet_or_none(spark, path, schema)
            return rows if rows is None or days is None else rows.where(_on_days("status_date", days))

        rows, done = wanted(landed, PARSED_STATUS_DDL), wanted(scores, SCORES_DDL)
        if rows is None:
            return
        if done is not None:
            rows = rows.join(done.select("status_date", "msg_offset"), ["status_date", "msg_offset"], "left_anti")
        known = (rows.join(cap, "station_id").join(day, "status_date")
                 .withColumn("hour_of_day", F.col("status_hour")))
        (model.transform(known).select("msg_offset", "station_id", "prediction", "status_date")
         .hint("rebalance", "status_date").write.mode("append").partitionBy("status_date").parquet(scores))

    def update(batch: DataFrame, batch_id: int) -> None:
        score_open(append_new_status_rows(batch, landed))

    rows = (parse_status(_source(spark, logs_folder, "status_log", source), distinct=False)
            .where(F.col("station_id").isNotNull() & F.col("status_date").isNotNull()))
    run_to_end(rows.writeStream.foreachBatch(update), checkpoint)
    score_open()
    return spark.read.schema(SCORES_DDL).parquet(scores).drop("status_date")
