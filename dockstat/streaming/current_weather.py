"""Status messages with the weather of their moment, while both logs arrive.

Either log may be ahead, and a message may be late, so the weather of a status
message is settled only when none can come any more.  What is settled is
written once; younger messages wait in a table partitioned by date and can be
read at any time with the weather known so far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import local_datetime, wallclock
from ..operators.in_force import with_weather
from ..sources.logs import STATUS_LOG, WEATHER_LOG
from ..sources.parse import parse_status, parse_weather
from ..sources.sinks import batch_numbers, read_parquet_or_none, write_once
from .streams import read_log_stream, run_to_end

LANDED_DDL = "msg_offset BIGINT, station_id STRING, last_reported BIGINT, timely BOOLEAN, batch INT, status_date DATE"
WEATHER_VALUES = ["temperature", "wind_speed", "precipitation"]
WEATHER_DDL = ("appended_at TIMESTAMP, msg_offset BIGINT, timestamp STRING, temperature FLOAT, wind_speed FLOAT, "
               "precipitation FLOAT, batch INT, weather_date DATE")
ANSWER_DDL = ("msg_offset BIGINT, station_id STRING, last_reported BIGINT, temperature FLOAT, wind_speed FLOAT, "
              "precipitation FLOAT")
SEEN_DDL = "status_seen BIGINT, weather_seen BIGINT"

SECOND = 1_000_000  # all spans are in microseconds
EARLIEST = -3600 * SECOND  # a clock may be an hour fast
LATEST = 4 * 86_400 * SECOND


def _timely(time: Column) -> Column:
    """Whether a message about ``time`` came at most four days after it and at
    most an hour before."""
    return (F.unix_micros("appended_at") - time).between(EARLIEST, LATEST)


def _newest_per_time(weather: DataFrame) -> DataFrame:
    # Of the messages about one time, the one that was appended last.
    row = F.max(F.struct("appended_at", "msg_offset", "timestamp", *WEATHER_VALUES, "weather_date"))
    return weather.groupBy(local_datetime("timestamp").alias("_at")).agg(row.alias("_row")).select("_row.*")


def _answers(landed: DataFrame, weather: DataFrame, offset_hours: int) -> DataFrame:
    found = with_weather(landed, _newest_per_time(weather), wallclock("last_reported", offset_hours), max_hours=1)
    return found.select("msg_offset", "station_id", "last_reported",
                        *[F.when(F.col("timely"), F.col(f"weather.{c}")).alias(c) for c in WEATHER_VALUES])


class WeatherJoin:
    """The tables of one such job, in the folder ``table``.

    ``landed`` has the status messages, ``weather`` the timely weather messages
    (one per time and batch), ``settled`` the final rows and ``seen`` how far
    the two logs had come after each batch.  A batch that is repeated after a
    failure finds what it wrote before and adds nothing.
    """

    def __init__(self, spark: SparkSession, table: str, offset_hours: int):
        self.spark, self.table, self.offset_hours = spark, table, offset_hours

    def update(self, batch: DataFrame, number: int) -> None:
        """Land a batch of both logs, and settle the days that are over."""
        self._land_status(batch.where(F.col("log") == STATUS_LOG), number)
        self._land_weather(batch.where(F.col("log") == WEATHER_LOG), number)
        before = self._seen(number)
        came = dict(batch.groupBy("log").agg(F.max(F.unix_micros("appended_at"))).collect())
        now = [max((t for t in (old, came.get(log)) if t is not None), default=None)
               for old, log in zip(before, (STATUS_LOG, WEATHER_LOG))]
        over = F.unix_date("status_date") < _first_open_day(now)
        new = (F.col("batch") == number) | (F.unix_date("status_date") >= _first_open_day(before))
        ripe = self._landed().where((F.col("batch") <= number) & over & new)
        if not ripe.isEmpty():
            write_once(self._with_weather(ripe), f"{self.table}/settled/batch={number}")
        write_once(self.spark.createDataFrame([tuple(now)], SEEN_DDL), f"{self.table}/seen/batch={number}")

    def result(self) -> DataFrame:
        """Every landed status message once: settled, or as it stands."""
        waiting = self._landed().where(F.unix_date("status_date") >= _first_open_day(self._seen()))
        answers = self._with_weather(waiting)
        settled = read_parquet_or_none(self.spark, f"{self.table}/settled", ANSWER_DDL)
        return answers if settled is None else settled.select(answers.columns).unionByName(answers)

    def _land_status(self, log: DataFrame, number: int) -> None:
        rows = (parse_status(log, keep_arrival=True).where("station_id IS NOT NULL AND status_date IS NOT NULL")
                .select("msg_offset", "station_id", "last_reported",
                        _timely(F.col("last_reported") * SECOND).alias("timely"), "status_date")).persist()
        # Copies have the same date, so only the batch's dates are searched for them.
        days = [r[0] for r in rows.select(F.unix_date("status_date")).distinct().collect()]
        known = self._landed().where((F.col("batch") < number) & F.unix_date("status_date").isin(days))
        write_once(rows.join(known, "msg_offset", "left_anti").hint("rebalance", "status_date"),
                   f"{self.table}/landed/batch={number}", ["status_date"])
        rows.unpersist()

    def _land_weather(self, log: DataFrame, number: int) -> None:
        in_utc = F.concat(local_datetime("timestamp").cast("string"), F.lit("Z")).cast("timestamp")
        time = F.unix_micros(in_utc) - self.offset_hours * 3600 * SECOND
        rows = parse_weather(log, keep_arrival=True).where(F.col("weather_date").isNotNull() & _timely(time))
        write_once(_newest_per_time(rows).hint("rebalance", "weather_date"), f"{self.table}/weather/batch={number}",
                   ["weather_date"])

    def _landed(self) -> DataFrame:
        return self._read("landed", LANDED_DDL)

    def _read(self, part: str, schema: str) -> DataFrame:
        found = read_parquet_or_none(self.spark, f"{self.table}/{part}", schema)
        return self.spark.createDataFrame([], schema) if found is None else found

    def _with_weather(self, landed: DataFrame) -> DataFrame:
        # Local and UTC dates differ by a day at most, and so does the hour before.
        day = F.unix_date("status_date")
        first, last = landed.agg(F.min(day) - 2, F.max(day) + 1).first()
        weather = self._read("weather", WEATHER_DDL).where(F.unix_date("weather_date").between(first, last))
        return _answers(landed, weather, self.offset_hours)

    def _seen(self, number: int | None = None) -> tuple:
        """How far the logs had come before the batch ``number``, or by now."""
        done = [b for b in batch_numbers(self.spark, f"{self.table}/seen") if number is None or b < number]
        if not done:
            return (None, None)
        return tuple(self.spark.read.schema(SEEN_DDL).parquet(f"{self.table}/seen/batch={max(done)}").first())


def _first_open_day(seen) -> int:
    """The first date, in days since 1970, whose status messages may still get
    other weather: the log that is behind could bring some."""
    if None in seen:
        return -10 ** 6  # before all dates
    return (min(seen) - LATEST) // (86_400 * SECOND)


def status_with_weather(spark: SparkSession, logs_folder: str, table: str, checkpoint: str, offset_hours: int,
                        processing_time: str | None = None, max_files: int | None = None):
    """Attach to each status message the latest weather of the hour before it.

    Messages that came over four days late, or more than an hour before their
    time, take no part in the matching: such a status message keeps NULLs, as
    does one whose weather never comes.  Among weather messages about the same
    time the one appended last counts.  Each log is expected in the order of
    ``appended_at`` from batch to batch, to within the four days.  Returns all
    messages, or, with ``processing_time``, the running query.
    """
    logs = [read_log_stream(spark, logs_folder, name, max_files=max_files).withColumn("log", F.lit(name))
            for name in (STATUS_LOG, WEATHER_LOG)]
    join = WeatherJoin(spark, table, offset_hours)
    query = run_to_end(logs[0].unionByName(logs[1]).writeStream.foreachBatch(join.update), checkpoint, processing_time)
    return query if processing_time else join.result()
