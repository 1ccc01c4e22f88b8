"""Facts as they stood at a moment: the latest earlier record of a station, and
the weather of the time, attached to readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import epoch_to_timestamp, local_datetime, utilization_rate, wallclock

FACT_COLUMNS = ["station_id", "last_reported", "status_date", "num_bikes_available", "num_docks_available",
                "utilization_rate", "name", "capacity", "weather_timestamp", "temperature", "wind_speed",
                "precipitation", "cloudiness"]


def with_latest(moments: DataFrame, records: DataFrame, entity: str, at: str) -> DataFrame:
    """Add ``latest``: the entity's last record at or before the moment, as a
    struct, or NULL without one.

    Both sides have the columns ``entity`` and ``at``, a TIMESTAMP; an entity
    has one record at a time at most.  Moments and records are put in one order
    and each moment looks back, so none is paired with all records.  That is
    done per entity and day; what earlier days leave is passed on by one row
    for each, so a busy entity is spread over as many tasks as it has days.
    """
    day = F.to_date(at).alias("_day")
    none = F.lit(None).cast(records.schema)
    rows = (moments.select(entity, day, at, F.lit(True).alias("_asks"), F.struct("*").alias("_row"), none.alias("_record"))
            .unionByName(records.select(entity, day, at, F.lit(False).alias("_asks"), F.struct("*").alias("_record")),
                         allowMissingColumns=True))
    # At the same moment, the record comes first.
    inside = Window.partitionBy(entity, "_day").orderBy(at, "_asks").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(entity).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.groupBy(entity, "_day").agg(F.max_by("_record", F.when(~F.col("_asks"), F.col(at))).alias("_last"))
            .select(F.col(entity).alias("_entity"), F.col("_day").alias("_date"),
                    F.last("_last", ignorenulls=True).over(before).alias("_carried")))
    found = rows.withColumn("_own", F.last("_record", ignorenulls=True).over(inside)).where("_asks")
    same = (F.col(entity) == F.col("_entity")) & (F.col("_day") == F.col("_date"))
    return found.join(days, same).select("_row.*", F.coalesce("_own", "_carried").alias("latest"))


def with_weather(moments: DataFrame, weather: DataFrame, clock: Column, max_hours: int = 3) -> DataFrame:
    """Add ``weather``: the reading with the latest time that is at or before
    the local time ``clock`` and at most ``max_hours`` older, or NULL.

    ``weather`` has one row per ``timestamp`` text; for equal times the greater
    text counts.  A weather reading is in force until the next one, so each
    moment meets the few of its own hour, and at most one holds.
    """
    at = Window.orderBy("_from")  # one city's weather: a row per reading
    periods = (weather.withColumn("_from", local_datetime("timestamp"))
               .groupBy("_from").agg(F.max_by(F.struct(*weather.columns), "timestamp").alias("weather"))
               .withColumn("_next", F.lead("_from").over(at))
               .withColumn("_until", F.col("_from") + F.expr(f"INTERVAL {max_hours} HOURS"))
               .withColumn("_hour", F.explode(F.sequence(F.date_trunc("hour", "_from"), F.least("_until", "_next"),
                                                         F.expr("INTERVAL 1 HOUR")))))
    asked = moments.withColumn("_clock", clock)
    holds = ((F.date_trunc("hour", "_clock") == F.col("_hour")) & (F.col("_clock") >= F.col("_from"))
             & (F.col("_clock") <= F.col("_until")) & F.coalesce(F.col("_clock") < F.col("_next"), F.lit(True)))
    return asked.join(periods, holds, "left").select(*moments.columns, "weather")


def reading_facts(readings: DataFrame, history: DataFrame, weather: DataFrame, offset_hours: int) -> DataFrame:
    """Each reading with the station's information and the weather in force.

    A reading from before a station's first version gets that one.  Readings
    of a station without information, and those without weather in the three
    hours before, keep NULLs there; no reading is lost or repeated.
    """
    own = Window.partitionBy("station_id").orderBy("valid_from", F.col("valid_to").asc_nulls_last())
    since = F.when(F.row_number().over(own) > 1, F.col("valid_from")).otherwise(F.lit("0001-01-02").cast("timestamp"))
    # Of versions that began at the same time, the last is the one in force.
    versions = (history.select("station_id", since.alias("at"), "name", "capacity", "valid_to")
                .groupBy("station_id", "at")
                .agg(F.max_by(F.struct("name", "capacity"), F.struct(F.col("valid_to").isNull(), "valid_to")).alias("info")))
    facts = with_latest(readings.withColumn("at", epoch_to_timestamp("last_reported")), versions, "station_id", "at")
    facts = with_weather(facts, weather, wallclock("last_reported", offset_hours))
    return facts.select(
        "station_id", "last_reported", "status_date", "num_bikes_available", "num_docks_available",
        utilization_rate().alias("utilization_rate"), "latest.info.name", "latest.info.capacity",
        F.col("weather.timestamp").alias("weather_timestamp"), "weather.temperature", "weather.wind_speed",
        "weather.precipitation", "weather.cloudiness")
