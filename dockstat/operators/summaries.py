"""Summaries at several levels: subtotals in one pass, and small hourly
sketches that answer for any longer period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import utilization_rate, wallclock

LEVELS = ["cell", "weekday", "hour_of_day"]


def utilization_breakdown(readings: DataFrame, stations: DataFrame, offset_hours: int) -> DataFrame:
    """Utilization by map cell, weekday (1 = Sunday) and hour of local time,
    with all subtotals; NULL stands for all values of a column.

    Readings are summed per station before the levels are formed, so what is
    repeated for each level are those sums.  No reading, no row.
    """
    cell = F.struct(F.floor(F.col("lat").cast("double") * 100).cast("int").alias("lat"),
                    F.floor(F.col("lon").cast("double") * 100).cast("int").alias("lon"))
    places = stations.where("lat is not null and lon is not null").select("station_id", cell.alias("cell"))
    clock = wallclock("last_reported", offset_hours)
    sums = (readings.withColumn("u", utilization_rate()).where("u is not null")
            .groupBy("station_id", F.dayofweek(clock).alias("weekday"), F.hour(clock).alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("u").alias("u")).join(places, "station_id"))
    return (sums.cube(*LEVELS)
            .agg(F.countDistinct("station_id").alias("stations"), F.sum("n").alias("readings"),
                 (F.sum("u") / F.sum("n")).alias("avg_utilization"))
            .select(F.col("cell.lat").alias("cell_lat"), F.col("cell.lon").alias("cell_lon"), "weekday", "hour_of_day",
                    "stations", "readings", "avg_utilization"))


def hourly_summaries(readings: DataFrame) -> DataFrame:
    """Per UTC date and hour, the readings with a utilization, a sketch of
    their stations (HyperLogLog, standard error 0.8%) and one of their
    utilizations (KLL, rank error below 1%)."""
    return (readings.withColumn("u", utilization_rate()).where("u is not null").groupBy("status_date", "status_hour")
            .agg(F.count(F.lit(1)).alias("readings"), F.hll_sketch_agg("station_id", 14).alias("stations"),
                 F.kll_sketch_agg_double("u", 400).alias("utilization")))


def period_usage(hours: DataFrame) -> DataFrame:
    """Readings, approximate distinct stations, and median and 90th percentile
    of utilization, per day, week (from Monday), month and over all time, from
    :func:`hourly_summaries` alone."""
    def period(name: str, start: Column) -> Column:
        return F.struct(F.lit(name).alias("period"), start.alias("period_start"))

    day = F.col("status_date")
    periods = [period("day", day), period("week", F.date_trunc("week", day).cast("date")),
               period("month", F.trunc(day, "month")), period("all", F.lit(None).cast("date"))]
    quantile = lambda rank: F.kll_sketch_get_quantile_double("utilization", F.lit(rank))
    return (hours.withColumn("of", F.explode(F.array(*periods))).groupBy("of")
            .agg(F.min("status_date").alias("first"), F.sum("readings").alias("readings"),
                 F.hll_union_agg("stations").alias("stations"), F.kll_merge_agg_double("utilization").alias("utilization"))
            .select("of.period", F.coalesce("of.period_start", "first").alias("period_start"), "readings",
                    F.hll_sketch_estimate("stations").alias("approx_stations"),
                    quantile(0.5).alias("p50_utilization"), quantile(0.9).alias("p90_utilization")))
