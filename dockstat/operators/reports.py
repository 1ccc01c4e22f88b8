"""Utilization and weather reports of the analytics and forecast jobs.

Inputs are the typed rows of :mod:`dockstat.sources.parse` (status, weather,
station information).  Status and weather meet on the calendar date alone, so
every status row pairs with *every* weather message of its date.  The reports
keep that meaning (each status count is weighted by its date's number of
weather messages) but never build the pairs: both sides are first reduced to
one row per date (or date and hour), and only those small aggregates are
joined.  Their size is bounded by the time span, not by the message volume,
so adaptive execution broadcasts them once measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import ratio, update_time_fields, utilization_rate


def with_local_time(status: DataFrame, offset_hours: int) -> DataFrame:
    """Re-derive ``last_updated``, ``status_hour`` and ``status_date`` from
    ``last_reported`` shifted by a fixed offset (the city's local time)."""
    derived = update_time_fields("last_reported", offset_hours)
    return status.withColumns(derived)


def _weather_by_date(weather: DataFrame) -> DataFrame:
    """Per weather date: message count and the sums and counts behind the
    means of temperature, wind speed and cloudiness."""
    out = [F.count(F.lit(1)).alias("n_w")]
    for name in ("temperature", "wind_speed", "cloudiness"):
        out += [F.sum(F.col(name).cast("double")).alias(f"s_{name}"),
                F.count(name).alias(f"n_{name}")]
    return (weather.where(F.col("weather_date").isNotNull())
            .groupBy(F.col("weather_date").alias("status_date")).agg(*out))


def hourly_usage(status: DataFrame, weather: DataFrame, fanout: bool = True) -> DataFrame:
    """Stations reporting and bikes and docks available per date and hour,
    with the date's mean weather.

    With ``fanout`` (the analytics job's meaning) each status row counts once
    per weather message of its date, so the two sums are multiplied by that
    count; without it each status row counts once.  Dates without weather
    give no rows.  ``active_stations`` is an exact distinct count.
    """
    by_hour = (status.where(F.col("status_date").isNotNull())
               .groupBy("status_date", "status_hour")
               .agg(F.countDistinct("station_id").alias("active_stations"),
                    F.sum(F.col("num_bikes_available").cast("long")).alias("bikes"),
                    F.sum(F.col("num_docks_available").cast("long")).alias("docks")))
    days = _weather_by_date(weather)
    weight = F.col("n_w") if fanout else F.lit(1)
    return (by_hour.join(days, "status_date")
            .select(F.col("status_hour").cast("int").alias("status_hour"),
                    "status_date",
                    F.col("active_stations").cast("long").alias("active_stations"),
                    (F.col("bikes") * weight).cast("long").alias("total_bikes_available"),
                    (F.col("docks") * weight).cast("long").alias("total_docks_available"),
                    ratio("s_temperature", "n_temperature").alias("avg_temperature"),
                    ratio("s_wind_speed", "n_wind_speed").alias("avg_wind_speed"))
            .orderBy("status_date", "status_hour"))


def system_utilization(status: DataFrame, weather: DataFrame, fanout: bool = True) -> DataFrame:
    """One system-wide row of utilization and weather statistics.

    With ``fanout`` the statistics are those of all status x weather pairs of
    equal date: utilization means weigh each status row by its date's weather
    message count and weather means weigh each weather row by its date's
    status row count.  Without it, each status row of a date that has weather
    and each weather row of a date that has status counts once.  Exactly one
    row; a value is NULL when nothing non-NULL feeds it.
    """
    u = utilization_rate()
    per_day = (status.where(F.col("status_date").isNotNull())
               .withColumn("u", u)
               .groupBy("status_date")
               .agg(F.count(F.lit(1)).alias("n_s"), F.count("u").alias("n_u"),
                    F.sum("u").alias("s_u"), F.max("u").alias("max_u"),
                    F.min("u").alias("min_u")))
    days = per_day.join(_weather_by_date(weather), "status_date")
    w_status = F.col("n_w") if fanout else F.lit(1)
    w_weather = F.col("n_s") if fanout else F.lit(1)

    def weighted_mean(total: str, count: str, weight):
        return ratio(F.sum(F.col(total) * weight), F.sum(F.col(count) * weight))

    return days.agg(
        weighted_mean("s_u", "n_u", w_status).alias("avg_utilization_rate"),
        F.max("max_u").alias("max_utilization_rate"),
        F.min("min_u").alias("min_utilization_rate"),
        weighted_mean("s_temperature", "n_temperature", w_weather).alias("avg_temperature"),
        weighted_mean("s_wind_speed", "n_wind_speed", w_weather).alias("avg_wind_speed"),
        weighted_mean("s_cloudiness", "n_cloudiness", w_weather).alias("avg_cloudiness"),
    )


def station_weather_detail(status: DataFrame, info: DataFrame, weather: DataFrame) -> DataFrame:
    """Status enriched with station information and same-day weather, as
    distinct rows.

    Each input is projected to its key and output columns and made distinct
    *before* joining.  An output row determines its status part (station,
    counts, update time and hence date), its information part and its weather
    part, so distinct inputs give distinct outputs and no DISTINCT is needed
    over the (much larger) joined product.  The readings of a day are joined as
    one list and spread out last, so that the rest of a row is worked out once
    for all of them.
    """
    s = (status.where(F.col("station_id").isNotNull() & F.col("status_date").isNotNull())
         .select("station_id", "status_date",
                 F.col("num_bikes_available").alias("available_bikes"),
                 F.col("num_docks_available").alias("docks_available"),
                 "last_updated")
         .distinct())
    i = (info.where(F.col("station_id").isNotNull())
         .select("station_id", F.col("name").alias("station_name"),
                 F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), "capacity")
         .distinct())
    w = (weather.where(F.col("weather_date").isNotNull())
         .select(F.col("weather_date").alias("status_date"),
                 "temperature", "wind_speed", "cloudiness")
         .distinct().groupBy("status_date")
         .agg(F.collect_list(F.struct("temperature", "wind_speed", "cloudiness")).alias("readings")))
    rate = utilization_rate("available_bikes", "docks_available").alias("utilization_rate")
    return (s.select("*", rate).join(i, "station_id").join(w, "status_date")
            .select("station_id", "station_name", "latitude", "longitude", "capacity",
                    "available_bikes", "docks_available", "utilization_rate",
                    "last_updated", F.inline("readings")))


def daily_weather(weather: DataFrame) -> DataFrame:
    """Per weather date (NULL forms its own row): mean temperature, wind speed
    and cloudiness and the largest precipitation; every message counts."""
    return (weather.groupBy("weather_date")
            .agg(F.avg(F.col("temperature").cast("double")).alias("avg_temperature"),
                 F.avg(F.col("wind_speed").cast("double")).alias("avg_wind_speed"),
                 F.avg(F.col("cloudiness").cast("double")).alias("avg_cloudiness"),
                 F.max("precipitation").alias("max_precipitation")))


def latest_per_group(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """The first row of each group under ``order`` (a top-1 per group).

    ``row_number() = 1`` lets Spark place a partial group limit before the
    shuffle, so each map task ships at most one row per group and a hot key
    cannot pile its raw rows onto one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def latest_status_per_day(status: DataFrame) -> DataFrame:
    """Each station's last status message of each day: greatest
    ``last_reported`` (NULL lowest), then greatest ``msg_offset``.  A NULL
    station or date forms its own group."""
    return latest_per_group(status, ["station_id", "status_date"],
                            [F.col("last_reported").desc_nulls_last(),
                             F.col("msg_offset").desc()])


def newest_info(info: DataFrame) -> DataFrame:
    """Each station's newest information message (greatest ``appended_at``,
    then greatest ``msg_offset``); one row per non-NULL station."""
    return latest_per_group(info.where(F.col("station_id").isNotNull()), ["station_id"],
                            [F.col("appended_at").desc_nulls_last(),
                             F.col("msg_offset").desc()])


def daily_station_snapshot(latest: DataFrame, info: DataFrame, daily: DataFrame,
                           keep_info_offset: bool = False, carry: tuple = ()) -> DataFrame:
    """Each station-day's last status joined with the station's information
    rows and the day's mean weather.

    ``info`` is either every information message (each re-sent poll repeats
    the snapshot, as the forecast job does) or :func:`newest_info`.  NULL
    keys match nothing.  ``keep_info_offset`` keeps the joined information
    message's offset as ``info_offset`` for ordering; ``carry`` names further
    status columns to keep.
    """
    i = info.where(F.col("station_id").isNotNull()).select(
        "station_id", F.col("name").alias("station_name"), F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"), "capacity", F.col("msg_offset").alias("info_offset"))
    d = daily.where(F.col("weather_date").isNotNull()).select(
        F.col("weather_date").alias("status_date"),
        F.col("avg_temperature").alias("temperature"),
        F.col("avg_wind_speed").alias("wind_speed"),
        F.col("avg_cloudiness").alias("cloudiness"))
    cols = ["station_id", "station_name", "latitude", "longitude", "capacity",
            F.col("num_bikes_available").alias("available_bikes"),
            F.col("num_docks_available").alias("docks_available"),
            utilization_rate().alias("utilization_rate"),
            "last_updated", "status_date", "temperature", "wind_speed", "cloudiness",
            F.col("status_hour").alias("hour_of_day")]
    if keep_info_offset:
        cols.append("info_offset")
    cols.extend(carry)
    keyed = latest.where(F.col("station_id").isNotNull() & F.col("status_date").isNotNull())
    return keyed.join(i, "station_id").join(d, "status_date").select(*cols)


def daily_utilization_summary(snapshot: DataFrame) -> DataFrame:
    """Per status date: mean, largest, smallest and sample standard deviation
    of ``utilization_rate`` over the snapshot rows (repeats included)."""
    u = F.col("utilization_rate")
    return (snapshot.groupBy("status_date")
            .agg(F.avg(u).alias("average_docking_station_utilisation"),
                 F.max(u).alias("max_docking_station_utilisation"),
                 F.min(u).alias("min_docking_station_utilisation"),
                 F.stddev_samp(u).alias("std_dev_docking_station_utilisation")))


def daily_utilization_summary_weighted(latest: DataFrame, info: DataFrame,
                                       daily: DataFrame) -> DataFrame:
    """:func:`daily_utilization_summary` of the forecast job's snapshots
    without building them.

    Each station-day's last status row appears in the snapshot once per
    information message of its station, so it is weighted by that count
    (one row per station) instead of being repeated; the sample deviation
    comes from the weighted squares of their distances from the day's mean.  Only days with weather
    and stations with information count, as in the joined snapshot.
    """
    weights = (info.where(F.col("station_id").isNotNull())
               .groupBy("station_id").agg(F.count(F.lit(1)).alias("w")))
    days = daily.where(F.col("weather_date").isNotNull()) \
        .select(F.col("weather_date").alias("status_date"))
    rows = (latest.where(F.col("station_id").isNotNull() & F.col("status_date").isNotNull())
            .join(weights, "station_id").join(days, "status_date")
            .select("status_date", "w", utilization_rate().alias("u")))
    sums = rows.groupBy("status_date").agg(
        F.sum(F.when(F.col("u").isNotNull(), F.col("w"))).alias("n"),
        F.sum(F.col("w") * F.col("u")).alias("s1"), F.max("u").alias("mx"), F.min("u").alias("mn"))
    # Deviations are taken from the day's mean, held between the day's extremes:
    # equal values then deviate by exactly 0.
    means = sums.withColumn("mean", F.least(F.greatest(ratio("s1", "n"), F.col("mn")), F.col("mx")))
    squares = (rows.join(means.select("status_date", "mean"), "status_date").groupBy("status_date")
               .agg(F.sum(F.col("w") * F.pow(F.col("u") - F.col("mean"), F.lit(2))).alias("s2")))
    return means.join(squares, "status_date").select(
        "status_date",
        F.col("mean").alias("average_docking_station_utilisation"),
        F.col("mx").alias("max_docking_station_utilisation"),
        F.col("mn").alias("min_docking_station_utilisation"),
        F.when(F.col("n") > 1, F.sqrt(F.col("s2") / (F.col("n") - 1)))
        .alias("std_dev_docking_station_utilisation"))


def hourly_usage_with_hourly_weather(status: DataFrame, readings: DataFrame,
                                     offset_hours: int) -> DataFrame:
    """Hourly usage in the city's local time paired with the weather of that
    same local hour.

    ``status`` are parsed status rows (each message once); their time is
    shifted by ``offset_hours`` to local time.  ``readings`` holds one row
    per weather reading (repeated polls collapsed), whose date and hour are
    local already.  Only hours with at least one reading give a row, so
    neither the fan-out over a day's weather messages nor the clock mismatch
    of the date join remains.
    """
    local = with_local_time(status, offset_hours).where(F.col("status_date").isNotNull())
    by_hour = (local.groupBy("status_date", "status_hour")
               .agg(F.countDistinct("station_id").alias("active_stations"),
                    F.sum(F.col("num_bikes_available").cast("long"))
                    .alias("total_bikes_available"),
                    F.sum(F.col("num_docks_available").cast("long"))
                    .alias("total_docks_available")))
    weather = (readings.where(F.col("weather_date").isNotNull())
               .groupBy(F.col("weather_date").alias("status_date"),
                        F.col("weather_hour").alias("status_hour"))
               .agg(F.avg(F.col("temperature").cast("double")).alias("avg_temperature"),
                    F.avg(F.col("wind_speed").cast("double")).alias("avg_wind_speed"),
                    F.count(F.lit(1)).alias("weather_readings")))
    return (by_hour.join(weather, ["status_date", "status_hour"])
            .select("status_date", F.col("status_hour").cast("int"), "active_stations",
                    "total_bikes_available", "total_docks_available", "avg_temperature",
                    "avg_wind_speed", "weather_readings")
            .orderBy("status_date", "status_hour"))
