"""Reading-level reports: collapsing re-sent polls, station and system
profiles, flows, empty and full stations, equipment and map cells.

Most reports start from :func:`status_poll_dedup`, one row per distinct
station reading, so a reading re-sent by many polls counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import epoch_to_timestamp, ratio, utilization_rate, wallclock
from .reports import latest_per_group
from .sequences import with_next, with_previous, with_running_counts

READING_COUNTS = ["num_bikes_available", "num_docks_available", "num_ebikes_available",
                  "num_bikes_disabled", "num_docks_disabled"]


def status_poll_dedup(status: DataFrame) -> DataFrame:
    """One row per distinct (station_id, last_reported) of status rows with a
    station and a date: the counts of the message appended first (smallest
    ``appended_at``, then smallest ``msg_offset``), its offset as
    ``first_offset`` and ``message_count``.

    An aggregate rather than a window, so re-sends of one reading collapse
    map-side before the shuffle however many there are.
    """
    first = F.min_by(F.struct(*READING_COUNTS, F.col("msg_offset").alias("first_offset")),
                     F.struct("appended_at", "msg_offset"))
    return (status.where(F.col("station_id").isNotNull() & F.col("status_date").isNotNull())
            .groupBy("station_id", "last_reported")
            .agg(F.first("status_date").alias("status_date"),
                 F.first("status_hour").alias("status_hour"),
                 first.alias("_first"), F.count(F.lit(1)).alias("message_count"))
            .select("station_id", "last_reported", "status_date", "status_hour",
                    *[F.col(f"_first.{c}").alias(c) for c in READING_COUNTS],
                    F.col("_first.first_offset").alias("first_offset"), "message_count"))


def weather_readings_dedup(weather: DataFrame) -> DataFrame:
    """One row per distinct weather ``timestamp`` text (valid dates only):
    the values of the message appended last and ``message_count``."""
    last = F.max_by(F.struct("weather_date", "weather_hour", "temperature", "wind_speed",
                             "precipitation", "cloudiness"),
                    F.struct("appended_at", "msg_offset"))
    return (weather.where(F.col("weather_date").isNotNull())
            .groupBy("timestamp")
            .agg(last.alias("_last"), F.count(F.lit(1)).alias("message_count"))
            .select("timestamp", *[F.col(f"_last.{c}").alias(c) for c in
                                   ("weather_date", "weather_hour", "temperature", "wind_speed",
                                    "precipitation", "cloudiness")], "message_count"))


def station_daily_profile(status: DataFrame) -> DataFrame:
    """Per station and day: messages, distinct readings, mean utilization,
    bike range and first and last update time."""
    return (status.where(F.col("station_id").isNotNull() & F.col("status_date").isNotNull())
            .groupBy("station_id", "status_date")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.countDistinct("last_reported").alias("readings"),
                 F.avg(utilization_rate()).alias("avg_utilization"),
                 F.min("num_bikes_available").alias("min_bikes"),
                 F.max("num_bikes_available").alias("max_bikes"),
                 F.min("last_updated").alias("first_update"),
                 F.max("last_updated").alias("last_update")))


def station_hourly_utilization_profile(readings: DataFrame) -> DataFrame:
    """Each station's mean utilization by UTC hour of day over all days."""
    return (readings.groupBy("station_id", "status_hour")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg(utilization_rate()).alias("avg_utilization")))


def system_daily_latest_totals(latest: DataFrame) -> DataFrame:
    """Daily system totals from each station's last report of the day."""
    return (latest.where(F.col("station_id").isNotNull() & F.col("status_date").isNotNull())
            .groupBy("status_date")
            .agg(F.count(F.lit(1)).alias("stations"),
                 F.sum(F.col("num_bikes_available").cast("long")).alias("total_bikes"),
                 F.sum(F.col("num_docks_available").cast("long")).alias("total_docks"))
            .withColumn("system_utilization",
                        utilization_rate("total_bikes", "total_docks")))


def station_net_flow_hourly(readings: DataFrame) -> DataFrame:
    """Bikes returned to and taken from each station per hour, from the
    change in available bikes between consecutive readings."""
    r = readings.where(F.col("num_bikes_available").isNotNull()) \
        .select("station_id", "status_date", "status_hour", "last_reported",
                "num_bikes_available")
    seq = with_previous(r, "station_id", "status_date", "last_reported",
                        ["num_bikes_available"])
    change = F.col("num_bikes_available") - F.col("prev_num_bikes_available")
    return (seq.where(F.col("prev_num_bikes_available").isNotNull())
            .withColumn("change", change.cast("long"))
            .groupBy("station_id", "status_date", "status_hour")
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.sum(F.when(F.col("change") > 0, F.col("change")).otherwise(0))
                 .alias("bikes_returned"),
                 F.sum(F.when(F.col("change") < 0, -F.col("change")).otherwise(0))
                 .alias("bikes_taken")))


def empty_station_episodes(readings: DataFrame) -> DataFrame:
    """Maximal runs of consecutive readings with no bike available.

    A run starts at a zero reading whose previous reading is not zero (or
    absent) and is closed by the next non-zero reading.  Starts and closers
    alternate along a station's readings, so the k-th start is closed by the
    k-th closer; both are numbered with running counts, and the run length
    is the difference of positions.
    """
    r = readings.where(F.col("num_bikes_available").isNotNull()) \
        .select("station_id", "status_date", "last_reported",
                (F.col("num_bikes_available") == 0).alias("is_empty"))
    seq = with_previous(r, "station_id", "status_date", "last_reported", ["is_empty"])
    starts_flag = F.col("is_empty") & ~F.coalesce(F.col("prev_is_empty"), F.lit(False))
    closer_flag = ~F.col("is_empty") & F.coalesce(F.col("prev_is_empty"), F.lit(False))
    marked = seq.select("station_id", "status_date", "last_reported",
                        starts_flag.alias("is_start"), closer_flag.alias("is_closer"))
    counted = with_running_counts(marked, "station_id", "status_date", "last_reported",
                                  {"start_no": F.col("is_start"),
                                   "closer_no": F.col("is_closer")})
    starts = counted.where("is_start").select(
        "station_id", F.col("start_no").alias("episode"),
        F.col("last_reported").alias("start_reported"),
        F.col("position").alias("start_position"), "entity_rows")
    closers = counted.where("is_closer").select(
        "station_id", F.col("closer_no").alias("episode"),
        F.col("last_reported").alias("end_reported"),
        F.col("position").alias("end_position"))
    return (starts.join(closers, ["station_id", "episode"], "left")
            .select("station_id",
                    epoch_to_timestamp("start_reported").alias("started"),
                    epoch_to_timestamp("end_reported").alias("ended"),
                    (F.coalesce(F.col("end_position"), F.col("entity_rows"))
                     - F.col("start_position")).cast("long").alias("readings")))


def empty_full_station_share(readings: DataFrame) -> DataFrame:
    """Per station and day: share of readings with no bike and with no dock."""
    r = readings.where(F.col("num_bikes_available").isNotNull()
                       & F.col("num_docks_available").isNotNull())
    return (r.groupBy("station_id", "status_date")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg((F.col("num_bikes_available") == 0).cast("double")).alias("empty_share"),
                 F.avg((F.col("num_docks_available") == 0).cast("double")).alias("full_share")))


def disabled_equipment_daily(readings: DataFrame) -> DataFrame:
    """Per station and day: readings reporting disabled bikes or docks and
    the largest numbers disabled."""
    disabled = (F.col("num_bikes_disabled") > 0) | (F.col("num_docks_disabled") > 0)
    return (readings.groupBy("station_id", "status_date")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(disabled, F.lit(1))).alias("readings_with_disabled"),
                 F.max("num_bikes_disabled").alias("max_bikes_disabled"),
                 F.max("num_docks_disabled").alias("max_docks_disabled")))


def ebike_share_by_hour(readings: DataFrame) -> DataFrame:
    """System-wide share of available bikes that are electric, per hour."""
    r = readings.where(F.col("num_bikes_available").isNotNull()
                       & F.col("num_ebikes_available").isNotNull())
    return (r.groupBy("status_date", "status_hour")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.sum(F.col("num_bikes_available").cast("long")).alias("bikes"),
                 F.sum(F.col("num_ebikes_available").cast("long")).alias("ebikes"))
            .withColumn("ebike_share", ratio("ebikes", "bikes")))


def utilization_by_area(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Daily utilization per 0.01-degree map cell of station locations.

    ``stations`` holds one row per station (the current dimension), so the
    join side is bounded by the number of stations.
    """
    located = stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "station_id",
        F.floor(F.col("lat").cast("double") * 100).cast("int").alias("cell_lat"),
        F.floor(F.col("lon").cast("double") * 100).cast("int").alias("cell_lon"))
    r = readings.withColumn("u", utilization_rate()).where(F.col("u").isNotNull())
    return (r.join(located, "station_id")
            .groupBy("cell_lat", "cell_lon", "status_date")
            .agg(F.countDistinct("station_id").alias("stations"),
                 F.count(F.lit(1)).alias("readings"),
                 F.avg("u").alias("avg_utilization")))


def utilization_by_weather_band(readings: DataFrame, daily: DataFrame) -> DataFrame:
    """Utilization by the day's 5-degree temperature band and wet or dry."""
    d = daily.where(F.col("weather_date").isNotNull() & F.col("avg_temperature").isNotNull()) \
        .select(F.col("weather_date").alias("status_date"),
                (F.floor(F.col("avg_temperature") / 5) * 5).cast("int").alias("band"),
                F.coalesce(F.col("max_precipitation") > 0, F.lit(False)).alias("is_wet"))
    r = readings.withColumn("u", utilization_rate()).where(F.col("u").isNotNull())
    return (r.join(d, "status_date")
            .groupBy("band", "is_wet")
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("u").alias("avg_utilization"),
                 F.countDistinct("station_id").alias("stations")))


def approx_active_stations_per_hour(status: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting stations per date and hour
    (HyperLogLog++; the groups themselves are exact)."""
    return (status.where(F.col("station_id").isNotNull())
            .groupBy("status_date", "status_hour")
            .agg(F.approx_count_distinct("station_id", rsd=relative_sd)
                 .alias("approx_active_stations")))


def approx_utilization_quantiles_daily(status: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate daily median and 90th percentile of utilization; the rank
    error is at most readings / accuracy."""
    r = status.withColumn("u", utilization_rate()) \
        .where(F.col("status_date").isNotNull() & F.col("u").isNotNull())
    q = F.percentile_approx("u", [0.5, 0.9], accuracy)
    return (r.groupBy("status_date")
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("status_date", "readings", F.col("_q")[0].alias("p50_utilization"),
                    F.col("_q")[1].alias("p90_utilization")))


def weekday_hour_utilization(readings: DataFrame, offset_hours: int) -> DataFrame:
    """Typical system utilization by local day of week (1 = Sunday) and
    hour, over distinct readings, for planning around the weekly pattern."""
    clock = wallclock("last_reported", offset_hours)
    r = (readings.withColumn("u", utilization_rate()).where(F.col("u").isNotNull())
         .select("station_id", "u", F.dayofweek(clock).alias("day_of_week"),
                 F.hour(clock).alias("hour_of_day")))
    return (r.groupBy("day_of_week", "hour_of_day")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.countDistinct("station_id").alias("stations"),
                 F.avg("u").alias("avg_utilization")))


def station_service_daily(status: DataFrame) -> DataFrame:
    """Per station and day, how often the station reported itself out of
    service: readings with each of the ``is_installed``, ``is_renting`` and
    ``is_returning`` flags known, and the shares of those equal to 0.  A
    station that is installed but not renting has bikes nobody can take."""
    def share_off(flag: str):
        return F.avg(F.when(F.col(flag).isNotNull(), (F.col(flag) == 0).cast("double")))
    return (status.where(F.col("station_id").isNotNull() & F.col("status_date").isNotNull())
            .groupBy("station_id", "status_date")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count("is_renting").alias("renting_known"),
                 share_off("is_installed").alias("not_installed_share"),
                 share_off("is_renting").alias("not_renting_share"),
                 share_off("is_returning").alias("not_returning_share")))


def empty_full_minutes_daily(readings: DataFrame) -> DataFrame:
    """Per station and day, how long the station was observed, empty (no
    bike to rent) and full (no dock to return to), in minutes.

    Each reading with known bikes and docks lasts until the station's next
    such reading and counts on its own day; a station's last reading has no
    known end and adds nothing.  Time, not reading counts, is what matters
    for rebalancing: a station re-reporting quickly while empty is not
    emptier than one reporting rarely.
    """
    r = readings.where(F.col("num_bikes_available").isNotNull()
                       & F.col("num_docks_available").isNotNull()) \
        .select("station_id", "status_date", "last_reported", "num_bikes_available",
                "num_docks_available")
    seq = with_next(r, "station_id", "status_date", "last_reported", ["last_reported"])
    minutes = ((F.col("next_last_reported") - F.col("last_reported")) / 60.0).cast("double")
    timed = seq.where(F.col("next_last_reported").isNotNull()).withColumn("minutes", minutes)
    return (timed.groupBy("station_id", "status_date")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.sum("minutes").alias("observed_minutes"),
                 F.sum(F.when(F.col("num_bikes_available") == 0, F.col("minutes"))
                       .otherwise(0.0)).alias("empty_minutes"),
                 F.sum(F.when(F.col("num_docks_available") == 0, F.col("minutes"))
                       .otherwise(0.0)).alias("full_minutes")))


def station_rebalancing_candidates(readings: DataFrame, stations: DataFrame,
                                   min_spare: int = 3) -> DataFrame:
    """Station-hours worth a rebalancing trip: the station's last reading of
    the hour shows no bike (``kind`` 'empty') or no dock ('full') while other
    stations of its 0.01-degree map cell hold at least ``min_spare`` bikes
    (or free docks) at their last reading of the same hour.

    Each station-hour meets its cell's hourly totals (one row per cell and
    hour) rather than every other station of the cell, so a dense cell
    costs no pairwise work.  ``donors`` counts the cell's stations with
    spare bikes (docks) and ``spare`` sums them.
    """
    located = stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "station_id",
        F.floor(F.col("lat").cast("double") * 100).cast("int").alias("cell_lat"),
        F.floor(F.col("lon").cast("double") * 100).cast("int").alias("cell_lon"))
    known = readings.where(F.col("num_bikes_available").isNotNull()
                           & F.col("num_docks_available").isNotNull())
    last = latest_per_group(known, ["station_id", "status_date", "status_hour"],
                            [F.col("last_reported").desc()])
    hours = last.join(located, "station_id").select(
        "station_id", "status_date", "status_hour", "cell_lat", "cell_lon",
        F.col("num_bikes_available").alias("bikes"), F.col("num_docks_available").alias("docks"))
    cell_keys = ["cell_lat", "cell_lon", "status_date", "status_hour"]
    has_bikes = F.col("bikes") >= min_spare
    has_docks = F.col("docks") >= min_spare
    cells = hours.groupBy(*cell_keys).agg(
        F.count(F.when(has_bikes, 1)).alias("bike_donors"),
        F.sum(F.when(has_bikes, F.col("bikes").cast("long"))).alias("spare_bikes"),
        F.count(F.when(has_docks, 1)).alias("dock_donors"),
        F.sum(F.when(has_docks, F.col("docks").cast("long"))).alias("spare_docks"))
    joined = hours.join(cells, cell_keys)
    cols = ["station_id", "status_date", F.col("status_hour").cast("int").alias("status_hour")]
    empty = joined.where((F.col("bikes") == 0) & (F.col("bike_donors") > 0)).select(
        *cols, F.lit("empty").alias("kind"), "cell_lat", "cell_lon",
        F.col("bike_donors").cast("long").alias("donors"), F.col("spare_bikes").alias("spare"))
    full = joined.where((F.col("docks") == 0) & (F.col("dock_donors") > 0)).select(
        *cols, F.lit("full").alias("kind"), "cell_lat", "cell_lon",
        F.col("dock_donors").cast("long").alias("donors"), F.col("spare_docks").alias("spare"))
    return empty.unionByName(full)


def _in_service(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("num_bikes_available").isNotNull() & F.col("num_docks_available").isNotNull())


def lost_rentals_daily(readings: DataFrame) -> DataFrame:
    """Per station and day, the rentals probably lost while no bike was there.

    A reading lasts until the station's next one, at most a day.  Demand at an
    hour of day is the bikes taken per hour in which there were some, over all
    days; empty time at that hour loses as many.  Readings of an offline
    station (no bikes and no docks) are left out.
    """
    rows = _in_service(readings).where("num_bikes_available != 0 or num_docks_available != 0")
    lasting = (with_next(rows, "station_id", "status_date", "last_reported", ["last_reported", "num_bikes_available"])
               .withColumn("hours", (F.col("next_last_reported") - F.col("last_reported")) / 3600.0)
               .where("hours <= 24")
               .select("station_id", "status_date", "status_hour", "hours",
                       (F.col("num_bikes_available") == 0).alias("empty"),
                       F.greatest(F.col("num_bikes_available") - F.col("next_num_bikes_available"), F.lit(0)).alias("taken")))
    demand = (lasting.where(~F.col("empty")).groupBy("station_id", "status_hour")
              .agg((F.sum("taken") / F.sum("hours")).alias("demand")))
    by_hour = (lasting.groupBy("station_id", "status_date", "status_hour")
               .agg(F.sum("hours").alias("observed"),
                    F.sum(F.when(F.col("empty"), F.col("hours")).otherwise(0.0)).alias("without")))
    return (by_hour.join(demand, ["station_id", "status_hour"], "left").groupBy("station_id", "status_date")
            .agg(F.sum("observed").alias("hours_observed"), F.sum("without").alias("hours_empty"),
                 F.sum(F.col("without") * F.coalesce("demand", F.lit(0.0))).alias("lost_rentals")))


def network_availability_timeline(readings: DataFrame, step: int = 900, lasting: int = 86_400) -> DataFrame:
    """The whole city's bikes and docks every quarter hour, each station
    counted with its last reading of the past day.

    A reading adds its counts at the first instant that it covers and takes
    them back after the last, so the work follows the readings, not readings
    times instants; only one row per instant meets in one task.
    """
    rows = _in_service(readings).where("last_reported > 0")
    newest = rows.select(F.max("last_reported")).scalar()
    until = F.least(F.coalesce(F.col("next_last_reported") - 1, F.col("last_reported") + lasting),
                    F.col("last_reported") + lasting, newest)
    covered = (with_next(rows, "station_id", "status_date", "last_reported", ["last_reported"])
               .withColumns({"start": F.ceil(F.col("last_reported") / step) * step,
                             "stop": F.floor(until / step) * step + step}).where("start < stop"))
    bikes, docks = F.col("num_bikes_available").cast("long"), F.col("num_docks_available").cast("long")
    values = {"stations": F.lit(1), "bikes": bikes, "docks": docks,
              "empty_stations": ((bikes == 0) & (docks != 0)).cast("int"),
              "full_stations": ((docks == 0) & (bikes != 0)).cast("int"),
              "offline_stations": ((bikes == 0) & (docks == 0)).cast("int")}
    changes = (covered.select(F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("sign")),
                                                F.struct(F.col("stop").alias("at"), F.lit(-1).alias("sign")))).alias("c"),
                              *[v.alias(n) for n, v in values.items()])
               .groupBy("c.at").agg(*[F.sum(F.col(n) * F.col("c.sign")).alias(n) for n in values]))
    order = Window.orderBy("at")
    held = changes.select("at", F.lead("at").over(order).alias("next_at"),
                          *[F.sum(n).over(order).cast("long").alias(n) for n in values]).where("stations > 0")
    return (held.withColumn("at", F.explode(F.sequence("at", F.col("next_at") - step, F.lit(step).cast("long"))))
            .select(F.timestamp_seconds("at").alias("instant"), *values))


def weather_effect_on_rentals(flow: DataFrame, weather: DataFrame, offset_hours: int) -> DataFrame:
    """Bikes taken by temperature band (5 degrees) and wet or dry, against what
    the same stations see at the same hour of day in any weather.

    ``flow`` has hourly net flows and ``weather`` one row per reading in local
    time, ``offset_hours`` from UTC.  Hours without a temperature are left out.
    """
    hours = (weather.groupBy("weather_date", "weather_hour")
             .agg(F.avg("temperature").alias("degrees"), F.max("precipitation").alias("rain")).where("degrees IS NOT NULL")
             .select("weather_date", "weather_hour", (F.floor(F.col("degrees") / 5) * 5).cast("int").alias("band"),
                     F.coalesce(F.col("rain") > 0, F.lit(False)).alias("is_wet")))
    local = F.col("status_date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("status_hour") + offset_hours)
    usual = F.avg("bikes_taken").over(Window.partitionBy("station_id", "status_hour"))
    return (flow.withColumn("weather_date", F.to_date(local)).withColumn("weather_hour", F.hour(local))
            .join(hours, ["weather_date", "weather_hour"]).withColumn("expected", usual)
            .groupBy("band", "is_wet")
            .agg(F.count(F.lit(1)).alias("station_hours"), F.sum("bikes_taken").alias("bikes_taken"),
                 F.sum("expected").alias("expected_bikes"))
            .withColumn("demand_index", ratio("bikes_taken", "expected_bikes")))
