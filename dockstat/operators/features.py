"""Forecasting features: labelled next-observation rows and train/test splits.

A training row pairs a snapshot with the station's *next* snapshot: the
label is the next snapshot's utilization, and the weather features are the
next snapshot's daily means (the weather of the day being forecast), while
the hour and capacity are the current row's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import md5_bucket
from . import reports

FEATURES = ["temperature", "wind_speed", "cloudiness", "hour_of_day", "capacity"]
LABEL = "utilization_rate"
TRAINING_COLUMNS = [*FEATURES, LABEL, "station_id", "name"]
NEXT_VALUES = ["utilization_rate", "temperature", "wind_speed", "cloudiness"]


def label_with_next(snapshot: DataFrame, order: list, hour_index: str | None = None,
                    keep_times: bool = False) -> DataFrame:
    """Pair each snapshot row with its station's next row under ``order``.

    Keeps rows whose next row exists and has a utilization; with
    ``hour_index`` the next row must also lie exactly one hour later.
    ``keep_times`` adds ``label_date``, the next row's date, and ``now``, the
    row's own utilization.  The
    window is per station over snapshot rows (one per day or hour), so a
    station's message volume does not enlarge it.
    """
    w = Window.partitionBy("station_id").orderBy(*order)
    nxt = {v: F.lead(v).over(w) for v in NEXT_VALUES}
    cols = [F.col("hour_of_day"), F.col("capacity"), F.col("station_id"),
            F.col("station_name").alias("name"),
            *[nxt[v].alias(f"next_{v}") for v in NEXT_VALUES],
            F.lead(F.lit(1)).over(w).isNotNull().alias("_has_next")]
    if hour_index:
        cols.append((F.lead(hour_index).over(w) == F.col(hour_index) + 1).alias("_next_hour"))
    times = ["label_date", "now"] if keep_times else []
    if keep_times:
        cols += [F.lead("status_date").over(w).alias("label_date"), F.col("utilization_rate").alias("now")]
    paired = snapshot.select(*cols)
    keep = F.col("_has_next") & F.col("next_utilization_rate").isNotNull()
    if hour_index:
        keep = keep & F.coalesce(F.col("_next_hour"), F.lit(False))
    return paired.where(keep).select(
        F.col("next_temperature").alias("temperature"),
        F.col("next_wind_speed").alias("wind_speed"),
        F.col("next_cloudiness").alias("cloudiness"),
        "hour_of_day", "capacity",
        F.col("next_utilization_rate").alias("utilization_rate"),
        "station_id", "name", *times)


def training_set(status: DataFrame, info: DataFrame, weather: DataFrame) -> DataFrame:
    """Labelled rows as the forecast job builds them: every information
    message joins each station-day, so re-sent polls repeat snapshots and
    the next row is often a copy of the current one.

    A day's snapshots differ in their information message only.  All but the
    one with the last message are followed by a copy of themselves, and that
    one by the station's next day, so the window runs over days, before they
    meet the messages.
    """
    latest = reports.latest_status_per_day(status)
    messages = info.where(F.col("station_id").isNotNull()).select(
        "station_id", "name", "capacity", "msg_offset")
    last = messages.groupBy("station_id").agg(F.max("msg_offset").alias("last_offset"))
    days = reports.daily_station_snapshot(latest, reports.newest_info(info), reports.daily_weather(weather))
    order = Window.partitionBy("station_id").orderBy("last_updated")
    values = F.struct(*NEXT_VALUES)
    days = days.select("station_id", "hour_of_day", values.alias("own"), F.lead(values).over(order).alias("next"))
    label = F.when(F.col("msg_offset") == F.col("last_offset"), F.col("next")).otherwise(F.col("own"))
    return (days.join(last, "station_id").join(messages, "station_id").withColumn("label", label)
            .where(F.col("label.utilization_rate").isNotNull())
            .select("label.temperature", "label.wind_speed", "label.cloudiness", "hour_of_day",
                    "capacity", "label.utilization_rate", "station_id", "name"))


def training_set_dedup_info(status: DataFrame, info: DataFrame, weather: DataFrame) -> DataFrame:
    """Labelled rows with only each station's newest information message, so
    a row's next row is the station's next observed day."""
    latest = reports.latest_status_per_day(status)
    snap = reports.daily_station_snapshot(latest, reports.newest_info(info),
                                          reports.daily_weather(weather), keep_info_offset=True)
    return label_with_next(snap, ["last_updated", "info_offset"])


def training_set_hourly_grain(status: DataFrame, info: DataFrame, weather: DataFrame,
                              keep_times: bool = False) -> DataFrame:
    """Labelled rows at hourly grain: the last reading of each station-hour,
    labelled with the station's reading of the following hour.
    ``keep_times`` is that of :func:`label_with_next`."""
    hourly = reports.latest_per_group(
        status, ["station_id", "status_date", "status_hour"],
        [F.col("last_reported").desc_nulls_last(), F.col("msg_offset").desc()])
    snap = reports.daily_station_snapshot(hourly, reports.newest_info(info),
                                          reports.daily_weather(weather), keep_info_offset=True,
                                          carry=("last_reported",))
    # Rows with a date have a valid epoch, whose whole hours number the hours.
    snap = snap.withColumn("_hour_index", F.floor(F.col("last_reported") / 3600))
    return label_with_next(snap, ["last_updated", "info_offset"], "_hour_index", keep_times)


def complete_rows_flag():
    """True when the five features and the label are all non-NULL."""
    cond = F.lit(True)
    for c in [*FEATURES, LABEL]:
        cond = cond & F.col(c).isNotNull()
    return cond


def complete_rows(rows: DataFrame) -> DataFrame:
    """Rows whose five features and label are all non-NULL (the forest
    rejects missing features)."""
    return rows.where(complete_rows_flag())


def hash_split(rows: DataFrame, train_percent: int = 80, key: str = "station_id") -> DataFrame:
    """Stable split by station: 'train' when the MD5 bucket of the key is
    below ``train_percent``, else 'test'.  All rows of a station fall on one
    side, and the split is the same on any partitioning."""
    side = F.when(md5_bucket(key) < train_percent, F.lit("train")).otherwise(F.lit("test"))
    return rows.withColumn("split", side)


def train_test_split(rows: DataFrame, weights=(0.8, 0.2), seed: int = 42,
                     method: str = "random") -> tuple[DataFrame, DataFrame]:
    """Split rows into training and test sides.

    ``random`` splits row by row with ``seed`` (materialize the rows first so
    that the split does not change with recomputation); ``hash`` splits by
    station with :func:`hash_split`, the same on any partitioning.
    """
    if method == "hash":
        split = hash_split(rows, int(round(100 * weights[0] / sum(weights))))
        return (split.where(F.col("split") == "train").drop("split"),
                split.where(F.col("split") == "test").drop("split"))
    train, test = rows.randomSplit(list(weights), seed=seed)
    return train, test


def split_counts(split_rows: DataFrame) -> DataFrame:
    """Row count of each side, 0 for an empty side."""
    counts = split_rows.groupBy("split").agg(F.count(F.lit(1)).alias("row_count"))
    sides = split_rows.sparkSession.createDataFrame([("train",), ("test",)], "split string")
    return (sides.join(counts, "split", "left")
            .select("split", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))
