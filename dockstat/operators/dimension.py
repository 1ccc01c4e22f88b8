"""The station dimension: the current record of every station, kept by
merging newer information messages, and the versioned history of each
station's information (type 2 slowly changing dimension)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .reports import latest_per_group
from .sequences import with_previous

DIMENSION_COLUMNS = ["station_id", "name", "lat", "lon", "capacity", "updated_at", "msg_offset"]
ATTRIBUTES = ["name", "lat", "lon", "capacity"]


def as_dimension_rows(info: DataFrame) -> DataFrame:
    """Information messages in the dimension's columns (non-NULL stations)."""
    return info.where(F.col("station_id").isNotNull()).select(
        "station_id", "name", "lat", "lon", "capacity",
        F.col("appended_at").alias("updated_at"), "msg_offset")


def newest_per_station(rows: DataFrame) -> DataFrame:
    """One row per station: greatest ``updated_at``, then greatest offset."""
    return latest_per_group(rows, ["station_id"],
                            [F.col("updated_at").desc_nulls_last(), F.col("msg_offset").desc()])


def merge_dimension(current: DataFrame | None, info: DataFrame) -> DataFrame:
    """Merge information messages into the current dimension on station_id.

    A station's row is replaced only by a newer message and new stations are
    inserted.  Newest-wins is associative and idempotent, so merging the log
    in any batches, repeated or restarted, ends with the same table.
    """
    updates = as_dimension_rows(info)
    candidates = updates if current is None else current.select(*DIMENSION_COLUMNS) \
        .unionByName(updates)
    return newest_per_station(candidates).select(*DIMENSION_COLUMNS)


def info_history(info: DataFrame) -> DataFrame:
    """One row per version of each station's information.

    Messages are ordered by ``appended_at`` then ``msg_offset``; a version
    starts at a station's first message and at every message whose name,
    coordinates or capacity differ from the previous message (NULL equal to
    NULL).  Messages are compared within days, and days by their last message,
    so a station's whole history never meets in one task.
    """
    rows = (info.where(F.col("station_id").isNotNull())
            .select("station_id", F.coalesce(F.to_date("appended_at"), F.lit("0001-01-01").cast("date")).alias("day"),
                    F.struct("appended_at", "msg_offset").alias("place"), F.struct(*ATTRIBUTES).alias("now")))
    starts = (with_previous(rows, "station_id", "day", "place", ["now"])
              .where(~F.col("now").eqNullSafe(F.col("prev_now"))))
    order = Window.partitionBy("station_id").orderBy("place")
    until = F.lead("place.appended_at").over(order)
    return starts.select("station_id", "now.*", F.col("place.appended_at").alias("valid_from"),
                         until.alias("valid_to"), F.lead("place").over(order).isNull().alias("is_current"))


def merge_history(history: DataFrame | None, arrived: DataFrame, info: DataFrame) -> DataFrame:
    """The history after the messages ``arrived``; ``info`` holds all messages
    so far, these included.

    A message may land late, between messages that were merged before it, so
    the versions of the stations concerned are derived from all their
    messages.  Other stations' versions stay as they are.
    """
    if history is None:
        return info_history(info)
    concerned = arrived.select("station_id").distinct()
    return (history.join(concerned, "station_id", "left_anti")
            .unionByName(info_history(info.join(concerned, "station_id", "left_semi"))))
