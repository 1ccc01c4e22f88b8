"""Stations near each other: where riders can go instead, and from where empty
stations can be refilled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import epoch_to_timestamp
from ..sources.sinks import cut_lineage
from .in_force import with_latest
from .reports import latest_per_group

EARTH_KM = 6371.0
FARTHEST_KM = 20_100.0  # beyond half of the Earth's circumference


def located(stations: DataFrame) -> DataFrame:
    """Stations with a position on Earth: station_id, lat and lon as DOUBLE."""
    lat, lon = F.col("lat").cast("double"), F.col("lon").cast("double")
    return (stations.where(lat.between(-90, 90) & lon.between(-180, 180))
            .select("station_id", lat.alias("lat"), lon.alias("lon")))


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two points given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    part = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def _cubes(km: float) -> list[Column]:
    """The cube of space with sides of ``km`` that holds a point of the Earth.
    Points at most so far apart lie in the same cube or in neighbours."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return [F.floor(axis * EARTH_KM / km) for axis in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def pairs_within(left: DataFrame, right: DataFrame, km: float, keys: tuple[str, ...] = ()) -> DataFrame:
    """Pairs of rows at most ``km`` apart that agree in ``keys``: the columns
    of ``keys``, ``left`` and ``right`` as structs, and ``distance_km``.

    Only rows of the same or of touching cubes meet, so the work follows the
    number of near pairs, not of all pairs.
    """
    sides = [F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)])).alias(a) for a in ("dx", "dy", "dz")]
    x, y, z = _cubes(km)
    around = left.select(*keys, F.struct("*").alias("left"), x.alias("x"), y.alias("y"), z.alias("z"))
    for step, axis in zip(sides, "xyz"):
        around = around.select("*", step)
    around = around.select(*keys, "left", *[(F.col(a) + F.col(f"d{a}")).alias(a) for a in "xyz"])
    inside = right.select(*keys, F.struct("*").alias("right"), x.alias("x"), y.alias("y"), z.alias("z"))
    far = distance_km(*[F.col(c) for c in ("left.lat", "left.lon", "right.lat", "right.lon")])
    return (around.join(inside, [*keys, "x", "y", "z"]).withColumn("distance_km", far)
            .where(F.col("distance_km") <= km).select(*keys, "left", "right", "distance_km"))


def walking_alternatives(episodes: DataFrame, readings: DataFrame, stations: DataFrame, km: float = 0.5,
                         max_age_hours: int = 24) -> DataFrame:
    """For each time that a station ran out of bikes, the stations within
    ``km`` (``neighbours``), those that had bikes at that moment by their last
    reading of the past day (``alternatives``), and the nearest of these.

    Episodes of stations without a position are left out; those without
    neighbours stay.
    """
    places = located(stations)
    near = (pairs_within(places, places, km).where("left.station_id != right.station_id")
            .select(F.col("left.station_id").alias("station_id"), F.col("right.station_id").alias("other"), "distance_km"))
    asked = episodes.select("station_id", "started").join(near, "station_id").select(
        F.struct("station_id", "started").alias("episode"), F.col("other").alias("station_id"),
        F.col("started").alias("at"), "distance_km")
    known = readings.where(F.col("num_bikes_available").isNotNull()).select(
        "station_id", epoch_to_timestamp("last_reported").alias("at"), "num_bikes_available")
    had_bikes = ((F.col("latest.num_bikes_available") > 0)
                 & (F.col("latest.at") >= F.col("at") - F.expr(f"INTERVAL {max_age_hours} HOURS")))
    found = (with_latest(asked, known, "station_id", "at").groupBy("episode")
             .agg(F.count(F.lit(1)).alias("neighbours"), F.count_if(had_bikes).alias("alternatives"),
                  F.min(F.when(had_bikes, F.struct("distance_km", "station_id"))).alias("nearest"))
             .select("episode.*", "neighbours", "alternatives", "nearest"))
    none = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return (episodes.select("station_id", "started").join(places.select("station_id"), "station_id", "left_semi")
            .join(found, ["station_id", "started"], "left")
            .select("station_id", "started", none("neighbours"), none("alternatives"),
                    F.col("nearest.station_id").alias("nearest_id"), F.col("nearest.distance_km").alias("nearest_km")))


def rebalancing_trips(readings: DataFrame, stations: DataFrame, first_km: float = 1.0) -> DataFrame:
    """One trip for each empty station and hour: bikes from the nearest station
    that still has some to spare.

    A station should hold half of its bikes and docks at its last reading of
    the hour.  Pairs of an empty station (receiver) and one with more than that
    (donor) count from nearest to farthest, ties by receiver and donor; a pair
    becomes a trip if the receiver has none yet and the donor has bikes left.

    Pairs are looked at in rings of growing distance, each with only the
    stations that the nearer rings left open.  Within a ring all hours and
    parts of the city are settled at once, in rounds (:func:`_settled`).
    """
    hour = ["status_date", "status_hour"]
    known = readings.where((F.col("last_reported") > 0) & F.col("num_bikes_available").isNotNull()
                           & F.col("num_docks_available").isNotNull())
    last = latest_per_group(known.join(located(stations), "station_id"), ["station_id", *hour], [F.desc("last_reported")])
    bikes = F.col("num_bikes_available").cast("long")
    last = last.withColumns({"bikes": bikes, "target": F.floor((bikes + F.col("num_docks_available")) / 2)})
    place = [*hour, "station_id", "lat", "lon"]
    receivers = cut_lineage(last.where("bikes = 0 and target >= 1").select(*place, "target"))
    donors = cut_lineage(last.where("bikes > target").select(*place, (F.col("bikes") - F.col("target")).alias("spare")))
    trips, beyond, km = [], -1.0, first_km
    while beyond < FARTHEST_KM:
        pairs = (pairs_within(receivers, donors, km, tuple(hour)).where(F.col("distance_km") > beyond)
                 .select(*hour, F.col("left.station_id").alias("receiver_id"), F.col("right.station_id").alias("donor_id"),
                         "left.target", "right.spare", "distance_km"))
        made = _settled(pairs, hour)
        if made is not None:
            trips.append(made)
            served = made.select(*hour, F.col("receiver_id").alias("station_id"))
            taken = made.groupBy(*hour, F.col("donor_id").alias("station_id")).agg(F.sum("bikes_moved").alias("taken"))
            receivers = cut_lineage(receivers.join(served, [*hour, "station_id"], "left_anti"))
            donors = cut_lineage(donors.join(taken, [*hour, "station_id"], "left")
                                 .withColumn("spare", F.col("spare") - F.coalesce("taken", F.lit(0)))
                                 .where("spare > 0").drop("taken"))
        if receivers.join(donors, hour, "left_semi").isEmpty():
            break
        beyond, km = km, km * 2
    columns = [*hour, "receiver_id", "donor_id", F.col("bikes_moved").cast("int"), "distance_km"]
    out = trips[0] if trips else pairs.where("false").withColumn("bikes_moved", F.col("target"))
    for more in trips[1:]:
        out = out.unionByName(more)
    return out.select(*columns)


def _settled(pairs: DataFrame, hour: list[str]) -> DataFrame | None:
    """The trips among ``pairs``, all of which are open; None without a pair.

    In each round a donor serves receivers from its nearest on, as long as it
    is the nearest open donor for them too: no other pair of either comes
    before such a pair, so going through all pairs in order would choose it as
    well.  The nearest open pair of an hour is always one, so rounds end.
    """
    pairs, trips = cut_lineage(pairs), None
    order = ["distance_km", "receiver_id", "donor_id"]
    by_receiver = Window.partitionBy(*hour, "receiver_id").orderBy(*order)
    by_donor = Window.partitionBy(*hour, "donor_id").orderBy(*order)
    so_far = by_donor.rowsBetween(Window.unboundedPreceding, 0)
    while not pairs.isEmpty():
        nearest = (pairs.withColumn("_other", (F.row_number().over(by_receiver) > 1).cast("int"))
                   .withColumns({"_others": F.sum("_other").over(so_far),
                                 "_left": F.col("spare") - F.sum("target").over(so_far) + F.col("target")}))
        made = cut_lineage(nearest.where("_others = 0 and _left > 0")
                           .select(*hour, "receiver_id", "donor_id", F.least("target", "_left").alias("bikes_moved"), "distance_km"))
        trips = made if trips is None else trips.unionByName(made)
        taken = made.groupBy(*hour, "donor_id").agg(F.sum("bikes_moved").alias("_taken"))
        pairs = cut_lineage(pairs.join(made.select(*hour, "receiver_id"), [*hour, "receiver_id"], "left_anti")
                            .join(taken, [*hour, "donor_id"], "left")
                            .withColumn("spare", F.col("spare") - F.coalesce("_taken", F.lit(0)))
                            .where("spare > 0").drop("_taken"))
    return trips
