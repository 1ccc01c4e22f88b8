"""Groups of stations that fill and empty at similar hours."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import cut_lineage

HOURS = list(range(24))


def hour_profiles(hourly: DataFrame) -> DataFrame:
    """Each station's mean utilization at the 24 hours as an array.  An hour
    without a value takes the mean of the station's others; stations without
    any value are left out."""
    wide = hourly.groupBy("station_id").pivot("status_hour", HOURS).agg(F.first("avg_utilization"))
    values = F.array(*[F.col(str(h)) for h in HOURS])
    known = F.filter(values, lambda v: v.isNotNull())
    mean = F.aggregate(known, F.lit(0.0), lambda a, v: a + v) / F.size(known)
    return (wide.where(F.size(known) > 0).withColumn("mean", mean)
            .select("station_id", F.transform(values, lambda v: F.coalesce(v, F.col("mean"))).alias("profile")))


def usage_clusters(hourly: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Split stations into ``k`` clusters of similar profiles (one for each
    distinct profile if there are fewer).

    ``hourly`` has station_id, status_hour and avg_utilization.  Clusters are
    numbered by the average of their mean profile; ``distance`` is a station's
    distance from it.  No station, no row.
    """
    stations = cut_lineage(hour_profiles(hourly))
    distinct = stations.select("profile").distinct().limit(k).count()
    if not distinct:
        return stations.select("station_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("cluster_stations"),
                               F.lit(0.0).alias("distance"))
    grouped = _grouped(stations, distinct, seed)
    means = grouped.groupBy("group").agg(
        F.array(*[F.avg(F.col("profile")[h]) for h in HOURS]).alias("center"), F.count(F.lit(1)).alias("cluster_stations"))
    # Numbering meets in one task, with one row per cluster.
    average = F.aggregate("center", F.lit(0.0), lambda a, v: a + v)
    numbers = (means.agg(F.array_sort(F.collect_list(F.struct(average.alias("average"), "group"))).alias("all"))
               .select(F.posexplode("all").alias("cluster", "of")).select("cluster", "of.group"))
    return (grouped.join(means, "group").join(numbers, "group")
            .select("station_id", "cluster", "cluster_stations", _distance(F.col("profile"), F.col("center")).alias("distance")))


def _distance(a: Column, b: Column) -> Column:
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, v: s + v))


def _grouped(stations: DataFrame, k: int, seed: int) -> DataFrame:
    """Stations with a ``group``, of which exactly ``k`` occur."""
    if k == 1:
        return stations.withColumn("group", F.lit(0))
    vectors = stations.withColumn("vector", array_to_vector("profile"))
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, featuresCol="vector", predictionCol="group").fit(vectors)
    grouped = cut_lineage(model.transform(vectors).drop("vector"))
    # Starting points may coincide.  The profile farthest from its mean then forms a group of its own.
    while (found := grouped.select("group").distinct().count()) < k:
        means = grouped.groupBy("group").agg(F.array(*[F.avg(F.col("profile")[h]) for h in HOURS]).alias("center"))
        farthest = grouped.join(means, "group").select(
            F.max_by("profile", F.struct(_distance(F.col("profile"), F.col("center")), "profile"))).first()[0]
        own = F.col("profile") == F.array(*map(F.lit, farthest))
        grouped = cut_lineage(grouped.withColumn("group", F.when(own, k + found).otherwise(F.col("group"))))
    return grouped
