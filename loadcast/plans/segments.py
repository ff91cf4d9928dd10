"""Groups of series whose average days have the same shape."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.session import stage_table

DAY = 48


def load_profiles(current: DataFrame) -> DataFrame:
    """``profile``: a series' mean demand in each of the 48 periods of a day, relative to their mean.

    Series that lack a period, or whose mean is not positive, have none. Nine decimals are kept, so the order of sums does not matter.
    """
    periods = (current.filter(F.col("ND").isNotNull() & F.col("SETTLEMENT_PERIOD").between(1, DAY))
               .groupBy("series_id", "SETTLEMENT_PERIOD").agg(F.avg("ND").alias("mean")))
    days = periods.groupBy("series_id").agg(F.array_sort(F.collect_list(F.struct("SETTLEMENT_PERIOD", "mean"))).alias("day"), F.avg("mean").alias("level"))
    return days.filter((F.size("day") == DAY) & (F.col("level") > 0)).select(
        "series_id", F.transform("day", lambda period: F.round(period["mean"] / F.col("level"), 9)).alias("profile"))


def _distances(centres: list[list[float]]) -> Column:
    """How far a profile lies from each centre."""
    def distance(centre: Column) -> Column:
        return F.sqrt(F.aggregate(F.zip_with("profile", centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, x: total + x))

    return F.transform(F.lit(centres), distance)


def segment_profiles(profiles: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """``segment`` (from 1) of each series and the ``distance`` of its profile from the segment's mean profile.

    MLlib's k-means finds the first centres. Profiles then move to their nearest centre and centres to the mean of their
    profiles until none moves, so the grouping is settled. If a segment is empty, the profile farthest from its centre starts it
    anew; there are ``k`` segments, or one for each different profile if these are fewer. Only centres reach the driver.
    """
    rows = stage_table(profiles.select("series_id", "profile"), "load-profiles")
    some = [r.profile for r in rows.select("profile").distinct().limit(k).collect()]
    if not some:
        return rows.select("series_id", F.lit(1).alias("segment"), F.lit(0.0).alias("distance"))
    k, centres = len(some), some
    if k > 1:
        vectors = rows.select(array_to_vector("profile").alias("features"))
        centres = [c.tolist() for c in KMeans(k=k, seed=seed, maxIter=100).fit(vectors).clusterCenters()]
    while True:
        placed = rows.withColumn("distances", _distances(centres)).withColumn("distance", F.array_min("distances")).withColumn(
            "segment", F.array_position("distances", F.col("distance")).cast("int"))
        found = placed.groupBy("segment").agg(Summarizer.mean(array_to_vector("profile")).alias("centre"),
                                              F.max(F.struct("distance", "profile")).alias("farthest")).orderBy("segment").collect()
        means = [r.centre.toArray().tolist() for r in found]
        if len(means) < k:
            centres = [*means, max(r.farthest for r in found).profile]
        elif max(abs(a - b) for old, new in zip(centres, means) for a, b in zip(old, new)) < 1e-9:
            own = F.element_at(_distances(means), F.col("segment"))
            return placed.select("series_id", "segment", own.alias("distance"))
        else:
            centres = means
