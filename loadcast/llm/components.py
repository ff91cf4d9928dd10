"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.session import stage_table


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest reachable id) for every end of the edges ``a``, ``b``.

    Each step takes the smallest label among the neighbours, then the label's own
    label, so the number of steps grows with the logarithm of the longest path.
    Labels are written out after each step; nothing is collected.
    """
    both = stage_table(edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = stage_table(both.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"))
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("lower"))
        above = labels.select(F.col("id").alias("lower"), F.col("component").alias("above"))
        step = stage_table(lower.join(above, "lower").select("id", F.least("lower", "above").alias("component"),
                                                              (F.col("component") > F.least("lower", "above")).alias("moved")), "labels")
        labels = step.drop("moved")
        if step.filter("moved").isEmpty():
            return labels
