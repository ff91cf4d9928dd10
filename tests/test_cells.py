"""Tree fits by cells of binned features: the sums they rest on, and fits equal to those on rows."""

import pytest
from pyspark.sql import functions as F

from loadcast.operators import models as md


@pytest.fixture(scope="module")
def design(spark):
    # Made-up design: two features of few values, so that bins lose nothing.
    rows = spark.range(4000).select(F.col("id").alias("record_id"), (F.col("id") % 13).cast("double").alias("a"),
                                    (F.floor(F.col("id") / 13) % 7).cast("double").alias("b"))
    noise = F.pmod(F.hash("record_id"), F.lit(100)) / 50
    return rows.select("*", (3 * F.col("a") - F.col("b") ** 2 + noise).alias("y"),
                       F.when(F.col("record_id") % 5 == 0, "test").otherwise("train").alias("split"))


def test_boosting_by_cells_equals_boosting_by_rows(design):
    train, test = design.filter("split = 'train'"), design.filter("split = 'test'")
    by_rows = md.model_pipeline("gradient_boosting", ["a", "b"], "y", stages=10).fit(train).transform(test)
    by_cells = md.fit_predict(design, "gradient_boosting", ["a", "b"], "y", stages=10)
    both = by_cells.select("record_id", F.col("predicted_demand").alias("p")).join(by_rows, "record_id")
    assert both.count() == 800
    assert both.agg(F.max(F.abs(F.col("p") - F.col("predicted_demand")))).first()[0] < 1e-9


def test_forest_by_cells_stays_within_labels_and_predicts_every_held_out_row(design):
    out = md.fit_predict(design, "random_forest", ["a", "b"], "y", num_trees=10)
    low, high = design.filter("split = 'train'").agg(F.min("y"), F.max("y")).first()
    least, most, error, rows = out.agg(F.min("predicted_demand"), F.max("predicted_demand"), F.avg(F.abs(F.col("y") - F.col("predicted_demand"))),
                                       F.count("predicted_demand")).first()
    assert rows == 800 and low <= least and most <= high and error < 1


def test_each_fold_is_predicted_by_the_others(spark):
    # The label is the fold's number, so that trees without a usable feature predict the mean of the other folds.
    train = spark.range(300).select((F.col("id") % 3).cast("int").alias("fold"), F.lit(1.0).alias("a"), (F.col("id") % 3 * 10.0).alias("y"))
    mean, deviation = md.cross_validate(train, "gradient_boosting", ["a"], "y", folds=3, stages=2)
    assert mean == pytest.approx((15 + 0 + 15) / 3) and deviation == pytest.approx(50 ** 0.5)
