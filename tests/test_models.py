"""Models: planted coefficients, tree laws, save and load, registry choice."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from loadcast.operators import models as md


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up design rows with a known linear signal plus small noise.
    rng = random.Random(3)
    rows = []
    for i in range(400):
        a, b = rng.uniform(0, 100), rng.uniform(-50, 50)
        rows.append((i, "S", a, b, 5.0 + 3.0 * a - 2.0 * b + rng.gauss(0, 0.01), "train" if i < 320 else "test"))
    return spark.createDataFrame(rows, "record_id long, series_id string, a double, b double, y double, split string")


def test_linear_recovers_planted_coefficients(planted):
    model = md.model_pipeline("linear_regression", ["a", "b"], "y").fit(planted.filter("split = 'train'"))
    coef = dict(md.linear_coefficients(model, ["a", "b"]))
    assert coef["intercept"] == pytest.approx(5.0, abs=0.01)
    assert coef["a"] == pytest.approx(3.0, abs=1e-3) and coef["b"] == pytest.approx(-2.0, abs=1e-3)


def test_forest_stays_within_labels_and_beats_the_mean(planted):
    train, test = planted.filter("split = 'train'"), planted.filter("split = 'test'")
    model = md.model_pipeline("random_forest", ["a", "b"], "y").fit(train)
    pred = model.transform(test)
    lo, hi, mean = train.agg(F.min("y"), F.max("y"), F.avg("y")).first()
    stats = pred.agg(F.min("predicted_demand"), F.max("predicted_demand"),
                     F.avg(F.abs(F.col("y") - F.col("predicted_demand"))),
                     F.avg(F.abs(F.col("y") - F.lit(mean)))).first()
    assert lo <= stats[0] and stats[1] <= hi
    assert stats[2] < stats[3]


def test_each_fold_is_scored_by_a_model_of_the_others(spark):
    # Without a signal the linear model predicts the mean of the other folds.
    rows = [(float(i % 2), float(10 * (i // 4)), i // 4) for i in range(12)]
    design = spark.createDataFrame(rows, "a double, y double, fold int")
    mean, deviation = md.cross_validate(design, "linear_regression", ["a"], "y", folds=3)
    assert mean == pytest.approx((15 + 0 + 15) / 3) and deviation == pytest.approx(50 ** 0.5)


def test_save_load_and_latest_model(spark, planted, tmp_path):
    train = planted.filter("split = 'train'").withColumn("fold", F.pmod(F.col("record_id"), F.lit(5)).cast("int"))
    design = train.unionByName(planted.filter("split = 'test'").withColumn("fold", F.lit(-1)))
    board, fitted = md.model_leaderboard(design, ["a", "b"], "y", models=("linear_regression",), folds=5)
    row = board.first()
    assert row.is_best and 0 <= row.mae <= row.rmse and row.r2 <= 1 and row.cv_std >= 0
    root = str(tmp_path)
    md.save_models(fitted, board, root, "20240101_000000", {"a": 50.0, "b": 0.0})
    md.save_models(fitted, board, root, "20240102_000000", {"a": 50.0, "b": 0.0})
    latest = md.latest_model(md.read_registry(spark, root)).first()
    assert latest.path.endswith("20240102_000000/linear_regression")
    loaded = md.load_model(spark, root)
    before = fitted[0].model.transform(planted).select("record_id", "predicted_demand")
    after = md.score(loaded, planted.withColumn("a", F.when(F.col("record_id") == 0, None).otherwise(F.col("a"))),
                     "20240103_000000").select("record_id", F.col("predicted_demand").alias("p2"))
    diff = before.join(after, "record_id").filter((F.col("record_id") != 0)
                                                  & (F.abs(F.col("predicted_demand") - F.col("p2")) > 1e-9))
    assert diff.count() == 0


def test_latest_model_fails_without_best(spark, tmp_path):
    reg = spark.createDataFrame([("m", False, dt.datetime(2024, 1, 1), "p", 1.0)],
                                "model_name string, is_best boolean, saved_at timestamp, path string, mae double")
    with pytest.raises(Exception):
        md.latest_model(reg).collect()


def test_time_split_holds_out_latest_fifth(spark):
    rows = [(i, "S", dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), dt.datetime(2024, 2, 1)) for i in range(11)]
    df = spark.createDataFrame(rows, "record_id long, series_id string, timestamp timestamp_ntz, fetched_at timestamp_ntz")
    out = md.train_test_split(df).orderBy("record_id").collect()
    assert [r.split for r in out] == ["train"] * 8 + ["test"] * 3


def test_rows_of_one_leaf_lie_together(spark):
    rows = [(i, float(i * 7 % 4), float(i % 3), 100.0 * (i * 7 % 4), "test" if i % 5 == 0 else "train") for i in range(200)]
    design = spark.createDataFrame(rows, "id long, a double, b double, y double, split string").repartition(2)
    ordered = md.order_by_leaf(design, ["a", "b"], "y", max_depth=4)
    assert ordered.columns == design.columns and sorted(map(tuple, ordered.collect())) == rows
    for part in ordered.select("y").rdd.glom().collect():
        labels = [r.y for r in part]
        assert sum(x != y for x, y in zip(labels, labels[1:])) == len(set(labels)) - 1
