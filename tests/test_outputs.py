"""What the jobs write and report: snapshots, reports, messages, forecasts and the wide feature table."""

import datetime as dt
import json
import math
from statistics import fmean, stdev

import pytest
from pyspark.sql import functions as F

from loadcast.operators import enrich as en
from loadcast.operators import models as md
from loadcast.operators.clean import clean_demand
from loadcast.operators.report import dashboard_report
from loadcast.plans import jobs
from loadcast.sources import io

NOON = dt.datetime(2024, 5, 1, 12)
PREDICTIONS = "record_id long, series_id string, timestamp timestamp_ntz, fetched_at timestamp_ntz, predicted_demand double, actual double"


@pytest.fixture(scope="module")
def predictions(spark):
    # Made-up predictions: series A in mixed order with a revised row, series B with a single one.
    return spark.createDataFrame([
        (3, "A", NOON + dt.timedelta(hours=1), NOON, 30.0, 36.0), (1, "A", NOON, NOON, 10.0, 12.0),
        (2, "A", NOON, NOON + dt.timedelta(days=1), 20.0, 18.0), (4, "B", NOON, NOON, 5.0, 5.0)], PREDICTIONS)


def test_dashboard_report_values(predictions):
    a, b = dashboard_report(predictions, "20240502_000000", "naive").orderBy("series_id").collect()
    assert (a.series_id, a.timestamp, a.total_predictions) == ("A", "20240502_000000", 3)
    assert tuple(a.prediction_summary) == pytest.approx((20.0, 10.0, 30.0, stdev([10, 20, 30])))
    assert [tuple(x) for x in a.time_series] == [("2024-05-01 12:00:00", 10.0), ("2024-05-01 12:00:00", 20.0),
                                                 ("2024-05-01 13:00:00", 30.0)]
    assert a.hourly_patterns.hours == [12, 13] and a.hourly_patterns.average_demand == [15.0, 30.0]
    errors, spread = [2.0, -2.0, 6.0], [x - 22 for x in (12, 18, 36)]
    assert tuple(a.model_performance)[:3] == pytest.approx((
        fmean(map(abs, errors)), math.sqrt(fmean(e * e for e in errors)), 1 - sum(e * e for e in errors) / sum(x * x for x in spread)))
    assert a.model_performance.model_name == "naive"
    assert b.total_predictions == 1 and b.prediction_summary.std_predicted_demand is None


def test_latest_report_is_a_copy_of_the_last_one(spark, predictions, tmp_path):
    for run_ts, rows in (("20240502_000000", predictions), ("20240503_000000", predictions.filter("series_id = 'B'"))):
        stamped, latest = io.write_report(dashboard_report(rows, run_ts, "naive"), str(tmp_path), run_ts)
        same = [sorted(r.value for r in spark.read.text(path).collect()) for path in (stamped, latest)]
        assert same[0] == same[1] and run_ts in same[0][0]
    assert len(list((tmp_path / "reports").iterdir())) == 3


def test_feature_snapshot_and_its_manifest(spark, predictions, tmp_path):
    rows = io.write_features(predictions, str(tmp_path), "20240502_101500", version="2.1").first()
    assert (rows.pipeline_version, rows.feature_count, rows.record_count) == ("2.1", 3, 4)
    assert rows.processing_date == dt.date(2024, 5, 2)
    assert spark.read.parquet(rows.path).exceptAll(predictions).isEmpty()
    assert spark.read.parquet(f"{tmp_path}/features/_manifest").first() == rows


def test_prediction_snapshots_are_never_overwritten(spark, predictions, tmp_path):
    path = io.write_predictions(predictions, str(tmp_path), "20240502_000000")
    assert path.endswith("predictions/predictions_20240502_000000.parquet")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        io.write_predictions(predictions.limit(1), str(tmp_path), "20240502_000000")
    assert spark.read.parquet(path).count() == 4


def test_first_record_fills_only_missing_columns(spark):
    demand = spark.createDataFrame([(1, "own"), (2, None)], "id int, city string")
    weather = spark.createDataFrame([("b", 3.0, None), ("a", None, 9.0), ("a", 2.0, 8.0)], "city string, wind double, heat double")
    got = en.attach_first_record(demand, weather, ["city", "wind"]).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(1, "own", 2.0, 8.0), (2, None, 2.0, 8.0)]


def test_boosted_trees_beat_the_mean(spark):
    rows = [(float(i % 20), float((i % 20) ** 2), "test" if i % 5 == 0 else "train") for i in range(200)]
    design = spark.createDataFrame(rows, "a double, y double, split string")
    train, test = (design.filter(F.col("split") == part) for part in ("train", "test"))
    model = md.model_pipeline("gradient_boosting", ["a"], "y", stages=10).fit(train)
    mean = train.agg(F.avg("y")).first()[0]
    error, plain = model.transform(test).agg(F.avg(F.abs(F.col("y") - F.col("predicted_demand"))), F.avg(F.abs(F.col("y") - mean))).first()
    assert error < plain / 2


def test_wide_features_equal_the_single_jobs(spark, tiny):
    """Every family of the wide table is that of its own job, but for gaps, which are filled."""
    wide = jobs.full_feature_table(spark, tiny).persist()
    assert wide.count() == jobs.demand_lags(spark, tiny).count()
    for job in (jobs.calendar_parts, jobs.cyclical_encoding, jobs.time_of_day_flags, jobs.season_flags, jobs.holiday_flag, jobs.demand_lags,
                jobs.rolling_mean, jobs.rolling_std, jobs.rate_of_change, jobs.demand_quartile_flags):
        own = job(spark, tiny)
        columns = [c for c in own.columns if c in wide.columns and c not in ("record_id", "series_id", "timestamp", "ND")]
        both = own.select("record_id", *[F.col(c).alias(f"own_{c}") for c in columns]).join(wide, "record_id")
        differs = [F.count_if(F.abs(F.col(c) - F.col(f"own_{c}")) > 1e-6).alias(c) for c in columns]
        assert columns and both.agg(*differs, F.count("*").alias("rows")).first().asDict() == {**dict.fromkeys(columns, 0), "rows": wide.count()}
    wide.unpersist()
