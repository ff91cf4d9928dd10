"""How often rows are shuffled and what is written, which decides whether large tables fit the disks."""

from pathlib import Path

from pyspark.sql import functions as F

from loadcast.operators import clean
from loadcast.operators.clean import clean_demand, day_bucket, series_order, series_rows
from loadcast.operators.numbering import number_rows
from loadcast.operators.report import latest_revision
from loadcast.operators.stats import impute_median, quartile_flags
from loadcast.plans import jobs
from loadcast.session import shared_dir, stage_table
from loadcast.sources.io import read_mixed_folder, write_features
from loadcast.sources.tables import read_table


def executed_plan(df) -> str:
    df._jdf.collectToPython()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def stored(spark, name: str) -> set[str]:
    return {p.name for p in Path(shared_dir(spark).removeprefix("file:")).glob(f"{name}-*")}


def test_counting_rows_reads_the_shuffle_of_the_rows(spark, tiny):
    series = series_rows(clean_demand(read_table(spark, tiny, "demand_records")))
    plan = executed_plan(number_rows(series, ["series_id"], series_order(), day_bucket())).splitlines()
    assert sum("REPARTITION_BY_COL" in line and "ReusedExchange" not in line for line in plan) == 1


def test_rows_are_not_shuffled_to_meet_the_statistics_of_their_series(spark):
    rows = spark.range(20_000).select((F.col("id") % 5).cast("string").alias("series_id"), F.when(F.col("id") % 7 > 0, F.rand(1)).alias("ND"))
    rows = stage_table(rows, "values")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000b")
    try:
        for out in (quartile_flags(rows, keys=["series_id"]), impute_median(rows, ["ND"], ["series_id"], continuous=True)):
            assert "Exchange hashpartitioning" not in executed_plan(out)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_latest_revision_keeps_series_rows_where_they_are(spark, tiny):
    series = series_rows(clean_demand(read_table(spark, tiny, "demand_records")))
    assert executed_plan(latest_revision(series)).count("Exchange hashpartitioning") == 1


def test_feature_table_stores_rows_once_before_the_result(spark, tiny):
    before = stored(spark, "feature")
    jobs.full_feature_table(spark, tiny)
    assert len(stored(spark, "feature") - before) == 1


def test_staged_tables_and_snapshots_are_compressed_well(spark, tmp_path):
    rows = spark.range(1000).select(F.col("id").alias("record_id"), F.rand(1).alias("demand"))
    stage_table(rows, "compressed")
    write_features(rows, str(tmp_path), "20240601_120000")
    staged = Path(shared_dir(spark).removeprefix("file:")).glob("compressed-*/part-*")
    snapshot = tmp_path.glob("features/features_*/part-*")
    for files in (list(staged), list(snapshot)):
        assert files and all(f.name.endswith(".zstd.parquet") for f in files)


def test_distinct_rows_of_a_long_table_are_dealt_out_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(clean, "ROWS_TOGETHER", 100)
    rows = spark.range(5000).select((F.col("id") % 2500).alias("record_id"), F.lit(None).cast("string").alias("a.b"), F.lit(0.5).alias("ND"))
    found = clean.drop_duplicate_rows(stage_table(rows, "repeated"))
    assert found.count() == 2500
    assert max(len(part) for part in found.rdd.glom().collect()) < 150


def test_a_long_mixed_folder_is_dealt_out_by_its_number_of_rows(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(clean, "ROWS_TOGETHER", 100)
    rows = spark.range(5000).select((F.col("id") % 2500).alias("record_id"), F.lit("MW").alias("unit"))
    rows.write.parquet(f"{tmp_path}/parquet")
    found = read_mixed_folder(spark, str(tmp_path))
    assert found.count() == 2500
    assert max(len(part) for part in found.rdd.glom().collect()) < 150


def test_gaps_of_a_long_table_are_found_in_small_parts(spark, tiny, monkeypatch):
    monkeypatch.setattr(clean, "ROWS_TOGETHER", 100)
    rows = read_table(spark, tiny, "demand_records").count()
    assert "REPARTITION_BY_NUM" in (plan := executed_plan(jobs.demand_gaps(spark, tiny)))
    assert f", {1 + rows // 100})" in plan and "fetched_at" not in plan


def test_half_hours_known_at_noon_are_aggregated_in_small_parts(spark, tiny, monkeypatch):
    monkeypatch.setattr(clean, "ROWS_TOGETHER", 100)
    assert "REPARTITION_BY_NUM" in executed_plan(jobs.build_point_in_time_features(spark, tiny))
