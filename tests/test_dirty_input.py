"""Odd input that must neither end a job nor lose or change rows. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from loadcast.sources.schemas import FEED_RESPONSES
from loadcast.sources.decode import decode_demand_pages
from loadcast.operators.stats import approx_percentiles
from loadcast.sources.io import write_raw
from loadcast.functions.parse import strict_date, strict_int, utc_second_wall_clock
from loadcast.operators.clean import clean_demand
from loadcast.operators.models import fill_features
from loadcast.operators.windows import series_window_features
from loadcast.sources import io
from loadcast.sources.decode import parses_as_object


def test_line_end_after_a_value_is_junk(spark):
    row = spark.range(1).select(strict_date(F.lit("2024-01-02\n")).alias("d"), strict_int(F.lit("7\n"), trim=False).alias("i")).first()
    assert row.d is None and row.i is None


def test_large_period_does_not_end_the_job(spark):
    df = spark.createDataFrame([("2024-01-02", "999999999"), ("2024-01-02", "3")], "SETTLEMENT_DATE string, SETTLEMENT_PERIOD string")
    assert clean_demand(df).filter("SETTLEMENT_PERIOD = 3").first().timestamp == dt.datetime(2024, 1, 2, 1)
    assert clean_demand(df).selectExpr("count(cast(timestamp AS string)) AS n").first().n == 2


def test_text_after_a_json_object_is_refused(spark):
    df = spark.createDataFrame([('{"a": 1}',), ('{"a": 1} xyz',), ('{"a": 1}, {"b": 2}',), (None,)], "body string")
    assert [bool(r[0]) for r in df.select(parses_as_object("body")).collect()] == [True, False, False, False]


def test_csv_with_unknown_columns_keeps_its_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text("extra,record_id,region\nx,1,N\ny,2,S\n")
    schema = "record_id bigint, region string"
    rows = io.read_dataset(spark, str(tmp_path), spark.createDataFrame([], schema).schema).collect()
    assert sorted((r.record_id, r.region) for r in rows) == [(1, "N"), (2, "S")]


def test_csv_files_of_any_header_keep_their_rows(spark, tmp_path):
    wide = ",".join(f"f{i}" for i in range(100))
    (tmp_path / "few known {x}.csv").write_text("record_id,x,y,z\n1,a,b,c\n")
    (tmp_path / "half.csv").write_text("record_id,series_id,x,y\n2,S,b,c\n")
    (tmp_path / "wide.csv").write_text(f"{wide},record_id\n{wide},3\n")
    (tmp_path / "odd.csv").write_text("series_id,,record_id\n\"a, b\",q,4\nrecord_id,series_id,5\nc,d,junk\n")
    (tmp_path / "empty.csv").write_text("")
    schema = spark.createDataFrame([], "record_id bigint, series_id string, region string").schema
    rows = io.read_dataset(spark, str(tmp_path), schema).collect()
    assert {tuple(r) for r in rows} == {(1, None, None), (2, "S", None), (3, None, None), (4, "a, b", None), (5, "record_id", None), (None, "c", None)}


def test_impossible_times_are_null(spark):
    times = ["2024-13-01T10:00:00Z", "2024-02-30T10:00:00Z", "2024-02-29T25:00:00Z", "2024-02-29T10:00:00Z", "2024-02-29T10:00:00", None]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(utc_second_wall_clock("t").alias("t"))
    assert [r.t for r in df.collect()] == [None, None, None, dt.datetime(2024, 2, 29, 10), None, None]


def _series(spark, values):
    start = dt.datetime(2024, 1, 1)
    rows = [("A", start + dt.timedelta(minutes=30 * i), start, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_id string, timestamp timestamp_ntz, fetched_at timestamp_ntz, record_id long, ND double")


def test_long_mean_recovers_after_a_huge_reading(spark):
    out = series_window_features(_series(spark, [1e20] + [123.4] * 400), stds=(), rate=False)
    last = out.orderBy(F.desc("timestamp")).first()
    assert abs(last.demand_ma_168h - 123.4) < 1e-9


def test_ratio_and_mean_do_not_give_the_target(spark):
    out = series_window_features(_series(spark, [100.0 + i * i % 37 for i in range(60)]), stds=(), rate=False, ratio=True,
                                 include_current=False, means_current=False).filter("demand_ma_24h IS NOT NULL").collect()
    same = sum(abs(r.target_to_daily_avg * r.demand_ma_24h - r.ND) < 1e-3 for r in out if r.target_to_daily_avg)
    assert same < len(out) / 4


def test_missing_features_take_medians(spark):
    df = spark.createDataFrame([(None, 1.0), (3.0, None)], "a double, b double")
    assert [tuple(r) for r in fill_features(df, {"a": 2.0, "b": None}).collect()] == [(2.0, 1.0), (3.0, None)]


def test_decoded_numbers_keep_their_text(spark):
    """The response is made up for this test; its text fields hold digits, quotes and colons."""
    body = r'{"result": {"records": [{"_id": 7, "ND": 24000.50, "TSD": 123456789.10, "SETTLEMENT_DATE": "a \": 3, 4"}]}}'
    landed = spark.createDataFrame([(1, "neso_demand", None, None, 200, body)], FEED_RESPONSES)
    row = decode_demand_pages(landed).first()
    assert (row.record_id, row.ND, row.TSD, row.SETTLEMENT_DATE) == (7, "24000.50", "123456789.10", 'a ": 3, 4')


def test_approximate_percentiles_leave_out_columns_without_values(spark):
    rows = spark.createDataFrame([("x", 1.0, None), ("x", 2.0, None), ("x", 9.0, None), ("y", None, 4.0)], "k string, a double, b double")
    found = approx_percentiles(rows, ["k"], ["a", "b"], {"low": 0.0, "median": 0.5}).collect()
    assert sorted(map(tuple, found)) == [("x", "a", 1.0, 2.0), ("y", "b", 4.0, 4.0)]


def test_raw_rows_come_back_by_day(spark, tmp_path):
    rows = spark.range(40).selectExpr("id", "date_add(DATE'2024-03-01', CAST(id % 3 AS INT)) AS settlement_date")
    write_raw(rows, str(tmp_path), "feed", time_col=None)
    back = spark.read.parquet(str(tmp_path / "feed"))
    assert back.count() == 40 and back.filter("day <> day(settlement_date)").isEmpty()
    assert len(list((tmp_path / "feed").rglob("*.parquet"))) == 3
