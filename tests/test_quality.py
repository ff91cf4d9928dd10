"""Completed series, features as known at issue time, anomalies, capacity, load profiles and mixed folders, on made-up rows."""

import datetime as dt
import math
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from loadcast.operators.clean import clean_demand
from loadcast.plans import quality as qu
from loadcast.plans.segments import load_profiles, segment_profiles
from loadcast.sources.current import current_rows
from loadcast.sources.io import read_mixed_folder
from loadcast.sources.schemas import DEMAND_RECORDS, SERIES_SITES


def records(spark, rows):
    """Cleaned records of series, date, period, demand and, if given, landing time; each landed twice."""
    full = [(i, s, "N", d, str(p), None if nd is None else str(nd), None, None, None, None, *(at or [dt.datetime(2024, 6, 1)])) for i, (s, d, p, nd, *at) in enumerate(rows)]
    return clean_demand(spark.createDataFrame(full * 2, DEMAND_RECORDS))


def test_missing_half_hours_take_the_week_or_the_line(spark):
    rows = [("S", "2024-01-10", 3, 100), ("S", "2024-01-10", 6, 130), ("S", "2024-01-17", 4, 50), ("S", "2024-01-25", 1, 7), ("T", "2024-03-30", 48, 1), ("T", "2024-03-31", 1, 2)]
    found = qu.complete_series(current_rows(records(spark, rows))).withColumn("at", F.date_format("utc_start", "MM-dd HH:mm")).collect()
    by_time = {(r.series_id, r.at): (r.demand, r.method) for r in found}
    assert len(found) == len(by_time) == (7 * 48 + 2) + 1 + 2
    assert by_time["S", "01-10 01:30"] == (50, "week") and by_time["S", "01-10 02:00"] == (120, "line")
    assert by_time["S", "01-17 01:00"] == (100, "week") and by_time["S", "01-17 01:30"] == (50, "actual")
    assert ("S", "01-17 02:00") not in by_time


def test_features_never_see_what_landed_later(spark):
    rows = [("S", "2024-03-03", 5, 100, dt.datetime(2024, 3, 4)), ("S", "2024-03-03", 5, 90, dt.datetime(2024, 3, 12)), ("S", "2024-03-04", 6, 40, dt.datetime(2024, 3, 9, 12)),
            ("S", "2024-03-10", 5, 80, dt.datetime(2024, 3, 11)), ("S", "2024-03-12", 6, None, dt.datetime(2024, 3, 13)), ("S", "2024-03-30", 1, 3, dt.datetime(2024, 3, 31))]
    found = {r.settlement_date.day: r for r in qu.point_in_time_features(records(spark, rows)).collect()}
    assert sorted(found) == [3, 4, 10, 30] and found[3].target == 90 and found[10].issued_at == dt.datetime(2024, 3, 9, 12)
    assert found[10][4:] == (80, None, 100, 70, 2) and found[30][5:] == (None, None, None, 0)


def test_a_faulty_reading_stands_out(spark):
    rows = [("S", str(dt.date(2024, 1, 1) + dt.timedelta(days=d)), 3, 100 + 2 * (d % 3) + 50 * (d % 7 > 4) + 900 * (d == 16)) for d in range(28)]
    found = qu.demand_anomalies(current_rows(records(spark, [*rows, ("T", "2024-01-01", 3, 5)]))).collect()
    assert [(r.series_id, r.settlement_date.day) for r in found if r.is_anomaly] == [("S", 17)]
    assert [tuple(r)[4:] for r in found if r.series_id == "T"] == [(None, None, False)]


def test_capacity_and_regional_peak(spark):
    sites = spark.createDataFrame([(s, "N", "X", None, 0.0, "k", dt.date(2020, 1, 1), mw) for s, mw in (("S", 80.0), ("T", 0.0), ("U", None))], SERIES_SITES)
    rows = [("S", "2024-01-01", 1, 50), ("S", "2024-01-02", 1, 100), ("T", "2024-01-01", 1, 90), ("T", "2024-01-01", 2, 90), ("gone", "2024-01-02", 1, 900)]
    found = {r.series_id: r for r in qu.site_capacity(current_rows(records(spark, rows)), sites).collect()}
    assert found["S"][3:] == (2, 100, dt.date(2024, 1, 2), 1, 0.75, 1.25, 50)
    assert found["T"][3:] == (2, 90, dt.date(2024, 1, 1), 1, 1, None, 90) and found["U"][3:] == (0, *[None] * 6)


def shape(series, period):
    return 100 + 40 * math.sin(period / 48 * math.tau + series % 5) + series % 11


@pytest.mark.parametrize("k", [1, 3, 8, 50])
def test_segments_are_settled(spark, k):
    rows = [(f"s{i}", "2024-01-01", p, round(shape(i, p) * (1 + i // 20), 3)) for i in range(40) for p in range(1, 49)]
    rows += [(f"twin{i}", "2024-01-01", p, 5) for i in range(3) for p in range(1, 49)] + [("short", "2024-01-01", 1, 5), *[("zero", "2024-01-01", p, 0) for p in range(1, 49)]]
    profiles = load_profiles(current_rows(records(spark, rows)))
    vectors = {r.series_id: r.profile for r in profiles.collect()}
    found = {r.series_id: r for r in segment_profiles(profiles, k).collect()}
    assert found.keys() == vectors.keys() and len(found) == 43
    assert {r.segment for r in found.values()} == set(range(1, min(k, len(set(map(tuple, vectors.values())))) + 1))
    centres = {s: [fmean(c) for c in zip(*[vectors[i] for i, r in found.items() if r.segment == s])] for s in {r.segment for r in found.values()}}
    for i, r in found.items():
        assert r.distance == pytest.approx(math.dist(vectors[i], centres[r.segment]), abs=1e-7)
        assert r.distance <= min(math.dist(vectors[i], c) for c in centres.values()) + 1e-6


def test_no_profiles_no_segments(spark):
    assert segment_profiles(load_profiles(current_rows(records(spark, [("S", "2024-01-01", 1, 5)])))).count() == 0


def test_mixed_folder_keeps_every_column_and_row(spark, tmp_path):
    spark.createDataFrame([(1, "a"), (1, "a")], "id long, x string").write.parquet(str(tmp_path / "deep" / "er"))
    spark.createDataFrame([(2, 0.5)], "id long, y double").write.parquet(str(tmp_path / "other"))
    (tmp_path / "a.csv").write_text('note,ID\n" one, ""two""\nthree ",3\n,4\n')
    (tmp_path / "b.csv").write_text("y,x\n1.5, b \n")
    (tmp_path / "c.txt").write_text("id\n9\n")
    found = read_mixed_folder(spark, str(tmp_path))
    assert dict(found.dtypes) == {"id": "bigint", "x": "string", "y": "double", "note": "string"}
    assert {(r.id, r.x, r.y, r.note) for r in found.collect()} == {
        (1, "a", None, None), (2, None, 0.5, None), (3, None, None, ' one, "two"\nthree '), (4, None, None, None), (None, " b ", 1.5, None)}
    assert found.count() == 5
