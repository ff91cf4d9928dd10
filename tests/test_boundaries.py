"""Thresholds, null rules and odd text forms, on small hand-made rows."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from loadcast.functions import calendar as cal
from loadcast.functions import weather as wx
from loadcast.operators import clean as cl
from loadcast.operators import enrich as en
from loadcast.operators import stats as st
from loadcast.operators import windows as win
from loadcast.sources import decode as dec
from loadcast.sources.schemas import DEMAND_RECORDS, FEED_RESPONSES


def demand_rows(spark, rows):
    """rows: (record_id, series_id, date text, period text, ND text)."""
    full = [(r[0], r[1], "R", r[2], r[3], r[4], None, None, None, None,
             dt.datetime(2024, 6, 2, 6, 0, 0, r[0])) for r in rows]
    return spark.createDataFrame(full, DEMAND_RECORDS)


def test_date_text_forms(spark):
    df = demand_rows(spark, [(1, "A", "2024-06-01", "1", "1"), (2, "A", "2024-6-1", "1", "1"),
                             (3, "A", "01-JUN-2024", "1", "1"), (4, "A", "2024-06-01T00:00:00", "1", "1"),
                             (5, "A", None, "1", "1"), (6, "A", "2024-02-30", "1", "1"),
                             (7, "A", " 2024-06-01", "1", "1"), (8, "A", "2024-06-07", "1", "1")])
    kept = cl.filter_date_range(df, "2024-06-01", "2024-06-06").select("record_id").collect()
    assert sorted(r[0] for r in kept) == [1, 2]


def test_number_and_period_text(spark):
    df = demand_rows(spark, [(1, "A", "2024-06-01", " 3 ", "123"), (2, "A", "2024-06-01", "x", "x"),
                             (3, "A", "2024-06-01", "", ""), (4, "A", "2024-06-01", "4", " 12O4"),
                             (5, "A", "2024-06-01", "5", "NaN"), (6, "A", "2024-06-01", "6", "-1.5"),
                             (7, "A", "2024-06-01", "7", "1e3"), (8, "A", "2024-06-01", "8", "12.")])
    got = {r["record_id"]: (r["SETTLEMENT_PERIOD"], r["ND"]) for r in cl.clean_demand(df).collect()}
    assert got[1] == (3, 123.0)
    assert got[2] == (None, None)
    assert got[3] == (None, None)
    assert got[4][1] is None and got[5][1] is None and got[7][1] is None and got[8][1] is None
    assert got[6][1] == -1.5


def test_settlement_time_and_clock_change(spark):
    df = demand_rows(spark, [(1, "A", "2024-10-27", "1", "1"), (2, "A", "2024-10-27", "48", "1"),
                             (3, "A", "2024-10-27", "49", "1"), (4, "A", "2024-10-27", "50", "1")])
    out = cl.settlement_timestamp(cl.clean_demand(df)).orderBy("record_id").collect()
    assert [r["timestamp"] for r in out[:3]] == [dt.datetime(2024, 10, 27, 0, 0), dt.datetime(2024, 10, 27, 23, 30),
                                                 dt.datetime(2024, 10, 28, 0, 0)]
    utc = [r["utc_start"] for r in out]
    assert utc[0] == dt.datetime(2024, 10, 26, 23, 0)
    assert utc[3] == dt.datetime(2024, 10, 27, 23, 30)
    assert all((b - a) == dt.timedelta(minutes=30) for a, b in zip(utc[2:], utc[3:]))


def test_calendar_parts_iso_week(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 30, 17, 30),)], "datetime timestamp_ntz")
    r = cal.time_of_day_flags(cal.calendar_parts(df)).first()
    assert (r["day_of_week"], r["week_of_year"], r["year"]) == (0, 1, 2024)
    assert (r["is_business_hours"], r["is_peak_evening"], r["is_peak_morning"]) == (1, 1, 0)


@pytest.mark.parametrize("hour,minute,expect", [(6, 30, (0, 0, 0, 1)), (9, 0, (1, 1, 0, 0)),
                                                (17, 30, (1, 0, 1, 0)), (21, 0, (0, 0, 0, 0))])
def test_time_of_day_flags(spark, hour, minute, expect):
    df = spark.createDataFrame([(dt.datetime(2024, 6, 3, hour, minute),)], "datetime timestamp_ntz")
    r = cal.time_of_day_flags(df).first()
    assert (r["is_business_hours"], r["is_peak_morning"], r["is_peak_evening"], r["is_night"]) == expect


def test_weather_formulas(spark):
    df = spark.createDataFrame([(2.0, 80.0, 12.0, 999.0), (20.0, 65.0, 2.0, 1000.0), (32.0, 45.0, 15.0, 1020.0),
                                (None, 30.0, None, None), (10.0, None, 12.0, 1021.0), (18.0, 50.0, None, 1.0)],
                               "temperature_c double, humidity_percent double, wind_speed_ms double, pressure_hpa double")
    out = wx.weather_bands(wx.wind_chill(wx.heat_index(wx.temperature_bands(wx.degree_days(df))))).collect()
    assert [(r.hdd, r.cdd) for r in out[:4]] == [(16.0, 0.0), (0.0, 0.0), (0.0, 10.0), (None, None)]
    assert out[1].heat_index == pytest.approx(21.5) and out[2].heat_index == pytest.approx(31.2)
    assert [r.wind_chill for r in out] == [-4.0, 20.0, 32.0, None, 10.0, 18.0]
    assert [r.temp_comfortable for r in out] == [0, 1, 0, 0, 0, 1]
    assert (out[1].wind_calm, out[2].wind_strong, out[3].humidity_low, out[1].pressure_low, out[2].pressure_high) == (0, 0, 0, 0, 0)
    assert (out[3].temp_extreme_cold, out[3].temp_extreme_hot) == (0, 0)


def test_rolling_example_from_spec(spark):
    rows = [(i + 1, "A", "2024-06-01", str(i + 1), v) for i, v in enumerate(["1", None, "3", "4"])]
    s = cl.series_rows(cl.clean_demand(demand_rows(spark, rows)))
    out = win.series_window_features(s, "ND", lags=(), means=(2,), stds=(2,), rate=False).orderBy("record_id").collect()
    assert [r.demand_ma_2h for r in out] == [1.0, 1.0, 3.0, 3.5]
    assert [r.demand_std_2h for r in out][:3] == [None, None, None]
    assert out[3].demand_std_2h == pytest.approx(math.sqrt(0.5))


def test_quartile_example(spark):
    rows = [(i, "A", "2024-06-01", str(i % 48 + 1), str(i)) for i in range(1, 102)]
    s = cl.series_rows(cl.clean_demand(demand_rows(spark, rows)))
    out = st.quartile_flags(s, "ND").agg(F.sum("demand_low"), F.sum("demand_high")).first()
    assert tuple(out) == (25, 25)


def test_median_and_mode_fill(spark):
    df = spark.createDataFrame([("A", 1.0, "b"), ("A", 2.0, "a"), ("A", None, None), ("B", None, None)],
                               "series_id string, x double, city string")
    filled = st.impute_median(df, ["x"], keys=("series_id",)).orderBy("series_id", "x").collect()
    assert [r.x for r in filled] == [1.0, 1.5, 2.0, None]
    moded = st.impute_mode(df, ["city"]).collect()
    assert sorted(r.city for r in moded) == ["a", "a", "a", "b"]
    empty = spark.createDataFrame([("A", None)], "series_id string, city string")
    assert st.impute_mode(empty, ["city"]).first().city == "unknown"


def test_weather_means_per_row_degree_days(spark):
    df = spark.createDataFrame([(10.0,), (30.0,)], "temperature_c double")
    r = en.weather_means(df.select("temperature_c", F.lit(1.0).alias("humidity_percent"),
                                   F.lit(1.0).alias("pressure_hpa"), F.lit(1.0).alias("wind_speed_ms"))).first()
    assert (r.temperature, r.hdd, r.cdd) == (20.0, 4.0, 4.0)


def _response(rid, source, body, status=200, city=None):
    return (rid, source, dt.datetime(2024, 6, 1, 12, 0), city, status, body)


def test_decoders_keep_text_and_skip_broken_bodies(spark):
    # Made-up feed responses for the test.
    page = {"result": {"records": [{"_id": 7, "SETTLEMENT_DATE": "2024-06-01", "SETTLEMENT_PERIOD": 3,
                                    "ND": 23456, "TSD": "x", "ENGLAND_WALES_DEMAND": None}]}}
    weather_ok = {"main": {"temp": 5, "humidity": 50, "pressure": 1000}, "weather": [{"description": "rain"}],
                  "coord": {"lat": 1.5, "lon": 2.5}}
    weather_no_temp = {"main": {"humidity": 50, "pressure": 1000}, "weather": [{"description": "rain"}]}
    weather_empty = {"main": {"temp": 5, "humidity": 50, "pressure": 1000}, "weather": []}
    rows = [_response(1, "neso_demand", json.dumps(page)), _response(2, "neso_demand", json.dumps(page)[:40]),
            _response(3, "neso_demand", "Service unavailable", status=503),
            _response(4, "weather", json.dumps(weather_ok), city="X"),
            _response(5, "weather", json.dumps(weather_no_temp), city="X"),
            _response(6, "weather", json.dumps(weather_empty), city="X")]
    responses = spark.createDataFrame(rows, FEED_RESPONSES)
    pages = dec.decode_demand_pages(responses).collect()
    assert len(pages) == 1
    p = pages[0]
    assert (p.record_id, p.SETTLEMENT_PERIOD, p.ND, p.TSD, p.ENGLAND_WALES_DEMAND) == (7, "3", "23456", "x", None)
    weather = dec.decode_weather(responses).collect()
    assert [w.response_id for w in weather] == [4]
    assert (weather[0].wind_speed_ms, weather[0].visibility_m, weather[0].latitude) == (0.0, 0.0, 1.5)


def test_duplicates_collapse_revisions_survive(spark):
    rows = [(1, "A", "2024-06-01", "1", "10"), (1, "A", "2024-06-01", "1", "10"), (2, "A", "2024-06-01", "1", "11")]
    df = demand_rows(spark, rows)
    df = df.withColumn("fetched_at", F.lit(dt.datetime(2024, 6, 2)).cast("timestamp_ntz"))
    assert cl.drop_duplicate_rows(df).count() == 2


def test_join_weather_multiplies_and_keeps_unmatched(spark):
    series = spark.createDataFrame([(1, "S1", dt.datetime(2024, 6, 1, 0, 0)), (2, "S2", dt.datetime(2024, 6, 1, 0, 0))],
                                   "record_id long, series_id string, timestamp timestamp_ntz")
    sites = spark.createDataFrame([("S1", "X"), ("S2", None)], "series_id string, city string")
    weather = spark.createDataFrame([("X", dt.datetime(2024, 6, 1, 0, 0), 1.0, 1.0, 1.0, 1.0)] * 2,
                                    "city string, datetime timestamp_ntz, temperature_c double, "
                                    "humidity_percent double, pressure_hpa double, wind_speed_ms double")
    out = en.join_weather(series, sites, weather)
    counts = {r.record_id: r["count"] for r in out.groupBy("record_id").count().collect()}
    assert counts == {1: 2, 2: 1}
