"""Gaps, heating, drift, features of unusual tables, medians and forecasts on rows made up for these tests."""

import datetime as dt
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from loadcast.operators.clean import clean_demand, series_rows
from loadcast.operators.stats import exact_percentiles
from loadcast.plans import analysis as an
from loadcast.sources.schemas import CARBON_INTENSITY, DEMAND_RECORDS, HOLIDAY_CALENDAR, SERIES_SITES, WEATHER_OBS


def landed(spark, rows):
    """Rows of series, date, period and demand."""
    full = [(i, s, "N", d, str(p), None if nd is None else str(nd), None, None, None, None, dt.datetime(2024, 6, 1)) for i, (s, d, p, nd) in enumerate(rows)]
    return series_rows(clean_demand(spark.createDataFrame(full, DEMAND_RECORDS)))


def test_gaps_ignore_clock_changes(spark):
    days = [("S", d, p, 1) for d, n in (("2024-03-30", 48), ("2024-03-31", 46), ("2024-04-01", 48), ("2024-10-26", 48), ("2024-10-27", 50), ("2024-10-28", 48))
            for p in range(1, n + 1)]
    rows = landed(spark, days + [("T", "2024-01-10", p, None) for p in (1, 2, 2, 6)])
    found = an.demand_gaps(rows).select("series_id", F.date_format("gap_start", "MM-dd HH:mm").alias("a"), F.date_format("gap_end", "MM-dd HH:mm").alias("b"), "periods_missing")
    assert sorted(map(tuple, found.collect())) == [("S", "04-01 23:00", "10-25 22:30", 48 * 207), ("T", "01-10 01:00", "01-10 02:00", 3)]


@pytest.mark.parametrize("quantile", [0.0, 0.5, 0.9, 1.0])
def test_selected_percentiles_equal_sorted_ones(spark, quantile):
    pick = random.Random(2)
    values = {"hot": [pick.gauss(0, 1000) for _ in range(4001)], "even": [1.0, 2.0, 5.0, 1e9], "one": [-3.5], "ties": [2.0] * 9 + [-1e-9]}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in [*vs, None]], "k string, x double").repartition(5)
    found = {r.k: r.q for r in exact_percentiles(df, ["k"], ["x"], {"q": quantile}, continuous=True).collect()}
    plain = {r.k: r.q for r in exact_percentiles(df, ["k"], ["x"], {"q": quantile}).collect()}
    assert found == plain and (quantile != 0.5 or found == {k: pytest.approx(median(v)) for k, v in values.items()})


def test_heating_line(spark):
    current = spark.createDataFrame([("S", dt.date(2024, 1, d), nd) for d, nd in ((1, 100.0), (2, 105.0), (2, 115.0), (3, 120.0))] + [("C", dt.date(2024, 1, 1), 5.0)],
                                    "series_id string, settlement_date date, ND double")
    sites = spark.createDataFrame([(s, "N", "X", None, 0.0, "k", dt.date(2020, 1, 1), None) for s in "SC"], SERIES_SITES)
    weather = [(dt.datetime(2024, 1, d, h), "X", 0.0, 0.0, t, *[None] * 7) for d, t in ((1, 20.0), (2, 13.0), (3, 8.0)) for h in range(3)]
    weather = spark.createDataFrame(weather + [(dt.datetime(2024, 1, 1, 5), "X", 0.0, 0.0, 290.0, *[None] * 7)], WEATHER_OBS)
    found = {r.series_id: r for r in an.heating_sensitivity(current, sites, weather).collect()}
    assert (found["S"].days, found["C"].days) == (3, 1) and found["C"][2:] == (None, None, None)
    assert found["S"][2:] == pytest.approx((100, 2, 1))


def test_repeated_carbon_rows_change_no_emissions(spark):
    current = spark.createDataFrame([("N", dt.date(2024, 7, 1), 3, 100.0), ("N", dt.date(2024, 7, 1), 4, 60.0)],
                                    "region string, settlement_date date, SETTLEMENT_PERIOD int, ND double")
    start = dt.datetime(2024, 7, 1, 0, tzinfo=dt.timezone.utc)
    carbon = spark.createDataFrame([(start, start, 900.0, 200.0, "low")] * 3, CARBON_INTENSITY)
    assert tuple(an.regional_emissions(current, carbon).first()) == ("N", dt.date(2024, 7, 1), 80.0, 50.0, 10.0)


def test_column_names_of_a_single_series_do_not_matter(spark):
    rows = spark.createDataFrame([(dt.datetime(2024, 1, 1, h), float(h)) for h in range(6)], "timestamp timestamp_ntz, demand_mw double")
    calendar = spark.createDataFrame([(dt.date(2024, 1, 1), "New year", "england-and-wales")], HOLIDAY_CALENDAR)
    first = an.features_of_one_series(rows, calendar).orderBy("datetime").collect()
    assert first == an.features_of_one_series(rows.withColumnRenamed("demand_mw", "demand"), calendar).orderBy("datetime").collect()
    assert [r.target_lag_1h for r in first] == [None, 0, 1, 2, 3, 4] and {r.is_holiday for r in first} == {1}


def test_time_is_made_for_each_series(spark):
    demand = spark.createDataFrame([(i * 40_000, "AB"[i % 2], float(i)) for i in range(10)], "record_id long, series_id string, demand double")
    weather = spark.createDataFrame([(2, 1.0, 1.0, 1.0, 1.0), (1, None, 60.0, 1000.0, 3.0)],
                                    "place long, temperature_c double, humidity_percent double, pressure_hpa double, wind_speed_ms double")
    carbon = spark.createDataFrame([(100.0, None), (200.0, 50.0)], "carbon_intensity_forecast double, carbon_intensity_actual double")
    rows = an.timeless_features(demand, weather, carbon, weather.columns).orderBy("series_id", "record_id").collect()
    assert [(r.series_id, r.datetime.hour, r.demand_lag_1h) for r in rows] == [(s, k, None if k == 0 else float(2 * k - 2 + (s == "B"))) for s in "AB" for k in range(5)]
    assert {(r.temperature, r.humidity, r.carbon_intensity_forecast, r.carbon_intensity_actual) for r in rows} == {(None, 60.0, 150.0, 50.0)}


def test_a_shifted_week_drifts(spark):
    pick = random.Random(5)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=d) for d in range(70)]
    rows = landed(spark, [("S", str(d), p, round(1000 + pick.gauss(0, 10) + 500 * (k >= 63), 1)) for k, d in enumerate(days) for p in range(1, 49, 6)])
    found = an.feature_drift(rows, spark.createDataFrame([], HOLIDAY_CALENDAR)).filter("feature = 'demand_lag_1h'").orderBy("week_start").collect()
    assert [r.drifted for r in found] == [False] * 9 + [True]


def wave(series, day, period):
    return 1000 * (1 + (series == "B")) + 300 * (8 < period < 40) + 50 * (day % 7 > 4)
