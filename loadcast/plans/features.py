"""The two feature profiles over series rows, and what-if scenario features.

* Full profile (``build_features``): calendar, holiday, half-hour weather of
  the site's city with derived bands and lags, carbon intensity with bands,
  rates and forecast error, demand windows and quartile flags; imputation
  last, so flags see the gaps.
* Training profile (``build_training_features``): seventeen calendar
  columns, overall weather and carbon means with degree days, target lags,
  rolling means and the daily ratio, median-imputed.

Both are one lazy plan: all row-offset features share one numbering and one
block window; side tables are pre-aggregated before they are joined.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.functions import calendar as cal
from loadcast.functions.carbon import carbon_bands, carbon_forecast_error
from loadcast.functions.parse import utc_wall_clock
from loadcast.functions.weather import (degree_day_columns, heat_index, standardize_weather,
                                        temperature_bands, weather_bands, wind_chill)
from loadcast.operators.clean import SERIES_DAY, SERIES_KEYS, day_bucket, series_order
from loadcast.operators.enrich import (attach_means, carbon_means, holiday_flag,
                                       join_weather_aligned, weather_means)
from loadcast.operators.numbering import ROW_NUMBER, number_rows
from loadcast.operators.stats import impute_median, impute_mode, quartile_flags
from loadcast.operators.windows import WEATHER_MEASURES, series_window_features
from loadcast.session import stage_table

CARBON_MEASURES = ("carbon_intensity_forecast", "carbon_intensity_actual")


def carbon_by_interval(carbon: DataFrame) -> DataFrame:
    """One row per interval start (UTC wall clock): means over its distinct revisions."""
    rows = carbon.distinct().withColumn("_ctime", utc_wall_clock("datetime_from"))
    return rows.groupBy("_ctime").agg(
        *[F.avg(c).alias(c) for c in CARBON_MEASURES],
        F.max_by("carbon_intensity_index", F.struct("carbon_intensity_actual", "carbon_intensity_forecast"))
        .alias("carbon_intensity_index"))


def build_features(series: DataFrame, *, calendar: DataFrame | None = None,
                   sites: DataFrame | None = None, weather: DataFrame | None = None,
                   carbon: DataFrame | None = None, value: str = "ND",
                   keys: Sequence[str] = SERIES_KEYS, approx_medians: bool = True) -> DataFrame:
    """The wide feature table: one row per series row.

    ``series`` are series rows (see ``series_rows``). Weather needs ``sites``
    to find each series' city; without weather or carbon their families are
    left out. Rows are numbered before they are joined, so that counting them
    needs no join. Only the columns the row-offset windows read travel through
    the window shuffle and are stored after it; calendar, band and flag columns
    are row-local and are added to what is read back. Medians for the final fill come from
    ``percentile_approx`` sketches unless ``approx_medians`` is false.
    """
    df = number_rows(series.withColumn("datetime", F.col("timestamp")), keys, series_order(), day_bucket())
    if calendar is not None:
        df = holiday_flag(df, calendar, date_col=SERIES_DAY if SERIES_DAY in df.columns else None)
    weather_lags: dict[str, Sequence[int]] = {}
    if weather is not None and sites is not None:
        df = join_weather_aligned(df, sites, weather).withColumnRenamed("observations", "weather_observations")
        df = standardize_weather(df)
        weather_lags = {m: (1, 24) for m in WEATHER_MEASURES}
    carbon_rates: list[str] = []
    if carbon is not None:
        per = carbon_by_interval(carbon)
        df = df.join(per, df["timestamp"] == per["_ctime"], "left").drop("_ctime")
        carbon_rates = list(CARBON_MEASURES)
    given = [c for c in df.columns if c != ROW_NUMBER]
    df = series_window_features(df.drop("datetime"), value, prefix="demand", lags=(1, 24, 168), means=(24, 168), stds=(24,), rate=True,
                                extra_lags=weather_lags, extra_rates=carbon_rates, keys=keys)
    df = stage_table(df, "feature-windows").withColumns({"datetime": F.col("timestamp"), "demand_current": F.col(value)})
    df = df.select(*given, "demand_current", *[c for c in df.columns if c not in (*given, "demand_current")])
    df = cal.calendar_parts(df)
    df = cal.cyclical_encoding(df)
    df = cal.day_flags(df)
    df = cal.time_of_day_flags(df)
    df = cal.season_flags(df)
    if weather_lags:
        df = df.withColumns(degree_day_columns(F.col("temperature")))
        df = temperature_bands(df, "temperature")
        df = heat_index(df, "temperature", "humidity")
        df = wind_chill(df, "temperature", "wind_speed")
        df = weather_bands(df, "wind_speed", "humidity", "pressure")
    if carbon_rates:
        df = carbon_bands(df)
        df = carbon_forecast_error(df)
    df = quartile_flags(df, "demand_current", keys=keys)
    never_null = {"hour_sin", "hour_cos", "dow_sin", "dow_cos", "month_sin", "month_cos", "doy_sin", "doy_cos"}
    measures = [f.name for f in df.schema.fields
                if f.dataType.simpleString() == "double" and f.name not in never_null
                and f.name not in (value, "TSD", "ENGLAND_WALES_DEMAND")]
    df = impute_median(df, measures, keys=keys, approx=approx_medians)
    strings = [c for c in ("city", "carbon_intensity_index") if c in df.columns]
    return impute_mode(df, strings)


TRAINING_CALENDAR = ("hour", "day_of_week", "month", "day_of_year", "hour_sin", "hour_cos",
                     "dow_sin", "dow_cos", "month_sin", "month_cos", "is_weekend",
                     "is_business_hours", "is_peak_morning", "is_peak_evening", "is_winter",
                     "is_summer", "is_holiday")


def training_calendar(df: DataFrame, time_col: str = "datetime",
                      calendar: DataFrame | None = None) -> DataFrame:
    """The seventeen calendar columns of the training profile."""
    t = F.col(time_col)
    out = cal.calendar_parts(df, time_col).drop("year", "day", "week_of_year", "quarter")
    out = cal.cyclical_encoding(out, time_col, parts=("hour", "dow", "month"))
    dow = cal.day_of_week(t)
    flags = {"is_weekend": cal.weekend_flag(dow)}
    flags.update({k: v for k, v in cal.hour_flags(F.hour(t), cal.weekend_flag(dow)).items() if k != "is_night"})
    seasons = cal.season_columns(F.month(t))
    flags.update({"is_winter": seasons["is_winter"], "is_summer": seasons["is_summer"]})
    out = out.withColumns(flags)
    if calendar is not None:
        out = holiday_flag(out, calendar, date_col=SERIES_DAY if SERIES_DAY in out.columns else None,
                           time_col=time_col)
    else:
        out = out.withColumn("is_holiday", F.lit(0))
    return out


def build_training_features(series: DataFrame, *, calendar: DataFrame | None = None,
                            weather: DataFrame | None = None, carbon: DataFrame | None = None,
                            value: str = "ND", include_current: bool = False,
                            keys: Sequence[str] = SERIES_KEYS, approx: bool = False) -> DataFrame:
    """The training table: calendar, weather and carbon means, target windows, imputed.

    With ``include_current`` false (the default for modelling) the rolling
    means and the daily ratio use only rows before the current one, so no
    feature, and no product of features, gives the target it is trained to predict.
    Calendar columns and overall means need no other row and are added last, so they are neither shuffled nor stored.
    """
    df = series.withColumns({"datetime": F.col("timestamp"), "target": F.col(value)})
    given = df.columns
    df = series_window_features(df, "target", prefix="target", lags=(1, 24, 168), means=(24, 168),
                                stds=(), rate=False, ratio=True, include_current=include_current,
                                means_current=include_current, keys=keys)
    imputable = [c for c in ("target_lag_1h", "target_lag_24h", "target_lag_168h", "target_ma_24h",
                             "target_ma_168h", "target_to_daily_avg") if c in df.columns]
    df = impute_median(stage_table(df, "training-windows"), imputable, keys=keys, approx=approx, continuous=True)
    windows = [c for c in df.columns if c not in given]
    df = training_calendar(df, calendar=calendar)
    if weather is not None:
        df = attach_means(df, weather_means(weather))
    if carbon is not None:
        df = attach_means(df, carbon_means(carbon))
    return df.select(*[c for c in df.columns if c not in windows], *windows)


PAST_FEATURES = ("demand_lag_1h", "demand_lag_24h", "demand_lag_168h", "demand_ma_24h", "demand_ma_168h", "target_to_daily_avg")


def past_features(series: DataFrame, value: str = "ND") -> DataFrame:
    """Lags, trailing means and the daily ratio of each row from the rows before it alone."""
    return series_window_features(series, value, stds=(), rate=False, ratio=True, include_current=False, means_current=False)


def scenario_features(cases: DataFrame) -> DataFrame:
    """Derived what-if features from case inputs: cyclical pairs, hour and season flags, degree days."""
    h, d, m = F.col("hour"), F.col("day_of_week"), F.col("month")
    two_pi = F.lit(2.0 * math.pi)
    derived: dict[str, Column] = {
        "hour_sin": F.sin(two_pi * h / 24.0), "hour_cos": F.cos(two_pi * h / 24.0),
        "dow_sin": F.sin(two_pi * d / 7.0), "dow_cos": F.cos(two_pi * d / 7.0),
        "month_sin": F.sin(two_pi * m / 12.0), "month_cos": F.cos(two_pi * m / 12.0),
    }
    flags = cal.hour_flags(h, F.col("is_weekend"))
    derived.update({k: v for k, v in flags.items() if k != "is_night"})
    seasons = cal.season_columns(m)
    derived.update({"is_winter": seasons["is_winter"], "is_summer": seasons["is_summer"]})
    derived.update(degree_day_columns(F.col("temperature")))
    return cases.withColumns(derived)
