"""Row-offset window features over many series: lags, rolling statistics, rates.

Offsets count rows, not hours (``rows_per_hour`` scales them for data with
several rows an hour). Every feature is computed over blocks of a distributed
row numbering (see ``loadcast.operators.numbering``), so a series with a third
of all rows still spreads over many tasks. All features of one call share one
sort per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcast.operators.clean import SERIES_KEYS, day_bucket, series_order
from loadcast.operators.numbering import (DEFAULT_BLOCK_ROWS, ROW_NUMBER, block_window,
                                          number_rows, originals, with_lookback_blocks)

RATIO_EPSILON = 1e-6


def series_window_features(series: DataFrame, value: str = "ND", *,
                           prefix: str = "demand",
                           lags: Sequence[int] = (1, 24, 168),
                           means: Sequence[int] = (24, 168),
                           stds: Sequence[int] = (24,),
                           rate: bool = True,
                           ratio: bool = False,
                           ratio_name: str = "target_to_daily_avg",
                           ratio_window: int = 24,
                           include_current: bool = True,
                           means_current: bool = True,
                           rows_per_hour: int = 1,
                           extra_lags: dict[str, Sequence[int]] | None = None,
                           extra_rates: Sequence[str] = (),
                           keys: Sequence[str] = SERIES_KEYS,
                           order: Sequence[Column] | None = None,
                           buckets: Sequence[tuple[str, Column, Column]] | None = None,
                           block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add lag, trailing mean, trailing deviation, rate and ratio columns of ``value``.

    * ``<prefix>_lag_<k>h``: value k rows earlier in the series.
    * ``<prefix>_ma_<k>h``: mean of the non-null values of the current row and
      the k - 1 before it; ``<prefix>_std_<k>h`` their sample deviation.
    * ``<prefix>_rate_1h``: value minus the previous row's value.
    * ``ratio_name``: value / (trailing mean + 1e-6); with ``include_current``
      false the previous value is divided by the mean of the ``ratio_window`` rows before the current one.
      ``means_current`` false does the same for the trailing means.
    * ``extra_lags`` / ``extra_rates``: ``<c>_lag_<k>h`` and ``<c>_rate_1h`` of
      other columns, computed in the same pass.

    Rows that ``number_rows`` has numbered within ``keys`` keep their numbers.
    """
    extra_lags = dict(extra_lags or {})
    order = list(order) if order is not None else series_order()
    buckets = list(buckets) if buckets is not None else day_bucket()
    rph = rows_per_hour
    reach = [k * rph for k in lags] + [k * rph + (0 if means_current else 1) for k in means] + [k * rph - 1 for k in stds]
    if rate or extra_rates:
        reach.append(rph)
    reach += [k * rph for ks in extra_lags.values() for k in ks]
    if ratio:
        reach.append(ratio_window * rph if not include_current else ratio_window * rph - 1)
    lookback = max(reach + [0])

    numbered = series if ROW_NUMBER in series.columns else number_rows(series, keys, order, buckets)
    blocked = with_lookback_blocks(numbered, lookback, block_rows)
    w = block_window(keys)
    v = F.col(value)
    cols: dict[str, Column] = {}
    for k in lags:
        cols[f"{prefix}_lag_{k}h"] = F.lag(v, k * rph).over(w)
    for k in means:
        frame = w.rowsBetween(-(k * rph - 1), 0) if means_current else w.rowsBetween(-k * rph, -1)
        cols[f"{prefix}_ma_{k}h"] = F.avg(v).over(frame)
    for k in stds:
        cols[f"{prefix}_std_{k}h"] = F.stddev_samp(v).over(w.rowsBetween(-(k * rph - 1), 0))
    if rate:
        cols[f"{prefix}_rate_1h"] = v - F.lag(v, rph).over(w)
    if ratio:
        n = ratio_window * rph
        frame = w.rowsBetween(-(n - 1), 0) if include_current else w.rowsBetween(-n, -1)
        cols[ratio_name] = F.try_divide(v if include_current else F.lag(v, rph).over(w), F.avg(v).over(frame) + F.lit(RATIO_EPSILON))
    for c, ks in extra_lags.items():
        for k in ks:
            cols[f"{c}_lag_{k}h"] = F.lag(F.col(c), k * rph).over(w)
    for c in extra_rates:
        cols[f"{c}_rate_1h"] = F.col(c) - F.lag(F.col(c), rph).over(w)
    out = blocked.withColumns(cols)
    return originals(out).drop(ROW_NUMBER)


def lag_columns(df: DataFrame, columns: Sequence[str], lags: Sequence[int], *,
                keys: Sequence[str], order: Sequence[Column],
                buckets: Sequence[tuple[str, Column, Column]],
                block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``<c>_lag_<k>h`` for each column c and row offset k, within ``keys``."""
    numbered = number_rows(df, keys, order, buckets)
    blocked = with_lookback_blocks(numbered, max(lags), block_rows)
    w = block_window(keys)
    cols = {f"{c}_lag_{k}h": F.lag(F.col(c), k).over(w) for c in columns for k in lags}
    return originals(blocked.withColumns(cols)).drop(ROW_NUMBER)


def rate_columns(df: DataFrame, columns: Sequence[str], *, keys: Sequence[str],
                 order: Sequence[Column], buckets: Sequence[tuple[str, Column, Column]],
                 block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``<c>_rate_1h``: the difference from the previous row, within ``keys``."""
    numbered = number_rows(df, keys, order, buckets)
    blocked = with_lookback_blocks(numbered, 1, block_rows)
    w = block_window(keys)
    cols = {f"{c}_rate_1h": F.col(c) - F.lag(F.col(c), 1).over(w) for c in columns}
    return originals(blocked.withColumns(cols)).drop(ROW_NUMBER)


WEATHER_MEASURES = ("temperature", "humidity", "pressure", "wind_speed")


def weather_lags(weather: DataFrame, lags: Sequence[int] = (1, 24),
                 keys: Sequence[str] = ("city",), time_col: str = "datetime",
                 block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Lags of the four standardized measures within each city.

    Rows are ordered by time, then by the measures ascending with nulls
    first; the remaining columns only break exact ties deterministically.
    """
    measures = [m for m in WEATHER_MEASURES if m in weather.columns]
    rest = [c for c in weather.columns if c not in (*keys, time_col, *measures)]
    order = [F.col(time_col).asc()] + [F.col(m).asc_nulls_first() for m in measures] \
        + [F.col(c).asc_nulls_first() for c in rest]
    buckets = [("_day", F.to_date(F.col(time_col)), F.col("_day").asc())]
    return lag_columns(weather, measures, lags, keys=keys, order=order, buckets=buckets,
                       block_rows=block_rows)


CARBON_RATE_COLUMNS = ("carbon_intensity_actual", "carbon_intensity_forecast")


def carbon_rate_of_change(carbon: DataFrame, time_col: str = "datetime_from",
                          block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``<c>_rate_1h`` of actual and forecast intensity along the national series."""
    cols = [c for c in CARBON_RATE_COLUMNS if c in carbon.columns]
    rest = [c for c in carbon.columns if c not in (time_col, *cols)]
    order = [F.col(time_col).asc(), F.col("carbon_intensity_actual").asc_nulls_first(),
             F.col("carbon_intensity_forecast").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in rest]
    buckets = [("_day", F.to_date(F.col(time_col)), F.col("_day").asc())]
    return rate_columns(carbon, cols, keys=(), order=order, buckets=buckets, block_rows=block_rows)
