"""Named jobs over a folder of landed tables: each takes ``(spark, tables)``.

``tables`` is the folder holding ``<name>.parquet`` for each landed table.
Every job reads whole tables with declared schemas and returns a DataFrame;
jobs that write (raw partitions, snapshots, reports, streams) write under a
new folder of the session's shared folder (``spark.checkpoint.dir``) and
return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.functions import calendar as cal
from loadcast.functions import carbon as carb
from loadcast.functions import weather as wx
from loadcast.operators import clean as cl
from loadcast.operators import enrich as en
from loadcast.operators import models as md
from loadcast.operators import report as rp
from loadcast.operators import stats as st
from loadcast.operators import windows as win
from loadcast.plans import analysis as an
from loadcast.plans import horizon as hz
from loadcast.plans import quality as qu
from loadcast.plans.features import build_features, build_training_features
from loadcast.plans.ingest import run_ingestion
from loadcast.plans.segments import load_profiles, segment_profiles
from loadcast.session import fresh_path, stage_table
from loadcast.sources import decode as dec
from loadcast.sources import io
from loadcast.sources.current import current_rows, read_current_demand, update_current_demand
from loadcast.sources.schemas import CLEAN_DEMAND, DEMAND_RECORDS
from loadcast.sources.tables import read_table
from loadcast.streaming import ingest as sin
from loadcast.streaming import publish as pub

DATE_RANGE = ("2024-03-25", "2024-04-07")
RUN_TS = "20240601_120000"


def run_timestamp() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S")


# ---------------------------------------------------------------- shared inputs

def _demand(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "demand_records")


def _clean(spark: SparkSession, tables: str) -> DataFrame:
    return cl.clean_demand(_demand(spark, tables))


def _series(spark: SparkSession, tables: str) -> DataFrame:
    return cl.series_rows(_clean(spark, tables))


def _lagged(spark: SparkSession, tables: str) -> DataFrame:
    return win.series_window_features(_series(spark, tables), "ND", lags=(1, 24, 168),
                                      means=(), stds=(), rate=False)


def _naive(spark: SparkSession, tables: str) -> DataFrame:
    s = win.series_window_features(_series(spark, tables), "ND", lags=(1,), means=(), stds=(), rate=False)
    return rp.naive_predictions(s)


SERIES_ID = ("record_id", "series_id", "timestamp")


# ---------------------------------------------------------------- calendar

def calendar_parts(spark, tables):
    out = cal.calendar_parts(_series(spark, tables), "timestamp")
    return out.select(*SERIES_ID, "year", "month", "day", "hour", "day_of_week", "day_of_year",
                      "week_of_year", "quarter")


def cyclical_encoding(spark, tables):
    out = cal.cyclical_encoding(_series(spark, tables), "timestamp")
    return out.select("record_id", "hour_sin", "hour_cos", "dow_sin", "dow_cos", "month_sin",
                      "month_cos", "doy_sin", "doy_cos")


def day_flags(spark, tables):
    return cal.day_flags(_series(spark, tables), "timestamp").select(
        "record_id", "is_weekend", "is_monday", "is_friday")


def time_of_day_flags(spark, tables):
    return cal.time_of_day_flags(_series(spark, tables), "timestamp").select(
        "record_id", "is_business_hours", "is_peak_morning", "is_peak_evening", "is_night")


def season_flags(spark, tables):
    return cal.season_flags(_series(spark, tables), "timestamp").select(
        "record_id", "is_winter", "is_spring", "is_summer", "is_autumn")


def holiday_flag(spark, tables):
    out = en.holiday_flag(_series(spark, tables), read_table(spark, tables, "holiday_calendar"),
                          date_col=cl.SERIES_DAY)
    return out.select("record_id", "is_holiday")


# ---------------------------------------------------------------- weather

def _weather(spark, tables):
    return read_table(spark, tables, "weather_obs")


def degree_days(spark, tables):
    return wx.degree_days(_weather(spark, tables)).select("city", "datetime", "temperature_c", "hdd", "cdd")


def temperature_bands(spark, tables):
    return wx.temperature_bands(_weather(spark, tables)).select(
        "city", "datetime", "temperature_c", "temp_extreme_cold", "temp_extreme_hot", "temp_comfortable")


def heat_index(spark, tables):
    return wx.heat_index(_weather(spark, tables)).select(
        "city", "datetime", "temperature_c", "humidity_percent", "heat_index")


def wind_chill(spark, tables):
    return wx.wind_chill(_weather(spark, tables)).select(
        "city", "datetime", "temperature_c", "wind_speed_ms", "wind_chill")


def weather_bands(spark, tables):
    return wx.weather_bands(_weather(spark, tables)).select(
        "city", "datetime", "wind_calm", "wind_strong", "humidity_low", "humidity_high",
        "pressure_low", "pressure_high")


def standardize_weather(spark, tables):
    return wx.standardize_weather(_weather(spark, tables))


def weather_lags(spark, tables):
    obs = wx.standardize_weather(_weather(spark, tables)).distinct()
    out = win.weather_lags(obs)
    lags = [f"{m}_lag_{k}h" for m in win.WEATHER_MEASURES for k in (1, 24)]
    return out.select("city", "datetime", *win.WEATHER_MEASURES, *lags)


def union_batches(spark, tables):
    decoded = dec.decode_weather(read_table(spark, tables, "feed_responses"))
    return cl.union_batches(_weather(spark, tables), decoded)


# ---------------------------------------------------------------- carbon

def _carbon(spark, tables):
    return read_table(spark, tables, "carbon_intensity")


def carbon_bands(spark, tables):
    out = carb.carbon_bands(_carbon(spark, tables), ("carbon_intensity_actual", "carbon_intensity_forecast"))
    bands = [f"{c}_{b}" for c in ("carbon_intensity_actual", "carbon_intensity_forecast")
             for b in ("low", "medium", "high")]
    return out.select("datetime_from", "carbon_intensity_forecast", "carbon_intensity_actual", *bands)


def carbon_forecast_error(spark, tables):
    return carb.carbon_forecast_error(_carbon(spark, tables)).select(
        "datetime_from", "carbon_intensity_forecast", "carbon_intensity_actual",
        "carbon_forecast_error", "carbon_forecast_abs_error")


def carbon_rate_of_change(spark, tables):
    out = win.carbon_rate_of_change(_carbon(spark, tables).distinct())
    return out.select("datetime_from", "carbon_intensity_forecast", "carbon_intensity_actual",
                      "carbon_intensity_actual_rate_1h", "carbon_intensity_forecast_rate_1h")


def join_carbon(spark, tables):
    out = en.join_carbon(_series(spark, tables), _carbon(spark, tables))
    return out.select(*SERIES_ID, "carbon_intensity_forecast", "carbon_intensity_actual",
                      "carbon_intensity_index")


def attach_carbon_means(spark, tables):
    out = en.attach_means(_series(spark, tables), en.carbon_means(_carbon(spark, tables)))
    return out.select("record_id", "carbon_intensity_forecast", "carbon_intensity_actual")


# ---------------------------------------------------------------- demand cleaning

def clean_demand(spark, tables):
    return _clean(spark, tables)


def filter_date_range(spark, tables):
    return cl.filter_date_range(_demand(spark, tables), *DATE_RANGE)


def settlement_timestamp(spark, tables):
    out = cl.settlement_timestamp(_clean(spark, tables))
    return out.select("record_id", "series_id", "settlement_date", "SETTLEMENT_PERIOD", "timestamp", "utc_start")


def drop_duplicate_rows(spark, tables):
    return cl.drop_duplicate_rows(_demand(spark, tables))


def sort_chronological(spark, tables):
    out = cl.sort_chronological(_clean(spark, tables))
    return out.select("position", "record_id", "series_id", "timestamp", "fetched_at")


def latest_rows(spark, tables):
    return cl.latest_rows(_series(spark, tables), 100).select("series_id", "record_id", "timestamp", "ND", "rank")


def earliest_rows(spark, tables):
    return cl.earliest_rows(_series(spark, tables), 5).select("series_id", "record_id", "timestamp", "ND", "rank")


# ---------------------------------------------------------------- feeds

def _responses(spark, tables):
    return read_table(spark, tables, "feed_responses")


def decode_demand_pages(spark, tables):
    return dec.decode_demand_pages(_responses(spark, tables))


def decode_operational_demand(spark, tables):
    return dec.decode_operational_demand(_responses(spark, tables))


def clean_operational_demand(spark, tables):
    out = cl.clean_operational_demand(dec.decode_operational_demand(_responses(spark, tables)))
    return out.select("response_id", "settlementDate", "time", "settlementPeriod", "value",
                      "settlement_date", "timestamp", "demand_mw")


def decode_weather(spark, tables):
    return dec.decode_weather(_responses(spark, tables))


def decode_carbon(spark, tables):
    return dec.decode_carbon(_responses(spark, tables))


def ingest_feeds(spark, tables):
    return run_ingestion(_responses(spark, tables), fresh_path(spark, "ingest"))


def write_raw_partitions(spark, tables):
    root = fresh_path(spark, "raw")
    io.write_raw(_clean(spark, tables), root, "neso_energy_data")
    return io.read_raw(spark, root, "neso_energy_data", CLEAN_DEMAND)


# ---------------------------------------------------------------- joins

def _sites(spark, tables):
    return read_table(spark, tables, "series_sites")


def join_weather(spark, tables):
    out = en.join_weather(_series(spark, tables), _sites(spark, tables), _weather(spark, tables))
    return out.select(*SERIES_ID, "city", *en.WEATHER_COLUMNS)


def join_weather_aligned(spark, tables):
    out = en.join_weather_aligned(_series(spark, tables), _sites(spark, tables), _weather(spark, tables))
    return out.select(*SERIES_ID, "city", *en.WEATHER_COLUMNS, "observations")


def attach_weather_means(spark, tables):
    out = en.attach_means(_series(spark, tables), en.weather_means(_weather(spark, tables)))
    return out.select("record_id", "temperature", "humidity", "pressure", "wind_speed", "hdd", "cdd")


# ---------------------------------------------------------------- series windows

def demand_lags(spark, tables):
    return _lagged(spark, tables).select(*SERIES_ID, "ND", "demand_lag_1h", "demand_lag_24h", "demand_lag_168h")


def rolling_mean(spark, tables):
    out = win.series_window_features(_series(spark, tables), "ND", lags=(), means=(24, 168), stds=(), rate=False)
    return out.select(*SERIES_ID, "demand_ma_24h", "demand_ma_168h")


def rolling_std(spark, tables):
    out = win.series_window_features(_series(spark, tables), "ND", lags=(), means=(), stds=(24,), rate=False)
    return out.select(*SERIES_ID, "demand_std_24h")


def rate_of_change(spark, tables):
    out = win.series_window_features(_series(spark, tables), "ND", lags=(), means=(), stds=(), rate=True)
    return out.select(*SERIES_ID, "demand_rate_1h")


def ratio_to_rolling_mean(spark, tables, include_current: bool = True):
    out = win.series_window_features(_series(spark, tables), "ND", lags=(), means=(), stds=(), rate=False,
                                     ratio=True, include_current=include_current)
    return out.select(*SERIES_ID, "target_to_daily_avg")


# ---------------------------------------------------------------- statistics

def demand_quartile_flags(spark, tables, approx: bool = False):
    out = st.quartile_flags(_series(spark, tables), "ND", keys=("series_id",), approx=approx)
    return out.select("record_id", "series_id", "ND", "demand_low", "demand_high")


def approx_demand_quartile_flags(spark, tables):
    return demand_quartile_flags(spark, tables, approx=True)


def impute_median(spark, tables, approx: bool = False):
    out = st.impute_median(_series(spark, tables), list(cl.DEMAND_MEASURES), keys=("series_id",), approx=approx)
    return out.select("record_id", "series_id", *cl.DEMAND_MEASURES)


def approx_impute_median(spark, tables):
    return impute_median(spark, tables, approx=True)


def impute_mode(spark, tables):
    return st.impute_mode(_sites(spark, tables), ["city"]).select("series_id", "city")


# ---------------------------------------------------------------- reports

def prediction_summary(spark, tables):
    return rp.prediction_summary(_naive(spark, tables))


def hourly_profile(spark, tables):
    return rp.hourly_profile(_naive(spark, tables))


def regression_metrics(spark, tables):
    return rp.regression_metrics(_naive(spark, tables))


def prediction_series(spark, tables):
    return rp.prediction_series(_naive(spark, tables)).select("record_id", "series_id", "datetime", "predicted_demand")


def regional_hourly_demand(spark, tables):
    return rp.regional_hourly_demand(_series(spark, tables))


def regional_half_hour_totals(spark, tables):
    return rp.regional_half_hour_totals(_series(spark, tables))


def check_dataset_freshness(spark, tables):
    return rp.dataset_freshness(read_table(spark, tables, "object_listing"))


def dashboard_report(spark, tables, run_ts: str = RUN_TS):
    report = rp.dashboard_report(_naive(spark, tables), run_ts, "naive_previous")
    stamped, _ = io.write_report(report, fresh_path(spark, "reports"), run_ts)
    return spark.read.schema(report.schema).json(stamped)


# ---------------------------------------------------------------- models on the lag design

def _lag_split(spark, tables):
    return md.train_test_split(md.lag_design(_lagged(spark, tables)))


def train_test_split(spark, tables):
    return _lag_split(spark, tables).select(*SERIES_ID, "split")


def standard_scale(spark, tables):
    split = stage_table(_lag_split(spark, tables).select("record_id", *md.LAG_FEATURES, "split"), "lag-split")
    stats = md.scaling_stats(split.filter(F.col("split") == "train"), md.LAG_FEATURES)
    out = md.standard_scale(split, stats, md.LAG_FEATURES)
    return out.select("record_id", *[f"{f}_scaled" for f in md.LAG_FEATURES])


def _lag_design(spark, tables):
    """The lag design, stored once so that counting, fitting and scoring don't compute the lags again."""
    cols = ["record_id", "series_id", *md.LAG_FEATURES, "ND", "split"]
    return stage_table(_lag_split(spark, tables).select(*cols), "lag-design")


def _fit_predict(spark, tables, name: str):
    out = md.fit_predict(_lag_design(spark, tables), name, md.LAG_FEATURES, "ND")
    return out.select("record_id", "series_id", "predicted_demand")


def fit_random_forest(spark, tables):
    return _fit_predict(spark, tables, "random_forest")


def fit_gradient_boost(spark, tables):
    return _fit_predict(spark, tables, "gradient_boosting")


def fit_linear(spark, tables):
    design = _lag_design(spark, tables)
    model = md.model_pipeline("linear_regression", md.LAG_FEATURES, "ND").fit(design.filter(F.col("split") == "train"))
    return spark.createDataFrame(md.linear_coefficients(model, md.LAG_FEATURES), "term string, coefficient double")


def cross_validate(spark, tables):
    split = _lag_split(spark, tables)
    train = md.assign_folds(split.filter(F.col("split") == "train")).drop("_rn", "_n")
    train = md.spread_by_size(train.select("record_id", *md.LAG_FEATURES, "ND", "fold")).persist()
    try:
        rows = [(name, *md.cross_validate(train, name, md.LAG_FEATURES, "ND")) for name in md.MODEL_ORDER]
    finally:
        train.unpersist()
    return spark.createDataFrame(rows, "model_name string, cv_mae double, cv_std double")


# ---------------------------------------------------------------- feature tables

def full_feature_table(spark, tables):
    """The wide feature table (full profile), not written anywhere."""
    return build_features(_series(spark, tables), calendar=read_table(spark, tables, "holiday_calendar"),
                          sites=_sites(spark, tables), weather=_weather(spark, tables),
                          carbon=_carbon(spark, tables))


def build_feature_table(spark, tables, run_ts: str = RUN_TS):
    root = fresh_path(spark, "features")
    manifest = io.write_features(full_feature_table(spark, tables), root, run_ts)
    path = manifest.select("path").first()["path"]
    return spark.read.parquet(path)


def write_feature_snapshot(spark, tables, run_ts: str = RUN_TS):
    return io.write_features(full_feature_table(spark, tables), fresh_path(spark, "features"), run_ts)


def build_training_table(spark, tables):
    return build_training_features(_series(spark, tables), calendar=read_table(spark, tables, "holiday_calendar"),
                                   weather=_weather(spark, tables), carbon=_carbon(spark, tables))


def training_matrix(spark, tables):
    rows, features = md.training_matrix(build_training_table(spark, tables), label="target")
    return rows.select("record_id", "series_id", "timestamp", "target", *features)


# ---------------------------------------------------------------- streams

def publish_readings_stream(spark, tables):
    base = fresh_path(spark, "readings")
    for _ in range(2):
        pub.publish_readings(spark, tables, DEMAND_RECORDS, f"{base}/sink", f"{base}/checkpoint",
                             files="demand_records.parquet")
    return pub.read_messages(spark, f"{base}/sink")


def publish_features_stream(spark, tables):
    base = fresh_path(spark, "features-stream")
    features = full_feature_table(spark, tables)
    pub.publish_features(spark, features, f"{base}/staging", f"{base}/sink", f"{base}/checkpoint")
    return pub.read_messages(spark, f"{base}/sink")


def stream_ingest_responses(spark, tables):
    base = fresh_path(spark, "stream-ingest")
    for _ in range(2):
        sin.stream_ingest(spark, tables, f"{base}/neso_energy_data", f"{base}/checkpoint",
                          files="feed_responses.parquet")
    return sin.read_stream_output(spark, f"{base}/neso_energy_data")


# ---------------------------------------------------------------- the current demand table and analyses

def maintain_current_demand(spark, tables):
    """Load the records that landed up to the last week, merge those of the last week, and read the table."""
    root, landed = fresh_path(spark, "current-demand"), _demand(spark, tables)
    last_week = F.timestamp_add("DAY", F.lit(-7), landed.agg(F.max("fetched_at")).scalar())
    for batch in (landed.filter(F.col("fetched_at") <= last_week), landed.filter(F.col("fetched_at") > last_week)):
        update_current_demand(batch, root)
    return read_current_demand(spark, root).select(
        "series_id", "settlement_date", "SETTLEMENT_PERIOD", "record_id", "region", "ND", "TSD", "ENGLAND_WALES_DEMAND",
        "fetched_at", "first_fetched_at", "revisions")


def regional_emissions(spark, tables):
    return an.regional_emissions(current_rows(_clean(spark, tables)), _carbon(spark, tables))


def heating_sensitivity(spark, tables):
    return an.heating_sensitivity(current_rows(_clean(spark, tables)), _sites(spark, tables), _weather(spark, tables))


def demand_gaps(spark, tables):
    periods = _clean(spark, tables).select("series_id", "settlement_date", "SETTLEMENT_PERIOD", "timestamp")
    return an.demand_gaps(cl.series_rows(periods, rows=periods.count()))


def fill_training_features(spark, tables):
    return an.fill_training_features(_series(spark, tables))[0]


def feature_drift(spark, tables):
    out = an.feature_drift(_series(spark, tables), read_table(spark, tables, "holiday_calendar"))
    return out.select("series_id", "week_start", "feature", "value_count", "mean", "std", "training_mean", "training_std", "drifted")


def build_operational_features(spark, tables):
    table = cl.clean_operational_demand(dec.decode_operational_demand(_responses(spark, tables)))
    out = an.features_of_one_series(table, read_table(spark, tables, "holiday_calendar"))
    return out.select("datetime", "target", "hour", "day_of_week", "month", "day_of_year", "is_holiday", "target_lag_1h",
                      "target_lag_24h", "target_lag_168h", "target_ma_24h", "target_ma_168h")


def backtest_forecast(spark, tables):
    cases = hz.backtest_cases(_series(spark, tables), read_table(spark, tables, "holiday_calendar"))
    return hz.error_by_step(cases)


def complete_demand_series(spark, tables):
    return qu.complete_series(current_rows(_clean(spark, tables)))


def build_point_in_time_features(spark, tables):
    return qu.point_in_time_features(_clean(spark, tables))


def flag_demand_anomalies(spark, tables):
    return qu.demand_anomalies(current_rows(_clean(spark, tables)))


def site_capacity_report(spark, tables):
    return qu.site_capacity(current_rows(_clean(spark, tables)), _sites(spark, tables))


def segment_load_profiles(spark, tables):
    return segment_profiles(load_profiles(current_rows(_clean(spark, tables))))
