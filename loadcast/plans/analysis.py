"""Analyses over cleaned demand: gaps, emissions, heating, drift of features, and features of unusual tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.functions import calendar as cal
from loadcast.operators.clean import resolve_demand, resolve_time, settlement_timestamp, synthesize_time
from loadcast.operators.enrich import holiday_flag
from loadcast.operators.models import fill_features, train_test_split
from loadcast.operators.numbering import ROW_COUNT, ROW_NUMBER
from loadcast.operators.stats import exact_percentiles
from loadcast.operators.windows import series_window_features
from loadcast.plans.features import PAST_FEATURES, TRAINING_CALENDAR, past_features, training_calendar
from loadcast.session import stage_table

HALF_HOUR = 1800


def demand_gaps(series: DataFrame) -> DataFrame:
    """Runs of missing settlement periods of each series: first and last missing start, and their number.

    Periods are compared as true instants, so clock changes make no gaps. What lies before a series' first or after its last record is not missing.
    Each day's starts are gathered into one row, so only one row a day is set in order within its series.
    """
    starts = settlement_timestamp(series).select("series_id", F.unix_seconds("utc_start").alias("at")).dropna()
    days = starts.groupBy("series_id", F.floor(F.col("at") / 86_400).alias("day")).agg(F.array_sort(F.collect_set("at")).alias("starts"))
    earlier = F.lag(F.array_max("starts")).over(Window.partitionBy("series_id").orderBy("day"))
    pairs = F.transform("starts", lambda at, i: F.struct(at.alias("at"), (F.coalesce(F.get("starts", i - 1), "earlier") + HALF_HOUR).alias("first")))
    gaps = days.withColumn("earlier", earlier).select("series_id", F.inline(F.filter(pairs, lambda pair: pair["at"] > pair["first"])))
    return gaps.select(
        "series_id", F.timestamp_seconds("first").alias("gap_start"), F.timestamp_seconds(F.col("at") - HALF_HOUR).alias("gap_end"),
        F.floor((F.col("at") - F.col("first") + HALF_HOUR - 1) / HALF_HOUR).alias("periods_missing"))


def regional_emissions(current: DataFrame, carbon: DataFrame) -> DataFrame:
    """Daily energy of each region, the part of it with a known carbon intensity, and the emissions of that part.

    ``current`` has one row per series and settlement period. An interval's intensity is the mean of its known actual values,
    else of its forecasts; repeated rows count once.
    """
    intensity = carbon.distinct().groupBy(F.col("datetime_from").alias("utc_start")).agg(
        F.coalesce(F.avg("carbon_intensity_actual"), F.avg("carbon_intensity_forecast")).alias("intensity"))
    energy = F.col("ND") * 0.5
    return (settlement_timestamp(current.filter(F.col("ND").isNotNull())).join(intensity, "utc_start", "left")
            .groupBy("region", "settlement_date")
            .agg(F.sum(energy).alias("energy_mwh"), F.coalesce(F.sum(F.when(F.col("intensity").isNotNull(), energy)), F.lit(0.0)).alias("covered_mwh"),
                 F.sum(energy * F.col("intensity") / 1000).alias("emissions_t")))


def heating_sensitivity(current: DataFrame, sites: DataFrame, weather: DataFrame, base: float = 18.0) -> DataFrame:
    """A line through each series' daily mean demand over the heating degrees of its site's city.

    A day's temperature is the median of its observations, so that single wrong readings hardly matter. The line comes from sums that
    Spark merges, so a series may lie in any number of tasks. It is null where all days have the same heating degrees.
    """
    temperature = (weather.distinct().filter(F.col("temperature_c").isNotNull())
                   .groupBy("city", F.to_date("datetime").alias("settlement_date")).agg(F.median("temperature_c").alias("temperature")))
    degrees = temperature.select("city", "settlement_date", F.greatest(base - F.col("temperature"), F.lit(0.0)).alias("hdd"))
    days = (current.filter(F.col("ND").isNotNull()).groupBy("series_id", "settlement_date").agg(F.avg("ND").alias("demand"))
            .join(sites.select("series_id", "city"), "series_id").join(degrees, ["city", "settlement_date"]))
    varied, moved = (F.min(c) < F.max(c) for c in ("hdd", "demand"))
    return days.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("days"), F.when(varied, F.regr_intercept("demand", "hdd")).alias("base_mw"),
        F.when(varied, F.regr_slope("demand", "hdd")).alias("mw_per_degree"), F.when(varied & moved, F.regr_r2("demand", "hdd")).alias("r2"))


def split_past_features(series: DataFrame) -> DataFrame:
    """Series rows with known demand, their past features and whether they are among the latest fifth of their series (``split``)."""
    return train_test_split(past_features(series).filter(F.col("ND").isNotNull())).drop(ROW_NUMBER, ROW_COUNT)


def fill_training_features(series: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``split_past_features`` without missing features, and the training medians that fill them."""
    rows = stage_table(split_past_features(series).select("record_id", "series_id", "split", *PAST_FEATURES), "past-features")
    medians = exact_percentiles(rows.filter("split = 'train'"), [], PAST_FEATURES, {"median": 0.5}, continuous=True)
    medians = stage_table(medians.withColumnRenamed("_col", "feature"), "training-medians")
    return fill_features(rows, {row.feature: row["median"] for row in medians.collect()}), medians


def feature_drift(series: DataFrame, calendar: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Mean and deviation of each model feature per series and week, against the series' training rows.

    A feature has ``drifted`` if its weekly mean lies more than ``threshold`` training deviations from the training mean.
    """
    features = [*TRAINING_CALENDAR, *PAST_FEATURES]
    dated = training_calendar(past_features(series), "timestamp", calendar)
    rows = stage_table(dated.select("record_id", "series_id", "timestamp", "fetched_at", "ND", *features), "drift-features")
    train = train_test_split(rows.filter(F.col("ND").isNotNull())).filter("split = 'train'")

    def moments(df: DataFrame, *keys: str) -> DataFrame:
        sums = df.groupBy(*keys).agg(*[F.struct(F.lit(f).alias("feature"), F.count(f).alias("value_count"), F.avg(f).alias("mean"),
                                                F.stddev_samp(f).alias("std")).alias(f) for f in features])
        return sums.select(*keys, F.inline(F.array(*features)))

    weekly = moments(rows.withColumn("week_start", F.to_date(F.date_trunc("week", "timestamp"))), "series_id", "week_start")
    training = moments(train, "series_id").select("series_id", "feature", F.col("mean").alias("training_mean"), F.col("std").alias("training_std"))
    moved = F.abs(F.col("mean") - F.col("training_mean")) > threshold * F.col("training_std") + 1e-9
    return weekly.join(training, ["series_id", "feature"], "left").withColumn("drifted", moved)


def timeless_features(demand: DataFrame, weather: DataFrame, carbon: DataFrame, weather_order: list[str]) -> DataFrame:
    """Features of demand rows without any time: hourly times in order of ``record_id``, and the same weather and carbon for all.

    ``weather`` gives its first record in ``weather_order`` (nulls first), ``carbon`` the means of its known intensities.
    """
    first = weather.agg(F.min(F.struct(*weather_order)).alias("first")).select("first.*")
    timed = synthesize_time(demand, "record_id")
    lagged = series_window_features(timed, "demand", lags=(1,), means=(), stds=(), rate=False, order=[F.col("datetime").asc()],
                                    buckets=[("day", F.to_date("datetime"), F.col("day").asc())])
    constants = {name: first.select(source).scalar() for name, source in (
        ("temperature", "temperature_c"), ("humidity", "humidity_percent"), ("pressure", "pressure_hpa"), ("wind_speed", "wind_speed_ms"))}
    constants |= {c: carbon.agg(F.avg(c)).scalar() for c in ("carbon_intensity_forecast", "carbon_intensity_actual")}
    return lagged.withColumns({"hour": F.hour("datetime"), "day_of_week": cal.day_of_week("datetime"), **constants})


def features_of_one_series(table: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calendar and demand features of a table that holds one series, whatever its time and demand columns are called."""
    rows = resolve_demand(resolve_time(table)).select("datetime", "target").filter(F.col("datetime").isNotNull()).distinct()
    windows = series_window_features(
        rows, "target", prefix="target", stds=(), rate=False, keys=(), order=[F.col("datetime").asc(), F.col("target").asc_nulls_first()],
        buckets=[("day", F.to_date("datetime"), F.col("day").asc())])
    return holiday_flag(cal.calendar_parts(windows.drop("day")), calendar, time_col="datetime")
