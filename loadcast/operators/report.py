"""Prediction summaries, accuracy metrics, regional demand and storage freshness.

Every report is a grouped aggregate with partial (map-side) aggregation, so
a hot series or region only adds rows to a partial buffer, never a task's
worth of rows to one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.operators.clean import SERIES_DAY, SERIES_KEYS
from loadcast.session import stage_table

DISPLAY_TIME = "yyyy-MM-dd HH:mm:ss"


def naive_predictions(lagged: DataFrame, lag_col: str = "demand_lag_1h",
                      actual_col: str = "ND") -> DataFrame:
    """The persistence forecast: predict each row's demand as the previous row's."""
    return (lagged.withColumns({"predicted_demand": F.col(lag_col), "actual": F.col(actual_col)})
            .filter(F.col("predicted_demand").isNotNull()))


def prediction_summary(pred: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Count, mean, min, max and sample deviation of predicted_demand per key."""
    p = F.col("predicted_demand")
    return pred.groupBy(*keys).agg(
        F.count(p).alias("total_predictions"),
        F.avg(p).alias("mean_predicted_demand"),
        F.min(p).alias("min_predicted_demand"),
        F.max(p).alias("max_predicted_demand"),
        F.stddev_samp(p).alias("std_predicted_demand"))


def hourly_profile(pred: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                   time_col: str = "timestamp") -> DataFrame:
    """Mean prediction and row count per key and hour of day."""
    return (pred.withColumn("hour", F.hour(F.col(time_col)))
            .groupBy(*keys, "hour")
            .agg(F.avg("predicted_demand").alias("average_demand"),
                 F.count(F.lit(1)).alias("predictions")))


def regression_metrics(pred: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                       label: str = "actual", prediction: str = "predicted_demand") -> DataFrame:
    """n, MAE, RMSE and R^2 = 1 - SSres/SStot over rows with both values present.

    With a constant label (SStot = 0) R^2 is 1 for a perfect fit, else 0.
    """
    rows = pred.filter(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    e = F.col(label) - F.col(prediction)
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("_mse"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(F.col(label)) * F.count(F.lit(1))).alias("_sst"))
    r2 = (F.when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, 1.0).otherwise(0.0))
          .otherwise(F.lit(1.0) - F.col("_sse") / F.col("_sst")))
    return agg.select(*keys, "n", "mae", F.sqrt("_mse").alias("rmse"), r2.alias("r2"))


def prediction_series(pred: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Display pairs: time written yyyy-MM-dd HH:mm:ss and the prediction."""
    return pred.withColumn("datetime", F.date_format(F.col(time_col), DISPLAY_TIME))


def regional_hourly_demand(series: DataFrame, value: str = "ND") -> DataFrame:
    """Mean demand, rows and distinct series per grid area and hour of day."""
    rows = series.filter(F.col(value).isNotNull()).withColumn("hour", F.hour("timestamp"))
    return rows.groupBy("region", "hour").agg(
        F.avg(value).alias("mean_demand"),
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("series_id").alias("series"))


def latest_revision(series: DataFrame, value: str = "ND") -> DataFrame:
    """Per (series_id, timestamp) the last row in series order, as a partial aggregate.

    Series rows lie together by series and date, so grouping by the date too needs no further shuffle.
    """
    pick = F.max_by(F.struct("region", value), F.struct("fetched_at", "record_id"))
    day = [SERIES_DAY] if SERIES_DAY in series.columns else []
    return (series.groupBy("series_id", *day, "timestamp").agg(pick.alias("_last"))
            .select("series_id", "timestamp", "_last.region", F.col(f"_last.{value}").alias(value)))


def regional_half_hour_totals(series: DataFrame, value: str = "ND") -> DataFrame:
    """Sum of each series' latest demand per grid area and settlement half hour."""
    latest = latest_revision(series, value).filter(F.col(value).isNotNull())
    return latest.groupBy("region", "timestamp").agg(
        F.sum(value).alias("total_demand"), F.count(F.lit(1)).alias("series"))


def dataset_freshness(listing: DataFrame, days: int = 7, as_of=None) -> DataFrame:
    """Objects, MiB and recently changed objects per (bucket, dataset).

    ``as_of`` defaults to the newest modification time in the listing; an
    object is recent when modified strictly after ``as_of - days``.
    """
    ref = listing.agg(F.max("modificationTime")).scalar() if as_of is None else F.lit(as_of)
    cutoff = F.timestamp_add("DAY", F.lit(-days), ref)
    rows = listing.withColumn("dataset", F.substring_index(F.col("path"), "/", 1))
    out = rows.groupBy("bucket", "dataset").agg(
        F.count(F.lit(1)).alias("objects"),
        (F.sum("length") / F.lit(1048576.0)).alias("size_mib"),
        F.count_if(F.col("modificationTime") > cutoff).alias("recent_objects"))
    return out.withColumn("is_fresh", F.col("recent_objects") > 0)


def dashboard_report(pred: DataFrame, run_ts: str, model_name: str,
                     keys: Sequence[str] = SERIES_KEYS, time_col: str = "timestamp") -> DataFrame:
    """One report row per key: summary, time series, hourly pattern and accuracy.

    ``time_series`` holds every prediction of the key in series order, so its
    size grows with the key's rows; feed the report the scoring batch (the
    latest rows) to keep it bounded. The four parts read the predictions from one stored table.
    """
    keys = list(keys)
    read = dict.fromkeys([*keys, time_col, "fetched_at", "record_id", "predicted_demand", "actual"])
    pred = stage_table(pred.select(*read), "report-predictions")
    summary = prediction_summary(pred, keys).select(
        *keys, "total_predictions",
        F.struct("mean_predicted_demand", "min_predicted_demand", "max_predicted_demand",
                 "std_predicted_demand").alias("prediction_summary"))
    entry = F.struct(F.col(time_col).alias("t"), F.col("fetched_at").alias("f"),
                     F.col("record_id").alias("r"), "predicted_demand")
    series = pred.groupBy(*keys).agg(F.transform(F.sort_array(F.collect_list(entry)), lambda x: F.struct(
        F.date_format(x["t"], DISPLAY_TIME).alias("datetime"), x["predicted_demand"].alias("predicted_demand"))).alias("time_series"))
    hourly = hourly_profile(pred, keys, time_col).groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("hour", "average_demand"))).alias("_h"))
    hourly = hourly.select(*keys, F.struct(
        F.transform("_h", lambda x: x["hour"]).alias("hours"),
        F.transform("_h", lambda x: x["average_demand"]).alias("average_demand")).alias("hourly_patterns"))
    metrics = regression_metrics(pred, keys).select(
        *keys, F.struct("mae", "rmse", "r2", F.lit(model_name).alias("model_name")).alias("model_performance"))
    out = (summary.join(series, keys, "left").join(hourly, keys, "left").join(metrics, keys, "left"))
    return out.select(*keys, F.lit(run_ts).alias("timestamp"), "total_predictions", "prediction_summary",
                      "time_series", "hourly_patterns", "model_performance")
