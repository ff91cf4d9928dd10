"""Attaching weather, carbon and holiday context to series rows.

Joins are plain equi-joins; the planner and adaptive execution pick broadcast
or sort-merge from sizes measured at run time, and split skewed partitions.
Only inputs whose size is bounded by construction are hinted for broadcast: a
one-row aggregate, or the holiday dates of one division. Overall means are
attached as scalar subqueries, evaluated once, never as a cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.functions.parse import floor_half_hour, flag, utc_wall_clock
from loadcast.functions.weather import degree_day_columns

WEATHER_COLUMNS = ("temperature_c", "humidity_percent", "pressure_hpa", "wind_speed_ms")


def site_city(series: DataFrame, sites: DataFrame) -> DataFrame:
    """Series rows with the weather city of their site (null without a site)."""
    return series.join(sites.select("series_id", "city"), "series_id", "left")


def join_weather(series: DataFrame, sites: DataFrame, weather: DataFrame,
                 time_col: str = "timestamp",
                 columns: Sequence[str] = WEATHER_COLUMNS) -> DataFrame:
    """Left join to observations of the site's city at exactly the settlement time.

    Every matching observation gives a row; null cities never match.
    """
    obs = weather.select(F.col("city").alias("_wcity"), F.col("datetime").alias("_wtime"), *columns)
    rows = site_city(series, sites)
    cond = (rows["city"] == obs["_wcity"]) & (rows[time_col] == obs["_wtime"])
    return rows.join(obs, cond, "left").drop("_wcity", "_wtime")


def half_hour_weather(weather: DataFrame, columns: Sequence[str] = WEATHER_COLUMNS) -> DataFrame:
    """Distinct observations averaged per (city, half-hour slot), with a row count."""
    obs = weather.distinct().withColumn("slot", floor_half_hour("datetime"))
    return obs.groupBy("city", "slot").agg(*[F.avg(c).alias(c) for c in columns],
                                           F.count(F.lit(1)).alias("observations"))


def join_weather_aligned(series: DataFrame, sites: DataFrame, weather: DataFrame,
                         time_col: str = "timestamp",
                         columns: Sequence[str] = WEATHER_COLUMNS) -> DataFrame:
    """One row per series row with its city's mean weather over that half hour."""
    agg = half_hour_weather(weather, columns).withColumnsRenamed({"city": "_wcity", "slot": "_slot"})
    rows = site_city(series, sites)
    cond = (rows["city"] == agg["_wcity"]) & (rows[time_col] == agg["_slot"])
    out = rows.join(agg, cond, "left").drop("_wcity", "_slot")
    return out.withColumn("observations", F.coalesce(F.col("observations"), F.lit(0)))


CARBON_COLUMNS = ("carbon_intensity_forecast", "carbon_intensity_actual", "carbon_intensity_index")


def join_carbon(series: DataFrame, carbon: DataFrame, time_col: str = "timestamp",
                right_time: str = "datetime_from",
                columns: Sequence[str] = CARBON_COLUMNS) -> DataFrame:
    """Left join to distinct carbon intervals starting at the settlement time (UTC wall clock)."""
    right = carbon.distinct().select(utc_wall_clock(right_time).alias("_ctime"), *columns)
    out = series.join(right, series[time_col] == right["_ctime"], "left")
    return out.drop("_ctime")


def carbon_means(carbon: DataFrame,
                 columns: Sequence[str] = ("carbon_intensity_forecast", "carbon_intensity_actual")) -> DataFrame:
    """A one-row table of the null-skipping means over distinct carbon rows."""
    return carbon.distinct().agg(*[F.avg(c).alias(c) for c in columns])


def weather_means(weather: DataFrame, temp: str = "temperature_c",
                  names: dict[str, str] | None = None) -> DataFrame:
    """A one-row table of mean measures and mean per-row degree days over distinct rows."""
    names = names or {"temperature": "temperature_c", "humidity": "humidity_percent",
                      "pressure": "pressure_hpa", "wind_speed": "wind_speed_ms"}
    obs = weather.distinct().withColumns(degree_day_columns(F.col(temp)))
    return obs.agg(*[F.avg(src).alias(out) for out, src in names.items()],
                   F.avg("hdd").alias("hdd"), F.avg("cdd").alias("cdd"))


def attach_means(df: DataFrame, means: DataFrame) -> DataFrame:
    """Give every row the columns of a one-row table, as constants."""
    return df.withColumns({c: means.select(c).scalar() for c in means.columns})


def attach_first_record(df: DataFrame, other: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Copy the first row of ``other`` (in ``order_by``) onto every row, for columns ``df`` lacks."""
    new_cols = [c for c in other.columns if c not in df.columns]
    if not new_cols:
        return df
    first = other.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(1)
    packed = first.select(F.struct(*new_cols).alias("_first")).scalar()
    return df.withColumn("_first", packed).select(*df.columns, *[F.col(f"_first.{c}").alias(c) for c in new_cols])


def holiday_flag(df: DataFrame, calendar: DataFrame, division: str = "england-and-wales",
                 date_col: str | None = None, time_col: str = "timestamp") -> DataFrame:
    """``is_holiday`` = the row's calendar date is a holiday of ``division``.

    The dates of one division are few (about ten a year), so they are
    broadcast; duplicates in the calendar never multiply rows.
    """
    dates = (calendar.filter(F.col("division") == division)
             .select(F.col("holiday_date").alias("_hdate")).distinct()
             .withColumn("_hol", F.lit(1)))
    day = F.col(date_col) if date_col else F.to_date(F.col(time_col))
    out = df.join(F.broadcast(dates), day == F.col("_hdate"), "left")
    return out.withColumn("is_holiday", flag(F.col("_hol") == 1)).drop("_hdate", "_hol")
