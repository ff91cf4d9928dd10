"""Calendar features of a naive timestamp: parts, cyclical pairs and 0/1 flags.

Every function adds columns with one ``withColumns`` call so a chain of them
stays inside one whole-stage-codegen span. Day of week counts Monday as 0.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.functions.parse import as_col, flag

# Periods of the cyclical encodings: hour of day, day of week, month, day of year.
CYCLE_PERIODS = {"hour": 24.0, "dow": 7.0, "month": 12.0, "doy": 365.25}


def day_of_week(ts: str | Column) -> Column:
    """Monday 0 ... Sunday 6."""
    return F.weekday(as_col(ts))


def calendar_parts(df: DataFrame, time_col: str = "datetime") -> DataFrame:
    """year, month, day, hour, day_of_week, day_of_year, ISO week_of_year, quarter."""
    t = F.col(time_col)
    return df.withColumns({
        "year": F.year(t),
        "month": F.month(t),
        "day": F.dayofmonth(t),
        "hour": F.hour(t),
        "day_of_week": day_of_week(t),
        "day_of_year": F.dayofyear(t),
        "week_of_year": F.weekofyear(t),
        "quarter": F.quarter(t),
    })


def _cycle(value: Column, period: float) -> tuple[Column, Column]:
    angle = F.lit(2.0 * math.pi) * value / F.lit(period)
    return F.sin(angle), F.cos(angle)


def cyclical_encoding(df: DataFrame, time_col: str = "datetime",
                      parts: tuple[str, ...] = ("hour", "dow", "month", "doy")) -> DataFrame:
    """<x>_sin, <x>_cos of 2*pi*v/P for hour (24), dow (7), month (12), doy (365.25)."""
    t = F.col(time_col)
    values = {"hour": F.hour(t), "dow": day_of_week(t), "month": F.month(t),
              "doy": F.dayofyear(t)}
    cols: dict[str, Column] = {}
    for part in parts:
        s, c = _cycle(values[part], CYCLE_PERIODS[part])
        cols[f"{part}_sin"], cols[f"{part}_cos"] = s, c
    return df.withColumns(cols)


def weekend_flag(dow: Column) -> Column:
    return flag(dow.isin(5, 6))


def day_flags(df: DataFrame, time_col: str = "datetime") -> DataFrame:
    """is_weekend (Sat, Sun), is_monday, is_friday."""
    dow = day_of_week(F.col(time_col))
    return df.withColumns({
        "is_weekend": weekend_flag(dow),
        "is_monday": flag(dow == 0),
        "is_friday": flag(dow == 4),
    })


def hour_flags(hour: Column, weekend: Column) -> dict[str, Column]:
    """Business hours, morning and evening peaks and night; bounds inclusive."""
    return {
        "is_business_hours": flag(hour.between(9, 17) & (weekend == 0)),
        "is_peak_morning": flag(hour.between(7, 9)),
        "is_peak_evening": flag(hour.between(17, 20)),
        "is_night": flag((hour >= 22) | (hour <= 6)),
    }


def time_of_day_flags(df: DataFrame, time_col: str = "datetime") -> DataFrame:
    """is_business_hours (9-17, weekdays, holidays ignored), peaks and night."""
    t = F.col(time_col)
    return df.withColumns(hour_flags(F.hour(t), weekend_flag(day_of_week(t))))


def season_columns(month: Column) -> dict[str, Column]:
    return {
        "is_winter": flag(month.isin(12, 1, 2)),
        "is_spring": flag(month.isin(3, 4, 5)),
        "is_summer": flag(month.isin(6, 7, 8)),
        "is_autumn": flag(month.isin(9, 10, 11)),
    }


def season_flags(df: DataFrame, time_col: str = "datetime") -> DataFrame:
    """Meteorological seasons: winter Dec-Feb, spring Mar-May, summer Jun-Aug, autumn Sep-Nov."""
    return df.withColumns(season_columns(F.month(F.col(time_col))))
