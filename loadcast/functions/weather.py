"""Weather measures: name standardisation, degree days, comfort and band flags.

Formulas are the simple forms the demand models were trained with; the heat
index in particular is not the meteorological one. A null input gives a null
measure and a 0 flag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.functions.parse import flag

# Feature name <- landed aliases, in order of preference.
WEATHER_ALIASES = {
    "temperature": ("temperature_c", "temp", "Temperature"),
    "humidity": ("humidity_percent", "Humidity"),
    "pressure": ("pressure_hpa", "Pressure"),
    "wind_speed": ("wind_speed_ms", "WindSpeed"),
}


def standardize_weather(df: DataFrame, keep_existing: bool = True) -> DataFrame:
    """Rename landed measures to temperature, humidity, pressure and wind_speed.

    With ``keep_existing`` (the full profile) a column already carrying the
    feature name wins; otherwise the first present alias replaces it. The
    alias column is replaced in place, so column order is kept.
    """
    present = set(df.columns)
    renames: dict[str, str] = {}
    drops: list[str] = []
    for target, aliases in WEATHER_ALIASES.items():
        source = next((a for a in aliases if a in present), None)
        if source is None:
            continue
        if target in present:
            if keep_existing:
                continue
            drops.append(target)
        renames[source] = target
    out = df.drop(*drops) if drops else df
    return out.withColumnsRenamed(renames) if renames else out


def degree_day_columns(t: Column, heat_base: float = 18.0, cool_base: float = 22.0) -> dict[str, Column]:
    return {
        "hdd": F.when(t.isNotNull(), F.greatest(F.lit(heat_base) - t, F.lit(0.0))),
        "cdd": F.when(t.isNotNull(), F.greatest(t - F.lit(cool_base), F.lit(0.0))),
    }


def degree_days(df: DataFrame, temp: str = "temperature_c",
                heat_base: float = 18.0, cool_base: float = 22.0) -> DataFrame:
    """hdd = max(heat_base - t, 0), cdd = max(t - cool_base, 0); null stays null."""
    return df.withColumns(degree_day_columns(F.col(temp), heat_base, cool_base))


def temperature_bands(df: DataFrame, temp: str = "temperature_c") -> DataFrame:
    """temp_extreme_cold (< 0), temp_extreme_hot (> 30), temp_comfortable (18-22)."""
    t = F.col(temp)
    return df.withColumns({
        "temp_extreme_cold": flag(t < 0),
        "temp_extreme_hot": flag(t > 30),
        "temp_comfortable": flag(t.between(18, 22)),
    })


def heat_index(df: DataFrame, temp: str = "temperature_c",
               humidity: str = "humidity_percent") -> DataFrame:
    """t + 0.5 * (h - 50) / 100 * t."""
    t, h = F.col(temp), F.col(humidity)
    return df.withColumn("heat_index", t + F.lit(0.5) * (h - F.lit(50)) / F.lit(100) * t)


def wind_chill(df: DataFrame, temp: str = "temperature_c", wind: str = "wind_speed_ms") -> DataFrame:
    """t - 0.5 * w below 10 degrees, otherwise t."""
    t, w = F.col(temp), F.col(wind)
    return df.withColumn("wind_chill", F.when(t < 10, t - F.lit(0.5) * w).otherwise(t))


def weather_bands(df: DataFrame, wind: str = "wind_speed_ms", humidity: str = "humidity_percent",
                  pressure: str = "pressure_hpa") -> DataFrame:
    """Strict bands: calm < 2, strong > 15 m/s; humidity < 30, > 80 %; pressure < 1000, > 1020 hPa."""
    w, h, p = F.col(wind), F.col(humidity), F.col(pressure)
    return df.withColumns({
        "wind_calm": flag(w < 2),
        "wind_strong": flag(w > 15),
        "humidity_low": flag(h < 30),
        "humidity_high": flag(h > 80),
        "pressure_low": flag(p < 1000),
        "pressure_high": flag(p > 1020),
    })
