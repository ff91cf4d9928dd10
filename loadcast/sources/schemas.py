"""Declared schemas of the landed tables, so reads never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
TS, NTZ, DATE = T.TimestampType(), T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DEMAND_RECORDS = _schema(
    ("record_id", L), ("series_id", S), ("region", S), ("SETTLEMENT_DATE", S),
    ("SETTLEMENT_PERIOD", S), ("ND", S), ("TSD", S), ("ENGLAND_WALES_DEMAND", S),
    ("EMBEDDED_WIND_GENERATION", S), ("EMBEDDED_SOLAR_GENERATION", S), ("fetched_at", NTZ))

FEED_RESPONSES = _schema(
    ("response_id", L), ("source", S), ("fetched_at", NTZ), ("city", S),
    ("http_status", I), ("body", S))

WEATHER_OBS = _schema(
    ("datetime", NTZ), ("city", S), ("latitude", D), ("longitude", D),
    ("temperature_c", D), ("humidity_percent", D), ("pressure_hpa", D),
    ("wind_speed_ms", D), ("wind_direction_deg", D), ("cloud_cover_percent", D),
    ("weather_description", S), ("visibility_m", D))

CARBON_INTENSITY = _schema(
    ("datetime_from", TS), ("datetime_to", TS), ("carbon_intensity_forecast", D),
    ("carbon_intensity_actual", D), ("carbon_intensity_index", S))

SERIES_SITES = _schema(
    ("series_id", S), ("region", S), ("city", S), ("latitude", D), ("longitude", D),
    ("site_kind", S), ("connected_on", DATE), ("capacity_mw", D))

HOLIDAY_CALENDAR = _schema(("holiday_date", DATE), ("holiday_name", S), ("division", S))

WHAT_IF_CASES = _schema(
    ("scenario_id", L), ("scenario_name", S), ("hour", I), ("day_of_week", I), ("month", I),
    ("is_weekend", I), ("is_holiday", I), ("temperature", D), ("humidity", D),
    ("pressure", D), ("wind_speed", D))

OBJECT_LISTING = _schema(("path", S), ("bucket", S), ("length", L), ("modificationTime", NTZ))

TABLES = {
    "demand_records": DEMAND_RECORDS,
    "feed_responses": FEED_RESPONSES,
    "weather_obs": WEATHER_OBS,
    "carbon_intensity": CARBON_INTENSITY,
    "series_sites": SERIES_SITES,
    "holiday_calendar": HOLIDAY_CALENDAR,
    "what_if_cases": WHAT_IF_CASES,
    "object_listing": OBJECT_LISTING,
}

# Typed demand rows as the raw zone stores them.
CLEAN_DEMAND = _schema(
    ("record_id", L), ("series_id", S), ("region", S), ("settlement_date", DATE),
    ("SETTLEMENT_PERIOD", I), ("ND", D), ("TSD", D), ("ENGLAND_WALES_DEMAND", D),
    ("EMBEDDED_WIND_GENERATION", S), ("EMBEDDED_SOLAR_GENERATION", S), ("fetched_at", NTZ),
    ("timestamp", NTZ))
