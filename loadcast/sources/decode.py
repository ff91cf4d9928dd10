"""Decoders for landed HTTP responses of the four feeds.

A landed response is a row ``(response_id, source, fetched_at, city,
http_status, body)``. Only status-200 bodies that parse as a complete JSON
object are decoded; error pages and bodies cut off mid-JSON give no rows.
Leaves are read as text first (a JSON number gives its JSON text), then typed
with the strict parsers, so one odd leaf never voids a whole response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.functions.parse import as_col, utc_minute_instant

DEMAND_FIELDS = ("SETTLEMENT_DATE", "SETTLEMENT_PERIOD", "ND", "TSD", "ENGLAND_WALES_DEMAND",
                 "EMBEDDED_WIND_GENERATION", "EMBEDDED_SOLAR_GENERATION")
OPERATIONAL_FIELDS = ("settlementDate", "time", "settlementPeriod", "value")


def _text_struct(fields) -> str:
    return "struct<" + ", ".join(f"`{f}`: string" for f in fields) + ">"


DEMAND_BODY = f"struct<result: struct<records: array<{_text_struct(('_id',) + DEMAND_FIELDS)}>>>"
OPERATIONAL_BODY = f"struct<data: array<{_text_struct(OPERATIONAL_FIELDS)}>>"
WEATHER_BODY = ("struct<coord: struct<lat: string, lon: string>, "
                "main: struct<temp: string, humidity: string, pressure: string>, "
                "wind: struct<speed: string, deg: string>, clouds: struct<all: string>, "
                "weather: array<struct<description: string>>, visibility: string>")
CARBON_BODY = ("struct<data: array<struct<`from`: string, `to`: string, "
               "intensity: struct<forecast: string, actual: string, index: string>>>>")
# A number, after any signs and quoted texts that follow the number before it.
NUMBER_OUTSIDE_TEXT = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def parses_as_object(body: str | Column) -> Column:
    """True when the text is one complete JSON object."""
    alone = F.json_array_length(F.concat(F.lit("["), as_col(body), F.lit("]"))) == 1
    return F.json_object_keys(as_col(body)).isNotNull() & F.coalesce(alone, F.lit(False))


def numbers_as_text(body: str | Column) -> Column:
    """JSON text with its numbers in quotes, so that they are read digit by digit as the feed wrote them."""
    return F.regexp_replace(as_col(body), NUMBER_OUTSIDE_TEXT, '$1"$2"')


def landed(responses: DataFrame, source: str) -> DataFrame:
    """Status-200 responses of one source whose body is a complete JSON object."""
    return responses.filter((F.col("source") == source) & (F.col("http_status") == 200)
                            & parses_as_object("body"))


def integral_long(text: Column) -> Column:
    """The integer a number's text spells (``12`` or ``12.0``), else null."""
    whole = F.regexp_extract(text, r"^([+-]?[0-9]+)(\.0*)?\z", 1)
    return F.when(text.rlike(r"^[+-]?[0-9]+(\.0*)?\z"), whole.try_cast("bigint"))


def decode_demand_pages(responses: DataFrame, source: str = "neso_demand") -> DataFrame:
    """One row per element of ``result.records``, field values kept as text."""
    pages = landed(responses, source).select(
        "response_id", "fetched_at", F.from_json(numbers_as_text("body"), DEMAND_BODY).alias("_j"))
    recs = pages.select("response_id", "fetched_at", F.explode("_j.result.records").alias("_r"))
    return recs.select("response_id", "fetched_at", integral_long(F.col("_r._id")).alias("record_id"),
                       *[F.col(f"_r.{f}").alias(f) for f in DEMAND_FIELDS])


def decode_operational_demand(responses: DataFrame, source: str = "elexon_demand") -> DataFrame:
    """One row per element of ``data``; a body without ``data`` is skipped."""
    bodies = landed(responses, source).select("response_id", F.from_json(numbers_as_text("body"), OPERATIONAL_BODY).alias("_j"))
    rows = bodies.select("response_id", F.explode("_j.data").alias("_r"))
    return rows.select("response_id", *[F.col(f"_r.{f}").alias(f) for f in OPERATIONAL_FIELDS])


def _num(c: str) -> Column:
    return F.col(c).try_cast("double")


def decode_weather(responses: DataFrame, source: str = "weather") -> DataFrame:
    """One twelve-field observation per response that has the core measures.

    A response lacking temperature, humidity, pressure or a first weather
    description is dropped; wind, cloud and visibility default to 0.
    """
    j = landed(responses, source).select("response_id", "fetched_at", "city",
                                         F.from_json("body", WEATHER_BODY).alias("_j"))
    zero = F.lit(0.0)
    out = j.select(
        "response_id",
        F.col("fetched_at").alias("datetime"),
        "city",
        _num("_j.coord.lat").alias("latitude"),
        _num("_j.coord.lon").alias("longitude"),
        _num("_j.main.temp").alias("temperature_c"),
        _num("_j.main.humidity").alias("humidity_percent"),
        _num("_j.main.pressure").alias("pressure_hpa"),
        F.coalesce(_num("_j.wind.speed"), zero).alias("wind_speed_ms"),
        F.coalesce(_num("_j.wind.deg"), zero).alias("wind_direction_deg"),
        F.coalesce(_num("_j.clouds.all"), zero).alias("cloud_cover_percent"),
        F.try_element_at(F.col("_j.weather"), F.lit(1)).getField("description").alias("weather_description"),
        F.coalesce(_num("_j.visibility"), zero).alias("visibility_m"))
    core = ("temperature_c", "humidity_percent", "pressure_hpa", "weather_description")
    return out.filter(F.col(core[0]).isNotNull() & F.col(core[1]).isNotNull()
                      & F.col(core[2]).isNotNull() & F.col(core[3]).isNotNull())


def decode_carbon(responses: DataFrame, source: str = "carbon") -> DataFrame:
    """One row per ``data`` element: UTC interval bounds, forecast, actual and index."""
    bodies = landed(responses, source).select("response_id", F.from_json("body", CARBON_BODY).alias("_j"))
    rows = bodies.select("response_id", F.explode("_j.data").alias("_r"))
    return rows.select(
        "response_id",
        utc_minute_instant(F.col("_r.from")).alias("datetime_from"),
        utc_minute_instant(F.col("_r.to")).alias("datetime_to"),
        F.col("_r.intensity.forecast").try_cast("double").alias("carbon_intensity_forecast"),
        F.col("_r.intensity.actual").try_cast("double").alias("carbon_intensity_actual"),
        F.col("_r.intensity.index").alias("carbon_intensity_index"))
