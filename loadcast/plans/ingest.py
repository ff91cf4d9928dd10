"""Ingestion: decode landed responses, clean, filter, land as raw partitions, summarise."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from loadcast.functions.parse import utc_wall_clock
from loadcast.operators.clean import clean_demand, clean_operational_demand, filter_date_range
from loadcast.sources.decode import (decode_carbon, decode_demand_pages, decode_operational_demand,
                                     decode_weather)
from loadcast.sources.io import write_raw

# Raw dataset folder of each feed.
FEED_FOLDERS = {
    "neso_demand": "neso_energy_data",
    "elexon_demand": "elexon_demand_data",
    "weather": "uk_weather_current",
    "carbon": "uk_carbon_intensity",
}

SUMMARY_SCHEMA = ("source string, status string, records bigint, requests bigint, "
                  "first_time timestamp_ntz, last_time timestamp_ntz")


def decoded_feeds(responses: DataFrame, start: str = "1900-01-01",
                  end: str = "2999-12-31") -> dict[str, DataFrame]:
    """Typed rows of each feed, each with its partition date ``_date`` and row time ``_time``."""
    demand = clean_demand(filter_date_range(decode_demand_pages(responses), start, end))
    operational = clean_operational_demand(decode_operational_demand(responses))
    weather = decode_weather(responses)
    carbon = decode_carbon(responses)
    return {
        "neso_demand": demand.withColumns({"_date": F.col("settlement_date"), "_time": F.col("timestamp")}),
        "elexon_demand": operational.withColumns({"_date": F.col("settlement_date"), "_time": F.col("timestamp")}),
        "weather": weather.withColumns({"_date": F.to_date("datetime"), "_time": F.col("datetime")}),
        "carbon": carbon.withColumn("_time", utc_wall_clock("datetime_from"))
                        .withColumn("_date", F.to_date("_time")),
    }


def run_ingestion(responses: DataFrame, root: str, start: str = "1900-01-01",
                  end: str = "2999-12-31") -> DataFrame:
    """Decode every feed, land it date-partitioned (append) and return per-feed totals.

    Record counts and time ranges are observed while each feed is written,
    so no feed is decoded twice; requests come from one aggregate over the
    responses' ``source`` column.
    """
    spark = responses.sparkSession
    observed: dict[str, dict] = {}
    for source, rows in decoded_feeds(responses, start, end).items():
        obs = Observation(f"ingest_{source}")
        watched = rows.observe(obs, F.count(F.lit(1)).alias("records"),
                               F.min("_time").alias("first_time"), F.max("_time").alias("last_time"))
        write_raw(watched.drop("_time"), root, FEED_FOLDERS[source], date_col="_date", time_col=None)
        observed[source] = obs.get
    requests = {r["source"]: r["n"] for r in
                responses.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = []
    for source, n in sorted(requests.items()):
        got = observed.get(source, {"records": 0, "first_time": None, "last_time": None})
        rows.append((source, int(got["records"] or 0), int(n), got["first_time"], got["last_time"]))
    times = [t for r in rows for t in (r[3], r[4]) if t is not None]
    total = ("total", sum(r[1] for r in rows), sum(r[2] for r in rows),
             min(times) if times else None, max(times) if times else None)
    status = lambda n: "success" if n > 0 else "failed"
    data = [(s, status(rec), rec, req, a, b) for s, rec, req, a, b in rows + [total]]
    return spark.createDataFrame(data, SUMMARY_SCHEMA)
