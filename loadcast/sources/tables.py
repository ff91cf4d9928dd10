"""Reading the landed tables of one folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.sources.schemas import TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` read with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")
