"""Streaming ingestion of landed national demand responses into the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators.clean import clean_demand
from loadcast.sources.decode import decode_demand_pages
from loadcast.sources.schemas import FEED_RESPONSES
from loadcast.streaming.publish import parquet_stream, run_available

STREAM_COLUMNS = ("response_id", "record_id", "settlement_date", "SETTLEMENT_PERIOD", "ND", "TSD",
                  "ENGLAND_WALES_DEMAND", "timestamp")


def typed_demand_records(responses: DataFrame) -> DataFrame:
    """Decoded national demand records typed by the cleaning rules (no date filter)."""
    return clean_demand(decode_demand_pages(responses)).select(*STREAM_COLUMNS)


def stream_ingest(spark: SparkSession, folder: str, raw_folder: str, checkpoint: str,
                  files: str = "*.parquet", max_bytes: int = 64 << 30) -> None:
    """Append typed demand records of newly landed responses, partitioned by settlement_date.

    The checkpoint records which response files were read, and the file
    sink's commit log which batches were written, so a restart neither
    loses a response nor writes one twice.
    """
    responses = parquet_stream(spark, folder, FEED_RESPONSES, files, max_bytes)
    writer = (typed_demand_records(responses).writeStream.format("parquet").outputMode("append")
              .partitionBy("settlement_date").option("checkpointLocation", checkpoint)
              .option("path", raw_folder))
    run_available(writer)


def read_stream_output(spark: SparkSession, raw_folder: str) -> DataFrame:
    return spark.read.parquet(raw_folder).select(*STREAM_COLUMNS).withColumn(
        "settlement_date", F.col("settlement_date").cast("date"))
