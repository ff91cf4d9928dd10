"""A stored demand table that stays current while late, repeated and revised records land.

The table lies under one folder:

* ``records/version=.../settlement_date=.../``: every different usable record of a settlement date;
* ``current/version=.../settlement_date=.../``: one row per series and settlement period, made from them;
* ``versions/``: which version holds each date. An update writes its dates anew under a version of its
  own and then adds one file here, so readers see all of an update or nothing of it, and a failed
  update leaves only files that nobody reads;
* ``quarantine/``: landed records without a usable date or period, as they were sent, with the reason.

Updates form a union of records, so their order, their number and repeated landings do not
matter. One writer at a time; readers need no lock.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loadcast.functions.parse import strict_date, strict_int
from loadcast.operators.clean import DEMAND_MEASURES, clean_demand
from loadcast.sources.schemas import DEMAND_RECORDS

KEYS = ("series_id", "settlement_date", "SETTLEMENT_PERIOD")
VALUES = ("region", *DEMAND_MEASURES)
VERSIONS = "settlement_date date, version string, number long"


def current_rows(records: DataFrame) -> DataFrame:
    """One row per series, settlement date and period: the record fetched last (ties: greatest id).

    ``records`` are cleaned demand rows; those without a date or period are left out. Values are that record's own,
    nulls included. ``first_fetched_at`` is when the period was first known, ``revisions`` how many other records it had.
    """
    last = F.max_by(F.struct("record_id", *VALUES, "fetched_at"), F.struct("fetched_at", "record_id")).alias("last")
    return (records.filter(F.col("settlement_date").isNotNull() & F.col("SETTLEMENT_PERIOD").isNotNull())
            .groupBy(*KEYS, "record_id").agg(last, F.min("fetched_at").alias("first"))
            .groupBy(*KEYS).agg(F.max_by("last", F.struct("last.fetched_at", "record_id")).alias("last"), F.min("first").alias("first_fetched_at"),
                                (F.count(F.lit(1)) - 1).alias("revisions"))
            .select(*KEYS, "last.*", "first_fetched_at", "revisions"))


def _stored(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A folder that the first update makes."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _latest_versions(spark: SparkSession, root: str) -> list[Row]:
    """The latest version of each settlement date."""
    log = _stored(spark, f"{root}/versions", VERSIONS)
    return log.groupBy("settlement_date").agg(F.max_by("version", "number").alias("version"), F.max("number").alias("number")).collect()


def _read_dates(spark: SparkSession, path: str, schema: StructType, dates: list[Row]) -> DataFrame:
    if not dates:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/version={d.version}/settlement_date={d.settlement_date}" for d in dates]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(schema.names)


def _write_dates(rows: DataFrame, path: str, version: str) -> None:
    """Rows come together by date, in tasks that Spark splits or joins by size."""
    rows.hint("rebalance", F.col("settlement_date")).write.partitionBy("settlement_date").parquet(f"{path}/version={version}", compression="zstd")


def update_current_demand(landed: DataFrame, root: str) -> int:
    """Merge a batch of landed records, text as the feed sent it, into the table below ``root``.

    Only the settlement dates of the batch are read and written again; returns how many these are.
    """
    spark, root, version = landed.sparkSession, root.rstrip("/"), uuid.uuid4().hex
    missing = F.array_compact(F.array(F.when(strict_date("SETTLEMENT_DATE").isNull(), F.lit("no usable settlement date")),
                                      F.when(strict_int("SETTLEMENT_PERIOD").isNull(), F.lit("no usable settlement period"))))
    judged = landed.withColumn("reason", F.array_join(missing, ", "))
    judged.filter("reason <> ''").write.mode("append").parquet(f"{root}/quarantine")

    batch = clean_demand(judged.filter("reason = ''")).select(*KEYS, "record_id", *VALUES, "fetched_at")
    touched = {row.settlement_date for row in batch.select("settlement_date").distinct().collect()}
    if not touched:
        return 0
    stored = _latest_versions(spark, root)
    before = _read_dates(spark, f"{root}/records", batch.schema, [s for s in stored if s.settlement_date in touched])
    _write_dates(before.unionByName(batch).distinct(), f"{root}/records", version)
    number = 1 + max((s.number for s in stored), default=0)
    new = spark.createDataFrame([(date, version, number) for date in sorted(touched)], VERSIONS)
    records = _read_dates(spark, f"{root}/records", batch.schema, new.collect())
    _write_dates(current_rows(records), f"{root}/current", version)
    new.coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return len(touched)


def read_current_demand(spark: SparkSession, root: str) -> DataFrame:
    """The table as the last complete update left it."""
    root = root.rstrip("/")
    none = spark.createDataFrame([], clean_demand(spark.createDataFrame([], DEMAND_RECORDS)).schema)
    return _read_dates(spark, f"{root}/current", current_rows(none).schema, _latest_versions(spark, root))


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Each record that was set aside, once, with its original text and the ``reason``."""
    return _stored(spark, f"{root.rstrip('/')}/quarantine", StructType([*DEMAND_RECORDS, StructField("reason", StringType())])).distinct()
