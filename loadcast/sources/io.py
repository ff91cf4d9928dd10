"""Reading raw dataset folders and writing the storage zones.

Storage is one Hadoop-compatible root holding dataset folders: raw feeds
under ``<dataset>/year=YYYY/month=MM/day=DD/``, and ``features/``,
``predictions/``, ``models/`` and ``reports/`` for derived outputs. Every
path is an argument; nothing here knows where the data lives.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcast.operators.clean import drop_duplicate_rows, union_batches

# How CSV fields are read: white space stays, an empty field is null. The header is matched below, not by the reader.
CSV_OPTIONS = {"header": "true", "enforceSchema": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": "", "mode": "PERMISSIVE"}


def _read_parquet(spark: SparkSession, path: str, schema: T.StructType, skip: bool) -> DataFrame:
    return (spark.read.schema(schema).option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").option("ignoreCorruptFiles", str(skip).lower())
            .parquet(path))


def _csv_headers(spark: SparkSession, path: str, skip: bool) -> dict[tuple[str, ...], list[str]]:
    """The ``.csv`` files under ``path`` by their column names, as the first line of each file gives them."""
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
             .option("ignoreCorruptFiles", str(skip).lower()).text(path)
             .filter(F.col("_metadata.file_block_start") == 0)
             .select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line")))
    files: dict[tuple[str, ...], list[str]] = {}
    for row in lines.groupBy("file").agg(F.min_by("value", "line").alias("header")).orderBy("file").collect():
        names = tuple(next(csv.reader([row["header"].removeprefix("\ufeff")]), ()))
        files.setdefault(names, []).append(re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(row["file"])))
    return files


def read_csv_files(spark: SparkSession, path: str, skip: bool = False, options: dict[str, str] | None = None) -> list[DataFrame]:
    """All ``.csv`` files under ``path`` with their own columns as text, one table for each different header.

    Columns without a name are left out, and so are repeats of a name. ``options`` are added to ``CSV_OPTIONS``.
    """
    tables = []
    for names, files in _csv_headers(spark, path, skip).items():
        places = {name: k for k, name in reversed(list(enumerate(names))) if name}
        fields = T.StructType([T.StructField(f"_c{k}", T.StringType()) for k in range(len(names))])
        if places:
            rows = spark.read.schema(fields).options(**CSV_OPTIONS, **(options or {})).option("ignoreCorruptFiles", str(skip).lower()).csv(files)
            tables.append(rows.select(*[F.col(f"_c{k}").alias(name) for name, k in sorted(places.items(), key=lambda p: p[1])]))
    return tables


def _declared(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Text rows in a declared schema; values that do not fit, and columns that are not there, are null."""
    there = set(rows.columns)
    return rows.select(*[(F.col(f"`{f.name}`") if f.name in there else F.lit(None)).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_dataset(spark: SparkSession, path: str, schema: T.StructType,
                 on_error: str = "fail", distinct: bool = True) -> DataFrame:
    """Every ``.parquet`` and ``.csv`` file under ``path``, however deep, as one table.

    Columns are matched by name to the declared ``schema``; a column a file
    lacks is null for its rows; other kinds of file are ignored. With
    ``on_error="skip"`` unreadable files are left out, with ``"fail"`` they
    fail the job. Repeated rows are dropped unless ``distinct`` is false.
    """
    if on_error not in ("fail", "skip"):
        raise ValueError("on_error must be 'fail' or 'skip'")
    skip = on_error == "skip"
    parts = []
    for reader in (lambda: [_read_parquet(spark, path, schema, skip)],
                   lambda: [_declared(rows, schema) for rows in read_csv_files(spark, path, skip)]):
        try:
            parts += reader()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
    if not parts:
        return spark.createDataFrame([], schema)
    out = union_batches(*parts)
    return out.distinct() if distinct else out


def read_mixed_folder(spark: SparkSession, path: str) -> DataFrame:
    """The distinct rows of every ``.parquet`` and ``.csv`` file under ``path``, with every column that any of them has.

    Columns are found in the files and matched by name; where a file lacks one, its rows have null. A column has the type that
    Parquet files give it, else it is text; CSV text that does not fit that type becomes null. Parquet files that give a
    column types which cannot be joined end the job. CSV fields may hold commas, line breaks and doubled quotes, so a CSV
    file is read by one task.
    """
    try:
        parts = [spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").option("mergeSchema", "true").parquet(path)]
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        parts = []
    types = {f.name.lower(): f for part in parts for f in part.schema.fields}
    for rows in read_csv_files(spark, path, options={"multiLine": "true", "escape": '"'}):
        known = {c: types[c.lower()] for c in rows.columns if c.lower() in types}
        parts.append(rows.select(*[F.col(f"`{c}`").try_cast(known[c].dataType).alias(known[c].name) if c in known else F.col(f"`{c}`") for c in rows.columns]))
    if not parts:
        raise FileNotFoundError(f"no Parquet or CSV file with columns under {path}")
    return drop_duplicate_rows(union_batches(*parts))


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path").limit(1).collect()
        return True
    except AnalysisException:
        return False


# Candidate folders per role, first non-empty wins.
SOURCE_FOLDERS = {
    "demand": ("neso_energy_data", "uk_energy_sample"),
    "weather": ("uk_weather_current", "uk_weather"),
    "carbon": ("uk_carbon_intensity",),
    "holidays": ("holiday_calendar",),
}


def load_sources(spark: SparkSession, root: str, schemas: dict[str, T.StructType],
                 on_error: str = "fail") -> dict[str, DataFrame]:
    """Find each role's dataset by folder name; the first non-empty candidate wins.

    Roles without a schema in ``schemas`` are not looked for. Raises when no
    demand dataset is found; the other roles are optional.
    """
    found: dict[str, DataFrame] = {}
    for role, folders in SOURCE_FOLDERS.items():
        if role not in schemas:
            continue
        for folder in folders:
            path = f"{root.rstrip('/')}/{folder}"
            if not _exists(spark, path):
                continue
            df = read_dataset(spark, path, schemas[role], on_error)
            if not df.isEmpty():
                found[role] = df
                break
    if "demand" not in found:
        raise FileNotFoundError(f"no demand dataset under {root}")
    return found


def with_date_partitions(df: DataFrame, date_col: str) -> DataFrame:
    """year, month, day text columns (zero-padded) of ``date_col``, for partitioned paths."""
    d = F.col(date_col)
    return df.withColumns({
        "year": F.date_format(d, "yyyy"),
        "month": F.date_format(d, "MM"),
        "day": F.date_format(d, "dd"),
    })


def write_raw(df: DataFrame, root: str, dataset: str, date_col: str = "settlement_date",
              time_col: str | None = "timestamp") -> str:
    """Append rows under ``<root>/<dataset>/year=YYYY/month=MM/day=DD/`` by each row's own date.

    Rows are brought together by date; Spark splits a busy day over several tasks and
    joins quiet days by their sizes. Rows are sorted by time inside each file.
    """
    path = f"{root.rstrip('/')}/{dataset}"
    out = with_date_partitions(df, date_col)
    out = out.hint("rebalance", F.col(date_col))
    if time_col and time_col in df.columns:
        out = out.sortWithinPartitions(F.col(time_col).asc_nulls_last())
    out.write.mode("append").partitionBy("year", "month", "day").parquet(path)
    return path


def read_raw(spark: SparkSession, root: str, dataset: str, schema: T.StructType) -> DataFrame:
    """A date-partitioned raw dataset with int ``year``, ``month``, ``day`` columns."""
    full = T.StructType(list(schema.fields) + [T.StructField(n, T.IntegerType()) for n in ("year", "month", "day")])
    return spark.read.schema(full).parquet(f"{root.rstrip('/')}/{dataset}")


def write_features(df: DataFrame, root: str, run_ts: str, version: str = "1.0",
                   exclude: Sequence[str] = ("record_id", "series_id", "region", "datetime", "timestamp")) -> DataFrame:
    """Write a feature snapshot and append its manifest row; returns the manifest row.

    The snapshot is ``features/features_<run_ts>.parquet``; the manifest
    (``features/_manifest``) records version, feature count, record count
    (observed during the write, no second pass) and processing date.
    """
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/features/features_{run_ts}.parquet"
    obs = Observation("feature_snapshot")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path, compression="zstd")
    features = [c for c in df.columns if c not in exclude]
    manifest = spark.createDataFrame(
        [(path, version, len(features), int(obs.get["rows"]), run_ts)],
        "path string, pipeline_version string, feature_count int, record_count long, run_ts string")
    manifest = manifest.withColumn("processing_date", F.to_date(F.to_timestamp_ntz(F.col("run_ts"), F.lit("yyyyMMdd_HHmmss"))))
    manifest.write.mode("append").parquet(f"{root.rstrip('/')}/features/_manifest")
    return manifest


def write_predictions(df: DataFrame, root: str, run_ts: str) -> str:
    """A run-timestamped Parquet snapshot of scored rows under ``predictions/``."""
    path = f"{root.rstrip('/')}/predictions/predictions_{run_ts}.parquet"
    df.write.mode("errorifexists").parquet(path)
    return path


def write_report(report: DataFrame, root: str, run_ts: str) -> tuple[str, str]:
    """The report as JSON twice: a compressed run-timestamped copy to keep and an overwritten latest copy."""
    base = f"{root.rstrip('/')}/reports"
    stamped, latest = f"{base}/dashboard_{run_ts}.json", f"{base}/latest_dashboard.json"
    report.write.mode("errorifexists").json(stamped, compression="gzip")
    copy = report.sparkSession.read.schema(report.schema).json(stamped)
    copy.write.mode("overwrite").json(latest)
    return stamped, latest
