"""Cleaning landed demand: typing, date filters, settlement time, dedupe, ordering.

The demand feed sends every value as text. ``clean_demand`` types it with the
strict parsers of ``loadcast.functions.parse``; ``series_rows`` then gives the
de-duplicated, timestamped rows every series feature is computed over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from loadcast.functions.parse import (strict_date, strict_double, strict_int,
                                      utc_second_wall_clock, utc_wall_clock)
from loadcast.operators.numbering import ROW_COUNT, ROW_NUMBER, number_rows

#: Rows of a long table that one task compares.
ROWS_TOGETHER = 500_000
DEMAND_MEASURES = ("ND", "TSD", "ENGLAND_WALES_DEMAND")
SERIES_KEYS = ("series_id",)


def series_order() -> list[Column]:
    """Order of rows inside a series: settlement time, then landing time, then id."""
    return [F.col("timestamp").asc(), F.col("fetched_at").asc(), F.col("record_id").asc()]


SERIES_DAY = "timestamp_date"


def day_bucket(time_col: str = "timestamp", name: str = SERIES_DAY) -> list[tuple[str, Column, Column]]:
    """The numbering level of series windows: one bucket per calendar day."""
    return [(name, F.to_date(F.col(time_col)), F.col(name).asc())]


def settlement_time(date: Column, period: Column) -> Column:
    """date + (period - 1) x 30 minutes, as naive wall-clock time."""
    return F.timestamp_add("MINUTE", (period.cast("bigint") - 1) * 30, date.cast("timestamp_ntz"))


def clean_demand(df: DataFrame) -> DataFrame:
    """Type landed demand text and add the naive settlement ``timestamp``.

    ``SETTLEMENT_DATE`` is replaced in place by ``settlement_date``; periods
    become int and demand measures double, junk becoming null. Columns the
    input lacks are skipped; other columns pass unchanged.
    """
    cols = df.columns
    exprs: list[Column] = []
    for name in cols:
        if name == "SETTLEMENT_DATE":
            exprs.append(strict_date(name).alias("settlement_date"))
        elif name == "SETTLEMENT_PERIOD":
            exprs.append(strict_int(name).alias(name))
        elif name in DEMAND_MEASURES:
            exprs.append(strict_double(name).alias(name))
        else:
            exprs.append(F.col(name))
    out = df.select(*exprs)
    if "settlement_date" in out.columns and "SETTLEMENT_PERIOD" in out.columns:
        out = out.withColumn("timestamp", settlement_time(F.col("settlement_date"),
                                                          F.col("SETTLEMENT_PERIOD")))
    return out


def deal_out(df: DataFrame, rows: int, *by: str) -> DataFrame:
    """``df`` partitioned by the columns ``by``, finely enough that a task gets about ``ROWS_TOGETHER`` of its ``rows`` rows at most."""
    parts = 1 + rows // ROWS_TOGETHER
    if parts > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(parts, *by)
    return df.repartition(*by)


def series_rows(clean: DataFrame, keys: Sequence[str] = SERIES_KEYS, rows: int = 0) -> DataFrame:
    """Distinct cleaned rows (nulls equal) that have a settlement timestamp.

    Adds ``timestamp_date``, the calendar date of the timestamp. Rows are
    hash-partitioned by series and that date before the distinct, so the
    distinct, the per-day counts and the in-day numbering of the series
    windows all share one shuffle, and a hot series spreads over its days.
    With the number of ``rows`` given, a long table gets more partitions.
    """
    dated = (clean.filter(F.col("timestamp").isNotNull())
             .withColumn(SERIES_DAY, F.to_date(F.col("timestamp"))))
    return deal_out(dated, rows, *keys, SERIES_DAY).distinct()


def filter_date_range(df: DataFrame, start: str, end: str, col: str = "SETTLEMENT_DATE") -> DataFrame:
    """Rows whose date text is a real yyyy-M-d date with start <= date <= end."""
    d = strict_date(col)
    return df.filter(d.between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def settlement_timestamp(clean: DataFrame, tz: str = "Europe/London") -> DataFrame:
    """``utc_start``: local midnight of settlement_date in ``tz`` plus (period - 1) x 30 min.

    Unlike ``timestamp`` this honours clock changes: the 46 and 50 period days
    map to distinct instants 30 minutes apart.
    """
    d = F.col("settlement_date")
    midnight = F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d),
                                F.lit(0), F.lit(0), F.lit(0), F.lit(tz))
    start = F.timestamp_add("MINUTE", (F.col("SETTLEMENT_PERIOD").cast("bigint") - 1) * 30, midnight)
    return clean.withColumn("utc_start", F.when(d.isNotNull(), start))


def clean_operational_demand(decoded: DataFrame) -> DataFrame:
    """Type operational-demand rows; ``demand_mw`` copies ``value``."""
    value = strict_double("value", trim=False)
    return decoded.withColumns({
        "settlementPeriod": strict_int("settlementPeriod", trim=False, signed=False),
        "value": value,
        "settlement_date": strict_date("settlementDate"),
        "timestamp": utc_second_wall_clock("time"),
        "demand_mw": value,
    })


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct, nulls equal; revised values for one period all survive.

    A task holds its rows in memory, so a long table is dealt out by its number of rows first.
    """
    parts = 1 + df.count() // ROWS_TOGETHER
    exact = [F.col(f"`{f.name}`") for f in df.schema.fields if not isinstance(f.dataType, (FloatType, DoubleType))]
    if parts > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) and exact:
        df = df.repartition(parts, *exact)
    return df.distinct()


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Union-all by column name; a column a batch lacks is null for its rows."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def sort_chronological(clean: DataFrame) -> DataFrame:
    """Add ``position``: the 1-based place in (timestamp nulls last, series_id, fetched_at, record_id).

    The position is computed without a global single-task window: rows are
    bucketed by timestamp and then by series, and numbered from bucket counts.
    """
    order = [F.col("timestamp").asc_nulls_last(), F.col("series_id").asc(),
             F.col("fetched_at").asc(), F.col("record_id").asc()]
    levels = [("_ts", F.col("timestamp"), F.col("_ts").asc_nulls_last()),
              ("_sid", F.col("series_id"), F.col("_sid").asc())]
    return number_rows(clean, (), order, levels, null_safe=True).withColumnRenamed(ROW_NUMBER, "position")


def _ranked(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    return number_rows(series, keys, series_order(), day_bucket(), with_count=True)


def latest_rows(series: DataFrame, n: int = 100, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The n rows last in series order per key; ``rank`` 1 is the latest."""
    ranked = _ranked(series, keys).withColumn("rank", (F.col(ROW_COUNT) - F.col(ROW_NUMBER) + 1).cast("int"))
    return ranked.filter(F.col("rank") <= n).drop(ROW_NUMBER, ROW_COUNT)


def earliest_rows(series: DataFrame, n: int = 5, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The n rows first in series order per key; ``rank`` 1 is the earliest."""
    ranked = _ranked(series, keys).withColumn("rank", F.col(ROW_NUMBER).cast("int"))
    return ranked.filter(F.col("rank") <= n).drop(ROW_NUMBER, ROW_COUNT)


# Time and target columns looked for, in order.
TIME_CANDIDATES = ("datetime", "timestamp", "SETTLEMENT_DATE", "time", "date", "datetime_from")
TARGET_CANDIDATES = ("ND", "TSD", "ENGLAND_WALES_DEMAND", "demand_mw", "value", "demand")


def find_column(df: DataFrame, candidates: Sequence[str], ignore_case: bool = False) -> str | None:
    cols = df.columns
    for cand in candidates:
        for c in cols:
            if c == cand or (ignore_case and c.lower() == cand.lower()):
                return c
    return None


def resolve_time(df: DataFrame, out: str = "datetime") -> DataFrame:
    """``datetime`` from the first present time column, as naive timestamp."""
    source = find_column(df, TIME_CANDIDATES)
    if source is None:
        raise ValueError("no time column among " + ", ".join(TIME_CANDIDATES))
    src = df.schema[source].dataType.simpleString()
    value = F.col(source)
    if src == "timestamp":
        value = utc_wall_clock(value)
    elif src != "timestamp_ntz":
        value = value.try_cast("timestamp_ntz")
    return df.withColumn(out, value)


def synthesize_time(df: DataFrame, order_by: str, keys: Sequence[str] = SERIES_KEYS, start: str = "2024-01-01",
                    out: str = "datetime", ids_together: int = 50_000) -> DataFrame:
    """Consecutive hourly timestamps from ``start`` within ``keys``, for a table without a time column.

    Rows follow the whole number in ``order_by``, which must differ within ``keys`` and not be null. They are numbered in
    groups of ``ids_together`` numbers, so a long series spreads over many tasks.
    """
    levels = [("_ids", F.floor(F.col(order_by) / ids_together), F.col("_ids").asc())]
    numbered = number_rows(df, keys, [F.col(order_by).asc()], levels)
    base = F.to_timestamp_ntz(F.lit(f"{start} 00:00:00"))
    return numbered.withColumn(out, F.timestamp_add("HOUR", F.col(ROW_NUMBER) - 1, base)).drop(ROW_NUMBER)


def resolve_demand(df: DataFrame, out: str = "target", extra: Sequence[str] = ()) -> DataFrame:
    """``out`` from the first present demand column, coerced to double."""
    source = find_column(df, tuple(TARGET_CANDIDATES) + tuple(extra))
    if source is None:
        raise ValueError("no demand column among " + ", ".join(TARGET_CANDIDATES))
    dtype = df.schema[source].dataType.simpleString()
    value = strict_double(source) if dtype == "string" else F.col(source).cast("double")
    return df.withColumn(out, value)
