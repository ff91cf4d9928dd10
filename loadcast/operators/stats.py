"""Per-series statistics: exact and approximate percentiles, median and mode fills.

Exact percentiles are computed from a value histogram: rows collapse to
``(key, value, count)`` with map-side combine, running counts over the
histogram locate the two values around the position ``(n - 1) * q``, and the
result is interpolated linearly. Memory per key is bounded by its number of
distinct values, not its rows, and the sort behind the running counts spills.
The approximate variants use ``percentile_approx`` sketches, whose memory is
fixed by the accuracy.

Statistics that rows are joined with are stored first. Their size is then known,
so the planner sends a small table to the rows instead of shuffling all rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcast.session import stage_table

APPROX_ACCURACY = 10_000
#: Ranges for each factor of e between values.
RANGES = 2048


def _long(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """(keys..., _col, _v) with one row per non-null value of each column."""
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).cast("double").alias("_v"))
                                 for c in columns])).alias("_kv")
    return (df.select(*keys, stacked).select(*keys, "_kv._col", "_kv._v")
            .filter(F.col("_v").isNotNull()))


def _narrowed(rows: DataFrame, group: Sequence[str], quantiles: dict[str, float]) -> DataFrame:
    """The values around the wanted positions, with how many of the group lie below their range and in all.

    Values are counted in ranges that are narrow on a logarithmic scale, at most some ten
    thousand for each group; only the ranges that hold a wanted position are read again.
    """
    rows = rows.withColumn("_range", F.floor(F.signum("_v") * F.log1p(F.abs("_v")) * RANGES))
    running = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = (rows.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_c"))
              .withColumns({"_upto": F.sum("_c").over(running), "_n": F.sum("_c").over(Window.partitionBy(*group))})
              .withColumn("_below", F.col("_upto") - F.col("_c")))
    holds = [(F.col("_below") <= F.ceil((F.col("_n") - 1) * F.lit(float(q)))) & (F.col("_upto") > F.floor((F.col("_n") - 1) * F.lit(float(q))))
             for q in quantiles.values()]
    wanted = stage_table(ranges.filter(reduce(Column.__or__, holds)).drop("_c", "_upto"), "percentile-ranges")
    return rows.join(wanted, [*group, "_range"])


def exact_percentiles(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                      quantiles: dict[str, float], continuous: bool = False) -> DataFrame:
    """One row per (keys, column) with one output column per named quantile.

    Returns ``keys..., _col, <name>...`` for every key that has a non-null
    value; interpolation is linear between order statistics. Set ``continuous`` for columns
    with about as many different values as rows: the range of each wanted position is then found by counts
    first, so that no task sorts more than that range of a group.
    """
    keys = list(keys)
    group = keys + ["_col"]
    rows = _long(df, keys, columns)
    w_all = Window.partitionBy(*group)
    if continuous:
        hist = _narrowed(rows, group, quantiles).groupBy(*group, "_range", "_n", "_below", "_v").agg(F.count(F.lit(1)).alias("_c"))
        w_run = Window.partitionBy(*group, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
        hist = hist.withColumn("_end", F.col("_below") + F.sum("_c").over(w_run))
    else:
        hist = rows.groupBy(*group, "_v").agg(F.count(F.lit(1)).alias("_c"))
        w_run = w_all.orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
        hist = hist.withColumn("_end", F.sum("_c").over(w_run)).withColumn("_n", F.sum("_c").over(w_all))
    hist = hist.withColumn("_start", F.col("_end") - F.col("_c"))
    aggs: list[Column] = []
    picks: dict[str, Column] = {}
    for name, q in quantiles.items():
        pos = (F.col("_n") - 1) * F.lit(float(q))
        lo, hi = F.floor(pos), F.ceil(pos)
        hist = hist.withColumns({
            f"_lo_{name}": F.when((F.col("_start") <= lo) & (lo < F.col("_end")), F.col("_v")),
            f"_hi_{name}": F.when((F.col("_start") <= hi) & (hi < F.col("_end")), F.col("_v")),
            f"_f_{name}": pos - lo,
        })
        aggs += [F.max(f"_lo_{name}").alias(f"_lo_{name}"), F.max(f"_hi_{name}").alias(f"_hi_{name}"),
                 F.max(f"_f_{name}").alias(f"_f_{name}")]
        picks[name] = F.col(f"_lo_{name}") + (F.col(f"_hi_{name}") - F.col(f"_lo_{name}")) * F.col(f"_f_{name}")
    out = hist.groupBy(*group).agg(*aggs).withColumns(picks)
    return out.select(*group, *quantiles.keys())


def approx_percentiles(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                       quantiles: dict[str, float], accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As ``exact_percentiles`` with ``percentile_approx`` (a value of the data), in one aggregate over the rows."""
    wanted = [float(q) for q in quantiles.values()]
    sketches = df.groupBy(*keys).agg(*[F.percentile_approx(F.col(c).cast("double"), wanted, accuracy).alias(f"_q{k}")
                                       for k, c in enumerate(columns)])
    found = F.explode(F.array(*[F.struct(F.lit(c).alias("_col"), F.col(f"_q{k}").alias("_q"))
                                for k, c in enumerate(columns)]))
    return (sketches.select(*keys, found.alias("_kv")).filter("_kv._q IS NOT NULL")
            .select(*keys, "_kv._col", *[F.col("_kv._q")[k].alias(name) for k, name in enumerate(quantiles)]))


def _wide(per_col: DataFrame, keys: Sequence[str], columns: Sequence[str], stat: str) -> DataFrame:
    """Pivot (keys, _col, stat) to (keys, _<stat>_<col>...) without a pivot pass."""
    aggs = [F.max(F.when(F.col("_col") == c, F.col(stat))).alias(f"_{stat}_{c}") for c in columns]
    return per_col.groupBy(*keys).agg(*aggs)


def quartile_flags(df: DataFrame, col: str = "ND", keys: Sequence[str] = ("series_id",),
                   approx: bool = False, low_name: str = "demand_low",
                   high_name: str = "demand_high") -> DataFrame:
    """demand_low = value < p25, demand_high = value > p75 of the key's non-null values."""
    fn = approx_percentiles if approx else exact_percentiles
    q = stage_table(fn(df, keys, [col], {"p25": 0.25, "p75": 0.75}).drop("_col"), "quartiles")
    v = F.col(col)
    out = df.join(q, list(keys), "left") if keys else df.join(q, how="left")
    return out.withColumns({
        low_name: F.when(v < F.col("p25"), 1).otherwise(0),
        high_name: F.when(v > F.col("p75"), 1).otherwise(0),
    }).drop("p25", "p75")


def impute_median(df: DataFrame, columns: Sequence[str] | None = None,
                  keys: Sequence[str] = (), approx: bool = False, continuous: bool = False) -> DataFrame:
    """Fill nulls of each numeric column with its median within ``keys``.

    ``continuous`` is that of ``exact_percentiles``. A column with no non-null value in a key group stays null. Filled
    columns become double, as medians interpolate.
    """
    if columns is None:
        numeric = ("double", "float", "int", "bigint", "smallint", "tinyint")
        columns = [f.name for f in df.schema.fields
                   if f.dataType.simpleString() in numeric and f.name not in keys]
    columns = list(columns)
    if not columns:
        return df
    found = (approx_percentiles(df, keys, columns, {"median": 0.5}) if approx
             else exact_percentiles(df, keys, columns, {"median": 0.5}, continuous))
    med = stage_table(_wide(found, keys, columns, "median"), "medians")
    if keys:
        out = df.join(med, list(keys), "left")
        fills = {c: F.coalesce(F.col(c).cast("double"), F.col(f"_median_{c}")) for c in columns}
    else:
        row = med.select(*[F.col(f"_median_{c}") for c in columns])
        out = df
        fills = {c: F.coalesce(F.col(c).cast("double"), row.select(f"_median_{c}").scalar())
                 for c in columns}
    out = out.withColumns(fills)
    return out.drop(*[f"_median_{c}" for c in columns]) if keys else out


def mode_value(df: DataFrame, col: str) -> Column:
    """The most frequent non-null value; ties go to the smallest (binary order)."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    best = counts.agg(F.min_by(F.col(col), F.struct((-F.col("_c")).alias("c"), F.col(col).alias("v"))))
    return best.scalar()


def impute_mode(df: DataFrame, columns: Sequence[str] | None = None,
                missing: str = "unknown") -> DataFrame:
    """Fill nulls of each string column with its mode, or ``missing`` if all are null."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    fills = {c: F.coalesce(F.col(c), mode_value(df, c), F.lit(missing)) for c in columns}
    return df.withColumns(fills) if fills else df
