"""Comparing Spark results with DuckDB results of the reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ("demand_records", "feed_responses", "weather_obs", "carbon_intensity", "series_sites",
          "holiday_calendar", "what_if_cases", "object_listing")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif isinstance(v, (int, bool)):
            out.append((1, f"{float(v):.6g}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df, con, sql: str, rel: float = 1e-9, abs_: float = 1e-9) -> list[str]:
    """Differences between a Spark result and the SQL's rows (as a multiset, by column name)."""
    cols = spark_df.columns
    rel_d = con.sql(sql)
    duck_cols = rel_d.columns
    missing = [c for c in cols if c not in duck_cols]
    if missing:
        return [f"columns missing in SQL: {missing}"]
    got = sorted(([_norm(v) for v in r] for r in spark_df.collect()), key=_sort_key)
    sel = ", ".join(f'"{c}"' for c in cols)
    want = sorted(([_norm(v) for v in r] for r in con.sql(f"SELECT {sel} FROM ({sql})").fetchall()), key=_sort_key)
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    for i, (g, w) in enumerate(zip(got, want)):
        bad = [c for c, a, b in zip(cols, g, w) if not _same(a, b, rel, abs_)]
        if bad:
            problems.append(f"row {i}: {bad}: spark={g} sql={w}")
            if len(problems) > 5:
                break
    return problems
