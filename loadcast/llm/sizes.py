"""Broadcasting only what has been counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``rows`` rows; else unchanged, to be joined by a shuffle."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
