"""Distributed row numbering and bounded look-back frames for long series.

A window partitioned only by a series key sends the whole series to one task,
and a global ``row_number()`` sends the whole table to one task. Here rows are
numbered from the counts of coarse, order-preserving buckets instead:

1. count the rows of each bucket (a small aggregate with map-side combine);
2. turn the counts into running offsets with a window over that small table;
3. number rows inside each bucket, whose size is bounded, and add the offset.

With row numbers in hand, a frame that reaches back at most ``lookback`` rows
can be cut into blocks of ``block_rows`` rows: each row is copied into the
following blocks whose frames reach it, every block is windowed on its own and
the copies are dropped. No task ever holds more than ``block_rows + lookback``
rows of one series, however hot the series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW_NUMBER = "_rn"
ROW_COUNT = "_n"
BLOCK = "_block"
OWN_BLOCK = "_own_block"
DEFAULT_BLOCK_ROWS = 100_000


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where null equals null; keeps the left key columns."""
    renamed = right.withColumnsRenamed({k: f"{k}__r" for k in keys})
    cond = [left[k].eqNullSafe(renamed[f"{k}__r"]) for k in keys]
    return left.join(renamed, cond, "inner").drop(*[f"{k}__r" for k in keys])


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                buckets: Sequence[tuple[str, Column, Column]],
                with_count: bool = False, null_safe: bool = False) -> DataFrame:
    """Add ``_rn``: the 1-based position of each row within ``keys`` in ``order``.

    ``buckets`` is a list of levels ``(name, value, sort)``: ``value`` is the
    bucket expression and ``sort`` its sort order (``F.col(name).asc()`` etc.).
    A level whose column already exists is used as it is and kept, so input
    already partitioned by ``keys`` and that column needs no new shuffle.
    The levels, in turn, must be a prefix of ``order`` (each refines the
    previous), so bucket order agrees with row order. The rows of one
    finest-level bucket are numbered in one task, so choose levels that keep
    those groups small. With ``with_count``, ``_n`` is the number of rows of
    the key group. Ties in ``order`` get distinct numbers in arbitrary order.

    Rows with a null key or bucket value are left out unless ``null_safe`` is set:
    the offsets then join with null-safe equality, which costs a re-shuffle of
    the rows, as the join no longer matches their partitioning.
    """
    keys = list(keys)
    added = [name for name, _, _ in buckets if name not in df.columns]
    out = df.withColumns({name: value for name, value, _ in buckets if name in added})
    if not null_safe:
        # Said before counting, so that the counts and the rows read one and the same shuffle.
        for name in (*keys, *(name for name, _, _ in buckets)):
            out = out.filter(F.col(name).isNotNull())
    level_keys: list[str] = []
    for i, (name, _, sort) in enumerate(buckets):
        parent = keys + level_keys
        level_keys.append(name)
        group = keys + level_keys
        counts = out.groupBy(*group).agg(F.count(F.lit(1)).alias("_cnt"))
        w = Window.partitionBy(*parent).orderBy(sort) if parent else Window.orderBy(sort)
        offsets = counts.withColumn(
            f"_off{i}", F.coalesce(F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                                   F.lit(0)))
        if with_count and i == 0:
            total = Window.partitionBy(*keys) if keys else Window.partitionBy()
            offsets = offsets.withColumn(ROW_COUNT, F.sum("_cnt").over(total))
        offsets = offsets.drop("_cnt")
        out = _null_safe_join(out, offsets, group) if null_safe else out.join(offsets, group, "inner")
    finest = keys + level_keys
    w_rows = Window.partitionBy(*finest).orderBy(*order)
    offset = sum((F.col(f"_off{i}") for i in range(len(buckets))), F.lit(0))
    out = out.withColumn(ROW_NUMBER, offset + F.row_number().over(w_rows))
    return out.drop(*added, *[f"_off{i}" for i in range(len(buckets))])


def with_lookback_blocks(numbered: DataFrame, lookback: int,
                         block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Copy each numbered row into every block whose frames reach back to it.

    Adds ``_block`` (the block a copy belongs to) and ``_own_block``; rows
    with ``_block == _own_block`` are the originals.
    """
    r0 = F.col(ROW_NUMBER) - 1
    own = F.floor(r0 / F.lit(block_rows))
    last = F.floor((r0 + F.lit(lookback)) / F.lit(block_rows))
    return (numbered.withColumn(OWN_BLOCK, own)
            .withColumn(BLOCK, F.explode(F.sequence(own, last))))


def block_window(keys: Sequence[str]):
    """The window spec to use over ``with_lookback_blocks`` output."""
    return Window.partitionBy(*keys, BLOCK).orderBy(ROW_NUMBER)


def originals(df: DataFrame) -> DataFrame:
    """Drop the look-back copies and the helper columns."""
    return (df.filter(F.col(BLOCK) == F.col(OWN_BLOCK))
            .drop(BLOCK, OWN_BLOCK))
