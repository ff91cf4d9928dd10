"""Column helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, even where a lambda inside ``body`` uses it for each element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def no_items(kind: str) -> Column:
    """An empty growing list of elements of a SQL type, for ``with_item`` inside an aggregate."""
    return F.expr(f"struct(CAST(array() AS array<array<{kind}>>) AS full, CAST(array() AS array<{kind}>) AS open)")


def with_item(held: Column, item: Column, together: int = 200) -> Column:
    """The list with one more element. Spark copies an array that grows, so only the last few elements are copied each time."""
    return F.when(F.size(held["open"]) < together, F.struct(held["full"].alias("full"), F.concat(held["open"], F.array(item)).alias("open"))
                  ).otherwise(F.struct(F.concat(held["full"], F.array(held["open"])).alias("full"), F.array(item).alias("open")))


def all_items(held: Column) -> Column:
    """The elements of a grown list as one array."""
    return F.flatten(F.concat(held["full"], F.array(held["open"])))
