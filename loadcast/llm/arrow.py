"""Small helpers for functions that Spark runs on Arrow batches inside its tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

SLICE_ROWS = 512


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[list[list]]:
    """The columns of each batch as Python lists, a few hundred rows at a time to bound memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield [column.to_pylist() for column in batch.slice(at, rows).columns]


def record_batch(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, type=f.type) for c, f in zip(columns, schema)],
        schema=schema)
