"""Packing tokenized documents into fixed training windows with little padding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.llm.arrow import record_batch, slices
from loadcast.llm.tokens import ID, TextEncoder

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
COLUMNS = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
EMIT_BYTES = 8 << 20


class OpenWindows:
    """Open windows in a segment tree over their remaining capacity."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, room: int, window_id: int) -> None:
        if room:
            self.windows[room].append(window_id)
            self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, id) of the fullest window that still holds ``length`` tokens."""
        count, node = self.count, length + self.leaves
        if not count[node]:
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.windows[room].pop()


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The window and the offset of each piece, longest pieces placed first, and the number of windows."""
    opened, used = OpenWindows(window), 0
    where, offset = np.empty(len(lengths), "i8"), np.empty(len(lengths), "i8")
    for k in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[k])
        if found := opened.take(length):
            room, target = found
        else:
            room, target, used = window, used, used + 1
        where[k], offset[k] = target, window - room
        opened.put(room - length, target)
    return where, offset, used


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0,
                   buffer_tokens: int = 8_000_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize every document and place its pieces into windows of at most ``window`` ids.

    ``tokenizer`` is the JSON text of a tokenizer file. Each document is its ids
    and ``end_id``; a null text counts as empty, so its one piece is ``end_id``.
    Documents longer than a window are first cut into full windows. What remains
    is gathered up to ``buffer_tokens`` ids and placed by best-fit decreasing, so
    a task's memory is bounded and nothing is shuffled. Each input row is a
    document of its own, repeated rows and null ids included; other columns are
    ignored. Returns a row per piece, with ``ids`` as little-endian unsigned
    32-bit integers. An empty table gives no pieces.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end, width = np.array([end_id], ID).tobytes(), window * ID.itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 33
        full, rest, held = [], [], 0

        def placed(rest: list, next_id: int) -> tuple[list, int]:
            where, offset, used = best_fit_decreasing(np.array([len(r[2]) // ID.itemsize for r in rest], "i8"), window)
            return [(*r, next_id + int(w), int(o)) for r, w, o in zip(rest, where, offset)], next_id + used

        def emit(rows: list) -> Iterator[pa.RecordBatch]:
            at = 0
            while at < len(rows):
                stop, size = at, 0
                while stop < len(rows) and size < EMIT_BYTES:
                    size, stop = size + len(rows[stop][2]), stop + 1
                doc, start, ids, total, sequence, offset = zip(*rows[at:stop])
                yield record_batch(PIECES, [doc, start, [len(i) // ID.itemsize for i in ids], ids, total, sequence, offset])
                at = stop

        encoder = TextEncoder(spec.value)
        for doc_ids, texts in slices(batches):
            for doc_id, ids in zip(doc_ids, encoder.encode([t or "" for t in texts])):
                ids += end
                total, cut = len(ids) // ID.itemsize, len(ids) - len(ids) % width
                for at in range(0, cut, width):
                    full.append((doc_id, at // ID.itemsize, ids[at:at + width], total, next_id, 0))
                    next_id += 1
                if cut < len(ids):
                    rest.append((doc_id, cut // ID.itemsize, ids[cut:], total))
                    held += (len(ids) - cut) // ID.itemsize
            yield from emit(full)
            full = []
            if held >= buffer_tokens:
                rows, next_id = placed(rest, next_id)
                yield from emit(rows)
                rest, held = [], 0
        rows, next_id = placed(rest, next_id)
        yield from emit(rows)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, COLUMNS)
