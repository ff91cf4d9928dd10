"""Token files of directly addressable codes: any id is read without decoding its block.

An id is split into chunks of eight bits. Level 0 holds every id's lowest chunk;
a bitmap marks the ids that go on, and the next level holds only those. A rank
directory counts the marks before each group of ``GROUP`` ids, which turns a
position on one level into the position on the next.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcast.llm.arrow import record_batch, slices
from loadcast.llm.tokens import ID, TextEncoder

GROUP = 512
BLOCK_IDS = 1 << 20

BLOCKS = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("lengths", pa.list_(pa.int64())), ("codes", pa.binary())])
BLOCK_COLUMNS = "part int, before long, doc_ids array<long>, lengths array<long>, codes binary"
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def encode_block(ids: np.ndarray) -> bytes:
    """Levels one after another: count, whether another level follows, chunks, bitmap, rank directory."""
    out, rest = [], ids.astype("u4")
    while True:
        high = rest >> 8
        goes_on = high > 0
        more = bool(goes_on.any())
        out.append(struct.pack("<IB", len(rest), more) + (rest & 255).astype("u1").tobytes())
        if not more:
            return b"".join(out)
        marks = np.packbits(goes_on, bitorder="little")
        in_group = np.add.reduceat(goes_on, np.arange(0, len(rest), GROUP), dtype="i8")
        out += [marks.tobytes(), (np.cumsum(in_group) - in_group).astype("<u4").tobytes()]
        rest = high[goes_on]


def _levels(codes: bytes) -> Iterator[tuple[np.ndarray, np.ndarray | None, np.ndarray | None]]:
    at, more = 0, 1
    while more:
        count, more = struct.unpack_from("<IB", codes, at)
        chunks = np.frombuffer(codes, "u1", count, at + 5)
        at += 5 + count
        if not more:
            yield chunks, None, None
            return
        marks = np.frombuffer(codes, "u1", -(-count // 8), at)
        ranks = np.frombuffer(codes, "<u4", -(-count // GROUP), at + len(marks))
        at += len(marks) + ranks.nbytes
        yield chunks, marks, ranks


def decode_block(codes: bytes) -> np.ndarray:
    """All ids of a block."""
    ids, where, shift = None, None, 0
    for chunks, marks, _ in _levels(codes):
        if ids is None:
            ids, where = chunks.astype("u4"), slice(None)
        else:
            ids[where] |= chunks.astype("u4") << shift
        if marks is not None:
            on = np.flatnonzero(np.unpackbits(marks, count=len(chunks), bitorder="little"))
            where = on if shift == 0 else where[on]
        shift += 8
    return ids


def id_at(codes: bytes, position: int) -> int:
    """One id of a block, read through the rank directories alone."""
    value, shift = 0, 0
    for chunks, marks, ranks in _levels(codes):
        value |= int(chunks[position]) << shift
        if marks is None or not marks[position >> 3] >> (position & 7) & 1:
            return value
        group = position // GROUP
        bits = np.unpackbits(marks[group * GROUP // 8:position // 8 + 1], bitorder="little")
        position = int(ranks[group]) + int(bits[:position - group * GROUP].sum())
        shift += 8
    return value


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize every document and write the ids below ``path`` in ascending order of document id.

    Each document is its ids and ``end_id``; a null text counts as empty. The
    files lie in range partitions of the id, each sorted; null ids come first and
    repeated ids keep a document each. A row is a block of whole documents with
    about ``BLOCK_IDS`` ids, stored as Parquet so that any Hadoop file system can
    hold it and a lost task leaves nothing behind. Other columns are ignored.
    """
    spec, end = docs.sparkSession.sparkContext.broadcast(tokenizer), np.array([end_id], ID).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, doc_ids, held, size = TaskContext.get().partitionId(), 0, [], [], 0
        encoder = TextEncoder(spec.value)

        def block() -> pa.RecordBatch:
            codes = encode_block(np.frombuffer(b"".join(held), ID))
            return record_batch(BLOCKS, [[part], [before], [doc_ids], [[len(h) // ID.itemsize for h in held]], [codes]])

        for some_ids, texts in slices(batches):
            for doc_id, ids in zip(some_ids, encoder.encode([t or "" for t in texts])):
                doc_ids.append(doc_id)
                held.append(ids + end)
                size += len(ids) // ID.itemsize + 1
                if size >= BLOCK_IDS:
                    yield block()
                    before, doc_ids, held, size = before + size, [], [], 0
        if held:
            yield block()

    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(run, BLOCK_COLUMNS).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of written token files: ``doc_id``, ``start`` (ids before it in all files), ``n_tokens``, ``ids``.

    The start of each range partition is a running sum over one row per
    partition, which is small enough to send to every task.
    """
    blocks = spark.read.schema(BLOCK_COLUMNS).parquet(path)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    totals = blocks.groupBy("part").agg(F.sum(size).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("part_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for starts, doc_ids, lengths, codes in slices(batches, 1):
            ids = decode_block(codes[0]).astype(ID)
            ends = np.cumsum(lengths[0])
            begins = ends - lengths[0]
            yield record_batch(DOCUMENTS, [doc_ids[0], begins + starts[0], lengths[0],
                                           [ids[a:b].tobytes() for a, b in zip(begins, ends)]])

    return (blocks.join(F.broadcast(starts), "part")
            .select((F.col("part_start") + F.col("before")).alias("start"), "doc_ids", "lengths", "codes")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary"))
