"""Near duplicates: all documents whose word-shingle sets reach a Jaccard similarity.

Two sets that are similar enough differ in at most ``d`` shingles. If the shingle
universe is cut into ``m`` segments, the two agree on at least ``m - d`` of them, so of any
``d + 1`` segments that both choose by one common order, one is the same. ``m`` is fixed for a
band of sizes, ``d`` follows from each set's own size and its largest partner's. The order puts
segments last that consist of common shingles, so that shared boilerplate brings few
documents together. Sets that can differ in one shingle only are instead looked up whole
and with each shingle deleted. Documents that meet are compared by shingle counts, then
exactly by their texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.llm.arrow import record_batch, slices
from loadcast.llm.components import connected_components
from loadcast.llm.sizes import broadcast_if_small
from loadcast.llm.shingles import mix, shingle_set
from loadcast.session import stage_table

CELLS = 256
BAND_GROWTH = 2.0
SMALL_BUCKET = 128
SEGMENTS_PER_KEY = 2


def most_different(sizes: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles in which two similar sets can differ, from the sum of their sizes."""
    return (100 - percent) * sizes // (100 + percent)


@cache
def band_start(band: int) -> int:
    """Smallest set size of a band of sizes."""
    return 1 if band == 0 else max(band_start(band - 1) + 1, math.ceil(band_start(band - 1) * BAND_GROWTH))


def index_keys(shingles: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """The keys under which a set is looked up, in its own band and in the next if a larger partner can lie there.

    ``common`` holds frequent shingles, sorted. It decides only how well the keys tell sets apart.
    """
    keys, band = [], 0
    while band_start(band + 1) <= len(shingles):
        band += 1
    place = np.minimum(np.searchsorted(common, shingles), max(len(common) - 1, 0))
    rare = common[place] != shingles if len(common) else np.ones(len(shingles), bool)
    largest = 100 * len(shingles) // percent
    for own in (band, band + 1):
        end = band_start(own + 1) - 1
        if largest < band_start(own):
            break
        most = int(most_different(2 * end, percent)) + 1
        value = mix(shingles + np.uint64(own))
        if most <= 2:
            whole = value.sum(dtype="u8")
            keys.append(np.append(whole - value, whole) if most == 2 else np.array([whole]))
            continue
        need = int(most_different(len(shingles) + min(largest, end), percent)) + 1
        count = SEGMENTS_PER_KEY * most
        segment = ((shingles >> np.uint64(8)) % np.uint64(count)).astype("i8")
        order = np.argsort(segment, kind="stable")
        filled, start = np.unique(segment[order], return_index=True)
        total = np.zeros(count, "u8")
        total[filled] = np.add.reduceat(value[order], start)
        key = mix(mix(total) + np.arange(count, dtype="u8") + np.uint64(own << 32))
        telling = np.bincount(segment[rare], minlength=count) > 0
        keys.append(key[np.lexsort((key, ~telling))[:need]])
    return np.unique(np.concatenate(keys)).view("i8")


def common_shingles(docs: DataFrame, width: int, rows: int = 20_000, limit: int = 200_000) -> np.ndarray:
    """The most frequent shingles of at most ``rows`` documents, chosen by a hash of the id; each in four or more."""
    schema = pa.schema([("shingle", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (texts,) in slices(batches):
            yield record_batch(schema, [np.concatenate([shingle_set(t, width) for t in texts]).view("i8")])

    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    counts = (docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text").mapInArrow(run, "shingle long")
              .groupBy("shingle").count().filter("count > 3").orderBy(F.desc("count"), "shingle").limit(limit))
    return np.sort(counts.select("shingle").toPandas().shingle.to_numpy("i8").view("u8"))


def cell_counts(shingles: np.ndarray) -> bytes:
    """Shingles per cell of the universe, at most 255: their differences never exceed those of the sets."""
    return np.minimum(np.bincount((shingles & np.uint64(CELLS - 1)).astype("i8"), minlength=CELLS), 255).astype("u1").tobytes()


def meeting_pairs(sizes: np.ndarray, cells: np.ndarray, known: np.ndarray | None, percent: int) -> tuple[list, list]:
    """Pairs within one bucket that may be similar, as positions.

    Without ``known`` groups, only as many pairs as join all that are connected. With
    them, every possible pair between different groups.
    """
    left, right, waiting, rest = [], [], [], np.arange(len(sizes))
    while len(rest) and (known is None or len(rest) > 1):
        if known is None and waiting:
            at = waiting.pop()
        else:
            at, rest = int(rest[0]), rest[1:]
        others = rest if known is None else rest[known[rest] != known[at]]
        near = np.abs(cells[others] - cells[at]).sum(axis=1) <= most_different(sizes[others] + sizes[at], percent)
        left += [at] * int(near.sum())
        right += others[near].tolist()
        if known is None:
            waiting += others[near].tolist()
            rest = rest[~near]
    return left, right


def small_bucket_pairs(start: np.ndarray, count: np.ndarray, sizes: np.ndarray, cells: np.ndarray,
                       known: np.ndarray | None, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Possible pairs of many small buckets at once, as positions.

    Without ``known`` groups, each row is compared with its bucket's first. With them,
    with every later row of another group in its bucket.
    """
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    row, until = np.repeat(start, count) + place, np.repeat(start + count, count)
    left, right = [], []
    for away in range(1, int(count.max(initial=0))):
        if known is None:
            one, other = row[place == away] - away, row[place == away]
        else:
            one = row[row + away < until]
            one = one[known[one] != known[one + away]]
            other = one + away
        near = np.abs(cells[one] - cells[other]).sum(axis=1) <= most_different(sizes[one] + sizes[other], percent)
        left.append(one[near])
        right.append(other[near])
    none = np.zeros(1, "i8")[:0]
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _candidates(buckets: DataFrame, percent: int, across: bool) -> DataFrame:
    """Pairs ``a``, ``b`` to compare, from rows of key, doc_id, size, cells and group."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        held: list[pa.RecordBatch] = []

        def pairs(table: pa.Table) -> pa.RecordBatch:
            key, doc, size, group = (table[c].to_numpy() for c in ("key", "doc_id", "size", "group"))
            cells = np.frombuffer(b"".join(table["cells"].to_pylist()), "u1").reshape(-1, CELLS).astype("i2")
            start = np.concatenate([[0], np.flatnonzero(np.diff(key)) + 1])
            count = np.diff(np.append(start, len(key)))
            mixed = np.minimum.reduceat(group, start) != np.maximum.reduceat(group, start)
            left, right = small_bucket_pairs(start, count * (mixed & (count <= SMALL_BUCKET)), size, cells, group if across else None, percent)
            found = list(zip(doc[left].tolist(), doc[right].tolist()))
            for k in np.flatnonzero(mixed & (count > SMALL_BUCKET)):
                part = slice(start[k], start[k] + count[k])
                left, right = meeting_pairs(size[part], cells[part], group[part] if across else None, percent)
                found += zip(doc[part][left].tolist(), doc[part][right].tolist())
            fresh = list(set(found) - seen)
            if len(seen) < 1_000_000:
                seen.update(fresh)
            return record_batch(schema, [[p[0] for p in fresh], [p[1] for p in fresh]])

        for batch in batches:
            if not batch.num_rows:
                continue
            key = batch.column("key").to_numpy()
            last = int(np.searchsorted(key, key[-1]))
            if last:
                yield pairs(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield pairs(pa.Table.from_batches(held))

    ordered = buckets.select("key", "doc_id", "size", "cells", "group").repartition("key").sortWithinPartitions("key", "doc_id")
    return ordered.mapInArrow(run, "a long, b long").distinct()


def _plausible(pairs: DataFrame, cells: DataFrame, percent: int) -> DataFrame:
    """The pairs whose shingle counts do not rule them out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch[c].to_pylist()), "u1").reshape(-1, CELLS).astype("i2") for c in ("one", "other"))
            near = np.abs(one - other).sum(axis=1) <= most_different(batch["sizes"].to_numpy(), percent)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    first = cells.select(F.col("doc_id").alias("a"), F.col("size").alias("own"), F.col("cells").alias("one"))
    second = cells.select(F.col("doc_id").alias("b"), "size", F.col("cells").alias("other"))
    return (pairs.join(first, "a").join(second, "b").select("a", "b", (F.col("own") + F.col("size")).alias("sizes"), "one", "other")
            .mapInArrow(run, "a long, b long"))


def _groups(links: DataFrame) -> DataFrame:
    return connected_components(links).withColumnRenamed("id", "doc_id").withColumnRenamed("component", "group")


def _similar(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose sets, made anew from the texts, reach the similarity. Only texts in a pair are shuffled."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a, b, first, second in slices(batches):
            keep, last, ours = [], None, None
            for k, (text, other) in enumerate(zip(first, second)):
                if last is None or text != last:
                    last, ours = text, shingle_set(text, width)
                theirs = shingle_set(other, width)
                shared = len(np.intersect1d(ours, theirs, assume_unique=True))
                if 100 * shared >= percent * (len(ours) + len(theirs) - shared):
                    keep.append(k)
            yield record_batch(schema, [[a[k] for k in keep], [b[k] for k in keep]])

    pairs = stage_table(pairs, "pairs")
    one = (docs.select(F.col("doc_id").alias("a"), F.col("text").alias("first"))
           .join(broadcast_if_small(pairs.select("a").distinct()), "a", "left_semi"))
    other = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("second")).join(broadcast_if_small(pairs), "b")
    return other.join(one, "a").select("a", "b", "first", "second").mapInArrow(run, "a long, b long")


def duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document with a ``doc_id`` and ``text``.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity
    of at least ``percent`` hundredths; a component is named after its smallest id. Equal
    sets are joined first and only one of them is compared further. Documents without
    words are linked with nothing. Rows with a null id are left out, repeated ids count
    once (with the greatest text), other columns are ignored.
    """
    docs = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, width))
    schema = pa.schema([("doc_id", pa.int64()), ("size", pa.int64()), ("sum", pa.int64()), ("sum2", pa.int64()),
                        ("cells", pa.binary()), ("keys", pa.list_(pa.int64()))])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in slices(batches):
            sets = [shingle_set(t, width) for t in texts]
            sums = [(s.sum(dtype="u8"), mix(s + np.uint64(1)).sum(dtype="u8")) for s in sets]
            yield record_batch(schema, [doc_ids, [len(s) for s in sets], *np.array(sums, "u8").view("i8").T.copy(),
                                        [cell_counts(s) for s in sets],
                                        [index_keys(s, common.value, percent) if len(s) else [] for s in sets]])

    described = stage_table(docs.mapInArrow(describe, "doc_id long, size long, sum long, sum2 long, cells binary, keys array<long>"), "shingle-sets")
    sets = described.drop("cells", "keys").groupBy("doc_id").agg(F.max(F.struct("size", "sum", "sum2")).alias("s")).select("doc_id", "s.*")
    classes = sets.filter("size > 0").groupBy("size", "sum", "sum2").agg(F.min("doc_id").alias("first"))
    copies = stage_table(sets.join(classes, ["size", "sum", "sum2"]).filter("doc_id <> first").select("doc_id"), "copies")
    firsts = described.filter("size > 0").join(broadcast_if_small(copies), "doc_id", "left_anti")
    same_key = Window.partitionBy("key")
    keys = stage_table(firsts.select("doc_id", F.explode("keys").alias("key"))
                       .withColumn("mates", F.count("*").over(same_key)).withColumn("lowest", F.min("doc_id").over(same_key))
                       .filter("mates > 1").drop("mates"), "shared-keys")
    cells = described.select("doc_id", "size", "cells").dropDuplicates(["doc_id"])

    def undecided(groups: DataFrame) -> DataFrame:
        """The rows of keys that documents of several groups share."""
        labelled = keys.drop("lowest").join(groups, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
        several = labelled.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
        return labelled.join(several.select("key"), "key", "left_semi").join(cells, "doc_id")

    nearest = keys.filter("lowest < doc_id").select(F.col("lowest").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = stage_table(_similar(_plausible(nearest, cells, percent), docs, width, percent), "links")
    groups = _groups(links)
    for across in (False, True):
        more = stage_table(_similar(_candidates(undecided(groups), percent, across), docs, width, percent), "links")
        if not more.isEmpty():
            links = links.union(more)
            groups = _groups(links)
    named = classes.join(groups.withColumnRenamed("doc_id", "first"), "first", "left").select(
        "size", "sum", "sum2", F.coalesce("group", "first").alias("component_id"))
    return (sets.join(named, ["size", "sum", "sum2"], "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))
