"""Nearest neighbours by inner product from a forest of sorted hash strings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 32
#: Below this, comparing all rows costs little and a forest would miss near ones.
SMALL_FOREST = 1000
FOUND = "query_id long, vec_id long, score double"


class HashForest:
    """Per tree, the rows sorted by the signs of their products with ``BITS`` random directions."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 7):
        self.vectors = vectors
        self.directions = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees * BITS)).astype("f4")
        hashes = self.hashes(vectors)
        self.order = np.argsort(hashes, axis=1, kind="stable").astype("i4")
        self.sorted = np.take_along_axis(hashes, self.order, axis=1)

    def hashes(self, vectors: np.ndarray) -> np.ndarray:
        signs = (vectors.astype("f4") @ self.directions > 0).reshape(len(vectors), -1, BITS)
        return np.ascontiguousarray((signs.astype("u8") << np.arange(BITS - 1, -1, -1, dtype="u8")).sum(axis=2).T)

    def search(self, queries: np.ndarray, k: int, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and scores of the best ``k`` candidates of each query, and all that tie with the last.

        All trees start at the longest prefixes and go up together, a bit at a time, until the
        different rows under the prefixes are ``reach`` of all rows of the forest and at least ``k``.
        In a forest of up to ``SMALL_FOREST`` rows all are candidates.
        """
        wanted, rows = self.hashes(queries), len(self.vectors)
        low, high = (np.zeros((BITS + 1, *wanted.shape), "i4") for _ in range(2))
        for cut in range(BITS + 1):
            start = wanted >> np.uint64(cut) << np.uint64(cut)
            for tree, codes in enumerate(self.sorted):
                low[cut, tree] = np.searchsorted(codes, start[tree])
                high[cut, tree] = np.searchsorted(codes, start[tree] + np.uint64((1 << cut) - 1), side="right")
        least = rows if rows <= SMALL_FOREST else min(max(reach * rows, k), rows)
        first = ((high - low).sum(axis=1) >= least).argmax(axis=0)
        for q, query in enumerate(queries):
            mask = np.zeros(rows, bool)
            for cut in range(first[q], BITS + 1):
                for tree, order in enumerate(self.order):
                    mask[order[low[cut, tree, q]:high[cut, tree, q]]] = True
                if np.count_nonzero(mask) >= least:
                    break
            at = np.flatnonzero(mask)
            rough = self.vectors[at] @ query
            if len(at) > k:
                edge = np.partition(rough, -k)[-k]
                at = at[rough >= edge - 1e-9 * max(1.0, abs(edge))]
            yield at, (self.vectors[at] * query).sum(axis=1)


def usable(vector: Column) -> Column:
    """A vector with components, all finite and not all zero."""
    real = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & real & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, trees: int = 32, reach: float = 0.7,
            block_floats: int = 1 << 20, query_rows: int = 1000) -> DataFrame:
    """The ``k`` rows of ``vec_id`` and ``embedding`` with the largest inner product to each query row but itself.

    Every row is indexed. The index lies in blocks of about ``block_floats`` numbers, each
    with its own forest, and each block of queries visits each block of the index, so no task
    holds more than two blocks. Of equal vectors only the ``k + 1`` smallest ids can appear
    among the results, so the others are left out first. Scores are sums in double precision;
    ties go to the smaller id. Unusable vectors and null ids take no part; a vector meets only vectors of its
    own length. Repeated ids count once, with the smallest vector. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``.
    """
    rows = vectors.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    once = lambda df: df.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("size", F.size("embedding"))
    queries = once(rows.filter(is_query))
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    index = once(rows).withColumn("copy", F.row_number().over(equal)).filter(F.col("copy") <= k + 1).drop("copy")
    total, floats = rows.agg(F.count("*"), F.coalesce(F.sum(F.size("embedding").cast("long")), F.lit(0))).first()
    blocks, groups = max(1, -(-floats // block_floats)), max(1, -(-total // (20 * query_rows)))

    def spread(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)))))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        held = held.sort_values("vec_id")
        ids, forest, out = held.vec_id.to_numpy(), HashForest(np.stack(held.embedding), trees), []
        for query_id, (at, scores) in zip(asked.vec_id, forest.search(np.stack(asked.embedding), k + 1, reach)):
            at, scores = at[ids[at] != query_id], scores[ids[at] != query_id]
            best = np.lexsort((ids[at], -scores))[:k]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at[best]], "score": scores[best]}))
        return pd.concat(out)

    keys = ["size", "block", "group"]
    found = (spread(queries, "group", groups, "block", blocks).groupBy(*keys)
             .cogroup(spread(index, "block", blocks, "group", groups).groupBy(*keys)).applyInPandas(search, FOUND))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
