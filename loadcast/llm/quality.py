"""Document quality from statistics of the whole text, scored by boosted trees."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.llm.arrow import record_batch, slices
from loadcast.llm.boosting import FlatTrees, fit_trees
from loadcast.llm.sampling import labelled_sample

#: Byte classes whose shares describe a text: lower case, upper case, digits, stops, other signs, spaces, line ends.
CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:?'\"-", "!", "|",
           "#$%&*+/<=>@\\^_`{}~()[]", " \t", "\n\r")
CLASS_OF = np.full(256, len(CLASSES))
for _k, _members in enumerate(CLASSES):
    CLASS_OF[list(_members.encode())] = _k
FEATURES = len(CLASSES) + 1 + 10


def statistics(text: str | None) -> np.ndarray:
    """Shares of byte classes, then length, word and line statistics; all zero for an empty text."""
    out = np.zeros(FEATURES)
    if not text:
        return out
    counts = np.bincount(np.frombuffer(text.encode(), "u1"), minlength=256)
    shares = np.bincount(CLASS_OF, counts, len(CLASSES) + 1) / counts.sum()
    words, lines = text.split(), text.split("\n")
    seen = Counter(words)
    n = max(len(words), 1)
    sentences = text.split(". ")
    out[:len(shares)] = shares
    out[len(shares):] = (np.log1p(len(text)), np.log1p(len(words)), len(text) / n, len(seen) / n,
                         max(seen.values(), default=0) / n, len(lines) / n, len(set(lines)) / len(lines),
                         len(set(sentences)) / len(sentences), max(map(len, words), default=0),
                         sum(a == b for a, b in zip(words, words[1:])) / n)
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 20_000) -> FlatTrees:
    """Fit the trees on the statistics of at most ``max_rows`` labelled documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("label", pa.int32()), ("x", pa.list_(pa.float64()))])
        for _, texts, marks in slices(batches):
            yield record_batch(schema, [marks, [statistics(t) for t in texts]])

    sample = labelled_sample(docs, labels, label, max_rows).select("doc_id", "text", "label")
    rows = sample.mapInArrow(run, "label int, x array<double>").toPandas()
    x = np.stack(rows.x) if len(rows) else np.zeros((0, FEATURES))
    order = np.lexsort(x.T)
    return fit_trees(x[order], rows.label.to_numpy("f8")[order])


def score_quality(docs: DataFrame, trees: FlatTrees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the likelihood that a document is of good quality, for every row.

    Null and empty texts are scored on zero statistics. Rows stay one to one; other columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in slices(batches):
            yield record_batch(schema, [doc_ids, trees.predict(np.stack([statistics(t) for t in texts]))])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        run, "doc_id long, score double")
