"""Bounded samples of labelled rows, the only rows that the small classifiers are fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: Column | str, folds: int) -> Column:
    """The part of ``folds`` that an id falls in, from a checksum of its text."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``rows`` labelled documents, chosen by a hash of the id.

    Rows with a null id or label are left out; of repeated ids one label is kept.
    """
    chosen = (labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.min(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def sample_per_label(docs: DataFrame, label: str, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` documents of each label value, chosen by a hash of the id."""
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).cast("string").alias("label"))
              .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= rows).drop("place"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id").select("text", "label")
