"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the
folder of tables. All but the last return the columns of the documents. ``run`` writes the result of
each stage and reads it back, so that a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm import contamination, duplicates, language, packing, privacy
from loadcast.llm.queries import table
from loadcast.llm.sizes import broadcast_if_small
from loadcast.llm.tokens import read_tokenizer
from loadcast.session import stage_table


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a recognised language; texts without letters and longer ones that no language fits go."""
    return language.keep_accepted(docs, language.fit_dictionaries(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near duplicates (five-word shingles, 0.8).

    Where ids are null or repeated, rows are told apart by id and text; equal rows count once.
    """
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    keyed = docs.withColumn("__key", F.col("doc_id") if rows == ids else contamination.row_key())
    groups = duplicates.duplicate_groups(keyed.select(F.col("__key").alias("doc_id"), "text"))
    groups = stage_table(groups.withColumnRenamed("doc_id", "__key"), "duplicate-groups")
    copies = groups.filter("component_id <> __key").select("__key")
    if rows > ids:
        order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("__key"))
        first = keyed.join(groups, "__key").groupBy("component_id").agg(F.min(order)["__key"].alias("__key"))
        copies = stage_table(groups.join(first, "__key", "left_anti").select("__key"), "copies")
        keyed = keyed.dropDuplicates(["__key"])
    return keyed.join(broadcast_if_small(copies), "__key", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark questions, verbatim or with other numbers and names."""
    found = contamination.find_contamination(docs, table(spark, folder, "benchmark")).select("row_key").distinct()
    found = stage_table(found, "leaks")
    return docs.join(broadcast_if_small(found), contamination.row_key() == found["row_key"], "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents with personal data replaced by its kind, and ``n_chars`` brought up to date."""
    found = privacy.find_personal_data(docs, privacy.fit_span_classifier(docs))
    clean = privacy.redact(found).select(docs.columns)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents, placed in training windows of 1,024 tokens."""
    return packing.pack_documents(docs, read_tokenizer())


STAGES = [
    ("language", keep_identified),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
