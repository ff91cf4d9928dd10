"""Corpus jobs over the tables of one folder: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm import (alignment, codes, contamination, counting, duplicates, language, neighbours, packing, privacy,
                          quality, toxicity, urls, whitening)
from loadcast.llm.sampling import fold
from loadcast.llm.tokens import read_tokenizer, read_vocabulary
from loadcast.session import fresh_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training windows of 1,024 tokens, with a checksum of its ids."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), read_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, read them back, and list each document's place and checksum."""
    path = fresh_path(spark, "token-files")
    codes.write_token_files(table(spark, folder, "documents"), path, read_tokenizer())
    return codes.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, from dictionaries that three quarters of the documents taught."""
    docs = table(spark, folder, "documents")
    dictionaries = language.fit_dictionaries(docs.filter(fold("doc_id", 4) != 2))
    return (language.identify_language(docs, dictionaries)
            .select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "accepted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, from a lexicon that four fifths of the labels taught."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    lexicon = toxicity.fit_lexicon(docs, labels.filter(fold("doc_id", 5) != 0))
    return (toxicity.score_toxicity(docs, lexicon)
            .select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, from trees that two thirds of the labels taught."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    trees = quality.fit_quality(docs, labels.filter(fold("doc_id", 3) != 1))
    return (quality.score_quality(docs, trees)
            .select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: counts and a checksum of the exact kinds, and all spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = privacy.find_personal_data(docs, privacy.fit_span_classifier(docs)).select("doc_id", "personal_spans")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("personal_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("personal_spans", lambda s: s["kind"].isin(*privacy.BASE_KINDS))
    return found.select("doc_id", *(count(kind) for kind in privacy.BASE_KINDS),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("personal_spans")).alias("spans"))


#: Sites to block and to allow; the longest that fits an address decides.
SITE_RULES = [urls.UrlRule("net/", "block"), urls.UrlRule("example.net/en/", "allow"),
              urls.UrlRule("example.com/de/", "block"), urls.UrlRule("org/fr/", "allow")]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each crawled page, by listed sites and by address parts mined from the labels.

    The number at the end of an address's path names the document that the page became, whose labels count.
    """
    pages, labels = table(spark, folder, "pages").select("page_id", "url"), table(spark, folder, "labels")
    number = F.regexp_extract(urls.host_and_path(F.col("url"))[1], r"/([0-9]{1,18})(?:\.html)?/?$", 1).try_cast("long")
    labelled = pages.select("url", number.alias("doc_id")).join(
        labels.select("doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad")), "doc_id")
    return urls.judge_urls(pages, SITE_RULES, urls.mine_rules(labelled)).select("page_id", "host", "path", "rule", "verdict")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark questions, verbatim or with other numbers and names."""
    found = contamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "share", "verbatim")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to nine tenths, each named after its smallest id."""
    return duplicates.duplicate_groups(table(spark, folder, "documents"), width=3, percent=90)


def document_token_counts(spark: SparkSession, folder: str, cache: str | None = None) -> DataFrame:
    """Size and token count of each document, and whether it passes 2,048 tokens.

    Counts found in ``cache`` are used again; without one the run starts a new cache.
    """
    vocabulary = read_vocabulary("word_bpe_49k.json")
    counts = counting.count_tokens(table(spark, folder, "documents"), cache or fresh_path(spark, "token-counts"), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in each document, and how usual its pairs of tokens are."""
    aligned = alignment.align_tokens(table(spark, folder, "documents"), read_tokenizer(), read_vocabulary("piece_bpe_32k.model"), hashed=True)
    return alignment.score_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                                 F.col("groups").alias("groups_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of each vector."""
    return whitening.whiten(table(spark, folder, "embeddings"))
