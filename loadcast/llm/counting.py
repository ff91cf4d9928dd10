"""Token counts of whole texts, kept by digest so that no content is ever encoded twice."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from loadcast.llm.arrow import record_batch, slices
from loadcast.llm.sizes import broadcast_if_small
from loadcast.llm.tokens import encode_each, load_tokenizer
from loadcast.session import stage_table

COUNTED = "content binary, n_tokens long"
REMEMBERED_WORDS = 300_000
REMEMBERED_CHARS = 64
SPACE_RUN = re.compile(r"[ \t\n\r\f]+")


def drops_space(layout: dict) -> bool:
    """Whether a tokenizer file only ever encodes what lies between white space.

    It does if its first step takes the matches of a pattern that cannot hold white space and
    removes the rest; then the count of a text is the sum over its words.
    """
    step = layout.get("pre_tokenizer") or {}
    step = step["pretokenizers"][0] if step.get("type") == "Sequence" else step
    pattern = step.get("pattern", {}).get("Regex", " ") if step.get("behavior") == "Removed" and step.get("invert") else " "
    safe = re.sub(r"\[\^[^\]]*\\s[^\]]*\]", "", pattern)
    return not re.search(r"\s|\.|\[\^|\\[sSDWPXR]", safe) and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in layout["added_tokens"])


class TokenCounter:
    """Counts the tokens of texts with a vocabulary file of the ``tokenizers`` library or of ``sentencepiece``.

    Strings of special tokens inside a text count as the library takes them by default. Nothing is cut off or padded.
    """

    def __init__(self, vocabulary: bytes):
        self.words: dict[str, int] = {}
        if vocabulary.lstrip()[:1] != b"{":
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_proto=vocabulary)
            self.lengths = lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
            self.by_word = False
            return
        tokenizer = load_tokenizer(vocabulary.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.lengths = lambda texts: list(map(len, encode_each(tokenizer, texts)))
        self.by_word = drops_space(json.loads(vocabulary))

    def content(self, text: str | None) -> str:
        """What the count of a text depends on: runs of white space are one space where the tokenizer ignores them."""
        return SPACE_RUN.sub(" ", text or "").strip(" ") if self.by_word else text or ""

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each content."""
        if not self.by_word:
            return self.lengths(texts)
        cut, known = [text.split(" ") for text in texts], self.words
        fresh = list(set().union(*cut).difference(known))
        known.update(zip(fresh, self.lengths(fresh)))
        counts = [sum(map(known.__getitem__, words)) for words in cut]
        full = len(known) > REMEMBERED_WORDS
        for word in fresh:
            if full or len(word) > REMEMBERED_CHARS:
                del known[word]
        return counts


def tokenizer_version(vocabulary: bytes) -> str:
    """A digest of the vocabulary file and of the library that reads it."""
    import sentencepiece
    import tokenizers

    return hashlib.sha256(vocabulary + f"{tokenizers.__version__} {sentencepiece.__version__}".encode()).hexdigest()


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """``content`` and ``n_tokens`` of one tokenizer version; runs that ended side by side may have added a digest twice."""
    try:
        found = spark.read.schema(COUNTED).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        found = spark.createDataFrame([], COUNTED)
    return found.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, cache: str, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row; a null text counts as empty.

    ``cache`` is a folder that all executors reach. It holds the counts of each tokenizer version by
    the SHA-256 of the content, in which runs of white space are one space where the tokenizer
    ignores them. Rows whose digest it lacks are encoded once per digest, and their
    counts are appended in one commit, so that a run that fails leaves the cache as it was. Only digests are
    shuffled; a text is read where it lies, as long as the rows to encode are few enough
    to name to every task. Repeated and null ids keep a row each; other columns are ignored.
    """
    spark, path = docs.sparkSession, f"{cache.rstrip('/')}/tokenizer={tokenizer_version(vocabulary)}"
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                       F.xxhash64(text).alias("place"), text.alias("text"))
    shared = spark.sparkContext.broadcast(vocabulary)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content = TokenCounter(shared.value).content
        for batch in batches:
            found = [hashlib.sha256(content(text.as_py()).encode()).digest() for text in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.binary())], names=keys.names)

    keys = StructType([*rows.schema.fields[:3], StructField("content", BinaryType())])
    keyed = stage_table(rows.mapInArrow(digests, keys), "contents")
    misses = (keyed.groupBy("content").agg(F.min_by(F.struct("place", "doc_id"), F.struct("place", "doc_id")).alias("row"))
              .join(read_counts(spark, path), "content", "left_anti").select("content", "row.place", F.col("row.doc_id").alias("chosen")))
    misses = broadcast_if_small(stage_table(misses, "misses"))
    chosen = rows.join(misses, (rows["place"] == misses["place"]) & rows["doc_id"].eqNullSafe(misses["chosen"]))
    schema = pa.schema([("content", pa.binary()), ("n_tokens", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(shared.value)
        for found, texts in slices(batches):
            yield record_batch(schema, [found, counter.count([counter.content(text) for text in texts])])

    chosen.select("content", "text").mapInArrow(run, COUNTED).write.mode("append").parquet(path)
    return keyed.join(read_counts(spark, path), "content").select("doc_id", "n_bytes", "n_tokens")
