"""Token counts against direct encoding, and the cache that keeps them. All texts are made up for these tests."""

import os

import pytest
from pyspark.sql import functions as F

from loadcast.llm import counting
from loadcast.llm.tokens import read_vocabulary

TEXTS = [None, "", " ", "Émile  a \n b's <|endoftext|> 12", "x<|endoftext|>y <|ENDOFTEXT|>", "river stone " * 3000, "River\tstone", "River stone",
         "é ΑΣ. Σ x\x1cy", "a-1" * 9000, "River stone"]


def direct(vocabulary: bytes, text: str) -> int:
    if vocabulary[:1] != b"{":
        from sentencepiece import SentencePieceProcessor
        return len(SentencePieceProcessor(model_proto=vocabulary).encode(text))
    from tokenizers import Tokenizer
    return len(Tokenizer.from_str(vocabulary.decode()).encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_direct_encoding(spark, tmp_path, name):
    docs = spark.createDataFrame([(i if i else None, t, 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int").repartition(3)
    vocabulary = read_vocabulary(name)
    found = counting.count_tokens(docs, str(tmp_path), vocabulary).orderBy(F.col("doc_id").asc_nulls_first()).collect()
    assert [(r.n_bytes, r.n_tokens) for r in found] == [(len((t or "").encode()), direct(vocabulary, t or "")) for t in TEXTS]


def test_each_content_is_encoded_once(spark, tmp_path):
    vocabulary = read_vocabulary("word_bpe_49k.json")
    stored = lambda: spark.read.parquet(str(tmp_path / f"tokenizer={counting.tokenizer_version(vocabulary)}")).count()
    docs = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert counting.count_tokens(docs(["one two", "one  two", "three"] * 4), str(tmp_path), vocabulary).count() == 12
    assert stored() == 2
    assert [r.n_tokens for r in counting.count_tokens(docs(["one\ntwo", "four"]), str(tmp_path), vocabulary).orderBy("doc_id").collect()] == [2, 1]
    assert stored() == 3
    assert counting.count_tokens(docs(["x"]).limit(0), str(tmp_path), vocabulary).count() == 0


def test_only_tokenizers_that_skip_white_space_count_by_word():
    assert [counting.TokenCounter(read_vocabulary(n)).by_word for n in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model")] == [True, False, False]
    assert os.environ["TOKENIZER_DIR"]
