"""Aligned tokens of two vocabularies against brute force. All texts are made up for these tests."""

import hashlib
from collections import Counter

import numpy as np

from loadcast.llm import alignment
from loadcast.llm.tokens import read_tokenizer, read_vocabulary

TEXTS = [None, "", "the water runs", "the water runs", "  two  spaces \n and <|endoftext|> <s> é 日本 😀", "a ▁ b", "internationalisation's 12345 unhappily",
         "x ", " ", "the river\x00 ran", "ab-1" * 2000]


def brute_force(aligner: alignment.Aligner, text: str | None):
    """Groups and links of one whole text, found byte by byte."""
    if not text:
        return [], []
    a, b = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    spans = []
    for ids, spelled in ((a, aligner.spelled_a), (b, aligner.spelled_b)):
        ends = np.cumsum([len(spelled[i]) for i in ids]).tolist()
        if b"".join(spelled[i] for i in ids) != (" " + text).encode():
            return [], []
        spans.append(list(zip(ids, [0, *ends], ends)))
    at = {end: [i for i, _, e in spans[1] if e <= end] for _, _, end in spans[0] if end in {e for _, _, e in spans[1]}}
    groups, done_a, done_b = [], 0, 0
    for end, upto_b in at.items():
        upto_a = [i for i, _, e in spans[0] if e <= end]
        groups.append((upto_a[done_a:], upto_b[done_b:]))
        done_a, done_b = len(upto_a), len(upto_b)
    owner = [i for i, s, e in spans[1] for _ in range(s, e)]
    starts = {s for _, s, _ in spans[1]}
    links = [(i, owner[k]) for i, s, e in spans[0] for k in range(s, e) if k == s or k in starts]
    return groups, links


def test_alignment_equals_brute_force(spark):
    first, second = read_tokenizer(), read_vocabulary("piece_bpe_32k.model")
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs string").repartition(3)
    found = alignment.score_links(alignment.align_tokens(table, first, second, hashed=True)).orderBy("doc_id").collect()
    expected = [brute_force(alignment.Aligner(first, second), t) for t in TEXTS]
    counts = Counter(link for _, links in expected for link in links)
    top = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for row, (groups, links) in zip(found, expected, strict=True):
        shown = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (row.n_a, row.n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert (row.n_groups, row.n_links) == (len(groups), len(links))
        assert row.groups == (hashlib.sha256(shown.encode()).hexdigest() if groups else "")
        assert row.n_best == sum(counts[link] == top[link[1]] for link in links)
        assert row.count_sum == sum(counts[link] for link in links)
    assert [bool(groups) for groups, _ in expected] == [False, False, True, True, True, False, True, True, True, True, True]


def test_pointers_reach_the_end_of_long_groups():
    ends_a, ends_b = np.arange(2, 2001, 2), np.array([*range(1, 2000, 2), 2000])
    group_a, group_b = alignment.group_ends(ends_a, ends_b)
    assert set(group_a) == set(group_b) == {len(ends_b) - 1}


def test_an_empty_table_has_no_rows(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.score_links(alignment.align_tokens(table, read_tokenizer(), read_vocabulary("piece_bpe_32k.model"))).count() == 0
