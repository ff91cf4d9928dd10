"""Corpus operators against brute force and round trips on small rows, all made up for these tests."""

import itertools
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

import corpus_pipeline
from loadcast.llm import (boosting, codes, contamination, duplicates, language, neighbours, packing, privacy, quality,
                          toxicity, urls)
from loadcast.llm.tokens import ID, TextEncoder, read_tokenizer

SCHEMA = "doc_id long, text string, lang string, length int, ids string"
WORDS = "river stone garden window letter music winter market paper yellow silent engine carpet valley orange".split()


def docs(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, 1, "x") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    return [None, "", " ", "one", "Émile  a \n b's <|endoftext|> 12", "river stone " * 3000, "one"]


def test_encoder_equals_whole_text_encoding(odd_texts):
    encoder = TextEncoder(read_tokenizer())
    texts = [t or "" for t in odd_texts] + ["  a  b \n c", "x ", " \n"]
    assert encoder.by_piece and encoder.encode(texts) == encoder._encode(texts)


def test_new_words_are_encoded_many_at_a_time(monkeypatch):
    encoder, encode, sent = TextEncoder(read_tokenizer()), TextEncoder._encode, []
    monkeypatch.setattr(encoder, "_encode", lambda texts: sent.extend(texts) or encode(encoder, texts))
    # Made-up words with marks, digits, accents, line breaks and a special token's name.
    texts = [" ".join(f"w{i * k}x é{i}! it's<|endoftext|>{k}\u3000 a\nb {i}\u0120" for i in range(300)) for k in (1, 7)]
    assert encoder.encode(texts) == encode(encoder, texts)
    assert len(sent) < 20 + sum("\u3000" in t or "\n" in t for t in sent)


def test_words_with_line_breaks_are_encoded_many_at_a_time(monkeypatch):
    encoder, encode, sent = TextEncoder(read_tokenizer()), TextEncoder._encode, []
    monkeypatch.setattr(encoder, "_encode", lambda texts: sent.extend(texts) or encode(encoder, texts))
    # Made-up words around line breaks; the last texts have white space beside spaces, also after the same words without it.
    texts = [" ".join(f"end{i}.\n\tNext{i * k}" for i in range(300)) for k in (1, 7)]
    texts += ["a end\n", "a end\n b", "a\n b", "a  b", " a ", "a b\n", "b\n  c b\n c"]
    assert [encoder.encode([t])[0] for t in texts] == encode(encoder, texts) and encoder.encode(texts) == encode(encoder, texts)
    assert len(sent) < 60


def test_packing_holds_every_id_once(spark, odd_texts):
    rows = packing.pack_documents(docs(spark, odd_texts), read_tokenizer(), window=64).collect()
    encoded = TextEncoder(read_tokenizer())._encode([t or "" for t in odd_texts])
    for doc_id, ids in enumerate(encoded):
        pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == doc_id)
        assert b"".join(p for _, p in pieces) == ids + np.array([0], ID).tobytes()
    for sequence in {r.sequence_id for r in rows}:
        place = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == place
            place += r.length
        assert place <= 64
    assert packing.pack_documents(docs(spark, odd_texts).limit(0), read_tokenizer()).count() == 0


def test_codes_round_trip_and_random_access():
    ids = np.random.default_rng(1).integers(0, 1 << 20, 5000).astype("u4")
    block = codes.encode_block(ids)
    assert (codes.decode_block(block) == ids).all()
    assert all(codes.id_at(block, i) == ids[i] for i in range(0, 5000, 61))


def test_token_files_round_trip(spark, odd_texts, tmp_path):
    codes.write_token_files(docs(spark, odd_texts).repartition(3), str(tmp_path / "t"), read_tokenizer())
    rows = codes.read_token_files(spark, str(tmp_path / "t")).orderBy("doc_id").collect()
    expected = [i + np.array([2], ID).tobytes() for i in TextEncoder(read_tokenizer())._encode([t or "" for t in odd_texts])]
    assert [zlib.crc32(r.ids) for r in rows] == [zlib.crc32(e) for e in expected]
    assert [r.start for r in rows] == np.cumsum([0] + [len(e) // 4 for e in expected])[:-1].tolist()


def near_copies():
    pick = random.Random(3)
    base = [" ".join(pick.choices(WORDS, k=n)) for n in (4, 12, 40, 150, 400)]
    out = [None, "", "  ", "one two", "ONE two"]
    for text in base:
        for changes in (0, 0, 1, 1, 2, 3, 5, 9):
            words = text.split()
            for _ in range(changes):
                words[pick.randrange(len(words))] = pick.choice(WORDS) + str(pick.randrange(99))
            out.append(" ".join(words))
    return out


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_duplicate_groups_equal_brute_force(spark, width, percent):
    texts = near_copies()
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + width]) for k in range(max(len(words) - width + 1, min(len(words), 1)))})
    group = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = duplicates.duplicate_groups(docs(spark, texts), width, percent).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == [(len(s), g) for s, g in zip(sets, group)]


def test_long_words_with_the_same_letters_differ(spark):
    a, b = "a" * 256, "b" * 256
    found = duplicates.duplicate_groups(docs(spark, [a + b, b + a, a + b]), 3, 90).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == [0, 1, 0]


def test_dictionaries_hold_a_part_of_every_text():
    found = language.even_shares({b"x" * 10, b"y" * 5000, b"z" * 5000, b"w" * 4}, 1000)
    assert len(found) <= 1000 and found.count(b"x") == 10 and found.count(b"w") == 4 and min(found.count(b"y"), found.count(b"z")) > 480


def test_language_of_odd_texts(spark):
    english, german = "the house and the garden of the friend " * 9, "das haus und der garten von dem freund " * 9
    labelled = docs(spark, [english]).union(spark.createDataFrame([(1, german, "de", 1, "x"), (2, "x", None, 1, "x")], SCHEMA))
    found = language.identify_language(docs(spark, ["the friend and the house", "der freund und das haus", "12 !", None]),
                                       language.fit_dictionaries(labelled)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["en", "de", "und", "und"] and [r.accepted for r in found] == [True, True, False, False]


def test_long_junk_is_rejected_and_short_text_stays(spark):
    # The junk is random letters made up for the test.
    pick = random.Random(6)
    junk = " ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(3000))
    english, german = "the house and the garden of the friend " * 9, "das haus und der garten von dem freund " * 9
    taught = language.LanguageDictionaries({"de": german.encode(), "en": english.encode()})
    found = language.identify_language(docs(spark, [junk, junk[::-1], english, german, "ok"]), taught).orderBy("doc_id").collect()
    assert [r.accepted for r in found] == [False, False, True, True, True]


def test_personal_data_is_found_and_redacted(spark):
    text = "é😀 mail a.b@c.org now, host 10.0.0.1 not 300.1.1.1, card 4111 1111 1111 1111, call +44 20 7946 0958."
    table = docs(spark, [text, None, "", "1" * 5000])
    found = privacy.find_personal_data(table, privacy.fit_span_classifier(table)).orderBy("doc_id")
    spans = [[(s.kind, text[s.start:s.end]) for s in r.personal_spans] for r in found.collect()]
    assert spans[0] == [("email", "a.b@c.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+44 20 7946 0958")]
    assert not any(spans[1:])
    clean = privacy.redact(found).first().text
    assert clean == re.sub(r"a\.b@c\.org", "[EMAIL]", text).replace("10.0.0.1", "[IP]").replace(
        "4111 1111 1111 1111", "[CARD]").replace("+44 20 7946 0958", "[PHONE]")


def plain_spans(text):
    """The exact kinds by a plain search, kind after kind."""
    digits = lambda value: re.sub("[^0-9]", "", value)

    def luhn(number):
        twice = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(number))]
        return sum(d - 9 if d > 9 else d for d in twice) % 10 == 0

    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)}
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in kinds.items() for m in re.finditer(pattern, text) if valid(m.group())]


def test_exact_kinds_equal_a_plain_search(spark):
    # Addresses, hosts, card and phone numbers are put together at random for the test.
    pick = random.Random(8)
    parts = ["a.b@c.org", "x@y", "@", "+", " ", "-", ".", "😀", "10.0.0.1", "300.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111", "+44 20 7946 0958", "(0)", "12", "é"]
    texts = ["".join(pick.choices(parts, k=pick.choice([3, 20, 900]))) for _ in range(80)]
    table = docs(spark, texts)
    found = table.select("doc_id", privacy.base_spans(F.col("text")).alias("spans"))
    for row in found.collect():
        assert [tuple(s) for s in row.spans] == plain_spans(texts[row.doc_id])


def test_a_text_of_numbers_is_read_in_linear_time(spark):
    few, many = (docs(spark, [" ".join(f"{k},{k % 7}" for k in range(n))]).select(F.size(privacy.base_spans(F.col("text")))) for n in (1000, 40_000))
    few.collect()
    start = time.monotonic()
    assert many.first()[0] == 0 and time.monotonic() - start < 20


def test_long_tokens_are_secrets(spark):
    # These tokens are random text made up for the test.
    pick = random.Random(4)
    tokens = ["eyJ" + "".join(pick.choices("abcdefgXYZ0123456789", k=n)) for n in (60, 300, 5000)]
    table = docs(spark, [f"token: {t} end" for t in tokens] * 5 + ["order 212-555-0100 of Green Garden", "a-1" * 9000])
    rows = privacy.find_personal_data(table, privacy.fit_span_classifier(table)).orderBy("doc_id").limit(3).collect()
    assert [[(s.kind, s.start, s.end) for s in r.personal_spans] for r in rows] == [[("secret", 7, 7 + len(t))] for t in tokens]


def test_reworded_benchmark_question_is_found(spark):
    question = "yesterday the farmer Anna sold 12 apples and 7 pears to her neighbour Paul for 30 dollars in the old market"
    benchmark = spark.createDataFrame([(1, question), (2, None)], "item_id long, text string")
    other = question.replace("Anna", "Clara").replace("12", "55").replace("7 ", "9 ").replace("30", "81")
    rows = contamination.find_contamination(docs(spark, ["A story. " + question, "So " + other + " again", "nothing here", None, ""]), benchmark)
    assert {r.doc_id: r.verbatim for r in rows.collect()} == {0: True, 1: False}


def test_short_runs_of_a_question_are_found_at_every_place(spark):
    verbatim, short = "which river runs through the old stone garden", "who wrote this winter music"
    story = "Tom has 5 apples. Anna gives him 3 more. How many apples does Tom have?"
    changed = "Ben has 7 apples. Mia gives him 4 more. How many apples does Ben have?"
    benchmark = spark.createDataFrame([(1, verbatim), (2, short), (3, story)], "item_id long, text string")
    texts = [" ".join(WORDS[:n]) + ". " + question for question in (verbatim, short, changed) for n in range(1, 5)]
    rows = contamination.find_contamination(docs(spark, texts + ["nothing of these"]), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.share, r.verbatim) for r in rows} == {(n, n // 4 + 1, 1.0, n < 8) for n in range(12)}


def test_questions_of_numbers_are_found_by_their_values(spark):
    questions = ["12 + 7 - 5 = 14, 3 * 9 = 27", "Solve 12 345 678 90 11 for 5", "one plain question about a river and a stone"]
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    texts = ["See: " + questions[0], "Then. " + questions[1] + " again", "13 + 8 - 6 = 15, 4 * 8 = 32", "Lists of 1 2 3 4 5 6 7 8 9"]
    rows = contamination.find_contamination(docs(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.verbatim) for r in rows} == {(0, 0, True), (1, 1, True)}


def test_neighbours_equal_brute_force_and_skip_unusable_vectors(spark):
    vectors = np.random.default_rng(5).standard_normal((60, 8)).round(1)
    vectors[7] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(60, None), (61, [0.0] * 8), (62, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=5, reach=40.0).orderBy("query_id", "rank").collect()
    for q in (0, 20, 40):
        scores = (vectors * vectors[q]).sum(axis=1)
        expected = [i for i in np.lexsort((np.arange(60), -scores)) if i != q][:5]
        assert [r.vec_id for r in found if r.query_id == q] == expected


@pytest.mark.parametrize("count, least", [(10, 1.0), (30, 1.0), (500, 1.0), (3000, 0.95)])
def test_neighbours_are_found_in_tables_of_any_size(spark, count, least):
    vectors = np.random.default_rng(count).standard_normal((count, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(table, F.col("vec_id") % 10 == 0).collect()}
    expected = {(q, int(i)) for q in range(0, count, 10) for i in [i for i in np.argsort(-vectors @ vectors[q]) if i != q][:20]}
    assert len(found) == len(expected) and len(found & expected) >= least * len(expected)


def test_repeated_rows_do_not_displace_equal_vectors(spark):
    rows = [(i, [1.0, 2.0] if i < 8 else [1.0, 1.0 + i / 100]) for i in range(20)]
    table = spark.createDataFrame(rows + rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") == 0, k=5).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 3, 4, 5]


def test_url_rules(spark):
    pages = spark.createDataFrame([("HTTP://A.Example.NET/en/1?q",), ("http://b.net/x",), ("http://b.net",), (None,), ("no",)], "url string")
    rules = [urls.UrlRule("net/", "block"), urls.UrlRule("example.net/en/", "allow")]
    mined = spark.createDataFrame([(["word:b"], "word:b")], "items array<string>, token string")
    found = urls.judge_urls(pages.withColumns({"blocked": F.lit(1), "host": F.lit("old")}), rules, mined).collect()
    assert sorted((r.url or "", r.host, r.path, r.rule, r.verdict, r.blocked) for r in found) == [
        ("", "", "", None, "allow", 1), ("HTTP://A.Example.NET/en/1?q", "a.example.net", "/en/1", "example.net/en/", "allow", 1),
        ("http://b.net", "b.net", "", None, "block", 1), ("http://b.net/x", "b.net", "/x", "net/", "block", 1), ("no", "", "", None, "allow", 1)]


def test_a_bad_host_gets_its_rule_in_a_table_of_any_size(spark):
    pages = spark.range(20_000).select(
        F.when(F.col("id") < 20, "http://bad.test/").otherwise(F.concat(F.lit("http://h"), F.col("id") % 50, F.lit(".test/"))).alias("url"),
        (F.col("id") < 20).alias("bad"))
    assert ["host:bad"] in [r["items"] for r in urls.mine_rules(pages).collect()]


def test_mined_rules_equal_a_search_through_all_combinations(spark):
    rng = random.Random(5)
    rows = [(f"http://{rng.choice('abc')}.{rng.choice('de')}/{rng.choice('fgh')}/{rng.choice('ij')}", None) for _ in range(300)]
    rows = [(url, ("a.d/f" in url or "b" in url.split(".")[0] and url.endswith("i")) != (rng.random() < 0.1)) for url, _ in rows]
    rows += [("http://bad.e/", True)] * 5 + [("http://rare.e/", True)] * 4 + [("http://x.e/", None), (None, True), (None, False)]
    pages = spark.createDataFrame(rows, "url string, bad boolean")
    held = [(frozenset(r.held), r.bad) for r in pages.filter("bad IS NOT NULL").select(urls.url_tokens(F.col("url")).alias("held"), "bad").collect()]
    combinations = {frozenset(c) for tokens in {t for t, bad in held if bad} for n in range(1, len(tokens) + 1)
                    for c in itertools.combinations(sorted(tokens), n)}
    sure = set()
    for rule in combinations:
        labels = [bad for tokens, bad in held if rule <= tokens]
        if sum(labels) >= 5 and sum(labels) >= 0.6 * len(labels):
            sure.add(rule)
    single = {rule for rule in sure if len(rule) == 1}
    want = single | {rule for rule in sure if not any(one <= rule for one in single)}
    found = urls.mine_rules(pages).collect()
    assert len(want - single) > 3 and {frozenset(r["items"]) for r in found} == want and len(found) == len(want)
    assert all(r.token in r["items"] for r in found)


def test_pages_without_labels_give_no_rules(spark):
    for rows in ([], [("http://a.b/", None)], [("http://a.b/", False)] * 9):
        assert urls.mine_rules(spark.createDataFrame(rows, "url string, bad boolean")).isEmpty()


def test_trees_learn_and_survive_one_class():
    x = np.random.default_rng(2).random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype("f8")
    assert ((boosting.fit_trees(x[:1500], y[:1500]).predict(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95
    assert boosting.fit_trees(x, y * 0).predict(x[:5]).max() < 0.01
    assert np.isfinite(quality.statistics("")).all() and np.isfinite(quality.statistics("\n\n")).all()


def test_toxic_words_are_seen_through_substitutes_and_exceptions():
    automaton = toxicity.ToxicLexicon({" idiot": 5.0}, [" no idiot "]).automaton()
    score = lambda text: toxicity.density(toxicity.fold_text(text), automaton)
    assert score("you 1d10t!") > 0 and score("an іdiot") > 0
    assert score("he is no idiot") == 0 and score(None) == 0 and score("1010 2020") == 0


def test_pipeline_keeps_columns_until_packing(spark, tmp_path):
    spark.createDataFrame([(1, "some question about nothing at all in these texts")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    table = docs(spark, [" ".join(WORDS), " ".join(WORDS), None, "write to a@b.org please"])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, str(tmp_path))
        assert table.columns == ["doc_id", "text", "lang", "length", "ids"]
    assert {r.doc_id for r in table.collect()} == {0, 3}


def test_near_duplicates_with_repeated_and_null_ids(spark):
    one, other, third = " ".join(WORDS), " ".join(WORDS[::-1]), " ".join(WORDS[::2] + WORDS[1::2])
    rows = [(1, one), (1, other), (1, other), (2, one), (None, third), (None, third), (None, one)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(str, kept)) == sorted(str(Row(doc_id=i, text=t)) for i, t in [(1, one), (1, other), (None, third)])


def test_exception_phrases_cover_only_matches_inside_them():
    automaton = toxicity.ToxicLexicon({" bad": 1.0, " worse": 2.0}, [" not bad ", " not bad at all "]).automaton()
    assert toxicity.matches(toxicity.fold_text("bad, not bad at all, worse"), automaton) == [(0, 1.0), (19, 2.0)]
