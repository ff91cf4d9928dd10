"""Toxicity from a weighted lexicon, matched over whole texts in one Aho-Corasick pass."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.llm.arrow import record_batch, slices
from loadcast.llm.sampling import labelled_sample
from loadcast.session import stage_table

#: Look-alike letters (Cyrillic, Greek) and the digits and signs often written for letters.
LOOKALIKES = dict(zip("аеоорсухікмтвнѕјԁαορντικ", "aeoopcyxikmtbhsjdaopvtik"))
SUBSTITUTES = dict(zip("013457@$", "oieastas"))
FOLD = str.maketrans(LOOKALIKES | SUBSTITUTES)
NUMBERS = re.compile(r"(?<![^\W_])[\d.,:/-]*\d(?![^\W_])")
BREAKS = re.compile(r"[\W_]+")
STEMS = range(4, 9)


def fold_text(text: str | None) -> str:
    """Lower-case words after single spaces, look-alikes and substitutes written as plain letters, numbers left out."""
    return " " + BREAKS.sub(" ", NUMBERS.sub(" ", (text or "").lower()).translate(FOLD)).strip() + " "


@dataclass
class ToxicLexicon:
    """Word stems and words with weights, phrases that excuse a match inside them, and the score that means toxic."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    cut: float = 1.0

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        if len(found):
            found.make_automaton()
        return found


def matches(folded: str, automaton) -> list[tuple[int, float]]:
    """Start and weight of each match that no exception phrase covers."""
    if not len(automaton):
        return []
    found = [(end - length + 1, end, weight) for end, (length, weight) in automaton.iter(folded)]
    starts, reach = [], []
    for start, end in sorted((start, end) for start, end, weight in found if weight is None):
        starts.append(start)
        reach.append(max(end, reach[-1]) if reach else end)
    return [(start, weight) for start, end, weight in found if weight is not None
            and not ((k := bisect_right(starts, start)) and end <= reach[k - 1])]


def density(folded: str, automaton) -> float:
    """Summed weights of the matches, divided by the logarithm of the text's length in words."""
    found = matches(folded, automaton)
    return sum(weight for _, weight in found) / np.log2(2 + folded.count(" ")) if found else 0.0


def surprise(inside: np.ndarray, outside: np.ndarray, share: float) -> np.ndarray:
    """How unlikely (in nats) a term's count in marked documents is if it ignored the mark; 0 if it is not above."""
    n = inside + outside
    p = inside / n
    with np.errstate(divide="ignore", invalid="ignore"):
        away = p * np.log(p / share) + np.where(p < 1, (1 - p) * np.log((1 - p) / (1 - share)), 0)
    return np.where(p > share, n * away, 0)


def _count_terms(sample: DataFrame, terms_of) -> DataFrame:
    """Documents of either label that hold each term, summed per slice before the shuffle."""
    schema = pa.schema([("term", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = terms_of()
        for texts, labels in slices(batches):
            toxic, clean = Counter(), Counter()
            for text, label in zip(texts, labels):
                (toxic if label else clean).update(terms(fold_text(text)))
            names = list(toxic.keys() | clean.keys())
            yield record_batch(schema, [names, [toxic[t] for t in names], [clean[t] for t in names]])

    return (sample.select("text", "label").mapInArrow(run, "term string, toxic long, clean long")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def fit_lexicon(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 20_000,
                max_terms: int = 20_000, min_surprise: float = 16.0) -> ToxicLexicon:
    """Learn stems, weights, exception phrases and the cut from at most ``max_rows`` labelled documents.

    A term is a word or its first 4 to 8 letters. It enters if its share of toxic
    documents could hardly be chance; a longer term is left out where a shorter one
    serves. A word pair around a match that is found in clean documents only is an
    exception. The lexicon holds at most ``max_terms`` terms and as many phrases, those of most documents. Without toxic rows the lexicon is empty and every score is 0.
    """
    sample = stage_table(labelled_sample(docs, labels, label, max_rows), "toxicity-sample")
    toxic_docs, all_docs = sample.agg(F.sum("label"), F.count("label")).first()
    if not toxic_docs or toxic_docs == all_docs:
        return ToxicLexicon({})
    share = toxic_docs / all_docs

    def stems():
        return lambda folded: {" " + part for word in folded.split()
                               for part in (word + " ", *(word[:k] for k in STEMS if k <= len(word)))}

    seen = _count_terms(sample, stems).filter(F.col("toxic") >= 4).filter(
        F.col("toxic") > share * 3 * (F.col("toxic") + F.col("clean")))
    rows = seen.orderBy(F.desc("toxic"), "term").limit(max_terms).toPandas()
    rows = rows[surprise(rows.toxic.to_numpy("f8"), rows.clean.to_numpy("f8"), share) >= min_surprise]
    weights: dict[str, float] = {}
    for term, toxic, clean in sorted(rows.itertuples(index=False), key=lambda r: (len(r[0]), r[0])):
        if not any(term[:k] in weights for k in range(2, len(term))):
            weights[term] = float(np.log((toxic + 0.5) / toxic_docs) - np.log((clean + 0.5) / (all_docs - toxic_docs)))
    lexicon = ToxicLexicon(weights)

    def phrases():
        automaton = lexicon.automaton()

        def around(folded: str) -> set[str]:
            found = set()
            for start, _ in matches(folded, automaton):
                stop = folded.index(" ", start + 1)
                before, after = folded.rfind(" ", 0, start), folded.find(" ", stop + 1)
                found |= {folded[before:stop + 1]} if before >= 0 else set()
                found |= {folded[start:after + 1]} if after >= 0 else set()
            return found
        return around

    pairs = _count_terms(sample, phrases).filter("toxic = 0").orderBy(F.desc("clean"), "term").limit(max_terms).toPandas()
    excused = surprise(pairs.clean.to_numpy("f8"), pairs.toxic.to_numpy("f8"), 1 - share) >= 1
    lexicon.exceptions = list(pairs.term[excused])
    scored = score_toxicity(sample, lexicon).join(sample.select("doc_id", "label"), "doc_id").toPandas()
    lexicon.cut = best_cut(scored.density.to_numpy(), scored.label.to_numpy())
    return lexicon


def best_cut(values: np.ndarray, labels: np.ndarray) -> float:
    """The value that parts the labels with the fewest errors, half-way between its neighbours and above 0."""
    levels, at = np.unique(values, return_inverse=True)
    ones, zeros = np.bincount(at, labels), np.bincount(at, 1 - labels)
    errors = np.cumsum(ones) + zeros.sum() - np.cumsum(zeros)
    k = int(errors.argmin())
    above = levels[k + 1] if k + 1 < len(levels) else 2 * levels[k] + 1
    return float(max((levels[k] + above) / 2, 1e-6))


def score_toxicity(docs: DataFrame, lexicon: ToxicLexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``density`` and ``score`` of every row; a score of 0.5 or more means toxic.

    Null and empty texts score 0. Rows stay one to one; other columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("density", pa.float64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for doc_ids, texts in slices(batches):
            found = np.array([density(fold_text(t), automaton) for t in texts])
            yield record_batch(schema, [doc_ids, found, found / (found + lexicon.cut)])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        run, "doc_id long, density double, score double")
