"""Personal data in texts: exact patterns, and further spans on which weak labelers vote.

Everything runs as Spark SQL expressions inside each row. Only counts of vote
patterns, a few hundred rows at any corpus size, reach the driver for fitting.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.llm.expressions import all_items, let, no_items, with_item

BASE_KINDS = ("email", "ip", "card", "phone")
#: Each pattern starts where the last match ended or where its first run of characters starts, so that long runs are read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDED = {"email": "@", "ip": ".", "phone": "+"}
#: Shorter matches cannot be valid.
LEAST_CHARS = {"card": 13, "phone": 10}
#: Candidates for further kinds: keys and tokens, phone numbers without a country code, and pairs of capitalised words.
CANDIDATE = (r"(?<![A-Za-z0-9_-])(?:(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+(?![A-Za-z0-9_-])"
             r"|\(?[0-9]{3}\)?[ .-][0-9]{3}[.-][0-9]{4}(?![0-9-])|[A-Z][a-z]+ [A-Z][a-z]+(?![A-Za-z]))")
GIVEN_NAMES = ("James Mary Robert Patricia John Jennifer Michael Linda David Elizabeth William Barbara Richard Susan "
               "Joseph Jessica Thomas Sarah Charles Karen Anna Maria Peter Hans Julia Pierre Marie Jean Sophie Carlos "
               "Carmen Luis Elena Jose Laura Paul Emma Daniel Lisa").lower().replace(" ", "|")
KEY_STARTS = "sk-|sk_|pk_|ghp_|gho_|xox|AKIA|AIza|eyJ"
CUES = {"secret": "token|key|secret|passw|bearer|credential|auth", "phone_local": "tel|phone|call|fax|mobile|cell",
        "person": "mr|mrs|ms|dr|name|contact|dear|sincerely|regards|signed"}
COUNTER_CUES = {"secret": "sha|md5|commit|hash|checksum|uuid|digest", "phone_local": "order|part|isbn|serial|invoice",
                "person": "street|saint|university|city|north|south|the"}
EXTRA_KINDS = tuple(CUES)
VOTES = ("shape", "gazetteer", "context")
TRAITS = ("long", "digits", "assigned", "cue", "counter_cue")


def _found(text: Column, pattern: str, needs: str | None = None, least: int = 0) -> Column:
    """Matches of a pattern as structs of start, end (code points, end exclusive), value and the text before.

    Matches of fewer than ``least`` characters are left out.
    """
    spots = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    none = F.struct(F.lit(0).alias("at"), no_items("struct<start:int,end:int,value:string,before:string>").alias("spans"))

    def step(done: Column, spot: Column) -> Column:
        start = done["at"] + F.char_length(spot["gap"])
        end = start + F.char_length(spot["value"])
        span = F.struct(start.alias("start"), end.alias("end"), spot["value"].alias("value"),
                        F.lower(F.right(spot["gap"], F.lit(24))).alias("before"))
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(F.coalesce(F.char_length(spot["value"]) >= least, F.lit(False)), with_item(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    spans = F.when(text.rlike(pattern), F.aggregate(spots, none, step, lambda done: all_items(done["spans"])))
    if needs:
        spans = F.when(F.contains(text, F.lit(needs)), spans)
    return F.coalesce(spans, F.expr("CAST(array() AS array<struct<start:int,end:int,value:string,before:string>>)"))


def _luhn(digits: Column) -> Column:
    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, -at, F.lit(1)).cast("int") * (F.lit(2) - at % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, span: Column) -> Column:
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(span["value"], r"\."),
                        lambda p: F.coalesce(F.ltrim(p, F.lit("0")).try_cast("long") <= 255, F.ltrim(p, F.lit("0")) == ""))
    if kind == "card":
        return F.when(F.char_length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.char_length(digits).between(9, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """All valid spans of the four exact kinds, by kind in the order of ``BASE_KINDS``, then by start."""
    def of(kind: str) -> Column:
        good = F.filter(_found(text, PATTERNS[kind], NEEDED.get(kind), LEAST_CHARS.get(kind, 0)), lambda s: _valid(kind, s))
        return F.transform(good, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return F.concat(*(of(kind) for kind in BASE_KINDS))


def _by_kind(kind: Column, values: dict[str, Column]) -> Column:
    first, *others = values.items()
    chain = F.when(kind == first[0], first[1])
    for name, value in others:
        chain = chain.when(kind == name, value)
    return chain


def _candidates(text: Column, base: Column) -> Column:
    """Candidate spans clear of base spans, with each labeler's vote (1, -1 or 0 for none) and the span's traits."""
    def judged(s: Column) -> Column:
        value, before = s["value"], s["before"]
        kind = (F.when(value.rlike("^[A-Z][a-z]+ [A-Z][a-z]+$"), "person")
                .when(value.rlike(r"^\(?[0-9]{3}\)?[ .-][0-9]{3}[.-][0-9]{4}$"), "phone_local").otherwise("secret"))
        cue = _by_kind(kind, {k: before.rlike(rf"\b(?:{c})") for k, c in CUES.items()})
        counter = _by_kind(kind, {k: before.rlike(rf"\b(?:{c})") for k, c in COUNTER_CUES.items()})
        shape = _by_kind(kind, {
            "secret": F.when(value.rlike("^[0-9-]+$|^[a-z]++(?:[-_][a-z0-9]++)++$"), -1)
                       .when(value.rlike("^(?:[0-9a-f]{32,}|(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9]).{20,})$"), 1).otherwise(0),
            "phone_local": F.when(value.rlike(r"^\([0-9]{3}\) "), 1).otherwise(0), "person": F.lit(0)})
        gazetteer = _by_kind(kind, {
            "secret": F.when(value.rlike(f"^(?:{KEY_STARTS})"), 1).otherwise(0),
            "phone_local": F.when(value.rlike(r"^\(?[2-9]"), 0).otherwise(-1),
            "person": F.when(F.lower(value).rlike(f"^(?:{GIVEN_NAMES}) "), 1).otherwise(-1)})
        digits = F.char_length(F.regexp_replace(value, "[^0-9]", ""))
        return F.struct(
            kind.alias("kind"), s["start"].alias("start"), s["end"].alias("end"), shape.alias("shape"), gazetteer.alias("gazetteer"),
            F.when(cue, 1).when(counter, -1).otherwise(0).alias("context"),
            (F.char_length(value) >= 32).cast("int").alias("long"), (digits * 4 >= F.char_length(value)).cast("int").alias("digits"),
            before.rlike(r"[=:]\s*[\"']?$").cast("int").alias("assigned"), cue.cast("int").alias("cue"),
            counter.cast("int").alias("counter_cue"))

    clear = F.filter(_found(text, CANDIDATE), lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return F.transform(clear, judged)


@dataclass
class SpanClassifier:
    """A logistic model over the kind and the traits of a candidate span."""

    weights: dict[str, float]
    reliability: dict[str, dict[int, tuple[float, float]]]

    def accepts(self, span: Column) -> Column:
        kind = _by_kind(span["kind"], {k: F.lit(self.weights[k]) for k in EXTRA_KINDS})
        return sum((span[t] * F.lit(self.weights[t]) for t in TRAITS), kind) > 0


def estimate_truth(patterns: list[dict], rounds: int = 50) -> tuple[list[float], dict]:
    """Expectation-maximisation over counted vote patterns: each one's chance to be personal data, and vote rates.

    Starts from the balance of votes. A labeler's vote rates are shared by all kinds; each kind has its own prior.
    """
    truth = [1 / (1 + math.exp(0.5 - 2 * sum(p[v] for v in VOTES))) for p in patterns]
    rates: dict = {}
    for _ in range(rounds):
        prior = {}
        for kind in EXTRA_KINDS:
            own = [(p["n"], t) for p, t in zip(patterns, truth) if p["kind"] == kind]
            prior[kind] = (sum(n * t for n, t in own) + 1) / (sum(n for n, _ in own) + 2)
        for v in VOTES:
            sides = [[(p["n"] * t, p[v]) for p, t in zip(patterns, truth)], [(p["n"] * (1 - t), p[v]) for p, t in zip(patterns, truth)]]
            rates[v] = {x: tuple((sum(w for w, y in side if y == x) + 1) / (sum(w for w, _ in side) + 3) for side in sides)
                        for x in (-1, 0, 1)}
        for k, p in enumerate(patterns):
            odds = math.log(prior[p["kind"]] / (1 - prior[p["kind"]])) + sum(math.log(rates[v][p[v]][0] / rates[v][p[v]][1]) for v in VOTES)
            truth[k] = 1 / (1 + math.exp(-max(min(odds, 30), -30)))
    return truth, rates


def fit_span_classifier(docs: DataFrame, text_col: str = "text") -> SpanClassifier:
    """Count the vote patterns of every candidate span of the corpus, estimate the truth, and fit the classifier to it.

    Without candidates every kind is refused.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    spans = docs.select(text.alias("text")).filter(F.col("text").rlike(CANDIDATE)).select(
        F.explode(let(base_spans(F.col("text")), lambda base: _candidates(F.col("text"), base))).alias("s"))
    names = ("kind", *VOTES, *TRAITS)
    patterns = [r.asDict() for r in spans.groupBy(*(F.col(f"s.{n}") for n in names)).agg(F.count("*").alias("n")).collect()]
    patterns.sort(key=lambda p: [p[n] for n in names])
    truth, rates = estimate_truth(patterns)
    weights = dict.fromkeys((*EXTRA_KINDS, *TRAITS), 0.0) | dict.fromkeys(EXTRA_KINDS, -1.0)
    total = sum(p["n"] for p in patterns)
    for _ in range(2000):
        change = {name: -0.001 * w for name, w in weights.items()}
        for p, t in zip(patterns, truth):
            odds = weights[p["kind"]] + sum(weights[f] * p[f] for f in TRAITS)
            error = p["n"] / total * (t - 1 / (1 + math.exp(-max(min(odds, 30), -30))))
            for name in (p["kind"], *(f for f in TRAITS if p[f])):
                change[name] += error
        weights = {name: w + 2 * change[name] for name, w in weights.items()}
    return SpanClassifier(weights, rates)


def find_personal_data(docs: DataFrame, classifier: SpanClassifier, text_col: str = "text",
                       spans_col: str = "personal_spans") -> DataFrame:
    """Add ``spans_col``: structs of kind, start and end for all personal data in each whole text.

    Spans of the exact kinds come first and always stay; accepted candidates that
    touch none of them follow, by start. A null or empty text has none. All rows and
    columns are kept; an existing column named ``spans_col`` is replaced.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    extra = F.transform(F.filter(_candidates(text, F.col("__base")), classifier.accepts),
                        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    none = F.expr("CAST(array() AS array<struct<kind:string,start:int,end:int>>)")
    return (docs.withColumn("__base", base_spans(text))
            .withColumn(spans_col, F.concat("__base", F.when(text.rlike(CANDIDATE), extra).otherwise(none))).drop("__base"))


def redact(docs: DataFrame, text_col: str = "text", spans_col: str = "personal_spans") -> DataFrame:
    """Replace each span of ``text_col`` by its kind in brackets; of overlapping spans the first stands."""
    text = F.col(text_col)
    start = F.struct(F.lit(0).alias("at"), no_items("string").alias("parts"))

    def step(done: Column, s: Column) -> Column:
        parts = with_item(done["parts"], F.concat(F.substring(text, done["at"] + 1, s["start"] - done["at"]),
                                                  F.lit("["), F.upper(s["kind"]), F.lit("]")))
        covered = s["start"] < done["at"]
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(covered, done["parts"]).otherwise(parts).alias("parts"))

    in_order = F.array_sort(F.transform(spans_col, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    rest = lambda done: F.concat(F.array_join(all_items(done["parts"]), ""), F.substring(text, done["at"] + 1, F.char_length(text)))
    return docs.withColumn(text_col, F.when(F.size(spans_col) > 0, F.aggregate(in_order, start, step, rest)).otherwise(text))
