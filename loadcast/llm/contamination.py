"""Benchmark questions in documents, found by templates so that changed numbers and names do not hide them.

Numbers, names and units become typed placeholders. Runs of template words are
looked up by hash, then the whole question is laid against the document, where
the values in the placeholders must correspond one to one. All steps are Spark
SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.llm.expressions import let
from loadcast.llm.sizes import broadcast_if_small
from loadcast.session import stage_table

#: A private-use character marks a name: a capitalised word in the middle of a sentence.
NAME = ""
NAMES = r"(?<=[\p{L}\p{N},;:] )(\p{Lu}\p{Ll}+)"
WORDS = NAME + r"?[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+)*|[%$€£°]"
UNITS = ("% $ € £ ° mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces "
         "pound pounds ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours "
         "day days week weeks month months year years dollar dollars cent cents euro euros degree degrees percent").split()


def words(text: Column) -> Column:
    """The words, numbers and unit signs of a text in order, names marked."""
    return F.regexp_extract_all(F.regexp_replace(F.coalesce(text, F.lit("")), NAMES, NAME + "$1"), F.lit(WORDS), F.lit(0))


def kind(token: Column, capitals: bool = False) -> Column:
    """``<name>``, ``<number>`` or ``<unit>`` for a value, else the token in lower case.

    With ``capitals`` every capitalised word is a name, also at the start of a sentence.
    """
    name = token.startswith(NAME) | (token != F.lower(token)) if capitals else token.startswith(NAME)
    return (F.when(name, "<name>").when((token >= "0") & (token < ":"), "<number>")
            .when(F.lower(token).isin(UNITS), "<unit>").otherwise(F.lower(token)))


def template(tokens: Column, capitals: bool = False) -> Column:
    """The kinds of all tokens."""
    return F.transform(tokens, lambda t: kind(t, capitals))


def _windows(shape: Column, width: int) -> Column:
    """Hashes of ``width`` tokens from every token on; a shorter text has none."""
    def of(hashes: Column) -> Column:
        last = F.size(hashes) - width
        starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.expr("CAST(array() AS array<int>)"))
        return F.transform(starts, lambda at: F.struct(at.alias("at"), F.xxhash64(F.slice(hashes, at + 1, width)).alias("hash")))

    return let(F.transform(shape, lambda t: F.xxhash64(t)), of)


def _both_windows(tokens: Column, width: int) -> Column:
    """The windows of a text's template, and those that differ when every capitalised word is a name."""
    return let(_windows(template(tokens), width), lambda plain: F.concat(plain, F.filter(
        _windows(template(tokens, capitals=True), width), lambda w, i: w["hash"] != F.get(plain, i)["hash"])))


def _number_runs(tokens: Column, count: int = 4) -> Column:
    """Hashes of the values of ``count`` numbers in a row, whatever stands between them, placed at the first."""
    def of(numbers: Column) -> Column:
        last = F.size(numbers) - count
        starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.expr("CAST(array() AS array<int>)"))
        return F.transform(starts, lambda k: F.struct(F.get(numbers, k)["at"].alias("at"),
                                                      F.xxhash64(F.lit("numbers"), F.slice(numbers["value"], k + 1, count)).alias("hash")))

    return let(F.filter(F.transform(tokens, lambda t, i: F.struct(i.alias("at"), t.alias("value"))), lambda p: kind(p["value"]) == "<number>"), of)


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A key that equal rows share, so that null or repeated ids do no harm."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 8, min_share: float = 0.5,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that hold at least ``min_share`` of a benchmark item's words in place.

    Every run of ``width`` equal template words is noticed; shorter items are looked up whole.
    A capitalised word at the start of a sentence is looked up both as a word and as a name.
    Windows with fewer than half plain words are not looked up, as any list of numbers would match; an item
    of such windows alone, like a sum, is looked up by the values of four numbers in a row.
    A placeholder counts as matched only if the item's values and the document's
    values correspond one to one. Null texts and empty tables match nothing. Returns ``row_key``, ``doc_id``, ``item_id``, ``share`` and
    ``verbatim`` (all values equal); equal rows are reported once.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("item")).distinct().filter(F.size("item") > 0)
    short = [r.n for r in items.filter(F.size("item") < width).select(F.size("item").alias("n")).distinct().collect()]

    def item_windows(capitals: bool) -> DataFrame:
        shaped = items.select("item_id", template(F.col("item"), capitals).alias("shape"), F.least(F.size("item"), F.lit(width)).alias("n"))
        plain = lambda at: F.size(F.filter(F.slice("shape", at + 1, F.col("n")), lambda t: ~t.startswith("<")))
        return (shaped.select("item_id", F.explode(F.filter(_windows(F.col("shape"), F.col("n")), lambda w: plain(w["at"]) * 2 >= F.col("n"))).alias("w"))
                .select("item_id", F.col("w.hash").alias("hash"), F.col("w.at").alias("item_at")))

    known = item_windows(False).union(item_windows(True)).distinct()
    sums = (items.join(known, "item_id", "left_anti").select("item_id", F.explode(_number_runs(F.col("item"))).alias("w"))
            .select("item_id", F.col("w.hash").alias("hash"), F.col("w.at").alias("item_at")))
    has_sums = not sums.isEmpty()
    known = known.union(sums) if has_sums else known
    texts = docs.select(row_key(id_col, text_col).alias("row_key"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    windows = let(words(F.col("text")), lambda tokens: F.concat(
        *(_both_windows(tokens, n) for n in (width, *sorted(short))), *([_number_runs(tokens)] if has_sums else [])))
    seen = texts.select("row_key", F.explode(windows).alias("w")).select("row_key", F.col("w.hash").alias("hash"), F.col("w.at").alias("doc_at"))
    hits = (seen.join(broadcast_if_small(known), "hash")
            .select("row_key", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift")).distinct())
    hits = stage_table(hits, "benchmark-hits")

    alike = lambda p: (kind(p["item"]) == kind(p["doc"])) | ((kind(p["item"], True) == "<name>") & (kind(p["doc"], True) == "<name>"))
    pairs = F.transform(
        F.filter(F.transform("item", lambda t, i: F.struct(i.alias("at"), t.alias("item"), F.get("doc", i + F.col("shift")).alias("doc"))), alike),
        lambda p: F.struct(p["at"].alias("at"), p["item"].alias("item"), p["doc"].alias("doc"),
                           (kind(p["item"]).startswith("<") | (kind(p["item"]) != kind(p["doc"]))).alias("value")))
    bare = lambda t: F.lower(F.replace(t, F.lit(NAME), F.lit("")))
    slots = F.array_distinct(F.transform(F.filter("pairs", lambda p: p["value"]),
                                         lambda p: F.struct(bare(p["item"]).alias("item"), bare(p["doc"]).alias("doc"))))
    one_to_one = ((F.size(F.array_distinct(F.transform("slots", lambda s: s["item"]))) == F.size("slots"))
                  & (F.size(F.array_distinct(F.transform("slots", lambda s: s["doc"]))) == F.size("slots")))
    laid = (texts.join(broadcast_if_small(hits), "row_key").join(broadcast_if_small(items), "item_id")
            .withColumn("doc", words(F.col("text"))).withColumn("pairs", pairs).withColumn("slots", slots)
            .withColumn("kept", F.when(one_to_one, F.col("pairs")).otherwise(F.filter("pairs", lambda p: ~p["value"])))
            .select("row_key", "doc_id", "item_id", F.size("item").alias("words"), F.transform("kept", lambda p: p["at"]).alias("places"),
                    F.forall("slots", lambda s: s["item"] == s["doc"]).alias("verbatim")))
    share = F.size(F.array_distinct(F.flatten(F.collect_set("places")))) / F.first("words")
    return (laid.groupBy("row_key", "doc_id", "item_id").agg(share.alias("share"), F.every("verbatim").alias("verbatim"))
            .filter(F.col("share") >= min_share))
