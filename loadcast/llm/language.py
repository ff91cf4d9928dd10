"""Language identification by compression: the dictionary that shortens a text most names its language."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcast.llm.sampling import sample_per_label

UNDETERMINED = "und"
NO_LETTERS = re.compile(r"[\W\d_]+")
LEVEL = 6
BLOCK_BYTES = 4096
#: Texts with fewer bytes of letters say too little to be rejected.
SHORT_BYTES = 80
#: Held-out documents lead by 3 % or more of their compressed size; random letters and unlearned languages mostly by less than 2 %.
MIN_LEAD = 0.025


def letters(text: str) -> bytes:
    """Lower-case words parted by single spaces: shouting, digits and symbols say little of a language."""
    return NO_LETTERS.sub(" ", text.lower()).strip().encode()


@dataclass
class LanguageDictionaries:
    """Raw-content dictionaries of sample text, one per language."""

    content: dict[str, bytes]

    def compressors(self) -> dict:
        import zstandard

        found = {}
        for name, content in self.content.items():
            shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(level=LEVEL)
            found[name] = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_content_size=False,
                                                   write_dict_id=False)
        return found


def fit_dictionaries(docs: DataFrame, label: str = "lang", docs_per_language: int = 200,
                     dictionary_bytes: int = 131_072) -> LanguageDictionaries:
    """Build a dictionary per value of ``label`` from at most ``docs_per_language`` documents of each.

    Rows with a null id, text or label teach nothing. The driver holds at most
    the starts of ``docs_per_language`` texts per language, and all of them have a part in the dictionary.
    """
    most = 4 * max(dictionary_bytes // docs_per_language, 1)
    sample = sample_per_label(docs, label, docs_per_language)
    texts: dict[str, set[bytes]] = {}
    for text, name in sample.select(F.substring("text", 1, most), "label").collect():
        if text and (words := letters(text)):
            texts.setdefault(name, set()).add(words)
    return LanguageDictionaries({name: even_shares(found, dictionary_bytes) for name, found in sorted(texts.items())})


def even_shares(texts: set[bytes], size: int) -> bytes:
    """All texts in ``size`` bytes: each is cut to an even share, and what short ones leave goes to the longer."""
    out, room = [], size
    for k, text in enumerate(sorted(texts, key=lambda t: (len(t), t))):
        out.append(text[:max(room // (len(texts) - k) - 1, 0)])
        room -= len(out[-1]) + 1
    return b" ".join(out)


class LanguageJudge:
    """Names the language of texts, one at a time."""

    def __init__(self, dictionaries: LanguageDictionaries, min_lead: float):
        self.compressors, self.min_lead = dictionaries.compressors(), min_lead

    def judge(self, text: str | None) -> tuple[str, float, bool]:
        words = letters(text or "")
        if not words or not self.compressors:
            return UNDETERMINED, 0.0, bool(words)
        blocks = [words[at:at + BLOCK_BYTES] for at in range(0, len(words), BLOCK_BYTES)]
        size = {name: sum(len(c.compress(b)) for b in blocks) for name, c in self.compressors.items()}
        best = min(size, key=size.get)
        score = 1 / sum(2.0 ** max(size[best] - s, -60) for s in size.values())
        second = min((s for name, s in size.items() if name != best), default=float("inf"))
        return best, score, len(words) < SHORT_BYTES or second - size[best] >= self.min_lead * size[best]


def keep_accepted(docs: DataFrame, dictionaries: LanguageDictionaries, min_lead: float = MIN_LEAD, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text ``identify_language`` accepts."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = LanguageJudge(dictionaries, min_lead).judge
        for batch in batches:
            yield batch.filter(pa.array([judge(text.as_py())[2] for text in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def identify_language(docs: DataFrame, dictionaries: LanguageDictionaries, min_lead: float = MIN_LEAD,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every text: ``doc_id``, ``lang_pred``, ``score`` and ``accepted``.

    The whole text is compressed block by block with each dictionary; the sizes
    are summed. ``score`` is the share of the best language if each byte saved
    doubles its odds. A text is rejected (``accepted`` false) if the best language saves less
    than ``min_lead`` of the compressed size over the second, unless it has fewer than
    ``SHORT_BYTES`` bytes of letters. Null texts and texts
    without letters are ``und``, score 0 and rejected. Without dictionaries every text
    is ``und`` and those with letters are accepted. Ties go to the first name. Rows
    stay one to one, repeated or null ids included.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    out = T.StructType([rows.schema["doc_id"], T.StructField("lang_pred", T.StringType()),
                        T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = LanguageJudge(dictionaries, min_lead).judge
        for batch in batches:
            found = zip(*map(judge, (text.as_py() for text in batch.column(1)))) if batch.num_rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, map(list, found))], names=out.names)

    return rows.mapInArrow(run, out)
