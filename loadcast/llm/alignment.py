"""How the tokens of two vocabularies overlap in the same texts, and which of them belong together.

The first vocabulary is a byte-level file of the ``tokenizers`` library, the second a ``sentencepiece``
model. Both see the text behind one space. Neither makes a token across a lone space between two
visible characters, so texts are cut there and each distinct piece is aligned once while it is remembered.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.llm.arrow import record_batch, slices
from loadcast.llm.sizes import broadcast_if_small
from loadcast.llm.tokens import encode_each, load_tokenizer
from loadcast.session import stage_table

REMEMBERED_PIECES = 200_000
REMEMBERED_CHARS = 64
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
ID_BITS = 32
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


def byte_characters() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable Latin-1 stands for itself, the rest follows from 256."""
    visible = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of two cuts of the same bytes, the last token of ``b`` in its group of overlapping tokens.

    Every token points to the token that overlaps it and reaches farthest to the right. Taking
    each pointer's own pointer doubles the way at each step, until all point to the token at which both cuts end.
    """
    count = len(ends_a)
    back = np.searchsorted(ends_a, ends_b)
    own = count + np.arange(len(ends_b))
    to = np.concatenate([count + np.searchsorted(ends_b, ends_a), np.where(ends_a[back] > ends_b, back, own)])
    while (to != (further := to[to])).any():
        to = further
    return to[:count] - count, to[count:] - count


#: A piece of text: its tokens in both vocabularies, its groups, these as ``a1,a2|b1;a3|b2;``, and its links as packed pairs of ids.
Aligned = tuple[int, int, int, str, bytes]


class Cut:
    """The tokens that one vocabulary makes of a list of pieces, one after another."""

    def __init__(self, ids: list[list[int]], spelled: list[bytes], sizes: np.ndarray):
        self.upto = np.array([0, *accumulate(map(len, ids))])
        self.ids = np.fromiter(chain.from_iterable(ids), "i8", self.upto[-1])
        self.ends = np.cumsum(sizes[self.ids])
        at = np.concatenate([[0], self.ends])[self.upto].tolist()
        text = b"".join(map(spelled.__getitem__, self.ids.tolist()))
        self.texts = [text[i:j] for i, j in pairwise(at)]


class Aligner:
    """Aligns texts; a text that the tokens of a vocabulary do not spell byte for byte has no pieces."""

    def __init__(self, first: str, second: bytes):
        from sentencepiece import SentencePieceProcessor

        self.a = load_tokenizer(first)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=second)
        byte = byte_characters()
        tokens = [self.a.id_to_token(i) or "" for i in range(1 + max(self.a.get_vocab().values()))]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.spelled_a = [bytes(byte[c] for c in t if c in byte) for t in tokens]
        self.spelled_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, spelled))) for spelled in (self.spelled_a, self.spelled_b))
        written_a, written_b = (list(map(str, range(len(spelled)))) for spelled in (self.spelled_a, self.spelled_b))
        self.written = [name + mark for names, marks in ((written_a, ",|"), (written_b, ",;")) for mark in marks for name in names]
        before = json.loads(first).get("pre_tokenizer") or {}
        self.by_piece = (before.get("type") == "ByteLevel" and before.get("use_regex", True)
                         and not any(re.search("[^▁]▁", p) for p in pieces))
        self.known: dict[str, Aligned | None] = {}

    def cuts(self, pieces: list[str]) -> tuple[Cut, Cut]:
        return (Cut(list(encode_each(self.a, [" " + piece for piece in pieces])), self.spelled_a, self.sizes_a),
                Cut(self.b.encode(pieces, num_threads=1), self.spelled_b, self.sizes_b))

    def write_groups(self, ids: np.ndarray, group: np.ndarray, of_b: np.ndarray) -> list[str]:
        """The ids as text in order of their groups, each with the mark that follows it: ``,`` or ``|`` or ``;``."""
        order = np.argsort(group, kind="stable")
        group, of_b = group[order], of_b[order]
        ends = np.append((group[1:] != group[:-1]) | (of_b[1:] != of_b[:-1]), True)
        count_a, count_b = len(self.spelled_a), len(self.spelled_b)
        return list(map(self.written.__getitem__, (ids[order] + np.where(of_b, 2 * count_a + ends * count_b, ends * count_a)).tolist()))

    def align_pieces(self, pieces: list[str]) -> list[Aligned | None]:
        """Each piece aligned, or ``None`` where a vocabulary does not spell it."""
        a, b = self.cuts(pieces)
        fit = [x == y == b" " + piece.encode() for x, y, piece in zip(a.texts, b.texts, pieces)]
        if not all(fit):
            rest = iter(self.align_pieces([piece for piece, fits in zip(pieces, fit) if fits]))
            return [next(rest) if fits else None for fits in fit]
        if not pieces:
            return []
        group_a, group_b = group_ends(a.ends, b.ends)
        last = np.flatnonzero(group_b == np.arange(len(b.ids)))
        of_b = np.repeat([False, True], [len(a.ids), len(b.ids)])
        written = self.write_groups(np.concatenate([a.ids, b.ids]), np.concatenate([group_a, group_b]), of_b)
        first = np.searchsorted(b.ends, np.concatenate([[0], a.ends[:-1]]), side="right")
        links = np.searchsorted(b.ends, a.ends) - first + 1
        upto = np.concatenate([[0], np.cumsum(links)])
        partner = np.arange(upto[-1]) + np.repeat(first - upto[:-1], links)
        pairs = (np.repeat(a.ids, links) << ID_BITS | b.ids[partner]).tobytes()
        n_groups = np.diff(np.searchsorted(last, b.upto)).tolist()
        return [(n_a, n_b, n, "".join(written[g:h]), pairs[i:j]) for n_a, n_b, n, (g, h), (i, j) in zip(
            np.diff(a.upto).tolist(), np.diff(b.upto).tolist(), n_groups, pairwise((a.upto + b.upto).tolist()),
            pairwise((8 * upto[a.upto]).tolist()))]

    def align(self, texts: list[str | None]) -> list[list[Aligned]]:
        """The aligned pieces of each text, none for a text that is empty or that a vocabulary does not spell."""
        cut = [(LONE_SPACE.split(t) if self.by_piece else [t]) if t else [] for t in texts]
        fresh = list(set().union(*cut).difference(self.known))
        self.known.update(zip(fresh, self.align_pieces(fresh)))
        found = [list(map(self.known.__getitem__, pieces)) for pieces in cut]
        full = len(self.known) > REMEMBERED_PIECES
        for piece in fresh:
            if full or len(piece) > REMEMBERED_CHARS:
                del self.known[piece]
        return [[] if None in pieces else pieces for pieces in found]


def align_tokens(docs: DataFrame, first: str, second: bytes, hashed: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token counts, groups and links of each row's text in two vocabularies.

    ``groups`` lists the ids of each group as ``a1,a2|b1;a3|b2`` (with ``hashed``, its SHA-256 in hex); ``pairs`` holds the
    distinct linked pairs of ids, the first id in the upper 32 bits, and ``times`` how often each is linked. A text that is null or
    empty, or that the tokens of one vocabulary do not spell byte for byte, has zeros and empty lists. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((first, second))
    schema = pa.schema([("doc_id", pa.int64()), *((name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")),
                        ("groups", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for doc_ids, texts in slices(batches):
            columns: list[list] = [[] for _ in schema]
            for doc_id, pieces in zip(doc_ids, aligner.align(texts)):
                n_a, n_b, n_groups, groups, pairs = zip(*pieces) if pieces else ((), (), (), (), ())
                links = np.frombuffer(b"".join(pairs), "i8")
                different, times = np.unique(links, return_counts=True)
                shown = "".join(groups)[:-1]
                shown = hashlib.sha256(shown.encode()).hexdigest() if hashed and pieces else shown
                for column, value in zip(columns, (doc_id, sum(n_a), sum(n_b), sum(n_groups), len(links), shown, different, times)):
                    column.append(value)
            yield record_batch(schema, columns)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(run, ALIGNED)


def score_links(aligned: DataFrame) -> DataFrame:
    """The columns of ``align_tokens`` but the pairs, with how common each row's links are among all rows.

    The count of a pair of ids is the number of links between them in all rows. ``n_best`` counts the links whose
    pair is the most common one of its second id, ties included; ``count_sum`` adds the counts of all links.
    """
    rows = stage_table(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = rows.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    counts = stage_table(links.groupBy("pair").agg(F.sum("times").alias("count")), "pair-counts")
    second = F.col("pair").bitwiseAND(F.lit((1 << ID_BITS) - 1))
    top = counts.groupBy(second.alias("second")).agg(F.max("count").alias("top"))
    judged = counts.withColumn("second", second).join(top, "second").select("pair", "count", (F.col("count") == F.col("top")).alias("best"))
    scores = (links.join(broadcast_if_small(stage_table(judged, "judged-pairs"), 2_000_000), "pair").groupBy("row")
              .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                   F.sum(F.col("times") * F.col("count")).alias("count_sum")))
    return (rows.drop("pairs", "times").join(scores, "row", "left").drop("row")
            .fillna(0, ["n_best", "count_sum"]))
