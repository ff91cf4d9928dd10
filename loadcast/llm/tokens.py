"""Encoding whole texts with a vocabulary file of the ``tokenizers`` library.

Byte-level BPE never merges across a single space between two visible
characters, so such a text is cut there and each distinct piece is encoded once
as long as the encoder's memory of pieces has room. Other kinds of vocabulary get the text in one piece.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

ID = np.dtype("<u4")
REMEMBERED_PIECES = 300_000
REMEMBERED_CHARS = 64
ENCODED_TOGETHER = 4096
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def read_tokenizer(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The JSON text of a tokenizer file: ``path``, or ``name`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def read_vocabulary(name: str) -> bytes:
    """The bytes of a vocabulary file in the folder TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def load_tokenizer(spec: str):
    """A tokenizer from its JSON text that keeps to one thread: Spark runs a task on each core, and threads of the library hold memory."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_str(spec)


def encode_each(tokenizer, texts: list[str]) -> Iterator[list[int]]:
    """The ids of each text, without added special tokens. The library's own results are large, so few exist at a time."""
    for at in range(0, len(texts), ENCODED_TOGETHER):
        for encoding in tokenizer.encode_batch_fast(texts[at:at + ENCODED_TOGETHER], add_special_tokens=False):
            yield encoding.ids


def loose(piece: str) -> bool:
    """Whether a piece is empty or has white space at an end, so that its tokens depend on the spaces around it."""
    return not piece or piece.strip() != piece


class TextEncoder:
    """Turns texts into ids, each text's ids packed as little-endian unsigned 32-bit integers.

    Strings of special tokens inside a text count as ordinary text.
    """

    def __init__(self, spec: str):
        self.tokenizer = load_tokenizer(spec)
        self.tokenizer.encode_special_tokens = True
        layout = json.loads(spec)
        before = layout.get("pre_tokenizer") or {}
        self.by_piece = (before.get("type") == "ByteLevel" and not before.get("add_prefix_space")
                         and before.get("use_regex", True) and not layout.get("normalizer")
                         and all(t["special"] for t in layout.get("added_tokens", [])))
        self.after_space: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.begins_with_space = np.zeros(1 + max(vocabulary.values(), default=0), bool)
        self.begins_with_space[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(ids, dtype=ID).tobytes() for ids in encode_each(self.tokenizer, texts)]

    def _encode_after_space(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece with a space before it.

        Pieces without spaces are encoded many at a time, as one text: there the tokens that begin with a space are
        those that begin a piece.
        """
        words = [p for p in pieces if " " not in p and not loose(p)]
        found: dict[str, bytes] = {}
        for at in range(0, len(words), ENCODED_TOGETHER):
            some = words[at:at + ENCODED_TOGETHER]
            ids = self._encode([" " + " ".join(some)])[0]
            begins = np.flatnonzero(self.begins_with_space[np.frombuffer(ids, ID)]) * ID.itemsize
            if len(begins) == len(some):
                cuts = [*begins.tolist(), len(ids)]
                found.update(zip(some, (ids[a:b] for a, b in pairwise(cuts))))
        rest = [p for p in pieces if p not in found]
        found.update(zip(rest, self._encode([" " + p for p in rest])))
        return [found[p] for p in pieces]

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_piece:
            return self._encode(texts)
        known = self.after_space
        cut = [t.split(" ") for t in texts]
        fresh = set().union(*(pieces[1:] for pieces in cut)).difference(known)
        ends = set(filter(loose, fresh))
        if again := [k for k, pieces in enumerate(cut) if pieces[0][-1:].isspace() or not ends.isdisjoint(pieces)]:
            for k in again:
                cut[k] = LONE_SPACE.split(texts[k])
            fresh = set().union(*(pieces[1:] for pieces in cut)).difference(known)
            ends = set(filter(loose, fresh))
        fresh = list(fresh)
        known.update(zip(fresh, self._encode_after_space(fresh)))
        first = self._encode([pieces[0] for pieces in cut])
        ids = [b"".join([head, *map(known.__getitem__, pieces[1:])]) for head, pieces in zip(first, cut)]
        full = len(known) > REMEMBERED_PIECES
        for piece in fresh:
            if full or len(piece) > REMEMBERED_CHARS or piece in ends:
                del known[piece]
        return ids
