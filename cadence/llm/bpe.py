"""Byte-pair encoding by a token automaton, and decoding by its arc labels.

The automaton reads tokens. It accepts a sequence of tokens exactly when the
merge rules would produce that sequence, and its arcs are labelled with the
bytes of their tokens. It starts with one state and an arc for each byte. Each
merge of ``x`` and ``y`` adds a gadget: an arc for ``xy`` wherever an ``x`` arc
was followed by a ``y`` arc, and a copy of the state behind ``x`` that lacks
the ``y`` arc, so that the unmerged pair is no longer accepted.

After all merges, the state behind a token is known from the token alone, and
a token may follow another unless some gadget cut that arc. The arcs are a
table filled in as texts need them: there are billions, of which a corpus uses
a small part. A word is encoded by following the arcs whose labels spell it,
longest first; only one path spells the whole word.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm.presplit import PieceCache, special_tokens

NEVER = 1 << 30

#: Arcs of the automaton remembered by one Python worker: up to 200 MB.
ARCS_KEPT = 1_500_000

#: Pieces and words kept by one Python worker, which holds the automaton besides: up to 230 MB.
WORDS_KEPT = 1_000_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: visible Latin-1 characters for themselves, the rest from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


def token_labels(tokenizer_file: str) -> list[bytes]:
    """The bytes that each token id stands for."""
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    letters, specials = byte_letters(), special_tokens(tokenizer_file)
    labels = [b""] * (1 + max([*vocabulary.values(), *specials.values()]))
    for token, i in vocabulary.items():
        if token not in specials:
            labels[i] = bytes(letters[c] for c in token)
    for token, i in specials.items():
        labels[i] = token.encode()
    return labels


class TokenAutomaton:
    """Compiled merges of a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_file: str) -> None:
        with open(tokenizer_file, encoding="utf-8") as f:
            model = json.load(f)["model"]
        vocabulary = model["vocab"]
        self.specials = special_tokens(tokenizer_file)
        self.labels = token_labels(tokenizer_file)
        self._gadgets: dict[tuple[int, int], int] = {}
        # The tokens at a token's right and left edge, each with the rank of the merge that uses it up; the token itself is never used up.
        self._right = {i: [(i, NEVER)] for t, i in vocabulary.items() if len(t) == 1}
        self._left = {i: [(i, NEVER)] for t, i in vocabulary.items() if len(t) == 1}
        self._arcs: dict[int, bool] = {}
        for rank, pair in enumerate(model["merges"]):
            self._add_gadget(rank, vocabulary, *(pair.split(" ") if isinstance(pair, str) else pair))
        self.spelling = {self.labels[i]: i for i in self._right}
        # The labels as a tree of bytes: a node and a byte give the next node.
        self._go: dict[int, int] = {}
        self._ends: dict[int, int] = {}
        for label, token in self.spelling.items():
            node = 0
            for byte in label:
                node = self._go.setdefault(node << 8 | byte, len(self._go) + 1)
            self._ends[node] = token
        self._arcs.clear()

    def _add_gadget(self, rank: int, vocabulary: dict[str, int], x: str, y: str) -> None:
        left, right, whole = vocabulary[x], vocabulary[y], vocabulary[x + y]
        if whole in self._right:
            raise ValueError(f"two merges make the token {x + y!r}")
        if left in self._right and right in self._right and not self._cut(left, right):
            self._gadgets[left, right] = rank
            self._right[whole] = [(whole, NEVER)] + [(t, min(r, rank) if t == right else r) for t, r in self._right[right]]
            self._left[whole] = [(whole, NEVER)] + [(t, min(r, rank) if t == left else r) for t, r in self._left[left]]

    def _cut(self, before: int, after: int) -> bool:
        """Whether a gadget has removed the arc: some merge joins the two tokens' edges while both edges are still unmerged."""
        gadgets = self._gadgets
        for x, x_gone in self._right[before]:
            for y, y_gone in self._left[after]:
                rank = gadgets.get((x, y))
                if rank is not None and rank < x_gone and rank <= y_gone:
                    return True
        return False

    def follows(self, before: int, after: int) -> bool:
        key = before << 20 | after
        known = self._arcs.get(key)
        if known is None:
            if len(self._arcs) >= ARCS_KEPT:
                self._arcs.clear()
            known = self._arcs[key] = not self._cut(before, after)
        return known

    def _arcs_from(self, word: bytes, start: int) -> list[tuple[int, int]]:
        """(end, token) of every label that the word has at ``start``, longest last."""
        out = []
        node, go, ends = 0, self._go, self._ends
        for at in range(start, len(word)):
            node = go.get(node << 8 | word[at])
            if node is None:
                break
            token = ends.get(node)
            if token is not None:
                out.append((at + 1, token))
        return out

    def encode_word(self, word: bytes) -> list[int]:
        """The ids of the one accepted path that spells the word."""
        whole = self.spelling.get(word)
        if whole is not None:
            return [whole]
        size, arcs, start, before = len(word), self._arcs, 0, -1
        path: list[tuple[int, int, list[tuple[int, int]]]] = []
        dead: set[int] = set()
        left = self._arcs_from(word, 0)
        while start < size:
            while left:
                end, token = left.pop()
                if end in dead:
                    continue
                if before >= 0:
                    allowed = arcs.get(before << 20 | token)
                    if not (self.follows(before, token) if allowed is None else allowed):
                        continue
                path.append((token, start, left))
                before, start, left = token, end, self._arcs_from(word, end)
                break
            else:  # no arc leads on: a place is reached by one token only, so it can't lie on the path
                dead.add(start)
                _, start, left = path.pop()
                before = path[-1][0] if path else -1
        return [step[0] for step in path]


@cache
def _encoder(tokenizer_file: str) -> PieceCache:
    """One automaton and cache for each Python worker."""
    automaton = TokenAutomaton(tokenizer_file)
    return PieceCache(lambda word: automaton.encode_word(word.encode()), automaton.specials, WORDS_KEPT)


def _groups(lengths: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Stretches of rows whose lengths sum to about ``limit``."""
    first, ends = 0, np.cumsum(lengths)
    while first < lengths.size:
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + limit, side="right")))
        yield first, last
        first = last


def _id_lists(values: list[bytes]) -> pa.Array:
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum([len(v) // 4 for v in values], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(values), np.int32)))


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the column ``text`` by the token ids of the whole text.

    Special tokens spelled out in a text become their ids. A null or empty text
    has no ids. Other columns pass through. ``tokenizer_file`` must be readable
    in the Python workers.
    """
    keep = [c for c in docs.columns if c != text]
    source = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(keep)], F.col(f"`{text}`").alias("text"))
    schema = T.StructType(source.schema.fields[:-1] + [T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            column = batch.column(len(keep))
            for first, last in _groups(np.array([len(x.as_buffer() or b"") if x.is_valid else 0 for x in column]), 4 << 20):
                values = [encoder.encode(t or "") for t in column.slice(first, last - first).to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.slice(first, last - first).columns[:-1], _id_lists(values)], names=schema.names)

    return source.mapInArrow(run, schema).toDF(*keep, ids)


def decode(tokens: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the column ``text``: the labels of the ids one after the other, as UTF-8; malformed bytes become U+FFFD.

    Null or no ids give an empty text. The labels are a constant array that
    Spark looks the ids up in, so decoding needs no Python workers.
    """
    # A label is written as the Latin-1 characters of its bytes; the first character beyond those separates labels.
    labels = F.split(F.lit("\u0100".join(label.decode("latin-1") for label in token_labels(tokenizer_file))), "\u0100", -1)
    known = F.coalesce(F.col(f"`{ids}`"), F.array().cast("array<int>"))
    letters = F.array_join(F.transform(known, lambda i: F.element_at(labels, i + 1)), "")
    return tokens.select("*", F.make_valid_utf8(F.encode(letters, "ISO-8859-1").cast("string")).alias(text))
