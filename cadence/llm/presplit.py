"""Cutting a text into pieces that a byte-level BPE tokenizer treats separately.

The tokenizer starts a new word at every space that stands before a visible
character. Cutting there is a plain string split, many times faster than the
tokenizer's own pattern, and the pieces repeat so often that most are found in
a cache.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable

import regex

#: The tokenizer's split pattern: contractions, letters, digits, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WORD_START = re.compile(r" (?=\S)")
_WIDE_SPACE = re.compile(r" (?:\s|$)")

#: Pieces and words kept by one Python worker: up to 230 MB.
CACHED = 1_000_000


class Filled(dict):
    """A dictionary that works out what it lacks."""

    def __init__(self, compute: Callable[[str], bytes]) -> None:
        self._compute = compute

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self._compute(key)
        return value


class PieceCache:
    """Token ids of texts, as 32-bit integers. ``encode_word`` gives the ids of one word of the tokenizer's pattern."""

    def __init__(self, encode_word: Callable[[str], list[int]], specials: dict[str, int], limit: int = CACHED) -> None:
        self._limit = limit
        self._specials = {t: array("i", [i]).tobytes() for t, i in specials.items()}
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(specials, key=len, reverse=True))) + ")") if specials else None
        self._split = regex.compile(PATTERN).findall
        self._encode_word = lambda word: array("i", encode_word(word)).tobytes()
        self._words = Filled(self._encode_word)
        self._later = Filled(lambda piece: self._encode_piece(" " + piece))

    def _encode_piece(self, piece: str) -> bytes:
        """A word after a space is kept as a piece of its own, so that no word is kept twice."""
        words = self._split(piece)
        if len(words) == 1:
            return self._encode_word(piece)
        return b"".join([self._later[w[1:]] if w[0] == " " else self._words[w] for w in words])

    def _encode_plain(self, text: str) -> bytes:
        """The text is cut before every space that is followed by a visible character."""
        first, *rest = _WORD_START.split(text) if _WIDE_SPACE.search(text) else text.split(" ")
        return self._encode_piece(first) + b"".join(map(self._later.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        if len(self._later) + len(self._words) > self._limit:
            self._later.clear()
            self._words.clear()
        if self._special is None or not any(s in text for s in self._specials):
            return self._encode_plain(text)
        return b"".join([self._specials[part] if i % 2 else self._encode_plain(part) for i, part in enumerate(self._special.split(text))])


def special_tokens(tokenizer_file: str) -> dict[str, int]:
    """The added tokens of a tokenizer file, which are found in texts before anything else."""
    with open(tokenizer_file, encoding="utf-8") as f:
        added = json.load(f).get("added_tokens", [])
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
        raise ValueError("added tokens that depend on the text around them are not supported")
    return {t["content"]: t["id"] for t in added}
