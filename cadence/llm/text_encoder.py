"""Token ids of whole texts, equal to those of the tokenizers library and several times faster."""

from __future__ import annotations

from functools import cache

import numpy as np

from cadence.llm.bpe import token_labels
from cadence.llm.presplit import PATTERN, special_tokens


class TextEncoder:
    """Encodes with a byte-level BPE tokenizer file whose ids follow the order of its merges.

    Special tokens spelled out in a text become their ids; nothing is added.
    """

    def __init__(self, tokenizer_file: str) -> None:
        import tiktoken

        specials = special_tokens(tokenizer_file)
        ranks = {label: i for i, label in enumerate(token_labels(tokenizer_file)) if label and i not in specials.values()}
        self._file = tokenizer_file
        self._encoding = tiktoken.Encoding(tokenizer_file, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=specials)

    def encode(self, text: str) -> np.ndarray:
        """The ids as 32-bit unsigned integers."""
        try:
            return self._encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a million blanks in a row are too much for its pattern matcher
            return np.array(_library(self._file).encode(text, add_special_tokens=False).ids, np.uint32)


@cache
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder for each Python worker."""
    return TextEncoder(tokenizer_file)


@cache
def _library(tokenizer_file: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
