"""Exact ids of whole texts for the vocabulary of a tokenizer file.

The files are those of the tokenizers library. The merges run in tiktoken,
which takes a rank table and is several times faster on whole documents; the
ids are the same.

Ids are packed as little-endian unsigned 32-bit integers throughout.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

BYTE_LEVEL_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: The white space of the patterns, and how much of it on end the pattern's look-ahead is spared.
WHITE_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_SPACE = 10_000

#: Ends a word in the rank table of a vocabulary whose last letters carry a word end.
WORD_END = "\x01"


def byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class ByteLevelEncoder:
    """Ids of a byte-level vocabulary; special tokens' strings in a text are ordinary text."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            stored = json.load(f)
        to_byte = byte_characters()
        special = {t["content"] for t in stored["added_tokens"]}
        ranks = {bytes(to_byte[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
        self._merges = tiktoken.Encoding("bytes", pat_str=BYTE_LEVEL_PIECES, mergeable_ranks=ranks, special_tokens={})
        self._one_piece = tiktoken.Encoding("piece", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        # What ends a text is one piece; before other text the last white space belongs to what follows.
        self._long_spaces = re.compile(rf"(?<!{WHITE_SPACE}){WHITE_SPACE}{{{LONG_SPACE},}}(?:\Z|(?={WHITE_SPACE}))")

    def encode(self, text: str | None) -> bytes:
        """Packed ids of one text; null is empty."""
        if not text:
            return b""
        if len(text) < LONG_SPACE:
            return packed(self._merges.encode_ordinary(text))
        # The pattern steps back through white space and fails on very much of it.
        ids, done = [], 0
        for space in self._long_spaces.finditer(text):
            ids += self._merges.encode_ordinary(text[done : space.start()]) + self._one_piece.encode_ordinary(space[0])
            done = space.end()
        return packed(ids + self._merges.encode_ordinary(text[done:]))


class WordEncoder:
    """Ids of a lower-cased vocabulary whose tokens mark the end of a word.

    tiktoken merges bytes and knows no word ends, so each word gets the control
    character ``WORD_END``, which joins the last byte before any other merge. A
    text that holds this character itself is left to the tokenizers library, and
    so is one with characters newer than Python's Unicode tables.
    """

    def __init__(self, tokenizer_file: str):
        self._library = Tokenizer.from_file(tokenizer_file)
        self._library.encode_special_tokens = True
        with open(tokenizer_file, encoding="utf-8") as f:
            model = json.load(f)["model"]
        to_byte, end, vocabulary = byte_characters(), model["end_of_word_suffix"], model["vocab"]

        def as_bytes(token: str) -> bytes:
            word = token.removesuffix(end)
            return bytes(to_byte[c] for c in word) + (WORD_END.encode() if word != token else b"")

        single = {bytes([b]): vocabulary[c] for c, b in to_byte.items()}
        last = {bytes([b]) + WORD_END.encode(): vocabulary[c + end] for c, b in to_byte.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        merged = {as_bytes(a + b): vocabulary[a + b] for a, b in pairs}
        ids = single | last | merged
        self._ids = np.array(list(ids.values()), dtype="<u4")
        self._merges = tiktoken.Encoding("words", pat_str=f"[^{WORD_END}]+{WORD_END}", mergeable_ranks={token: i for i, token in enumerate(ids)}, special_tokens={})
        self._pieces = regex.compile(WORD_PIECES)

    def encode(self, text: str | None) -> bytes:
        """Packed ids of one text; null is empty."""
        if not text:
            return b""
        if WORD_END in text:
            return packed(self._library.encode(text, add_special_tokens=False).ids)
        if text.isascii():
            text = text.lower()
        elif any(unicodedata.category(c) == "Cn" for c in set(text)):
            return packed(self._library.encode(text, add_special_tokens=False).ids)
        else:
            text = unicodedata.normalize("NFC", text)
            # A final sigma is chosen by its place in the word, which the vocabulary ignores.
            text = "σ".join(part.lower() for part in text.split("Σ"))
        words = self._pieces.findall(text)
        return self._ids[self._merges.encode_ordinary(WORD_END.join(words) + WORD_END)].tobytes() if words else b""
