"""Exact BPE token ids at corpus speed.

A BPE tokenizer splits text into pre-tokens and merges each on its own, and
no pre-token runs from a printed character into white space. A text therefore
encodes as the concatenation of its pre-tokens, which repeat. ``ChunkEncoder``
remembers what each one encodes to and asks the tokenizers library only about
new ones. Where a text has characters whose class only the library knows, it
is taken apart at white space instead, into chunks that are judged alone.
"""

from __future__ import annotations

import functools
import json
import re
import sys
from array import array
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

# White space as the tokenizers' patterns define \s.
SPACE = "\t-\r \x85\xa0  -     　"
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
WORD_CHUNK = re.compile(f"[^{SPACE}]+")

# Letters and numbers below U+0250, apart from U+0130, whose lower case has
# two characters. Texts with other characters are split at white space.
LETTERS = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-įı-ɏ"
NUMBERS = "0-9\xb2\xb3\xb9\xbc-\xbe"
UNUSUAL = re.compile("[İɐ-\U0010ffff]")

# The split pattern that byte-level pre-tokenizers apply by default.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                      r"|\s+(?!\S)|\s+")


def _python_pattern(pattern: str) -> re.Pattern:
    """A tokenizer's split pattern with its character classes spelled out."""
    pattern = pattern.replace("'s|'t|'re|'ve|'m|'ll|'d", "'(?:[stmd]|re|ve|ll)")  # one test
    for name, inside in ((r"\p{L}", LETTERS), (r"\p{N}", NUMBERS), (r"\s", SPACE)):
        pattern = re.sub(r"\[([^\]]*)\]", lambda m: f"[{m[1].replace(name, inside)}]", pattern)
        pattern = pattern.replace(name, f"[{inside}]")
    return re.compile(pattern.replace(r"\S", f"[^{SPACE}]"))


def _byte_alphabet() -> dict[int, str]:
    """Printable stand-ins for bytes, as byte-level vocabularies write them."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_CHARS = _byte_alphabet()


def _as_bytes(ids: list[int]) -> bytes:
    packed = array("I", ids)
    return packed.tobytes() if sys.byteorder == "little" else np.array(ids, "<u4").tobytes()


class PreTokenizer:
    """A tokenizer file together with how it cuts texts into pre-tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        self._special = [t["content"] for t in config["added_tokens"]]
        normalizer = config["normalizer"]
        steps = [] if normalizer is None else normalizer.get("normalizers", [normalizer])
        self._lower = any(s["type"] == "Lowercase" for s in steps)
        splitter = config["pre_tokenizer"]
        if splitter["type"] == "Sequence":  # white space is dropped between words
            self.chunks = WORD_CHUNK.findall
            pattern = splitter["pretokenizers"][0]["pattern"]["Regex"]
        else:
            self.chunks = CHUNK.findall
            pattern = BYTE_LEVEL_PATTERN
        self._split = _python_pattern(pattern).findall

    def pieces(self, text: str) -> list[str] | None:
        """Pre-tokens of ``text``; None if it has characters only the library can judge."""
        if not text.isascii() and UNUSUAL.search(text) or any(s in text for s in self._special):
            return None
        return self._split(text.lower() if self._lower else text)

    def merge(self, piece: str) -> list:
        """Tokens of one pre-token."""
        if piece.isascii() and piece.isprintable():  # only spaces have a stand-in here
            return self.tokenizer.model.tokenize(piece.replace(" ", BYTE_CHARS[0x20]))
        return self.tokenizer.model.tokenize(
            piece.encode().decode("latin-1").translate(BYTE_CHARS))


class Memo(dict):
    """Remembers ``compute(key)`` for the keys in use, at most twice ``limit`` of them.

    A full memo becomes the older generation; keys asked for again move back.
    """

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self._compute, self._limit, self._older = compute, limit, {}

    def __missing__(self, key):
        value = self._older.get(key)
        if value is None:
            value = self._compute(key)
        if len(self) >= self._limit:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value


class ChunkEncoder:
    """Encodes whole texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        self._pre = PreTokenizer(path)
        self._pieces = Memo(lambda piece: _as_bytes([t.id for t in self._pre.merge(piece)]))
        self._chunks = Memo(self._encode_chunk)

    def _encode_chunk(self, chunk: str) -> bytes:
        pieces = self._pre.pieces(chunk)
        if pieces is None:
            return _as_bytes(self._pre.tokenizer.encode(chunk, add_special_tokens=False).ids)
        return b"".join(map(self._pieces.__getitem__, pieces))

    def encode(self, text: str) -> bytes:
        pieces = self._pre.pieces(text)
        if pieces is None:
            return b"".join(map(self._chunks.__getitem__, self._pre.chunks(text)))
        return b"".join(map(self._pieces.__getitem__, pieces))


@functools.cache
def chunk_encoder(path: str) -> ChunkEncoder:
    """One encoder per Python worker, kept between tasks."""
    return ChunkEncoder(path)
