"""Token counts with a whole-token shortcut.

``whole_tokens`` tries every string of the vocabulary once and keeps those
that the tokenizer's merges turn into a single token. While counting, a
pre-token found among them is one token; only the others are merged.
"""

from __future__ import annotations

import functools

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarlake.llm.bpe import BYTE_CHARS, Memo, PreTokenizer


def whole_tokens(tokenizer_path: str) -> frozenset[str]:
    """Pre-tokens that encode alone as one token."""
    pre = PreTokenizer(tokenizer_path)
    suffix = pre.tokenizer.model.end_of_word_suffix or ""
    special = {t.content for t in pre.tokenizer.get_added_tokens_decoder().values()}
    byte_of = {c: b for b, c in BYTE_CHARS.items()}
    found = set()
    for string in pre.tokenizer.get_vocab().keys() - special:
        body = string.removesuffix(suffix)
        text = bytes(map(byte_of.__getitem__, body)).decode("utf-8", "ignore")
        if string.endswith(suffix) and text and len(pre.merge(text)) == 1:
            found.add(text)
    return frozenset(found)


class TokenCounter:
    """Counts tokens of whole texts exactly as the tokenizers library does."""

    def __init__(self, tokenizer_path: str, whole: frozenset[str]):
        self._pre, self._whole = PreTokenizer(tokenizer_path), whole
        self._pieces = Memo(lambda p: 1 if p in whole else len(self._pre.merge(p)))
        self._chunks = Memo(self._count_chunk)

    def _count_chunk(self, chunk: str) -> int:
        pieces = self._pre.pieces(chunk)
        if pieces is None:
            return len(self._pre.tokenizer.encode(chunk, add_special_tokens=False).ids)
        return sum(map(self._pieces.__getitem__, pieces))

    def count(self, text: str) -> int:
        pieces = self._pre.pieces(text)
        if pieces is None:
            return sum(map(self._chunks.__getitem__, self._pre.chunks(text)))
        return sum(map(self._pieces.__getitem__, pieces))


@functools.cache
def _counter(tokenizer_path: str, whole) -> TokenCounter:
    return TokenCounter(tokenizer_path, whole.value)


def token_count(df: DataFrame, text: Column, tokenizer_path: str) -> Column:
    """Column with the number of tokens of ``text``; a null text has none.

    The table of whole tokens is made once and broadcast. It has at most one
    entry for each vocabulary string, whatever the size of the corpus.
    """
    whole = df.sparkSession.sparkContext.broadcast(whole_tokens(tokenizer_path))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(_counter(tokenizer_path, whole).count)

    return count(F.coalesce(text, F.lit("")))


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens per document, and whether it exceeds ``limit`` tokens.

    Every row of ``documents`` (doc_id, text) gives one row, repeated ids
    included. Null and empty texts have 0 bytes and 0 tokens; other columns
    are ignored.
    """
    text = F.coalesce(documents["text"], F.lit(""))
    counted = documents.select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(documents, documents["text"], tokenizer_path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
