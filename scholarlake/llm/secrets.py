"""Finds credentials in texts: by known patterns, and by how random a string is.

Two character-level Markov models, one of random strings and one of ordinary
words and identifiers, score every long string that no pattern explains. A
string is reported if the random model makes it much likelier per character.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarlake.llm.sampling import hashed_sample

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ALPHABET = string.ascii_letters + string.digits + "+/_=-"
CANDIDATE = re.compile(r"(?<!\w)[A-Za-z0-9+/_=-]{20,}(?!\w)")

SPANS = "array<struct<kind:string,start:int,end:int>>"


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the known patterns, leftmost and non-overlapping for each kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def random_strings(n: int = 20_000, seed: int = 7) -> list[str]:
    """Labelled samples of the random class: keys over the alphabets services use."""
    rng = random.Random(seed)
    alphabets = (string.ascii_letters + string.digits, ALPHABET, string.ascii_lowercase + string.digits,
                 string.ascii_uppercase + string.digits, string.hexdigits.lower())
    return ["".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 48))) for _ in range(n)]


def ordinary_words(documents: DataFrame, n_documents: int = 5000, n_words: int = 50_000) -> list[str]:
    """Labelled samples of the ordinary class: words that don't look like secrets.

    A bounded sample: words of eight or more characters from the
    ``n_documents`` with the smallest hashed ids, at most ``n_words`` of them,
    those with the smallest hashes. Assigned passwords and keys are left out,
    and so are words with three digits in a row and long ones with any digit.
    """
    sample = hashed_sample(documents.where("text IS NOT NULL").select("doc_id", "text"), n_documents)
    plain = F.regexp_replace("text", ASSIGN.pattern.replace("(?ai:", "(?i:"), " ")  # Java has no flag a
    words = sample.select(F.explode(F.regexp_extract_all(plain, F.lit(r"([A-Za-z0-9+/_=-]{8,})"))).alias("w"))
    words = words.where(~F.col("w").rlike("AKIA|[0-9]{3}") & ~((F.length("w") >= 16) & F.col("w").rlike("[0-9]")))
    return [r["w"] for r in words.distinct().orderBy(F.xxhash64("w"), "w").limit(n_words).collect()]


class RandomnessModel:
    """Log-likelihood ratio of random strings over ordinary ones, per character."""

    def __init__(self, randoms: Iterable[str], ordinary: Iterable[str]):
        self.ratios = self._log_transitions(randoms) - self._log_transitions(ordinary)

    @staticmethod
    def _codes(text: str) -> np.ndarray:
        table = np.zeros(128, "int64")
        table[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))
        return table[np.frombuffer(text.encode("ascii"), "u1")]

    @classmethod
    def _log_transitions(cls, samples: Iterable[str]) -> np.ndarray:
        counts = np.ones((len(ALPHABET), len(ALPHABET)))  # add-one smoothing
        for sample in samples:
            codes = cls._codes(sample)
            np.add.at(counts, (codes[:-1], codes[1:]), 1)
        return np.log(counts / counts.sum(axis=1, keepdims=True))

    def score(self, text: str) -> float:
        codes = self._codes(text)
        return float(self.ratios[codes[:-1], codes[1:]].mean())


def train(documents: DataFrame) -> RandomnessModel:
    words = ordinary_words(documents)
    # Ordinary identifiers and paths also join words, by a mark or by capitals.
    triples = [words[i:i + 3] for i in range(0, len(words) - 2, 9)]
    joined = [mark.join(t) for mark in "-_/" for t in triples]
    joined += ["".join(map(str.capitalize, t)) for t in triples]
    return RandomnessModel(random_strings(), words + joined)


def secret_spans(text: Column, model: RandomnessModel, threshold: float = 0.8) -> Column:
    """Column: every secret in ``text`` by start, then kind; a null text has none.

    Positions count code points; ``end`` is exclusive. Spans of kind random
    never touch those of a known pattern.
    """
    def find(value: str) -> list[tuple[str, int, int]]:
        known = pattern_spans(value)
        found = known + [("random", *m.span()) for m in CANDIDATE.finditer(value)
                         if all(m.end() <= s or e <= m.start() for _, s, e in known)
                         and model.score(m[0]) >= threshold]
        return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("kind", "start", "end"), s)) for s in find(t)])

    return scan(F.coalesce(text, F.lit("")))


def find_secrets(documents: DataFrame, model: RandomnessModel | None = None) -> DataFrame:
    """Each row of ``documents`` (doc_id, text) with its ``spans``; repeated ids stay apart."""
    model = model or train(documents)
    return documents.select("doc_id", secret_spans(F.col("text"), model).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans give one mark."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        clear = span["start"] >= state["at"]
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.when(clear, F.concat(state["done"], kept, F.lit(mark))).otherwise(state["done"]).alias("done"),
            F.greatest(state["at"], span["end"]).alias("at"))

    rest = F.aggregate(spans, start, step, lambda s: F.concat(
        s["done"], F.substring(text, s["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def redact_documents(documents: DataFrame, model: RandomnessModel | None = None) -> DataFrame:
    """``documents`` with every secret blanked out; ``n_chars``, if there, counts the new text."""
    model = model or train(documents)
    found = documents.select(F.struct("*").alias("row"), secret_spans(F.col("text"), model).alias("spans"))
    clean = found.select("row", redact(F.col("row.text"), F.col("spans")).alias("clean"))
    made = {"text": F.col("clean"), "n_chars": F.char_length("clean").cast("long")}
    return clean.select([made.get(c, F.col("row")[c]).alias(c) for c in documents.columns])
