"""Quality classifier that learns from overlapping heuristics instead of labels.

Several cheap labellers vote on every document: some look for abusive
language, others for markup debris or repetition. How far to trust each is estimated by expectation
maximisation on how often which votes occur together. The resulting
posterior probabilities are soft labels for a linear scorer over hashed words
and word beginnings, which judges every document.

Labelled documents serve only to find the words that the abuse labellers
look for.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scholarlake.llm.sampling import hashed_sample
from scholarlake.llm.shingles import WIDTH, blocks, distinct, shingle_sets, word_hashes

BEGINNINGS = (None, 7, 5)  # whole words, and their first bytes
PER_KIND = 1 << 17  # features for each of these
N_FEATURES = PER_KIND * len(BEGINNINGS)
ABUSE = ("words", "long-beginnings", "short-beginnings", "several")  # found to be abusive
MARKUP = ("symbols", "odd-endings", "shouting")
REPETITION = ("few-words", "few-pairs", "repeated-lines")
FAULTS = (ABUSE, MARKUP, REPETITION)  # labellers of one fault overlap
LABELLERS = ABUSE + MARKUP + REPETITION  # each sets one bit of a vote
PART = 512  # texts judged at once
STRETCH = 500  # words among which repetition is measured

ODD_ENDING = re.compile(r"[^\w\s](?!\S)")  # words that end in a mark, or are one


def word_marks(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's words and beginnings; the last two bits tell which of BEGINNINGS."""
    for block in blocks(texts):
        hashed = [word_hashes(block, n) for n in BEGINNINGS]
        bounds = hashed[0][1]
        marks = [h & np.uint64(~3 & (1 << 64) - 1) | np.uint64(k) for k, (h, _) in enumerate(hashed)]
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield distinct(np.concatenate([m[start:end] for m in marks]))


def features(marks: np.ndarray) -> np.ndarray:
    """Distinct feature numbers of a text's marks; different words may share one."""
    return distinct((marks >> np.uint64(2) & np.uint64(PER_KIND - 1)).astype("i4")
                    + (marks & np.uint64(3)).astype("i4") * PER_KIND)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows a few at a time, as what is worked out of a text takes more room than the text."""
    for batch in batches:
        for start in range(0, batch.num_rows, PART):
            yield batch.slice(start, PART)


def _map_texts(documents: DataFrame, keep: list[str], new: str, kind: T.DataType, compute) -> DataFrame:
    """``keep`` columns of ``documents`` and the column ``compute`` makes of the texts."""
    schema = T.StructType([*documents.select(*keep).schema, T.StructField(new, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            made = compute(part.column("text"))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), made], [*keep, new])

    return documents.select(*keep, "text").mapInArrow(run, schema)


def _tally(table: tuple[np.ndarray, np.ndarray], found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``table`` (sorted marks, their counts) with the marks in ``found`` counted too."""
    marks, places = np.unique(np.concatenate([table[0], *found]), return_inverse=True)
    return marks, np.bincount(places, np.append(table[1], np.ones(len(places) - len(table[1]))), len(marks))


def abusive_marks(documents: DataFrame, labels: DataFrame, n_documents: int = 20_000,
                  min_share: float = 0.02, min_ratio: float = 20.0) -> np.ndarray:
    """Sorted marks far commoner in documents labelled toxic than in the others, and a last one no word has.

    Fitted on at most ``n_documents`` labelled documents. A mark counts if
    it is in at least ``min_share`` of the toxic ones (and in three), and
    ``min_ratio`` times as common there.
    """
    marked = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = hashed_sample(documents.where("text IS NOT NULL").join(marked, "doc_id")
                            .select("doc_id", "text", "toxic"), n_documents)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, totals = [(np.empty(0, "u8"), np.empty(0))] * 2, [0, 0]  # of sound and of toxic documents
        waiting: list[list[np.ndarray]] = [[], []]
        sizes = [0, 0]
        for batch in batches:
            for toxic, found in zip(batch.column("toxic").to_pylist(), word_marks(batch.column("text"))):
                k = int(toxic > 0)
                totals[k] += 1
                waiting[k].append(found)
                sizes[k] += len(found)
                if sizes[k] > 1 << 21:  # bounds the memory
                    tables[k], waiting[k], sizes[k] = _tally(tables[k], waiting[k]), [], 0
        (sound, n_sound), (marks, n_toxic) = map(_tally, tables, waiting)
        places = np.searchsorted(sound, marks)
        others = np.where(np.append(sound, np.uint64(0))[places] == marks, np.append(n_sound, 0)[places], 0)
        shares = n_toxic / max(totals[1], 1), (others + 0.5) / (totals[0] + 1)
        chosen = (n_toxic >= 3) & (shares[0] >= min_share) & (shares[0] >= min_ratio * shares[1])
        yield pa.RecordBatch.from_arrays([pa.array(marks[chosen].view("i8"))], ["mark"])

    found = labelled.coalesce(1).mapInArrow(count, "mark long").collect()  # the sample is bounded
    return np.sort(np.array([*(row["mark"] for row in found), -1], "i8").view("u8"))


def repetition(words: list[str], n_shingles: int) -> list[bool]:
    """Whether a text has few distinct words, and few distinct word pairs.

    Any long text uses its words again, so both are counted within stretches
    of equal length. Passages that return further apart count as both; they
    show in the shingles of the whole text, which ordinary writing hardly
    repeats at any length.
    """
    n = len(words)
    parts = [words[i:i + STRETCH] for i in range(0, n, STRETCH)]
    few_words = sum(len(set(part)) for part in parts) < 0.3 * n > 6
    few_pairs = sum(len(set(zip(part, part[1:]))) for part in parts) < 0.5 * n > 10
    returning = n_shingles < 0.6 * (n - WIDTH + 1)
    return [few_words or returning, few_pairs or returning]


def votes(text: str, found: np.ndarray, n_shingles: int, abusive: np.ndarray) -> int:
    """Bits of the labellers that find fault with a text, given its marks ``found`` and distinct shingles."""
    known = found[abusive[np.searchsorted(abusive, found)] == found]
    hits = np.bincount((known & np.uint64(3)).astype("i8"), minlength=len(BEGINNINGS))
    bits = [*(hits > 0), hits.max() > 1]
    words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
    n = len(words)
    bits += [sum(map(text.count, "#*$%&|<>!")) > 0.2 * n, len(ODD_ENDING.findall(text)) > 0.5 * n > 5,
             text.upper() == text and n >= 5, *repetition(words, n_shingles), len(set(lines)) < 0.7 * len(lines)]
    return sum(1 << k for k, bit in enumerate(bits) if bit)


def posteriors(counts: dict[int, int], labellers: list[int], rounds: int = 100) -> dict[int, float]:
    """Probability of a fault for each vote, by expectation maximisation.

    Each labeller has a chance to fire on faulty documents and another on
    sound ones, independent given the truth. Starts from the view that
    firing labellers are right, and never lets a chance reach 0 or 1.
    """
    patterns = np.array([[v >> k & 1 for k in labellers] for v in counts], float)
    weights = np.array(list(counts.values()), float)
    belief = np.where(patterns.any(axis=1), 0.9, 0.01)
    for _ in range(rounds):
        share = np.clip((weights * belief).sum() / weights.sum(), 1e-6, 0.5)
        logs = []
        for held, prior in ((belief, share), (1 - belief, 1 - share)):
            mass = weights * held
            fires = (mass @ patterns + 0.01) / (mass.sum() + 0.02)
            logs.append(np.log(prior) + patterns @ np.log(fires) + (1 - patterns) @ np.log(1 - fires))
        belief = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return dict(zip(counts, belief))


class Scorer:
    """Linear model over hashed features, scaled by text length, and the votes' bits."""

    def __init__(self):
        self.weights = np.zeros(N_FEATURES, "f4")
        self.bits = np.zeros(len(LABELLERS) + 1, "f4")  # the last is the constant

    @staticmethod
    def _bits(vote: int) -> np.ndarray:
        return np.array([*(vote >> k & 1 for k in range(len(LABELLERS))), 1], "f4")

    def probability(self, found: np.ndarray, vote: int) -> float:
        """Chance that the text is faulty."""
        total = self.weights[found].sum() / max(1, len(found)) ** 0.5 + self.bits @ self._bits(vote)
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))

    def fit(self, rows: list[tuple[np.ndarray, int, float]], passes: int = 4, rate: float = 0.3) -> Scorer:
        """Adagrad over (features, vote, probability of a fault), in the order given."""
        seen, seen_bits = np.full(N_FEATURES, 1.0, "f4"), np.ones_like(self.bits)
        for _ in range(passes):
            for found, vote, truth in rows:
                error, bits = self.probability(found, vote) - truth, self._bits(vote)
                step = error / max(1, len(found)) ** 0.5
                seen[found] += step * step
                self.weights[found] -= rate * step / np.sqrt(seen[found])
                seen_bits += (error * bits) ** 2
                self.bits -= rate * error * bits / np.sqrt(seen_bits)
        return self


def _fitted(documents: DataFrame, labels: DataFrame, n_documents: int) -> Callable[[pa.Array], np.ndarray]:
    """A function that gives each text's chance to be abusive or junk."""
    abusive = abusive_marks(documents, labels, n_documents)

    def voted(texts: pa.Array) -> list[tuple[np.ndarray, int]]:
        return [(features(m), votes(t or "", m, len(s), abusive))
                for m, s, t in zip(word_marks(texts), shingle_sets(texts), texts.to_pylist())]

    def votes_only(texts: pa.Array) -> pa.Array:
        return pa.array([v for _, v in voted(texts)], pa.int32())

    # At most a row for each combination of votes.
    counts = {r["vote"]: r["count"] for r in
              _map_texts(documents, [], "vote", T.IntegerType(), votes_only).groupBy("vote").count().collect()}
    scorer = Scorer()
    if counts:
        beliefs = [posteriors(counts, [LABELLERS.index(name) for name in fault]) for fault in FAULTS]

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = [(f, v, 1 - math.prod(1 - belief[v] for belief in beliefs))
                    for part in _parts(batches) for f, v in voted(part.column("text"))]
            fitted = Scorer().fit(rows)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary())
                                              for x in (fitted.weights, fitted.bits)], ["weights", "bits"])

        # The sample is bounded, so one task fits the scorer and sends only its weights.
        fitted = hashed_sample(documents, n_documents).select("text").coalesce(1).mapInArrow(
            fit, "weights binary, bits binary").first()
        scorer.weights, scorer.bits = (np.frombuffer(x, "f4") for x in fitted)
    model = documents.sparkSession.sparkContext.broadcast(scorer)  # of fixed size

    def judge(texts: pa.Array) -> np.ndarray:
        return np.array([model.value.probability(f, v) if len(f) else 0.0 for f, v in voted(texts)])

    return judge


def classify_quality(documents: DataFrame, labels: DataFrame, n_documents: int = 20_000,
                     threshold: float = 0.5) -> DataFrame:
    """Judge every row of ``documents`` (doc_id, text): ``fault`` (a probability) and ``kept``.

    The labellers' accuracies come from the votes on all documents; the
    scorer is fitted on a sample of ``n_documents``. ``labels`` (doc_id,
    toxic) may lack rows or hold nulls; without toxic ones the abuse
    labellers stay silent. Null and empty texts show no fault and are kept;
    repeated ids are judged row by row.
    """
    judge = _fitted(documents, labels, n_documents)
    judged = _map_texts(documents, ["doc_id"], "fault", T.DoubleType(), lambda texts: pa.array(judge(texts)))
    return judged.withColumn("kept", F.col("fault") < threshold)


def drop_faulty(documents: DataFrame, labels: DataFrame, n_documents: int = 20_000,
                threshold: float = 0.5) -> DataFrame:
    """``documents`` without the rows that the classifier rejects, each judged by its own text."""
    judge = _fitted(documents, labels, n_documents)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            yield part.filter(pa.array(judge(part.column("text")) < threshold))

    return documents.mapInArrow(keep, documents.schema)
