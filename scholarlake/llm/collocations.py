"""Finds phrases whose words occur together far more often than apart.

Words have 64-bit ids, and a phrase is the ids of its words side by side. An
invertible permutation turns them into an evenly spread first lane and a
remainder. Each task counts its phrases in counting quotient filters: sorted
by first lane, whose leading bytes (the quotient) follow from an entry's
place, so only the rest is stored, in full. Nothing is lost: phrases and
counts can be read back. Filters of the same range of quotients are merged
like sorted runs, wherever they come from.

Phrases grow level by level: a phrase is only counted if its words, then its
word pairs, are frequent enough. Tasks know those from a bitmap of bounded
size; where it errs, it lets a phrase through, which costs time but nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_64_intdigest

from scholarlake.llm.shingles import blocks, mix
from scholarlake.llm.storage import staged

LONGEST = 4  # words in a phrase
FLUSH = 1 << 21  # entries that a task holds before it passes a filter on
WORDS_PER_RANGE = 1 << 20  # merged by one task at a time
MAX_BITS = 1 << 30  # largest bitmap of frequent phrases: 128 MiB are broadcast at most
NO_LANGUAGE = "und"

BLANK, BREAK = 1, 2  # what separates words, and what also ends a piece of text
_KIND = np.zeros(256, "u1")
_KIND[[*b" \t"]] = BLANK
_KIND[[*b".,;:!?\n\v\f\r"]] = BREAK
_LOWER = np.arange(256, dtype="u8")
_LOWER[ord("A"):ord("Z") + 1] += ord("a") - ord("A")


def unmix(x: np.ndarray) -> np.ndarray:
    """The inverse of ``mix``."""
    x = x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))
    x = x * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x = x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))
    x = x * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


def _rest(lanes: np.ndarray) -> np.ndarray:
    """What the words after the first add to a phrase's first lane."""
    turned = np.full(lanes.shape[1], len(lanes), "u8")
    for lane in lanes[:0:-1]:
        turned = mix(turned ^ lane)
    return turned


def permute(words: np.ndarray) -> np.ndarray:
    """Phrases (a row per word, a column per phrase) with an evenly spread first lane."""
    return np.concatenate([mix(_rest(words) ^ words[0])[None], words[1:]])


def restore(lanes: np.ndarray) -> np.ndarray:
    """The words of permuted phrases."""
    return np.concatenate([(unmix(lanes[0]) ^ _rest(lanes))[None], lanes[1:]])


def combine(lanes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by first lane and add up the counts of equal phrases."""
    def sort(order: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        arranged = lanes[:, order]
        new = np.ones(len(order), "?")
        new[1:] = (arranged[:, 1:] != arranged[:, :-1]).any(axis=0)
        return arranged, counts[order], new

    if not len(counts):
        return lanes, counts
    # A stable sort merges runs that are already sorted.
    arranged, totals, new = sort(np.argsort(lanes[0], kind="stable"))
    if (new[1:] & (arranged[0, 1:] == arranged[0, :-1])).any():  # phrases that share a first lane
        arranged, totals, new = sort(np.lexsort(lanes[::-1]))
    starts = np.flatnonzero(new)
    return arranged[:, starts], np.add.reduceat(totals, starts)


def _implied(range_bits: int) -> int:
    """Leading bytes of the first lane that an entry's place tells."""
    return max(2, -(-range_bits // 8))


def encode(lanes: np.ndarray, counts: np.ndarray, range_bits: int) -> Iterator[dict]:
    """Quotient filters of sorted, distinct phrases, one per range of quotients."""
    n_bytes = _implied(range_bits)
    slots = 1 << 8 * n_bytes - range_bits
    quotients = (lanes[0] >> np.uint64(64 - 8 * n_bytes)).astype("i8")
    bounds = np.searchsorted(quotients, np.arange((1 << range_bits) + 1) * slots)
    for number in np.flatnonzero(np.diff(bounds)).tolist():
        own = slice(bounds[number], bounds[number + 1])
        low = np.ascontiguousarray(lanes[0, own]).view("u1").reshape(-1, 8)[:, :8 - n_bytes]
        yield {"size": len(lanes), "range": number,
               "runs": np.bincount(quotients[own] - number * slots, minlength=slots).astype("u4").tobytes(),
               "remainders": low.tobytes() + lanes[1:, own].tobytes(),
               "counts": np.minimum(counts[own], 255).astype("u1").tobytes(),
               "large_counts": counts[own][counts[own] >= 255].tobytes()}


def decode(row: dict, range_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The phrases and counts of one quotient filter."""
    n_bytes = _implied(range_bits)
    runs = np.frombuffer(row["runs"], "u4")
    counts = np.frombuffer(row["counts"], "u1").astype("i8")
    counts[counts == 255] = np.frombuffer(row["large_counts"], "i8")
    quotients = np.repeat(np.arange(len(runs), dtype="u8") + np.uint64(row["range"] * len(runs)), runs)
    low, width = np.zeros((len(counts), 8), "u1"), 8 - n_bytes
    low[:, :width] = np.frombuffer(row["remainders"], "u1", len(counts) * width).reshape(-1, width)
    first = low.view("u8")[:, 0] | quotients << np.uint64(8 * width)
    others = np.frombuffer(row["remainders"][len(counts) * width:], "u8").reshape(row["size"] - 1, -1)
    return np.concatenate([first[None], others]), counts


def _salt(language: str) -> int:
    return xxh3_64_intdigest(language)


class Words:
    """The words of a block of texts: ids (that differ between languages) and places.

    Words in the same piece of text have the same number in ``pieces``.
    """

    def __init__(self, texts: pa.Array, languages: Sequence[str]):
        texts = pa.array(texts, pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], "i8", len(texts) + 1, texts.offset * 8)
        self.data = np.frombuffer(texts.buffers()[2] or b"", "u1")[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        kinds = _KIND[self.data]
        inside = kinds == 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        firsts = offsets[:-1][offsets[:-1] < len(inside)]
        begins[firsts] = inside[firsts]
        self.starts = np.flatnonzero(begins)
        if not len(self.starts):
            self.ids, self.pieces, self.text, self.lengths = (np.empty(0, t) for t in ("u8", "i8", "i8", "i8"))
            return
        place = np.arange(len(inside)) - self.starts[np.maximum(np.cumsum(begins) - 1, 0)]
        values = mix((place.astype("u8") << np.uint64(8)) + _LOWER[self.data] + np.uint64(1)) * inside
        self.text = np.searchsorted(offsets, self.starts, "right") - 1
        salts = {language: _salt(language) for language in set(languages)}
        salt = np.array([salts[language] for language in languages], "u8")[self.text]
        self.ids = mix(np.add.reduceat(values, self.starts) ^ salt)
        self.lengths = np.add.reduceat(inside.astype("i8"), self.starts)
        self.pieces = np.cumsum(kinds == BREAK)[self.starts] + self.text

    def spelled(self, k: int) -> str:
        start = self.starts[k]
        return self.data[start:start + self.lengths[k]].tobytes().lower().decode()  # bytes lower A-Z only


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, list[str]]]:
    for batch in batches:
        start = 0
        for texts in blocks(batch.column("text")):
            languages = batch.column("lang").slice(start, len(texts)).to_pylist()
            start += len(texts)
            yield Words(texts, languages), languages


def _vocabulary(texts: DataFrame) -> DataFrame:
    """id, lang, word and n of every word of ``texts`` (lang, text)."""
    names = ["id", "lang", "word", "n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}

        def passed_on() -> pa.RecordBatch:
            columns = zip(*found.values()) if found else ([], [], [])
            ids = pa.array(np.array(list(found), "u8").view("i8"))
            return pa.RecordBatch.from_arrays([ids, *map(pa.array, columns, (pa.string(), pa.string(), pa.int64()))],
                                              names)

        for words, languages in _word_blocks(batches):
            for value, at, n in zip(*(x.tolist() for x in np.unique(words.ids, return_index=True, return_counts=True))):
                if value in found:
                    found[value][2] += n
                else:
                    found[value] = [languages[words.text[at]], words.spelled(at), n]
            if len(found) > FLUSH // 8:
                yield passed_on()
                found.clear()
        yield passed_on()

    return (texts.mapInArrow(count, "id long, lang string, word string, n long").groupBy("id")
            .agg(F.min("lang").alias("lang"), F.min("word").alias("word"), F.sum("n").alias("n")))


def _bitmap(items: DataFrame, value: str) -> np.ndarray:
    """A packed bitmap that holds the last bits of every ``value``, for ``_known``."""
    bits = min(MAX_BITS, 1 << max(15, (64 * items.count()).bit_length()))
    place = F.col(value).bitwiseAND(bits - 1) + 1
    cells = (items.groupBy(F.bitmap_bucket_number(place).alias("cell"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    whole = np.zeros(bits // 8, "u1").reshape(-1, 1 << 12)
    for row in cells.toLocalIterator():
        whole[row["cell"] - 1] = np.frombuffer(row["bits"], "u1")
    return whole.reshape(-1)


def _known(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    places = values & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[places >> np.uint64(3)] >> (places & np.uint64(7)).astype("u1") & 1).astype("?")


def _count_phrases(texts: DataFrame, sizes: Sequence[int], parts: DataFrame, value: str, part_size: int,
                   range_bits: int, least: int) -> DataFrame:
    """Phrases of ``sizes`` words found ``least`` times or more: size, lane, words and n.

    Only phrases whose runs of ``part_size`` words are all among ``parts``
    are counted; column ``value`` holds the first lane of those.
    """
    shared = texts.sparkSession.sparkContext.broadcast(_bitmap(parts, value))
    room = FLUSH
    filters = "size int, range int, runs binary, remainders binary, counts binary, large_counts binary"
    arrow = pa.schema([("size", pa.int32()), ("range", pa.int32()),
                       *((c, pa.binary()) for c in ("runs", "remainders", "counts", "large_counts"))])

    def phrases(words: Words, known: np.ndarray) -> Iterator[np.ndarray]:
        """The permuted phrases of each size; ``known`` tells where a known part begins."""
        for size in sizes:
            n = len(words.ids) - size + 1
            if n <= 0:
                yield np.empty((size, 0), "u8")
                continue
            whole = words.pieces[:n] == words.pieces[size - 1:]
            for k in range(size - part_size + 1):
                whole &= known[k:k + n]
            at = np.flatnonzero(whole)
            yield permute(np.stack([words.ids[at + k] for k in range(size)]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value
        held: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in sizes]

        def passed_on() -> Iterator[pa.RecordBatch]:
            for own in held:
                if own:
                    lanes, counts = combine(*(np.concatenate(x, axis=-1) for x in zip(*own)))
                    for row in encode(lanes, counts, range_bits):
                        yield pa.RecordBatch.from_pylist([row], arrow)
                own.clear()

        for words, _ in _word_blocks(batches):
            part = words.ids
            if part_size > 1 and len(part) >= part_size:
                n = len(part) - part_size + 1
                part = permute(np.stack([words.ids[k:k + n] for k in range(part_size)]))[0]
            known = _known(bitmap, part)
            for own, lanes in zip(held, phrases(words, known)):
                own.append(combine(lanes, np.ones(lanes.shape[1], "i8")))
            if sum(len(counts) for own in held for _, counts in own) > room:
                yield from passed_on()
        yield from passed_on()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = [decode(row, range_bits) for batch in batches for row in batch.to_pylist()]
        lanes, counts = combine(*(np.concatenate(x, axis=-1) for x in zip(*runs)))
        frequent = counts >= least
        lanes, counts = lanes[:, frequent], counts[frequent]
        flat = restore(lanes).T.reshape(-1).view("i8") if len(counts) else np.empty(0, "i8")
        ends = np.arange(len(counts) + 1, dtype="i4") * len(lanes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(counts), len(lanes), "i4")), pa.array(np.ascontiguousarray(lanes[0]).view("i8")),
             pa.ListArray.from_arrays(ends, pa.array(flat)), pa.array(counts)], ["size", "lane", "words", "n"])

    return (texts.mapInArrow(count, filters).groupBy("size", "range")
            .applyInArrow(merge, "size int, lane long, words array<long>, n long"))


def _score(a: str, left: str, right: str) -> Column:
    """2,000,000 a / (left + right), rounded down; exact for any count."""
    return F.expr(f"cast((2000000BD * {a}) div (cast({left} as decimal(20)) + {right}) as bigint)")


def find_collocations(documents: DataFrame, work_dir: str, least: int = 30, percent: int = 80,
                      top: int = 2000) -> DataFrame:
    """The phrases of each language that hold together most.

    ``documents`` has lang (null counts as ``und``) and text (null has no
    words). Words are what blanks and ``.,;:!?`` or line ends separate, with
    A-Z like a-z; phrases have two to four and don't cross the latter. A phrase
    found ``least`` times or more is cut in two where the parts hold together
    least; its score is 2,000,000 a / (l + r), with its own count a and those
    of its parts. It is left out if ``percent`` percent of it or more lies
    within one longer frequent phrase.

    Returns lang, rank (the first ``top``), phrase, a, l, r, n (all words of
    the language) and score. Words are told apart by 64-bit hashes.
    """
    texts = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"),
                             F.coalesce("text", F.lit("")).alias("text"))
    vocabulary = staged(_vocabulary(texts), f"{work_dir}/vocabulary")
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    n_words = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    range_bits = (n_words // WORDS_PER_RANGE).bit_length()
    words = vocabulary.where(F.col("n") >= least)
    pairs = staged(_count_phrases(texts, [2], words, "id", 1, range_bits, least), f"{work_dir}/pairs")
    longer = staged(_count_phrases(texts, range(3, LONGEST + 1), pairs, "lane", 2, range_bits, least),
                    f"{work_dir}/longer")

    found = pairs.union(longer).select("size", "words", "n")
    counts = found.select("words", "n").union(words.select(F.array("id"), "n"))
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    halves = cuts.select("words", F.col("n").alias("a"), "k", F.slice("words", 1, F.col("k")).alias("head"),
                         F.slice("words", F.col("k") + 1, F.col("size")).alias("tail"))
    cut = (halves.join(counts.toDF("head", "l"), "head").join(counts.toDF("tail", "r"), "tail")
           .groupBy("words", "a").agg(F.min(F.struct(_score("a", "l", "r").alias("score"), "k", "l", "r")).alias("cut")))

    # The largest count of a longer phrase around each phrase.
    parts = F.expr("""flatten(transform(sequence(2, size - 1),
                      length -> transform(sequence(1, size - length + 1), start -> slice(words, start, length))))""")
    around = (longer.select(F.explode(parts).alias("words"), "n")
              .groupBy("words").agg(F.max("n").alias("around")))
    alone = (cut.join(around, "words", "left")
             .where(F.coalesce(F.col("around"), F.lit(0)) * F.lit(100).cast("decimal(20)") < F.col("a") * percent))

    # Spell the phrases.
    each = alone.select("words", "a", "cut", F.posexplode("words").alias("place", "id"))
    spelled = (each.join(words.select("id", "lang", "word"), "id").groupBy("words", "a", "cut")
               .agg(F.min("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("s"))
               .select("lang", F.array_join("s.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
