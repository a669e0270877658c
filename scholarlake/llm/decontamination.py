"""Finds benchmark passages in training documents, some words of them changed.

A spaced seed is a mask over consecutive words: the words at its marked
places are hashed, the others may differ. Documents and benchmark items that
share a seed are aligned there and compared word by word, so a passage is
found although single words were replaced. Only built-in column functions
are used.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Mask(NamedTuple):
    """Which of ``length`` consecutive words count: entries of the column ``source`` at ``places``."""

    source: str  # hashes (of words) or pairs (of neighbouring words)
    places: tuple[int, ...]
    length: int


MASKS = (Mask("pairs", (0, 2, 5), 7), Mask("pairs", (0, 5, 7), 9))  # 1111011 and 110001111
ENOUGH = (7, 9, 13)  # with 0, 1 or 2 words changed anywhere in so many, one of MASKS still fits
FILTER_WORDS = 1 << 16  # 64-bit words of the seed filter: half a megabyte


def _word_hashes(rows: DataFrame, key: str) -> DataFrame:
    """``key`` and the hashes of the text's words; case and punctuation don't count."""
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return (rows.where(F.col(key).isNotNull())
            .select(key, F.transform(words, lambda w: F.xxhash64(w)).alias("hashes")))


def _pairs(hashes: Column) -> Column:
    """A hash for each two neighbouring words."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1)))


def _masks_for(length: int, percent: int) -> tuple[Mask, ...]:
    """Masks of which one fits wherever ``percent`` percent of ``length`` words are unchanged.

    Where MASKS are too long for that, the words are cut into two parts more
    than may hold a change, so some two parts are unchanged.
    """
    changes = length * (100 - percent) // 100
    if changes < len(ENOUGH) and length >= ENOUGH[changes]:
        return MASKS
    cuts = [length * k // (changes + 2) for k in range(changes + 3)]
    parts = [range(a, b) for a, b in zip(cuts, cuts[1:])]
    return tuple(Mask("hashes", (*a, *b), length) for a, b in combinations(parts, 2))


def _seeds(mask: Mask) -> Column:
    """The seed at every place where ``mask`` fits; its source has an entry for each word."""
    source = F.col(mask.source)
    places = F.when(F.size(source) >= mask.length, F.sequence(F.lit(0), F.size(source) - mask.length))
    return F.coalesce(F.transform(places, lambda i: F.xxhash64(*(F.get(source, i + k) for k in mask.places))),
                      F.array().cast("array<bigint>"))


def _bits(seed: Column) -> list[tuple[Column, Column]]:
    """The two filter bits of a seed: which word, and the bit in it."""
    return [(F.shiftright(seed, shift).bitwiseAND(FILTER_WORDS - 1).cast("int"),
             F.shiftright(seed, shift + 16).bitwiseAND(63).cast("int")) for shift in (0, 30)]


def _seed_filter(seeds: DataFrame) -> Column:
    """One array of fixed size whose bits tell which seeds can occur in ``seeds``."""
    bits = seeds.select(F.explode(F.array(*(F.struct(w.alias("word"), b.alias("bit"))
                                            for w, b in _bits(F.col("seed"))))).alias("x")).select("x.*")
    words = bits.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    every = seeds.sparkSession.range(FILTER_WORDS).select(F.col("id").cast("int").alias("word"))
    full = every.join(words, "word", "left").fillna(0)
    return full.agg(F.transform(F.sort_array(F.collect_list(F.struct("word", "bits"))), lambda x: x["bits"])).scalar()


def _around(hashes: Column, place: Column, before: int, after: int) -> Column:
    """Word hashes around ``place``; null beyond the text."""
    return F.transform(F.sequence(place - before, place + after), lambda j: F.get(hashes, j))


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13,
                       percent: int = 80) -> DataFrame:
    """Pairs of documents (doc_id, text) and benchmark items (item_id, text) that overlap.

    They do if somewhere ``window`` consecutive words of the item, or the
    whole item where it is shorter, lie in the document with at least
    ``percent`` percent of them unchanged. Returns doc_id, item_id and
    matched_words, the most words found unchanged in such a stretch.

    Texts without words match nothing. Rows without an id are ignored;
    repeated rows give one pair.
    """
    items = _word_hashes(benchmark, "item_id").distinct().withColumns({
        "pairs": _pairs(F.col("hashes")), "need": F.least(F.size("hashes"), F.lit(window))})
    # At most a row for each length up to the window.
    needs = {window, *(r["need"] for r in items.where("need > 0").select("need").distinct().collect())}
    users: dict[Mask, list[int]] = {}  # the lengths that each mask serves
    for need in sorted(needs):
        for mask in _masks_for(need, percent):
            users.setdefault(mask, []).append(need)
    before, after = window - 1, window + max(mask.length for mask in users) - 1

    item_seeds = items.select("item_id", "hashes", F.explode(F.concat(*(
        F.transform(F.when(F.col("need").isin(served), _seeds(m)).otherwise(F.array().cast("array<bigint>")),
                    lambda s, i: F.struct(s.alias("seed"), i.alias("place")))
        for m, served in users.items()))).alias("x"))
    known = item_seeds.select("x.seed", "item_id", F.size("hashes").alias("n_words"),
                              _around(F.col("hashes"), F.col("x.place"), before, after).alias("item_words"))

    rows = _word_hashes(documents, "doc_id").withColumns({
        "pairs": _pairs(F.col("hashes")), "filter": _seed_filter(known.select("seed"))})
    rows = rows.select("doc_id", "hashes", "filter", *(_seeds(m).alias(f"seeds_{k}") for k, m in enumerate(users)))

    def candidates(name: str) -> Column:
        """Seeds that pass the filter, with their places."""
        def passes(seed: Column) -> Column:
            hit = [F.getbit(F.get("filter", w), b) == 1 for w, b in _bits(seed)]
            return hit[0] & hit[1]

        places = F.filter(F.sequence(F.lit(0), F.size(name) - 1), lambda i: passes(F.get(name, i)))
        found = F.transform(places, lambda i: F.struct(F.get(name, i).alias("seed"), i.alias("place")))
        return F.when(F.size(name) > 0, found).otherwise(F.array().cast("array<struct<seed:bigint,place:int>>"))

    hits = (rows.select("doc_id", "hashes", F.explode(F.concat(*(
                candidates(f"seeds_{k}") for k in range(len(users))))).alias("x"))
            .select("doc_id", "x.seed", _around(F.col("hashes"), F.col("x.place"), before, after).alias("words")))

    # 1: the same word, 0: another, null: beyond the item.
    same = F.zip_with("item_words", "words", lambda a, b: F.when(a.isNotNull(), F.coalesce((a == b).cast("int"), F.lit(0))))
    aligned = hits.join(known, "seed").select("doc_id", "item_id", F.least("n_words", F.lit(window)).alias("need"),
                                              same.alias("same"))
    stretches = F.transform(F.sequence(F.lit(1), F.lit(before + after + 2 - window)),
                            lambda i: F.filter(F.slice("same", i, window), lambda x: x.isNotNull()))
    matched = F.array_max(F.transform(F.filter(stretches, lambda s: F.size(s) >= F.col("need")),
                                      lambda s: F.aggregate(s, F.lit(0), lambda a, b: a + b)))
    return (aligned.withColumn("matched_words", matched)
            .where(100 * F.col("matched_words") >= percent * F.col("need"))
            .groupBy("doc_id", "item_id").agg(F.max("matched_words").alias("matched_words")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, least: int = 8) -> DataFrame:
    """``documents`` without those that hold ``least`` or more words of a benchmark passage.

    Shorter items, such as a single name, are found in many innocent texts.
    Each row is judged by its own text, whatever its id.
    """
    keyed = documents.select(F.struct("doc_id", F.xxhash64("text")).alias("doc_id"), "text")
    found = (find_contamination(keyed, benchmark).where(F.col("matched_words") >= least)
             .select(F.col("doc_id").alias("found")).distinct())
    own = F.struct(documents["doc_id"], F.xxhash64(documents["text"]))
    return documents.join(found, own == found["found"], "anti")
