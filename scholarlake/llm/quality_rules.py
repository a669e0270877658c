"""Rules that keep or reject documents by form and by likeness to trusted text.

Form: too few words, or too much of the text in repeated passages. Likeness:
single words and word pairs, hashed into buckets, are counted in trusted
documents and in the whole corpus. A document's score is the mean log ratio
of the two multinomials over its n-grams, so long and short texts compare.
Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarlake.llm.sampling import hashed_sample

WHITE_SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words in a passage that may repeat


def _count_chars(text: Column, chars: str) -> Column:
    """How often the characters of ``chars`` occur in ``text``."""
    return sum((F.char_length(text) - F.char_length(F.replace(text, F.lit(c), F.lit(""))) for c in chars),
               start=F.lit(0))


def _words(documents: DataFrame) -> DataFrame:
    """``documents`` with words, their hashes and those of word pairs; a null text has no words."""
    return (documents.withColumn("text", F.coalesce("text", F.lit("")))
            .withColumn("words", F.array_remove(F.split("text", WHITE_SPACE + "+"), ""))
            .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
            .withColumn("pairs", _joined("hashes", 1)))


def _joined(hashes: str, step: int) -> Column:
    """Each entry hashed with the one ``step`` places on; the last ``step`` entries go."""
    both = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))
    return F.slice(both, 1, F.greatest(F.size(hashes) - step, F.lit(0)))


def _with_repeated_words(measured: DataFrame) -> DataFrame:
    """Add n_repeat_words: words inside ``windows`` that occur twice or more.

    Equal windows meet once sorted. Each sorted list is a column of its own,
    so that looking at neighbours doesn't build it again.
    """
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))
    measured = measured.withColumn("placed", F.when(repeats, F.array_sort(placed)))

    def equal(x: Column, i: Column) -> Column:
        return F.coalesce(F.get("placed", i)["w"] == x["w"], F.lit(False))

    found = F.filter("placed", lambda x, i: equal(x, i - 1) | equal(x, i + 1))
    measured = measured.withColumn("starts", F.array_sort(F.transform(found, lambda x: x["i"])))
    nothing = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))
    covered = F.aggregate("starts", nothing, lambda s, i: F.struct(
        (s["n"] + i + WINDOW - F.greatest(i, s["upto"])).alias("n"), (i + WINDOW).alias("upto")),
        lambda s: s["n"])
    return measured.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def measure_form(documents: DataFrame) -> DataFrame:
    """Per document: word, symbol, repeated-line and repeated-word counts, and hashes."""
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    words = _words(documents.select("doc_id", "text"))
    # Eight words are four pairs: hash pairs to fours, and fours to eights.
    measured = words.withColumn("fours", _joined("pairs", 2)).select(
        "doc_id", "hashes", "pairs", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count_chars(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        lines.alias("lines"), _joined("fours", WINDOW // 2).alias("windows"))
    return _with_repeated_words(measured).select(
        "doc_id", "hashes", "pairs", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words")


def _buckets(n_buckets: int) -> Column:
    """Buckets of all words and word pairs; ``n_buckets`` is a power of two."""
    return F.transform(F.concat("hashes", "pairs"), lambda h: h.bitwiseAND(n_buckets - 1).cast("int"))


def likelihood_ratios(documents: DataFrame, trusted_ids: DataFrame, n_buckets: int = 1 << 16,
                      n_trusted: int = 20_000) -> DataFrame:
    """One row with ``ratios``: log(trusted share / corpus share) for each bucket.

    Counts of the corpus cover every document. ``trusted_ids`` (doc_id) names
    the trusted ones; ids that are null or unknown count for nothing. At most
    ``n_trusted`` of them are used, chosen by hash: their ids go to every
    task, so that no text has to be shuffled to find them.
    """
    known = trusted_ids.select("doc_id").where("doc_id IS NOT NULL").distinct()
    trusted = F.broadcast(hashed_sample(known, n_trusted).withColumn("trusted", F.lit(1)))
    marked = documents.select("doc_id", "text").join(trusted, "doc_id", "left").select("text", "trusted")
    grams = _words(marked).select("trusted", F.explode(_buckets(n_buckets)).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.count("trusted").alias("target"))
    every = documents.sparkSession.range(n_buckets).withColumnRenamed("id", "bucket")
    filled = every.join(counts, "bucket", "left").fillna(0)
    listed = filled.agg(F.sort_array(F.collect_list(F.struct("bucket", "raw", "target"))).alias("c"),
                        F.sum("raw").alias("raw"), F.sum("target").alias("target"))
    return listed.select(F.transform("c", lambda b: (
        F.log((b["target"] + 1) / (F.col("target") + n_buckets))
        - F.log((b["raw"] + 1) / (F.col("raw") + n_buckets)))).alias("ratios"))


def apply_quality_rules(documents: DataFrame, trusted_ids: DataFrame, min_words: int = 20,
                        max_repeated: int = 30, min_score: float = -0.25,
                        n_buckets: int = 1 << 16, n_trusted: int = 20_000) -> DataFrame:
    """Judge every row of ``documents`` (doc_id, text).

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated`` percent of them in repeated passages. ``kept``: passed
    that, and the mean log-likelihood ratio ``score`` is at least
    ``min_score``. Null and empty texts have no words and fail; repeated ids
    are judged row by row. Without trusted documents every text looks alike.
    """
    ratios = likelihood_ratios(documents, trusted_ids, n_buckets, n_trusted).scalar()
    judged = measure_form(documents).withColumn("ratios", ratios)
    total = F.aggregate(_buckets(n_buckets), F.lit(0.0),
                        lambda s, b: s + F.get("ratios", b))
    n_grams = F.greatest(2 * F.col("n_words") - 1, F.lit(1))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (judged.withColumn("score", total / n_grams).withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", (~F.col("base_failed") & (F.col("score") >= min_score)).alias("kept"), "score"))
