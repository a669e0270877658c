"""Measures and building blocks shared by the analyses and dashboards.

All are DataFrame-to-DataFrame functions. They aggregate at the id level
before joining names, so hot keys (a congress holding a tenth of all
enrolments, a project holding a tenth of all reports) collapse in the
map-side partial aggregation instead of landing in one reduce task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarlake.session import checkpoint_dir
from scholarlake.sources.tables import Portfolio


def authored(p: Portfolio, *publication_cols: str) -> DataFrame:
    """Distinct (publication_id, researcher_id) authorships with publication columns.

    The publication's own columns ride along the list explode, so no join
    back to ``publication`` is needed. Author existence is not checked here:
    callers join ``researcher`` (for names) or use ``authorship_counts``.
    """
    if p._authored is not None:
        return p._authored.select("publication_id", "researcher_id", *publication_cols)
    cols = ["publication_id", *publication_cols]
    return (p.publication.select(*cols, F.explode("author_ids").alias("researcher_id"))
            .where(F.col("researcher_id").isNotNull())
            .select("publication_id", "researcher_id", *publication_cols)
            .distinct())


def authorship_counts(p: Portfolio, existing_only: bool = True) -> DataFrame:
    """researcher_id -> authorships (distinct papers).

    With ``existing_only`` False the author check is left to the caller's
    own join with researchers, saving a pass over the counts.
    """
    counts = authored(p).groupBy("researcher_id").agg(F.count("*").alias("authorships"))
    if not existing_only:
        return counts
    return counts.join(p.researcher.select("researcher_id"), "researcher_id", "left_semi")


def project_credits(p: Portfolio) -> DataFrame:
    """Publication credits per project: all authorships of its current members.

    No table links papers to projects, so a paper by two members counts
    twice and a member's papers count for each of their projects. Every
    project_id of ``project`` is present, with 0 when it has no members.
    """
    # Members exist (member_pairs) and the final join from ``project`` drops
    # pairs naming a missing project, so neither needs its own check here.
    per_member = p.member_pairs.join(authorship_counts(p, existing_only=False),
                                     "researcher_id", "left")
    credits = per_member.groupBy("project_id").agg(
        F.sum(F.coalesce("authorships", F.lit(0))).alias("credits"))
    return (p.project.select("project_id").join(credits, "project_id", "left")
            .select("project_id", F.coalesce("credits", F.lit(0)).cast("long").alias("credits")))


def papers_per_label(owned: DataFrame, labels: DataFrame, auth: DataFrame) -> DataFrame:
    """Label -> publication_count, the distinct papers of the researchers that hold it.

    ``labels`` is one column with all labels, of which there are few; ``owned``
    has (label, researcher_id). Someone with thousands of papers and a hundred
    labels would give a row for each pair of these. So labels are numbered, and
    64 of them travel as the bits of one number.
    """
    label = labels.columns[0]
    numbers = labels.distinct().withColumn("_n", F.row_number().over(Window.orderBy(label)))
    bits = (owned.join(numbers, label)
            .groupBy("researcher_id", F.expr("_n div 64").alias("_word"))
            .agg(F.expr("bit_or(shiftleft(1L, _n % 64))").alias("_bits")))
    papers = (auth.where(F.col("publication_id").isNotNull()).join(bits, "researcher_id")
              .groupBy("publication_id", "_word").agg(F.bit_or("_bits").alias("_bits")))
    counts = (papers.select("_word", "_bits", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("_bit"))
              .where("shiftright(_bits, _bit) & 1 = 1")
              .groupBy((F.col("_word") * 64 + F.col("_bit")).alias("_n"))
              .agg(F.count("*").alias("publication_count")))
    return numbers.join(counts, "_n").select(label, "publication_count")


def rank_desc(df: DataFrame, metric: str, name: str = "rank") -> DataFrame:
    """Add ``name`` = 1 + number of rows whose ``metric`` is strictly larger.

    An unpartitioned rank window would pull every row into one task. Instead
    rows are counted per distinct metric value, ranks are computed over that
    small table, and joined back: when the metric is a count summing to S,
    at most sqrt(2S) distinct values exist (1 + 2 + ... + k <= S). Spark
    broadcasts it where its measured size allows, and otherwise splits the
    rows of common values over several tasks.
    """
    # Both the value counts and the final join read ``df``; checkpointing it
    # (reliable storage under spark.checkpoint.dir) computes it once.
    checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    freq = df.groupBy(metric).agg(F.count("*").alias("_rows"))
    above = Window.orderBy(F.col(metric).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = freq.select(
        metric, (F.lit(1) + F.coalesce(F.sum("_rows").over(above), F.lit(0))).cast("long").alias(name))
    return df.join(ranks, metric, "inner")


def top_per_group(df: DataFrame, group: str, metric: str, label: str) -> DataFrame:
    """One row per ``group``: the ``label`` with the largest ``metric``.

    Ties go to the smallest label in code-point order. A min over a struct
    of (-metric, label) is an ordinary aggregate with a map-side partial
    phase, so even a group holding most rows never gathers in one task.
    """
    best = F.min(F.struct((-F.col(metric)).alias("neg"), F.col(label).alias("label")))
    return (df.groupBy(group).agg(best.alias("_best"))
            .select(group, F.col("_best.label").alias(label),
                    (-F.col("_best.neg")).alias(metric)))


def within_months(col: str, as_of: dt.date, months: int) -> Column:
    """``col`` between ``as_of`` and ``as_of`` + months, both ends included.

    Adding months keeps the day or clamps it to the month's last day.
    """
    start = F.lit(as_of)
    return F.col(col).between(start, F.add_months(start, months))


def mean_of(total: str, count: str) -> Column:
    """Exact-sum mean as double: one division of an integral sum."""
    return (F.col(total).cast("double") / F.col(count).cast("double"))
