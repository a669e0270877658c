"""Bounded, repeatable samples of large tables, for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(documents: DataFrame, n: int) -> DataFrame:
    """At most ``n`` rows of ``documents``: those with the smallest hashed doc_ids.

    Tasks first keep only hashes that are among about the ``2 * n`` smallest
    of the whole table, so the task that picks the sample gets a bounded
    number of rows however large the table is. Rows that share a doc_id (or
    have none) share a hash; with many of those the sample may be smaller.
    """
    total = documents.count()
    if total > 2 * n:
        bound = -(1 << 63) + (1 << 64) * 2 * n // total
        documents = documents.where(F.xxhash64("doc_id") < min(bound, (1 << 63) - 1))
    ties = [c for c in ("doc_id", "text") if c in documents.columns]
    return documents.orderBy(F.xxhash64("doc_id"), *ties).limit(n)
