"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.sources.store import materialize


def connected_components(edges: DataFrame, work_dir: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node in ``edges``.

    ``edges`` has long columns a and b. Each round hangs every node's larger
    neighbours, then its smaller ones, on the smallest of them, until all
    edges are stars around component minima. Rounds grow with the logarithm
    of the longest chain; each is written to shared storage.
    """
    def hang(pairs: DataFrame, larger: bool, path: str) -> DataFrame:
        both = pairs.union(pairs.select("b", "a")) if larger else pairs
        # Stored, so that Spark can split the edges of a node that has very many.
        least = materialize(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least")), path)
        joined = both.where("b > a") if larger else both
        hung = joined.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = least.select("a", F.col("least").alias("b"))
        return (hung if larger else hung.union(own)).where("a <> b").distinct()

    def summary(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .where("a <> b").distinct(), f"{work_dir}/edges-0")
    before, n = None, 0
    while (now := summary(current)) != before:
        before, n = now, n + 1
        larger = hang(current, True, f"{work_dir}/least-{n}-larger")
        current = materialize(hang(larger, False, f"{work_dir}/least-{n}-smaller"), f"{work_dir}/edges-{n}")
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(current.select("b", "b")).distinct())
