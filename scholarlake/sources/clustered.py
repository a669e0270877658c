"""Physical layout of the stored tables for the joins and filters they serve.

The portfolio queries join on foreign keys and bridge columns and filter
on a few columns (status, publication date, publisher, availability); a
row store would index them. Parquet has no indexes; the equivalent is to
lay files out so that scans skip data: directory partitioning for a
low-cardinality filter column (partition pruning), and range partitioning
plus sorting for join and range-filter columns, so each file and row group
covers a narrow key range and its min/max statistics let filters skip it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()


# Per table: directory partitions and the clustering (range + sort) columns.
LAYOUTS: dict[str, Layout] = {
    "funder": Layout(cluster_by=("funder_id",)),
    "lab": Layout(cluster_by=("lab_id",)),
    "equipment": Layout(cluster_by=("lab_id", "availability")),
    "project": Layout(partition_by=("status",), cluster_by=("project_id",)),
    "researcher": Layout(cluster_by=("researcher_id",)),
    "evaluation": Layout(cluster_by=("researcher_id", "project_id")),
    "report": Layout(cluster_by=("submitted_on", "researcher_id")),
    "sci_event": Layout(cluster_by=("event_id",)),
    "publication": Layout(cluster_by=("published_on", "publisher")),
    "researcher_project": Layout(cluster_by=("project_id", "researcher_id")),
    "researcher_event": Layout(cluster_by=("event_id", "researcher_id")),
    "authorship": Layout(cluster_by=("researcher_id", "publication_id")),
    "funder_project": Layout(cluster_by=("project_id", "funder_id")),
    "researcher_lab": Layout(cluster_by=("lab_id", "researcher_id")),
}


def clustered(df: DataFrame, layout: Layout, files: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted by the layout's clustering columns."""
    if not layout.cluster_by:
        return df
    cols = [F.col(c) for c in layout.cluster_by]
    ranged = df.repartitionByRange(files, *cols) if files else df.repartitionByRange(*cols)
    return ranged.sortWithinPartitions(*layout.partition_by, *layout.cluster_by)


def write_clustered_tables(tables: dict[str, DataFrame], out_dir: str,
                           files: int | None = None) -> DataFrame:
    """Write each table with its layout to ``out_dir/<table>``.

    Returns (table_name, row_count, partition_by, cluster_by) counted from
    the written files.
    """
    spark = next(iter(tables.values())).sparkSession
    chosen = [name for name in LAYOUTS if name in tables]

    def write(name: str) -> str:
        layout = LAYOUTS[name]
        path = f"{out_dir.rstrip('/')}/{name}"
        writer = clustered(tables[name], layout, files).write.mode("overwrite")
        if layout.partition_by:
            writer = writer.partitionBy(*layout.partition_by)
        writer.parquet(path)
        return path

    # Tables are independent: a few are written side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        paths = dict(zip(chosen, pool.map(write, chosen)))
    rows = [spark.read.parquet(paths[name]).select(
        F.lit(name).alias("table_name"), F.count("*").alias("row_count"),
        F.lit(",".join(LAYOUTS[name].partition_by)).alias("partition_by"),
        F.lit(",".join(LAYOUTS[name].cluster_by)).alias("cluster_by")) for name in chosen]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
