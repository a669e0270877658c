"""Validated load: clean entity and link tables plus a quarantine.

Rules, first that applies to a row: 'required' (a null in a required
column), 'limit' (text longer than its declared length), 'range' (score
outside 1..5), 'duplicate_key' (a key held by different rows: all of them
are rejected), 'duplicate_email' (among researchers not yet rejected, all
but the lowest researcher_id sharing an address), 'orphan' (a reference or
link to a missing or rejected row). Exact repeated rows and pairs are kept
once. A rejected list element drops only its link.

Orphans cascade along references until nothing changes. In this schema the
referenced tables (lab, researcher, project, sci_event, funder,
publication) refer to nothing that can reject them (their own lists only
produce links), so one pass over the referencing tables and links after
the entity tables are decided is the fixed point. Every decision is staged
once under ``_decided`` and read back, so children check against stored
ids and the quarantine and clean outputs are both cut from the same stored
rows (no recomputation, no lineage to replay after a lost executor); the
staging folder is removed when the outputs are written.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarlake.schema import (
    ENTITY_TABLES,
    KEYS,
    LENGTH_LIMITS,
    LINKS,
    SCHEMAS,
    required_columns,
)
from scholarlake.sources.store import materialize_many, remove_own_folder

# Relations the validated load writes under ``clean/``.
CLEAN_RELATIONS = ["funder", "lab", "equipment", "project", "researcher", "evaluation", "report",
                   "sci_event", "publication", "researcher_project", "researcher_event",
                   "authorship", "funder_project", "researcher_lab"]

# Entity tables other rows refer to, decided before their referrers.
PARENTS = ["funder", "lab", "project", "researcher", "sci_event", "publication"]

# Referencing columns of tables decided after their parents.
CHILD_REFERENCES = {
    "equipment": [("lab_id", "lab")],
    "evaluation": [("researcher_id", "researcher"), ("project_id", "project")],
    "report": [("researcher_id", "researcher"), ("project_id", "project")],
}
PAIR_TABLES = {
    "researcher_project": (("researcher_id", "researcher"), ("project_id", "project")),
    "researcher_event": (("researcher_id", "researcher"), ("event_id", "sci_event")),
}
# List links: name -> (first column's parent, second column's parent).
LINK_PARENTS = {
    "authorship": ("publication", "researcher"),
    "funder_project": ("funder", "project"),
    "researcher_lab": ("researcher", "lab"),
}
# Columns of each link relation.
PAIR_COLUMNS = {**{table: (c1, c2) for table, ((c1, _), (c2, _)) in PAIR_TABLES.items()},
                **{link: columns for link, (_, _, columns) in LINKS.items()}}


def _row_reason(table: str) -> Column:
    """'required', 'limit' or 'range' for one row of ``table``, else null."""
    required = reduce(lambda a, b: a | b,
                      [F.col(c).isNull() for c in required_columns(table)], F.lit(False))
    limits = LENGTH_LIMITS.get(table, {})
    too_long = reduce(lambda a, b: a | b,
                      [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in limits.items()],
                      F.lit(False))
    reason = F.when(required, F.lit("required")).when(too_long, F.lit("limit"))
    if table == "evaluation":
        reason = reason.when(~F.col("score").between(1, 5), F.lit("range"))
    return reason


def _decide_rows(df: DataFrame, table: str, stored: DataFrame | None = None) -> DataFrame:
    """Deduplicated rows of an entity table with their row-level reason.

    Keys and e-mail addresses of ``stored`` rows, if given, are taken.
    """
    key = KEYS[table]
    # The only shuffle of full rows (report bodies reach 30,000 characters):
    # hash-partitioning by key serves the exact deduplication, the per-key
    # row count and every later join on the key without moving rows again.
    # A window counts them in the same pass; counts joined back would read
    # and deduplicate the table once more.
    rows = df.repartition(key).distinct()
    taken = F.count("*").over(Window.partitionBy(key)) > 1
    if stored is not None:
        held = stored.select(key).distinct().withColumn("_held", F.lit(True))
        rows = rows.join(held, key, "left")
        taken = taken | F.col("_held").isNotNull()
    decided = (rows.withColumn("reason", F.coalesce(
                   _row_reason(table), F.when(taken, F.lit("duplicate_key"))))
               .drop("_held"))
    if table == "researcher":
        holders = decided.where(F.col("reason").isNull() & F.col("email").isNotNull())
        lowest = holders.groupBy("email").agg(F.min("researcher_id").alias("_lowest"))
        if stored is not None:  # any stored holder comes before all new ones
            taken = stored.select("email").where("email IS NOT NULL").distinct()
            first = taken.withColumn("_lowest", F.lit(-(1 << 63)))
            lowest = lowest.join(taken, "email", "left_anti").unionByName(first)
        decided = (decided.join(lowest, "email", "left")
                   .withColumn("reason", F.coalesce(
                       F.col("reason"),
                       F.when(F.col("researcher_id") > F.col("_lowest"),
                              F.lit("duplicate_email"))))
                   .drop("_lowest")
                   .select(*[f.name for f in SCHEMAS[table].fields], "reason"))
    return decided


def _good_ids(decided: DataFrame, key: str) -> DataFrame:
    return decided.where(F.col("reason").isNull()).select(key).distinct()


def _with_orphans(df: DataFrame, refs, good: dict[str, DataFrame]) -> DataFrame:
    """Set reason 'orphan' where a non-null reference misses the parent's good ids."""
    out = df
    for i, (col, parent) in enumerate(refs):
        flag = f"_ok{i}"
        ids = good[parent].select(F.col(KEYS[parent]).alias(col)).withColumn(flag, F.lit(True))
        out = out.join(ids, col, "left")
    missing = reduce(lambda a, b: a | b,
                     [F.col(col).isNotNull() & F.col(f"_ok{i}").isNull()
                      for i, (col, _) in enumerate(refs)], F.lit(False))
    out = out.withColumn("reason", F.coalesce(F.col("reason"), F.when(missing, F.lit("orphan"))))
    return out.drop(*[f"_ok{i}" for i in range(len(refs))])


def _entity_orphans(decided: DataFrame, rows: DataFrame, table: str, refs,
                    good: dict[str, DataFrame]) -> DataFrame:
    """'orphan' for entity rows whose references miss their parents.

    ``decided`` are the ``rows`` of the table with their other reasons. Only
    the key and references of ``rows`` are joined with the parents' ids, so
    the decisions aren't made again for it. Rows still accepted share their
    key with none but exact copies, so the keys of orphans are joined back to
    the full rows, which stay where the key partitioning put them.
    """
    key = KEYS[table]
    orphan_keys = None
    for col, parent in refs:
        parent_ids = good[parent].select(F.col(KEYS[parent]).alias(col))
        bad = (rows.select(key, col).where(F.col(col).isNotNull())
               .join(parent_ids, col, "left_anti").select(key))
        orphan_keys = bad if orphan_keys is None else orphan_keys.unionByName(bad)
    flagged = orphan_keys.distinct().withColumn("_orphan", F.lit(True))
    return (decided.join(flagged, key, "left")
            .withColumn("reason", F.coalesce(F.col("reason"),
                                             F.when(F.col("_orphan"), F.lit("orphan"))))
            .drop("_orphan"))


def _with_clean_list(rows: DataFrame, table: str, list_col: str, cols: tuple[str, str],
                     links: DataFrame) -> DataFrame:
    """Replace ``list_col`` by the row's clean links (sorted, each once).

    A null list stays null; a list whose elements were all rejected becomes
    empty. The clean table keeps the declared schema, so every analysis
    runs on it unchanged.
    """
    key = KEYS[table]
    element = cols[1] if cols[0] == key else cols[0]
    clean = (links.where(F.col("reason").isNull())
             .groupBy(key).agg(F.array_sort(F.collect_list(element)).alias("_clean")))
    rebuilt = F.when(F.col(list_col).isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("_clean"), F.array().cast(SCHEMAS[table][list_col].dataType)))
    return rows.join(clean, key, "left").withColumn(list_col, rebuilt).drop("_clean")


def _outcome(df: DataFrame, name: str, first: str, second: str | None) -> DataFrame:
    other = F.col(second).cast("long") if second else F.lit(None).cast("long")
    return df.select(
        F.lit(name).alias("table_name"), F.col(first).cast("long").alias("row_id"),
        other.alias("other_id"), "reason")


def decide(tables: Mapping[str, DataFrame], work_dir: str,
           stored: Mapping[str, DataFrame] | None = None) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Every distinct row of the entity tables, and every distinct link, with its reason.

    ``reason`` is null for what passes. Rows may refer to each other and to
    ``stored`` rows, whose keys and e-mail addresses are taken. The decisions
    are stored under ``work_dir``.
    """
    stored = stored or {}
    decided = materialize_many({table: _decide_rows(tables[table], table, stored.get(table)) for table in PARENTS},
                               work_dir)
    good = {t: _good_ids(decided[t], KEYS[t]) for t in PARENTS}
    for table in set(PARENTS) & set(stored):
        good[table] = good[table].union(stored[table].select(KEYS[table])).distinct()
    decided.update(materialize_many(
        {table: _entity_orphans(_decide_rows(tables[table], table, stored.get(table)), tables[table], table, refs, good)
         for table, refs in CHILD_REFERENCES.items()}, work_dir))

    pairs = {}
    for table, ((c1, p1), (c2, p2)) in PAIR_TABLES.items():
        rows = tables[table].select(c1, c2).distinct()
        nulls = F.when(F.col(c1).isNull() | F.col(c2).isNull(), F.lit("required"))
        pairs[table] = _with_orphans(rows.withColumn("reason", nulls), [(c1, p1), (c2, p2)], good)
    for link, (owner, list_col, (first, second)) in LINKS.items():
        owner_key = KEYS[owner]
        element = second if owner_key == first else first
        rows = (decided[owner].select(owner_key, F.explode(list_col).alias(element))
                .where(F.col(element).isNotNull()).select(first, second).distinct()
                .withColumn("reason", F.lit(None).cast("string")))
        parent1, parent2 = LINK_PARENTS[link]
        pairs[link] = _with_orphans(rows, [(first, parent1), (second, parent2)], good)
    return decided, materialize_many(pairs, work_dir)


def outcomes(decided: Mapping[str, DataFrame], pairs: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, row_id, other_id (of links) and reason of everything decided, once each."""
    frames = [_outcome(decided[t], t, KEYS[t], None) for t in ENTITY_TABLES]
    frames += [_outcome(pairs[name], name, *columns) for name, columns in PAIR_COLUMNS.items()]
    return reduce(lambda a, b: a.unionByName(b), frames).distinct()


def accepted(decided: Mapping[str, DataFrame], pairs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """What passed, per relation; lists hold only links that passed."""
    clean = {}
    for table in ENTITY_TABLES:
        kept = decided[table].where(F.col("reason").isNull())
        for link, (owner, list_col, cols) in LINKS.items():
            if owner == table:
                kept = _with_clean_list(kept, table, list_col, cols, pairs[link])
        clean[table] = kept.select(*[f.name for f in SCHEMAS[table].fields])
    for name, df in pairs.items():
        clean[name] = df.where(F.col("reason").isNull()).select(*PAIR_COLUMNS[name])
    return clean


def load_research_tables(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Validate the raw tables and write ``clean/<relation>`` and ``quarantine``.

    Writes the nine entity tables (lists holding only their clean links, so
    the clean tables have the declared schema), the two link tables and
    the three list-derived link tables. Every write
    replaces its target, and every step is deterministic, so a rerun after
    a stop replaces partial output with the same result. Returns the
    quarantine as read back: table_name, row_id, other_id, reason.
    """
    out = out_dir.rstrip("/")
    decided, pairs = decide(tables, f"{out}/_decided")
    outputs = {f"clean/{name}": df for name, df in accepted(decided, pairs).items()}
    outputs["quarantine"] = outcomes(decided, pairs).where("reason IS NOT NULL")
    stored = materialize_many(outputs, out)["quarantine"]
    # The decisions were staged by this run only to be read twice above.
    remove_own_folder(stored.sparkSession, f"{out}/_decided")
    return stored
