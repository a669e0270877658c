"""Set-based data-quality checks over whole tables or incoming batches.

The data model declares these rules (required columns, primary and unique
keys, foreign keys, a score range, column lengths). Parquet tables enforce
none, so each rule is a job that returns the violating rows. Every check is one pass over the table it reads plus,
for references, an anti join over distinct key values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scholarlake.schema import (
    DATA_TABLES,
    ENTITY_TABLES,
    KEYS,
    LENGTH_LIMITS,
    LINKS,
    LIST_REFERENCES,
    REFERENCES,
    SCHEMAS,
    required_columns,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _first(table: str) -> str:
    return SCHEMAS[table].fields[0].name


def check_not_null(df: DataFrame, cols: list[str], row_id: str) -> DataFrame:
    """(column_name, row_id) for every null among ``cols``, in one scan."""
    nulls = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]),
                     lambda x: x.isNotNull())
    return df.select(F.explode(nulls).alias("column_name"),
                     F.col(row_id).cast("long").alias("row_id"))


def check_primary_key(df: DataFrame, cols: list[str]) -> DataFrame:
    """Non-null key values held by two or more rows, with their count."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return check_unique(df.where(present), cols)


def check_unique(df: DataFrame, cols: list[str]) -> DataFrame:
    """Values of ``cols`` carried by two or more rows: cols + copies.

    A grouped count (map-side partial counts), not a window, so a value
    carried by a large share of rows never gathers in one task.
    """
    return (df.groupBy(*cols).agg(F.count("*").alias("copies"))
            .where(F.col("copies") >= 2))


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, parent_key: str,
                      row_id: str) -> DataFrame:
    """(row_id, missing_id) for non-null ``column`` values naming no parent row."""
    return _orphans(child, "", row_id, F.col(column), parent, parent_key).drop("relation")


def check_range(df: DataFrame, column: str, lo, hi, row_id: str) -> DataFrame:
    """Distinct (row_id, value) with a non-null ``column`` outside [lo, hi]."""
    value = F.col(column)
    return (df.where(value.isNotNull() & ((value < lo) | (value > hi)))
            .select(F.col(row_id).alias(row_id), value.alias(column)).distinct())


def check_required_fields(tables: dict[str, DataFrame]) -> DataFrame:
    """Every null in a required column: (table_name, column_name, row_id).

    One scan per table: the names of the null columns of each row are
    gathered into an array and exploded, so only violating rows move on.
    """
    frames = [check_not_null(tables[t], required_columns(t), _first(t))
              .select(F.lit(t).alias("table_name"), "column_name", "row_id")
              for t in DATA_TABLES]
    return _union(frames).distinct()


def _list_elements(df: DataFrame, table: str, list_col: str) -> DataFrame:
    """(owner id, element) for every non-null list element, copies kept."""
    return (df.select(F.col(_first(table)).alias("owner"), F.explode(list_col).alias("element"))
            .where(F.col("owner").isNotNull() & F.col("element").isNotNull()))


def check_duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held more than once: (relation, id_1, id_2, copies).

    Entity tables are keyed by their first column, the two link tables by
    their pair, and list links by (owner, element) pairs; exact copies count.
    """
    frames = []
    for table in ENTITY_TABLES:
        key = KEYS[table]
        frames.append(tables[table].where(F.col(key).isNotNull())
                      .groupBy(F.col(key).alias("id_1")).agg(F.count("*").alias("copies"))
                      .select(F.lit(table).alias("relation"), "id_1",
                              F.lit(None).cast("long").alias("id_2"), "copies"))
    for table, second in (("researcher_project", "project_id"), ("researcher_event", "event_id")):
        frames.append(tables[table]
                      .where(F.col("researcher_id").isNotNull() & F.col(second).isNotNull())
                      .groupBy(F.col("researcher_id").alias("id_1"), F.col(second).alias("id_2"))
                      .agg(F.count("*").alias("copies"))
                      .select(F.lit(table).alias("relation"), "id_1", "id_2", "copies"))
    for link, (table, list_col, (first, _second)) in LINKS.items():
        pairs = _list_elements(tables[table], table, list_col)
        owner_first = _first(table) == first
        id_1 = F.col("owner") if owner_first else F.col("element")
        id_2 = F.col("element") if owner_first else F.col("owner")
        frames.append(pairs.groupBy(id_1.alias("id_1"), id_2.alias("id_2"))
                      .agg(F.count("*").alias("copies"))
                      .select(F.lit(link).alias("relation"), "id_1", "id_2", "copies"))
    return _union(frames).where(F.col("copies") >= 2)


def check_duplicate_emails(researcher: DataFrame) -> DataFrame:
    """Non-null e-mails held by two or more researcher rows (exact comparison)."""
    return (check_primary_key(researcher, ["email"])
            .select("email", F.col("copies").alias("researcher_count")))


def _orphans(child: DataFrame, relation: str, row_id: str, ref: DataFrame,
             parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows of ``child`` whose reference ``ref`` names no ``parent`` row.

    Distinct referenced values are anti-joined first (hot values collapse
    in the partial aggregation), and only the few missing ids are matched
    back to the referring rows.
    """
    refs = child.select(F.col(row_id).cast("long").alias("row_id"), ref.alias("missing_id")) \
        .where(F.col("missing_id").isNotNull())
    missing = (refs.select("missing_id").distinct()
               .join(parent.select(F.col(parent_key).alias("missing_id")), "missing_id",
                     "left_anti"))
    return (refs.join(missing, "missing_id", "left_semi")
            .select(F.lit(relation).alias("relation"), "row_id", "missing_id"))


def check_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """References and list elements naming no row: (relation, row_id, missing_id)."""
    frames = []
    for table, column, parent in REFERENCES:
        frames.append(_orphans(tables[table], f"{table}.{column}", _first(table), F.col(column),
                               tables[parent], KEYS[parent]))
    for table, list_col, parent in LIST_REFERENCES:
        elements = tables[table].select(_first(table), F.explode(list_col).alias("_element"))
        frames.append(_orphans(elements, f"{table}.{list_col}", _first(table), F.col("_element"),
                               tables[parent], KEYS[parent]))
    return _union(frames).distinct()


def check_score_range(evaluation: DataFrame, lo: int = 1, hi: int = 5) -> DataFrame:
    """Evaluations with a non-null score outside [lo, hi], one row per id."""
    return check_range(evaluation, "score", lo, hi, "evaluation_id")


def check_field_limits(tables: dict[str, DataFrame]) -> DataFrame:
    """Text values longer than their declared limit, in code points."""
    frames = []
    for table, limits in LENGTH_LIMITS.items():
        over = F.filter(
            F.array(*[F.when(F.length(c) > n, F.struct(F.lit(c).alias("column_name"),
                                                       F.length(c).alias("char_length")))
                      for c, n in limits.items()]),
            lambda x: x.isNotNull())
        frames.append(tables[table]
                      .select(F.col(_first(table)).cast("long").alias("row_id"),
                              F.explode(over).alias("v"))
                      .select(F.lit(table).alias("table_name"), "v.column_name", "row_id",
                              F.col("v.char_length").cast("int").alias("char_length")))
    return _union(frames).distinct()


def check_types(df: DataFrame, table: str) -> DataFrame:
    """Values of an incoming batch that do not fit ``table``'s declared types.

    For each declared column present in ``df``: a non-null value whose
    conversion to the declared type fails (an invalid date, a number too
    large for its decimal precision, text that is not a number) is reported
    as 'type'; text longer than its declared limit as 'limit'. Returns
    (column_name, value as text, reason) per offending value, plus the
    row's first column as row_key when present.
    """
    limits = LENGTH_LIMITS.get(table, {})
    key = _first(table)
    frames = []
    for f in SCHEMAS[table].fields:
        if f.name not in df.columns or isinstance(f.dataType, T.ArrayType):
            continue
        source = F.col(f.name)
        converted = source.try_cast(f.dataType)
        bad = source.isNotNull() & converted.isNull()
        reason = F.when(bad, F.lit("type"))
        if f.name in limits:
            reason = reason.when(F.length(source.cast("string")) > limits[f.name], F.lit("limit"))
        row_key = F.col(key).cast("string") if key in df.columns else F.lit(None).cast("string")
        frames.append(df.select(row_key.alias("row_key"), F.lit(f.name).alias("column_name"),
                                source.cast("string").alias("value"), reason.alias("reason"))
                      .where(F.col("reason").isNotNull()))
    return _union(frames)
