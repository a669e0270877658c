"""Row-level table changes as DataFrame transformations.

Tables change through inserts (with column defaults and identity keys),
updates and deletes guarded by rules that stop at the first failure. Here
each is a function returning a new DataFrame, so a job composes them and writes the result as a new version:

``apply_defaults``  fill columns a batch omits (active 'S', status 'A')
``assign_ids``      give rows without a key the next surrogate keys
``insert_rows``     append rows by column name, with defaults and keys
``update_where``    set columns on rows whose key is in a key set
``delete_where``    drop rows whose key is in a key set
``classify``        first failing rule per request as (accepted, reason)
``load_rows``       validate a batch of new rows and split accepted/rejected
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarlake.operators.requests import ordinal
from scholarlake.schema import (
    FLAG_YES,
    KEYS,
    LENGTH_LIMITS,
    NULLABLE,
    REFERENCES,
    SCHEMAS,
    STATUS_ACTIVE,
)

# Column defaults declared by the data model.
DEFAULTS = {
    ("funder", "active"): FLAG_YES,
    ("lab", "active"): FLAG_YES,
    ("equipment", "active"): FLAG_YES,
    ("project", "status"): STATUS_ACTIVE,
    ("project", "active"): FLAG_YES,
    ("researcher", "active"): FLAG_YES,
}


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """``df`` with every declared column of ``table``, in order and type.

    Only *omitted* columns take their default (or null when there is none);
    a column present with an explicit null keeps it, so the required-field
    rule still rejects it.
    """
    return df.select([_default_col(df, table, f) for f in SCHEMAS[table].fields])


def assign_ids(batch: DataFrame, existing: DataFrame, key: str, order_col: str) -> DataFrame:
    """Give rows whose ``key`` is null the next keys, in ``order_col`` order.

    New keys continue from the highest key in ``existing`` or supplied in
    the batch; supplied keys are kept. The numbering is stable on
    recomputation (bucketed, see ``ordinal``). ``order_col`` must be unique.
    """
    highest = (existing.select(key).unionByName(batch.select(key))
               .agg(F.coalesce(F.max(key), F.lit(0))).scalar())
    fresh = ordinal(batch.where(F.col(key).isNull()).select(order_col), order_col, "_k")
    return (batch.join(fresh, order_col, "left")
            .withColumn(key, F.coalesce(F.col(key), highest + F.col("_k")).cast("long"))
            .drop("_k"))


def insert_rows(table_df: DataFrame, rows: DataFrame, table: str,
                order_col: str | None = None) -> DataFrame:
    """``table_df`` plus ``rows`` (by column name) with defaults.

    With ``order_col``, rows without a key get new keys in that order.
    """
    if order_col is None:
        return table_df.unionByName(apply_defaults(rows, table))
    filled = assign_ids(_defaults_keeping(rows, table, order_col), table_df, KEYS[table],
                        order_col)
    return table_df.unionByName(filled.drop(order_col))


def _defaults_keeping(df: DataFrame, table: str, keep: str) -> DataFrame:
    """``apply_defaults`` that also keeps the extra column ``keep``."""
    return df.select(*[_default_col(df, table, f) for f in SCHEMAS[table].fields], F.col(keep))


def _default_col(df: DataFrame, table: str, field) -> Column:
    if field.name in df.columns:
        return F.col(field.name).cast(field.dataType).alias(field.name)
    return F.lit(DEFAULTS.get((table, field.name))).cast(field.dataType).alias(field.name)


def update_where(df: DataFrame, keys: DataFrame, key: str | Sequence[str],
                 values: dict[str, object]) -> DataFrame:
    """Set ``values`` (column -> literal or Column) on rows whose key is in ``keys``."""
    on = [key] if isinstance(key, str) else list(key)
    hit = keys.select(*on).distinct().withColumn("_hit", F.lit(True))
    marked = df.join(hit, on, "left")
    cols = []
    for c in df.columns:
        if c in values:
            v = values[c] if isinstance(values[c], Column) else F.lit(values[c])
            cols.append(F.when(F.col("_hit"), v).otherwise(F.col(c)).cast(
                df.schema[c].dataType).alias(c))
        else:
            cols.append(F.col(c))
    return marked.select(cols)


def delete_where(df: DataFrame, keys: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is not in ``keys``."""
    on = [key] if isinstance(key, str) else list(key)
    return df.join(keys.select(*on).distinct(), on, "left_anti").select(df.columns)


def first_failing(rules: Sequence[tuple[str, Column]]) -> Column:
    """The reason of the first rule whose failing predicate holds, else null.

    ``rules`` are (reason, predicate that is true when the rule fails), in
    the order the checks apply; a null predicate counts as passing.
    """
    reason = F.lit(None).cast("string")
    for name, failing in reversed(rules):
        reason = F.when(F.coalesce(failing, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def classify(requests: DataFrame, rules: Sequence[tuple[str, Column]],
             key: str = "request_seq") -> DataFrame:
    """(key, accepted, reason) per request: the first failing rule, if any."""
    return (requests.select(key, first_failing(rules).alias("reason"))
            .withColumn("accepted", F.col("reason").isNull())
            .select(key, "accepted", "reason"))


def load_rows(existing: dict[str, DataFrame], table: str, rows: DataFrame,
              order_col: str) -> tuple[DataFrame, DataFrame]:
    """Validate a batch of new rows for ``table``; return (accepted, rejected).

    ``table`` is an entity table. Omitted columns take their defaults and
    rows without a key get new keys. A row is refused, first rule that
    applies, for 'required', 'limit', 'range' (evaluation score),
    'duplicate_key' (against existing rows or within the batch),
    'duplicate_email' (researchers: held by an existing researcher or by an
    earlier row of the batch) or 'orphan' (a reference to a row that does
    not exist). Load parents before children. ``rejected`` holds the row's
    key, ``order_col`` and the reason; ``accepted`` has the table's columns.
    """
    if table not in KEYS:
        raise ValueError(f"{table} is not an entity table")
    key = KEYS[table]
    batch = assign_ids(_defaults_keeping(rows, table, order_col), existing[table], key,
                       order_col)
    required = [F.col(f.name).isNull() for f in SCHEMAS[table].fields
                if (table, f.name) not in NULLABLE and not f.name.endswith("_ids")]
    rules: list[tuple[str, Column]] = [("required", _any(required))]
    limits = [F.length(c) > n for c, n in LENGTH_LIMITS.get(table, {}).items()]
    rules.append(("limit", _any(limits)))
    if table == "evaluation":
        rules.append(("range", ~F.col("score").between(1, 5)))
    taken = existing[table].select(key).distinct().withColumn("_taken", F.lit(True))
    copies = batch.groupBy(key).agg(F.count("*").alias("_copies"))
    batch = batch.join(taken, key, "left").join(copies, key, "left")
    rules.append(("duplicate_key", F.col("_taken").isNotNull() | (F.col("_copies") > 1)))
    if table == "researcher":
        held = existing["researcher"].select("email").distinct().withColumn("_held", F.lit(True))
        # Only rows that pass the rules so far claim their e-mail address.
        first = (batch.where(first_failing(rules).isNull()).groupBy("email")
                 .agg(F.min(order_col).alias("_first")))
        batch = batch.join(held, "email", "left").join(first, "email", "left")
        rules.append(("duplicate_email", F.col("_held").isNotNull() |
                      (F.col(order_col) > F.col("_first"))))
    for i, (child, col, parent) in enumerate(REFERENCES):
        if child != table:
            continue
        ids = (existing[parent].select(F.col(KEYS[parent]).alias(col)).distinct()
               .withColumn(f"_ref{i}", F.lit(True)))
        batch = batch.join(ids, col, "left")
        rules.append(("orphan", F.col(col).isNotNull() & F.col(f"_ref{i}").isNull()))
    decided = batch.withColumn("reason", first_failing(rules)).withColumn(
        "accepted", F.col("reason").isNull())
    columns = [f.name for f in SCHEMAS[table].fields]
    accepted = decided.where("accepted").select(columns)
    rejected = decided.where(~F.col("accepted")).select(key, order_col, "reason")
    return accepted, rejected


def _any(preds: list[Column]) -> Column:
    out = F.lit(False)
    for p in preds:
        out = out | F.coalesce(p, F.lit(False))
    return out
