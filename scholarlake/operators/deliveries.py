"""Adds deliveries of new rows and links to the stored, validated tables.

New rows follow the rules of the validated load and may refer to stored rows
and to each other. Stored rows never change; theirs are the keys and e-mail
addresses that they hold.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from scholarlake.operators.loading import CLEAN_RELATIONS, PAIR_COLUMNS, accepted, decide, outcomes
from scholarlake.operators.rows import apply_defaults
from scholarlake.schema import DATA_TABLES
from scholarlake.sources.manifest import TableStore
from scholarlake.sources.store import materialize, materialize_many


def open_store(spark: SparkSession, root: str, clean_dir: str) -> TableStore:
    """The store at ``root``, begun with the validated tables under ``clean_dir`` if it is new."""
    store = TableStore(spark, root)
    if store:
        return store
    return store.add("validated load", {name: f"{clean_dir.rstrip('/')}/{name}" for name in CLEAN_RELATIONS})


def load_new_delivery(store: TableStore, rows: Mapping[str, DataFrame], delivery: str) -> DataFrame:
    """Add the acceptable ``rows`` to the store; return what became of each.

    ``rows`` may leave out columns that have defaults, and whole tables.
    ``delivery`` names them: once its rows are in the store, the same name adds
    nothing more, and after a run that stopped it starts over. All 14 relations
    change together, or none does.

    Returns table_name, row_id, other_id (of links) and reason of every
    distinct row and link; the reason is null if it was added. Links that are
    stored already count as added. Refused ones also go to ``quarantine``.
    """
    spark = next(iter(store.values())).sparkSession
    folder = f"{store.root}/deliveries/{delivery}"
    if delivery in store.deliveries:
        return spark.read.parquet(f"{folder}/outcomes")
    empty = {table: store[table].limit(0) for table in DATA_TABLES if table not in rows}
    filled = {table: apply_defaults(df, table) for table, df in {**rows, **empty}.items()}
    decided, pairs = decide(filled, f"{folder}/decided", store)
    added = accepted(decided, pairs)
    for name, columns in PAIR_COLUMNS.items():
        added[name] = added[name].join(store[name], list(columns), "left_anti")
    materialize_many(added, f"{folder}/tables")
    result = materialize(outcomes(decided, pairs), f"{folder}/outcomes")
    materialize(result.where("reason IS NOT NULL"), f"{folder}/quarantine")
    store.add(delivery, {name: f"{folder}/tables/{name}" for name in added})
    return result
