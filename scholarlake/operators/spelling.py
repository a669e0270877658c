"""One spelling for status and category values, so that filters and groups find them all."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarlake.schema import KEYS
from scholarlake.sources.store import materialize_many

# The spelling reports and filters use, per table and column.
STANDARD = {
    "equipment": ("availability", ["Disponível", "Em Uso", "Manutenção"]),
    "project": ("status", ["A", "C", "P"]),
    "researcher": ("degree", ["Doutorado", "Mestrado", "Graduação"]),
    "report": ("progress", ["Inicial", "Em andamento", "Finalizado"]),
    "publication": ("publisher", ["IEEE", "Nature", "ACM", "Springer", "Elsevier"]),
}

# Characters with Unicode's White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))


def folded(value: str) -> str:
    """``value`` without outer white space, accents and letter case."""
    parts = unicodedata.normalize("NFD", value.strip(WHITE_SPACE))
    return "".join(c for c in parts if not unicodedata.category(c).startswith("M")).casefold()


def standardised(column: str, spellings: list[str]) -> Column:
    """The listed spelling of a value that differs only in case, accents or outer white space.

    Nulls, blanks and all other values stay as stored.
    """
    known = {folded(s): unicodedata.normalize("NFC", s) for s in spellings}

    @F.pandas_udf("string")
    def replace(values: pd.Series) -> pd.Series:
        return values.map(lambda v: v if v is None else known.get(folded(v), v))

    return replace(F.col(column))


def standardise_values(tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the five tables with standard spellings; return one row per replaced value.

    New versions go to ``out_dir/tables/<name>``, the list of replaced values
    to ``out_dir/replaced/<name>``. The given tables stay as they are.
    """
    # Few values need another spelling, so each is worked out once and joined back.
    variants = materialize_many({
        name: tables[name].select(F.col(column).alias("old_value")).distinct()
        .withColumn("new_value", standardised("old_value", spellings)).where("old_value <> new_value")
        for name, (column, spellings) in STANDARD.items()}, f"{out_dir}/variants")
    new, replaced = {}, {}
    for name, (column, _) in STANDARD.items():
        found = tables[name].join(variants[name], F.col(column) == F.col("old_value"), "left")
        new[name] = found.withColumn(column, F.coalesce("new_value", column)).select(tables[name].columns)
        replaced[name] = found.where("new_value IS NOT NULL").select(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.col(KEYS[name]).alias("row_id"),
            "old_value", "new_value")
    materialize_many(new, f"{out_dir}/tables")
    return reduce(DataFrame.union, materialize_many(replaced, f"{out_dir}/replaced").values())
