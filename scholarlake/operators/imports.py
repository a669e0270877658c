"""Brings exported text into typed tables and sets aside rows that don't fit.

A row goes to the quarantine whole if one of its values isn't valid for its
column's type, exceeds its precision or is longer than the column allows.
Nothing is cut, rounded or turned into a null. References aren't judged.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scholarlake.schema import DATA_TABLES, LENGTH_LIMITS, LINKS, SCHEMAS
from scholarlake.sources.store import materialize, materialize_many, remove_own_folder
from scholarlake.sources.text_export import read_export, typed

# Columns of the relations in an export: links are tables of their own there, not lists.
EXPORTED: dict[str, T.StructType] = {
    **{table: T.StructType([f for f in SCHEMAS[table].fields if not isinstance(f.dataType, T.ArrayType)])
       for table in DATA_TABLES},
    **{link: T.StructType([T.StructField(c, T.LongType()) for c in columns])
       for link, (_, _, columns) in LINKS.items()},
}


def _typed(field: T.StructField) -> str:
    """The name of the typed value beside a column of text."""
    return f"typed_{field.name}"


def _parsed(rows: DataFrame, table: str) -> DataFrame:
    """The typed values of text rows, their problems, and the lines that have some."""
    fields = EXPORTED[table].fields
    return (rows.withColumns({_typed(f): typed(F.col(f.name), f.dataType) for f in fields})
            .withColumn("problems", _problems(table))
            .select(*[F.col(_typed(f)).alias(f.name) for f in fields], "problems",
                    F.when(F.size("problems") > 0, F.col("line")).alias("line")))


def _problems(table: str) -> Column:
    """The columns of a text row that hold unfit values, with these.

    Beside each column stands its typed value, see ``_typed``.
    """
    limits = LENGTH_LIMITS.get(table, {})

    def unfit(field: T.StructField) -> Column:
        value = F.col(field.name)
        wrong = value.isNotNull() & F.col(_typed(field)).isNull()
        return wrong | (F.char_length(value) > limits[field.name]) if field.name in limits else wrong

    found = [F.when(~F.col("fits"), F.struct(F.lit(None).cast("string").alias("column_name"),
                                             F.col("line").alias("value")))]
    found += [F.when(unfit(f), F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("value")))
              for f in EXPORTED[table].fields]
    return F.array_compact(F.array(*found))


def import_text_export(spark: SparkSession, export_dir: str, out_dir: str) -> DataFrame:
    """Load every relation of ``export_dir`` into ``out_dir/tables`` with its declared types.

    Rows set aside go to ``out_dir/quarantine``: table_name, column_name and
    value of each unfit value, and the line. A line with too few or too many
    values has a null column_name. Returns what was loaded, see ``describe``.
    """
    out = out_dir.rstrip("/")
    # Stored between, so that each line is parsed once. A filter on the parsed
    # values would parse them anew for every condition.
    staging = f"{out}/parsed-{uuid.uuid4().hex}"
    parsed = materialize_many({
        table: _parsed(read_export(spark, f"{export_dir.rstrip('/')}/{table}", schema.names), table)
        for table, schema in EXPORTED.items()}, staging)
    loaded = {table: rows.where(F.size("problems") == 0).select(EXPORTED[table].names)
              for table, rows in parsed.items()}
    refused = [rows.select(F.lit(table).alias("table_name"), F.explode("problems").alias("p"), "line")
               .select("table_name", "p.column_name", "p.value", "line") for table, rows in parsed.items()]
    stored = materialize_many(loaded, f"{out}/tables")
    materialize(reduce(DataFrame.unionByName, refused), f"{out}/quarantine")
    remove_own_folder(spark, staging)
    return reduce(DataFrame.unionByName, [describe(df, table) for table, df in stored.items()])


def describe(df: DataFrame, table: str) -> DataFrame:
    """Per column: its non-null values, distinct ones, and the characters of text.

    Texts are told apart by their MD5, so long ones aren't moved to count them.
    Other values are shorter than that and stay as they are.
    """
    cells = F.array(*[F.struct(
        F.lit(i).alias("i"),
        (F.md5(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).cast("string")).alias("digest"),
        F.char_length(f.name).cast("long").alias("chars") if isinstance(f.dataType, T.StringType)
        else F.lit(None).cast("long").alias("chars")) for i, f in enumerate(df.schema.fields)])
    values = df.select(F.explode(cells).alias("c")).where("c.digest IS NOT NULL").groupBy("c.i", "c.digest").agg(
        F.count("*").alias("n"), F.sum("c.chars").alias("chars"))
    counts = values.groupBy("i").agg(F.sum("n").alias("n"), F.count("*").alias("distinct"), F.sum("chars").alias("chars"))
    columns = df.sparkSession.createDataFrame(
        [(i, f.name, isinstance(f.dataType, T.StringType)) for i, f in enumerate(df.schema.fields)],
        "i int, column_name string, is_text boolean")
    return columns.join(counts, "i", "left").select(
        F.lit(table).alias("table_name"), "column_name", F.coalesce("n", F.lit(0)).alias("value_count"),
        F.coalesce("distinct", F.lit(0)).alias("distinct_count"),
        F.when(F.col("is_text"), F.coalesce("chars", F.lit(0))).alias("char_count"))
