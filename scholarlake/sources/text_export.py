r"""Reads tables that a database exported as text, without losing anything.

A file holds a row per line and a tab between values. ``\N`` is a null, which
differs from empty text. Inside values, a backslash and a letter stand for a
control character (``\n`` for a line break) and two backslashes for one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL = r"\N"
# Letters that stand for control characters after a backslash.
ESCAPES = {"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "v": "\v"}


def escaped(value: Column) -> Column:
    """``value`` as it stands in an export."""
    text = F.replace(value.cast("string"), F.lit("\\"), F.lit("\\\\"))
    for letter, char in ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(f"\\{letter}"))
    return F.coalesce(text, F.lit(NULL))


def unescaped(text: Column) -> Column:
    """The value that ``text`` of an export stands for."""
    def plain(part: Column) -> Column:
        for letter, char in ESCAPES.items():
            part = F.replace(part, F.lit(f"\\{letter}"), F.lit(char))
        return part

    # What is left between double backslashes can be read letter by letter.
    parts = F.transform(F.split(text, r"\\\\"), plain)
    escapes = F.contains(text, F.lit("\\"))
    return F.when(~escapes, text).when(text != NULL, F.array_join(parts, "\\"))


def write_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as text files under ``path``."""
    line = F.concat_ws("\t", *[escaped(F.col(c)) for c in df.columns])
    df.select(line.alias("value")).write.option("lineSep", "\n").text(path)


def read_export(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Rows with ``columns`` as text, and ``line``, the line as it stands.

    ``fits`` is false for a line with another number of values; its columns are null.
    """
    lines = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    values = lines.withColumn("_values", F.split("line", "\t"))
    fits = F.size("_values") == len(columns)
    return values.select("line", fits.alias("fits"),
                         *[F.when(fits, unescaped(F.get("_values", F.lit(i)))).alias(c) for i, c in enumerate(columns)])


def typed(text: Column, data_type: T.DataType) -> Column:
    """``text`` as a value of ``data_type``; null unless it is exactly one."""
    if isinstance(data_type, T.DecimalType):
        form = rf"^[+-]?\d+(\.\d{{1,{data_type.scale}}}0*)?$"
    elif isinstance(data_type, T.DateType):
        form = r"^\d{4}-\d{2}-\d{2}$"
    elif isinstance(data_type, (T.IntegerType, T.LongType)):
        form = r"^[+-]?\d+$"
    else:
        return text
    return F.when(text.rlike(form), text.try_cast(data_type))
