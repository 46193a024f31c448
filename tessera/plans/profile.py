"""A profile of every column: gaps, blanks, distinct values and the most frequent value."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, FloatType, NumericType, StringType

from tessera.operators.text import WHITE_SPACE_RUN
from tessera.sources.tables import read_table

RAW_TABLES = ("students", "courses", "teachers", "scores", "play_orders", "gems", "text_lines")


def _as_text(df: DataFrame, name: str) -> Column:
    """A column's value as text, different for different values."""
    value, kind = df[f"`{name}`"], df.schema[name].dataType
    if isinstance(kind, (DoubleType, FloatType)):
        return (value + F.lit(0).cast(kind)).cast("string")  # turns -0.0 into 0.0
    return F.hex(value) if isinstance(kind, BinaryType) else value.cast("string")


def _cells(df: DataFrame, name: str) -> DataFrame:
    """The different values of a column as text, and how often each occurs (``n``).

    Numbers are counted as numbers, which take less room than their text.
    """
    is_number = isinstance(df.schema[name].dataType, NumericType)
    value = df[f"`{name}`"] if is_number else _as_text(df, name)
    counts = df.groupBy(value.alias("value")).agg(F.count("*").alias("n"))
    return counts.select(_as_text(counts, "value").alias("value"), "n")


def _figures(table: str, df: DataFrame, name: str) -> DataFrame:
    """The profile of one column, a single row also if the table has none."""

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0).cast("bigint"))

    value = F.col("value")
    is_text = isinstance(df.schema[name].dataType, StringType)
    blank = value.rlike(rf"\A({WHITE_SPACE_RUN})?\z") if is_text else F.lit(False)
    figures = _cells(df, name).agg(
        rows(F.lit(True)).alias("total"),
        rows(value.isNull()).alias("nulls"),
        rows(blank).alias("blanks"),
        F.count(value).alias("distinct_values"),
        F.max(F.when(value.isNotNull(), F.struct("n", "value"))).alias("top"),
    )
    return figures.select(
        F.lit(table).alias("table_name"),
        F.lit(name).alias("column_name"),
        "total", "nulls", "blanks", "distinct_values",
        F.coalesce("top.n", F.lit(0).cast("bigint")).alias("top_count"),
        F.col("top.value").alias("top_value"),
    )


def profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row for each column of ``tables``, which hold text, numbers, dates or binary values.

    Each column is read and counted on its own, so a task holds different values of one
    column only.  Equal values are counted before a column's figures are added up, and both
    steps merge partial results, so neither a frequent value nor a long table gathers in one
    task.  ``blanks`` counts texts that are empty or white space only.  Among equally frequent
    values ``top_value`` is the greatest text.
    """
    columns = [_figures(table, df, name) for table, df in tables.items() for name in df.columns]
    return reduce(DataFrame.unionByName, columns).coalesce(1)


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The profile of every column of the raw tables."""
    return profile({name: read_table(spark, folder, name) for name in RAW_TABLES})
