"""Text files as a DataFrame of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``, as column ``line``.

    Lines end at a line feed, a carriage return or both.  Spark splits large files
    across tasks at line boundaries.
    """
    return spark.read.text(path).select(F.col("value").alias("line"))


def write_lines(lines: DataFrame, column: str, path: str) -> None:
    """Write a text column as plain UTF-8 text files; nulls are left out."""
    lines.filter(F.col(column).isNotNull()).select(column).write.mode("errorifexists").text(path)


__all__ = ["read_lines", "write_lines"]
