"""Word frequencies over ``text_lines.line``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.text import next_words
from tessera.operators.text import word_count as count_words
from tessera.session import fresh_folder
from tessera.sources.tables import Tables
from tessera.sources.text import read_lines, write_lines


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Words cut at single spaces, trailing empty words dropped."""
    return count_words(Tables(spark, folder).text_lines, "line", "spaces")


def word_count_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Words as maximal runs of non-white-space characters."""
    return count_words(Tables(spark, folder).text_lines, "line", "whitespace")


def most_frequent_next_words(spark: SparkSession, folder: str) -> DataFrame:
    """For every word, the word that most often comes next, counted from text files.

    The text lines are first written as a folder of plain text files.
    """
    path = fresh_folder(spark, "lines.txt")
    write_lines(Tables(spark, folder).text_lines, "line", path)
    return next_words(read_lines(spark, path), "line")
