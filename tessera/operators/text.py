"""Tokenizing text columns and counting words.

Two tokenizers: ``split_spaces`` cuts at every single U+0020 and drops the
empty pieces at the end of a line, as ``String.split(" ")`` on the JVM
does; ``split_whitespace`` takes maximal runs of characters without the
Unicode White_Space property.  Counting is an ordinary grouped count, so
Spark combines each word's count map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Java regex class for the Unicode White_Space property.
WHITE_SPACE_RUN = r"[\p{IsWhite_Space}]+"


def split_spaces(line: Column) -> Column:
    """Words cut at single spaces; trailing empty words dropped.

    An empty line gives one empty word and a line of only spaces gives
    none; a leading space or two spaces in a row give an empty word.
    """
    trimmed = F.rtrim(line)
    return F.when(line.isNull(), F.lit(None)).when(
        (F.length(line) > 0) & (F.length(trimmed) == 0), F.array().cast("array<string>")
    ).otherwise(F.split(trimmed, " "))


def split_whitespace(line: Column) -> Column:
    """Maximal runs of non-white-space characters; never an empty word."""
    return F.filter(F.split(line, WHITE_SPACE_RUN), lambda w: F.length(w) > 0)


def tokens(df: DataFrame, column: str, mode: str = "spaces", name: str = "words") -> DataFrame:
    """One row per word of ``column``; ``mode`` is ``"spaces"`` or ``"whitespace"``."""
    splitter = {"spaces": split_spaces, "whitespace": split_whitespace}[mode]
    return df.select(F.explode(splitter(F.col(column))).alias(name))


def word_count(df: DataFrame, column: str, mode: str = "spaces") -> DataFrame:
    """Word frequencies ``(words, counts)`` ordered by word in code-point order."""
    return (
        tokens(df, column, mode)
        .groupBy("words")
        .agg(F.count(F.lit(1)).alias("counts"))
        .orderBy("words")
    )


def next_words(lines: DataFrame, column: str) -> DataFrame:
    """For every word with a follower on its line: the most frequent follower.

    ``times`` counts how often that one follows (ties: the smallest in code-point order)
    and ``followed`` how often any word does.  Pairs are counted before a word's
    followers are compared, and both figures merge, so a common word is never gathered.
    """
    words = F.col("_words")
    pairs = F.arrays_zip(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))).alias("word"),
        F.slice(words, 2, F.size(words)).alias("next_word"),
    )
    counts = (
        lines.select(split_whitespace(F.col(column)).alias("_words"))
        .filter(F.size(words) > 1)
        .select(F.inline(pairs))
        .groupBy("word", "next_word")
        .agg(F.count(F.lit(1)).alias("times"))
    )
    best = F.min(F.struct((-F.col("times")).alias("order"), F.col("next_word")))
    found = counts.groupBy("word").agg(best.alias("best"), F.sum("times").alias("followed"))
    return found.select("word", "best.next_word", (-F.col("best.order")).alias("times"), "followed")


__all__ = ["next_words", "split_spaces", "split_whitespace", "tokens", "word_count", "WHITE_SPACE_RUN"]
