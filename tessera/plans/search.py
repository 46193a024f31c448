"""Search in lines of text: a word index, written once, and ranked answers from it.

A word starts at a letter or number and runs on through letters, marks and numbers;
words are compared in lower case.  Lines are scored by the words they share with a
question: rare words count more, repeats count less each time, and long lines need more.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.session import fresh_folder, partitions_for
from tessera.sources.tables import Tables

WORD = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*"

QUESTIONS = ("so ba", "Ti naïve", "gozai")

#: Lines whose words one task sorts, about.
LINES_PER_TASK = 50_000

ANSWER_SCHEMA = "question string, word string, weight double"


def words_of(text: Column) -> Column:
    """The words of a text in lower case, repeats included."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def write_index(lines: DataFrame, path: str) -> None:
    """Index ``lines`` (``line_id``, unique, and ``line``) under ``path``.

    ``entries`` has a row for each word of each line, with its number of places there and
    the line's length.  It is sorted by word, so a question reads few parts of it, and a
    frequent word goes on over many files.  ``lines`` keeps every line with its length.
    """
    words = F.col("_words")
    split = lines.select("line_id", "line", words_of(F.col("line")).alias("_words")).filter(F.size(words) > 0)
    split.select("line_id", "line", F.size(words).alias("length")).write.parquet(f"{path}/lines")
    parts = partitions_for(lines.sparkSession, lines.count(), LINES_PER_TASK)
    (
        split.select("line_id", F.size(words).alias("length"), F.explode(words).alias("word"))
        .repartitionByRange(parts, "word", "line_id")
        .groupBy("word", "line_id", "length")
        .agg(F.count(F.lit(1)).cast("int").alias("places"))
        .sortWithinPartitions("word", "line_id")
        .write.parquet(f"{path}/entries")
    )


def answers(spark: SparkSession, path: str, questions: Sequence[str] = QUESTIONS, k: int = 10) -> DataFrame:
    """The ``k`` best lines of the index at ``path`` for each question, ties by ``line_id``.

    Of the index only the questions' own words are read.  How many lines hold each of
    them is counted first; these few figures become weights in the plan.
    """
    lines, entries = spark.read.parquet(f"{path}/lines"), spark.read.parquet(f"{path}/entries")
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(questions)], "question string")
    asked = [(r.question, set(r.words)) for r in asked.select("question", words_of(F.col("question")).alias("words")).collect()]
    wanted = sorted(set().union(*(words for _, words in asked)))
    found = entries.filter(F.col("word").isin(wanted))
    holders = {r.word: r["count"] for r in found.groupBy("word").count().collect()}
    total, mean_length = lines.agg(F.count(F.lit(1)), F.avg("length")).first()

    def weight(word: str) -> float:
        return math.log(1 + (total - holders[word] + 0.5) / (holders[word] + 0.5)) * 2.2

    weights = [(q, word, weight(word)) for q, words in asked for word in sorted(words & set(holders))]
    places = F.col("places")
    share = places / (places + 0.3 + 0.9 * F.col("length") / F.lit(mean_length))
    scores = (
        found.join(F.broadcast(spark.createDataFrame(weights, ANSWER_SCHEMA)), "word")
        .repartition(partitions_for(spark, sum(holders.values())), "question", "line_id")
        .groupBy("question", "line_id")
        .agg(F.round(F.sum(F.col("weight") * share), 6).alias("score"))
    )
    order = Window.partitionBy("question").orderBy(F.col("score").desc(), "line_id")
    best = scores.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k)
    # k lines a question at most
    return lines.join(F.broadcast(best), "line_id").select("question", "place", "line_id", "line", "score")


def text_search(spark: SparkSession, folder: str, questions: Sequence[str] = QUESTIONS, k: int = 10) -> DataFrame:
    """Index all text lines, then answer ``questions`` from the written index."""
    path = fresh_folder(spark, "word-index")
    write_index(Tables(spark, folder).text_lines, path)
    return answers(spark, path, questions, k)
