"""Running word frequencies over a stream of text lines.

Words are counted by Spark's stateful streaming aggregation, whose state
is saved in the query checkpoint.  In update mode each micro-batch emits
the words whose counts changed; they are written to the batch's own
partition, so a replayed batch replaces its earlier attempt.  Counts only
grow, so the latest count of a word is its largest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.text import tokens
from tessera.session import fresh_folder
from tessera.streaming.sinks import table_files, write_batch

LINE_SCHEMA = "line_id bigint, line string"


def start_word_count(
    spark: SparkSession,
    source: str,
    state: str,
    files: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream of word counts over the Parquet files at ``source`` matching ``files``."""
    reader = spark.readStream.option("pathGlobFilter", files).schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source)
    counts = tokens(lines, "line", "whitespace").groupBy("words").agg(F.count(F.lit(1)).alias("counts"))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: write_batch(df, bid, f"{state}/updates"))
        .option("checkpointLocation", f"{state}/checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_counts(spark: SparkSession, state: str) -> DataFrame:
    """Latest count of every word seen so far, ordered by word."""
    return (
        spark.read.parquet(f"{state}/updates")
        .groupBy("words")
        .agg(F.max("counts").alias("counts"))
        .orderBy("words")
    )


def word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Consume all text lines as a stream and return the final counts."""
    state = fresh_folder(spark, "word-count-stream")
    query = start_word_count(spark, table_files(folder, "text_lines"), state)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    path = f"{state}/result"
    current_counts(spark, state).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).orderBy("words")


__all__ = ["LINE_SCHEMA", "start_word_count", "current_counts", "word_count_stream"]
