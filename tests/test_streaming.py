"""Streaming jobs: final results equal the batch reports, also across restarts."""

from __future__ import annotations

import os

from tessera.plans import orders as O
from tessera.plans import words as W
from tessera.session import fresh_folder
from tessera.sources.tables import Tables
from tessera.streaming import orders as SO
from tessera.streaming import words as SW

from compare import assert_rows, spark_rows


def _split(spark, df, path, parts):
    """Write ``df`` as ``parts`` Parquet files with Spark; returns the file paths."""
    df.repartition(parts).write.parquet(path)
    local = _local(path)
    return sorted(os.path.join(local, f) for f in os.listdir(local) if f.endswith(".parquet"))


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _stage(files, dest, upto):
    """Copy the first ``upto`` files into ``dest``, the stream's source folder."""
    os.makedirs(_local(dest), exist_ok=True)
    for i, f in enumerate(files[:upto]):
        target = os.path.join(_local(dest), f"{i:03d}-{os.path.basename(f)}")
        if not os.path.exists(target):
            with open(f, "rb") as a, open(target, "wb") as b:
                b.write(a.read())


def _drop_last_commit(state, checkpoint="checkpoint"):
    commits = os.path.join(_local(state), checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_order_summary_stream_restarts(spark, folder):
    orders = Tables(spark, folder).play_orders
    base = fresh_folder(spark, "order-stream-test")
    parts = _split(spark, orders, base + "/parts", 4)
    src, state = base + "/source", base + "/state"
    _stage(parts, src, 2)
    SO.start_order_summary(spark, src, state, max_files_per_trigger=1).awaitTermination()
    # What is published midway is the summary of the files read so far.
    half = base + "/half"
    spark.read.parquet(src).write.parquet(half + "/play_orders.parquet")
    assert_rows(spark_rows(SO.current_summary(spark, state)), spark_rows(O.order_summary_exact(spark, half)))
    # A batch whose commit was lost is replayed on restart; it must not count twice.
    _drop_last_commit(state)
    _stage(parts, src, 4)
    SO.start_order_summary(spark, src, state, max_files_per_trigger=1).awaitTermination()
    got = spark_rows(SO.publish_summary(spark, state))
    assert_rows(got, spark_rows(O.order_summary_exact(spark, folder)))


def test_word_count_stream_restarts(spark, folder):
    lines = Tables(spark, folder).text_lines
    base = fresh_folder(spark, "word-stream-test")
    parts = _split(spark, lines, base + "/parts", 3)
    src, state = base + "/source", base + "/state"
    _stage(parts, src, 1)
    SW.start_word_count(spark, src, state, max_files_per_trigger=1).awaitTermination()
    _drop_last_commit(state)
    _stage(parts, src, 3)
    SW.start_word_count(spark, src, state, max_files_per_trigger=1).awaitTermination()
    got = spark_rows(SW.current_counts(spark, state))
    assert_rows(got, spark_rows(W.word_count_whitespace(spark, folder)), ordered=True)


def test_streams_read_tables_stored_as_folders(spark, folder):
    t = Tables(spark, folder)
    base = fresh_folder(spark, "folder-tables-test")
    t.play_orders.repartition(3).write.parquet(base + "/play_orders.parquet")
    t.text_lines.repartition(3).write.parquet(base + "/text_lines.parquet")
    assert_rows(spark_rows(SO.order_summary_stream(spark, base)), spark_rows(O.order_summary_exact(spark, folder)))
    assert_rows(spark_rows(SW.word_count_stream(spark, base)), spark_rows(W.word_count_whitespace(spark, folder)))
