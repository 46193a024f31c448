"""Connected components of a graph given by its links."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import fresh_folder, remove_own_folder

_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage."""
    path = fresh_folder(df.sparkSession, name)
    if (made := _made.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``stored`` writes inside the block when it ends.

    Write what is made from them before leaving the block.
    """
    folders: list[str] = []
    before = _made.set(folders)
    try:
        yield
    finally:
        _made.reset(before)
        for folder in folders:
            remove_own_folder(spark, folder)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with a link.

    ``links`` has the columns ``a`` and ``b``.  Each round links all neighbours of
    a node to the smallest of them, first the larger ones, then the smaller ones,
    until only stars are left.  Links shrink to at most one per node and are never
    gathered in one place.
    """
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    now = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = None
    while (seen := now.agg(state).first()[0]) != before:
        before = seen
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        now = larger.where("a > b").distinct()
        least = now.groupBy("a").agg(F.min("b").alias("least"))
        smaller = now.join(least, "a")
        now = stored(
            smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(smaller.select("a", F.col("least")))
            .where("a > b")
            .distinct(),
            "links",
        )
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct()
    )
