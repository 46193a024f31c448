"""Session helpers: where a job may write, and how big a side is."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage that every executor
    sees.  Only a local session without the setting gets a fresh folder of
    its own under the system temporary directory.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            # DataFrame.checkpoint() writes under the context's folder.
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir=tempfile.gettempdir()))
    return sc.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (never call it on user paths)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath):
        fs.delete(jpath, True)


def at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Every task counts its own rows, so only numbers travel; on Parquet the counts
    come from the files' footers.  The result proves a bound before anything is
    broadcast.
    """
    return df.count() <= max_rows


SMALL_SIDE_ROWS = 2_000_000

#: Rows of a large table that one task groups or sorts, about.
ROWS_PER_TASK = 500_000


def partitions_for(spark: SparkSession, rows: int, per_task: int = ROWS_PER_TASK) -> int:
    """The session's number of shuffle partitions, or more where ``rows`` are many, so that
    a task's share does not grow with the table."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // per_task))


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, where lost executors don't matter."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_small(df: DataFrame, max_rows: int = SMALL_SIDE_ROWS) -> DataFrame:
    """``df`` marked for broadcast if a count proves that it has at most ``max_rows`` rows."""
    return F.broadcast(df) if at_most(df, max_rows) else df


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = SMALL_SIDE_ROWS,
) -> DataFrame:
    """Join ``big`` with a side that is usually small.

    The small side is broadcast only after a count proves it has at
    most ``max_rows`` rows; otherwise the join is left to the planner, which
    shuffles both sides (and splits skewed keys under adaptive execution).
    The count runs the small side's plan once more, so a side derived from a
    large table should be ``kept`` first.
    """
    if how not in ("inner", "left", "left_semi", "left_anti", "semi", "anti"):
        raise ValueError(f"join_small cannot broadcast the right side of a {how} join")
    return big.join(broadcast_small(small, max_rows), on, how)


__all__ = [
    "shared_root",
    "fresh_folder",
    "path_exists",
    "remove_own_folder",
    "at_most",
    "kept",
    "broadcast_small",
    "join_small",
    "SMALL_SIDE_ROWS",
    "ROWS_PER_TASK",
    "partitions_for",
]
