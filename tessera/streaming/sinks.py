"""An idempotent micro-batch sink: each batch owns one partition.

``foreachBatch`` delivers a batch at least once: after a failure Spark
replays every batch whose commit it had not recorded.  Writing a batch
into the partition ``batch_id=N`` with dynamic partition overwrite makes a
replay replace what the first attempt wrote, so together with the query's
checkpoint every input row is counted exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_files(folder: str, name: str) -> str:
    """A stream's path for the table ``name``, stored as one file or as a folder of files.

    A stream takes a single file only as a match of a pattern, so this is one.
    """
    return f"{folder}/{{{name}}}.parquet"


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Replace partition ``batch_id`` of the Parquet folder ``path`` with ``df``."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


__all__ = ["table_files", "write_batch"]
