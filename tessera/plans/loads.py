"""Load jobs that write tables: typed registers, validated scores, the order table.

Each job writes under a fresh folder inside the cluster's shared checkpoint
folder (``spark.checkpoint.dir``) and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.orders import load_order_day, write_order_table
from tessera.sources.school import write_typed_students, write_validated_scores
from tessera.sources.tables import Tables
from tessera.session import fresh_folder

DEFAULT_DAY = "2026-04-15"
SCORE_TABLE = "scores_by_course"


def student_typed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write the student register with typed birth dates and the unparsable ones; return the register."""
    t = Tables(spark, folder)
    out = fresh_folder(spark, "students-typed")
    typed, _rejects = write_typed_students(spark, t.students, out + "/typed", out + "/bad_birth_dates")
    return typed


def score_validated_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write the valid distinct score rows and the quarantine; return the valid rows read back."""
    t = Tables(spark, folder)
    out = fresh_folder(spark, "scores-validated")
    valid, _quarantine = write_validated_scores(
        spark, t.scores, t.students, t.courses, out + "/valid", out + "/quarantine"
    )
    return valid


def order_table_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole order log as a table partitioned by order day and return it read back."""
    out = fresh_folder(spark, "orders-table")
    return write_order_table(spark, Tables(spark, folder).play_orders, out + "/table", out + "/quarantine")


def order_daily_partition_load(
    spark: SparkSession, folder: str, day: str = DEFAULT_DAY, table: str | None = None
) -> DataFrame:
    """Routine daily load: replace the ``day`` partition of the order table at
    ``table`` (a fresh folder when not given) and return that day read back.

    Only that day's partition is written; other days already in the table
    keep their files, and a rerun replaces the day again instead of adding
    to it.  A late row belongs to the day of its order time, not of its arrival.
    """
    table = table or fresh_folder(spark, "orders-daily") + "/table"
    return load_order_day(spark, Tables(spark, folder).play_orders, table, day)


def save_scores_table(
    spark: SparkSession, scores: DataFrame, name: str = SCORE_TABLE, location: str | None = None
) -> DataFrame:
    """Save scores as a catalog table partitioned by course, replacing any earlier one.

    The table is external: its files live at ``location``, by default a fresh
    folder under the shared folder.  Saving again points the table at the new
    files, so a rerun replaces the table's rows instead of appending, and no
    file written earlier is deleted.
    """
    location = location or fresh_folder(spark, f"tables/{name}")
    (
        # Scores of a course meet in few tasks, so it gets few files.
        scores.select("sid", "cid", "score")
        .hint("rebalance", F.col("cid"))
        .write.mode("overwrite")
        .partitionBy("cid")
        .option("path", location)
        .saveAsTable(name)
    )
    return spark.read.table(name).select("sid", "cid", "score")


def score_catalog_table(spark: SparkSession, folder: str) -> DataFrame:
    """Save the scores as a catalog table partitioned by course and return it read by name."""
    return save_scores_table(spark, Tables(spark, folder).scores)
