"""Typed loads of the school register: students with real dates, validated scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.dates import parse_ymd
from tessera.session import join_small


def typed_students(students: DataFrame) -> DataFrame:
    """Students with ``sage`` parsed to ``birth_date``; names and sexes untouched."""
    return students.select("sid", "sname", parse_ymd(F.col("sage")).alias("birth_date"), "ssex")


def bad_birth_dates(students: DataFrame) -> DataFrame:
    """Students whose ``sage`` is present but not a valid ``yyyy-M-d`` date."""
    return students.filter(F.col("sage").isNotNull() & parse_ymd(F.col("sage")).isNull()).select(
        "sid", "sage"
    )


def write_typed_students(
    spark: SparkSession, students: DataFrame, out_path: str, rejects_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write the typed register and the unparsable birth dates; return both read back."""
    typed_students(students).write.mode("overwrite").parquet(out_path)
    bad_birth_dates(students).write.mode("overwrite").parquet(rejects_path)
    return spark.read.parquet(out_path), spark.read.parquet(rejects_path)


def classify_scores(scores: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """Distinct score rows with ``reason``: null when valid, else the first failing
    check among unknown student, unknown course and missing score.

    Exact repeats collapse to one row first.  The course list is broadcast
    behind a size check; the student side is a shuffle join on ``sid``.
    """
    rows = scores.select("sid", "cid", "score").distinct()
    known_s = students.select("sid").distinct().withColumn("_s", F.lit(True))
    known_c = courses.select("cid").distinct().withColumn("_c", F.lit(True))
    tagged = join_small(rows.join(known_s, "sid", "left"), known_c, "cid", "left")
    reason = (
        F.when(F.col("_s").isNull(), F.lit("unknown student"))
        .when(F.col("_c").isNull(), F.lit("unknown course"))
        .when(F.col("score").isNull(), F.lit("missing score"))
    )
    return tagged.select("sid", "cid", "score", reason.alias("reason"))


def validated_scores(scores: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    return classify_scores(scores, students, courses).filter(F.col("reason").isNull()).drop("reason")


def score_quarantine(scores: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    return classify_scores(scores, students, courses).filter(F.col("reason").isNotNull())


def write_validated_scores(
    spark: SparkSession,
    scores: DataFrame,
    students: DataFrame,
    courses: DataFrame,
    out_path: str,
    quarantine_path: str,
) -> tuple[DataFrame, DataFrame]:
    """Classify once, write both sides, and return them read back.

    The classification is written whole to ``out_path + "_classified"`` first,
    so the two outputs come from one evaluation of the joins.
    """
    staged = out_path.rstrip("/") + "_classified"
    classify_scores(scores, students, courses).write.mode("overwrite").parquet(staged)
    classified = spark.read.parquet(staged)
    classified.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(out_path)
    classified.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(out_path), spark.read.parquet(quarantine_path)


__all__ = [
    "typed_students",
    "bad_birth_dates",
    "write_typed_students",
    "classify_scores",
    "validated_scores",
    "score_quarantine",
    "write_validated_scores",
]
