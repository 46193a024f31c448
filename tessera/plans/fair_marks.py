"""Students compared fairly although they took different courses.

A mark is explained as the mean of all marks plus the student's strength plus the
course's ease.  Strengths and eases are chosen together by least squares, each drawn
towards 0 as if by one more mark there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import broadcast_small, kept
from tessera.sources.tables import Tables


def _eases(students: DataFrame) -> tuple[float, list[tuple[str, float]]]:
    """The mean of all marks and the ease of every course.

    Each strength follows from the eases, which leaves one equation for each course.
    Spark adds these up; only a matrix as large as the course list is solved here,
    whatever the number of students.
    """
    share = 1 / (F.col("courses") + 1)
    each = students.select("total", "courses", share.alias("share"), F.inline("marks"))
    sums = (
        each.groupBy("cid")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("mark").alias("total"),
            F.sum(F.col("total") * F.col("share")).alias("totals"),
            F.sum(F.col("courses") * F.col("share")).alias("counts"),
        )
        .orderBy("cid")
        .toPandas()
    )
    if sums.empty:
        return 0.0, []
    mean = sums.total.sum() / sums.n.sum()
    place = {cid: i for i, cid in enumerate(sums.cid)}
    cids = F.col("marks.cid")
    pairs = (
        students.select(share.alias("share"), cids.alias("others"), F.explode(cids).alias("a"))
        .select("share", "a", F.explode("others").alias("b"))
        .groupBy("a", "b")
        .agg(F.sum("share").alias("share"))
        .toPandas()
    )
    matrix = np.diag(sums.n.to_numpy(float) + 1)
    matrix[pairs.a.map(place), pairs.b.map(place)] -= pairs.share
    right = sums.total - mean * sums.n - sums.totals + mean * sums.counts
    return float(mean), list(zip(sums.cid, np.linalg.solve(matrix, right.to_numpy(float)).tolist()))


def fair_marks(scores: DataFrame) -> DataFrame:
    """Per student with a mark: number of courses, mean mark and fair mark.

    A student's mark in a course is the highest finite score there, so repeated rows,
    nulls and infinite scores don't matter.  The fair mark is the mean of all marks plus
    the student's strength, and may lie outside the range of scores.
    """
    score = F.col("score")
    finite = score.isNotNull() & ~F.isnan(score) & (F.abs(score) < float("inf"))
    marks = scores.filter(finite).groupBy("sid", "cid").agg(F.max(score.cast("double")).alias("mark"))
    students = kept(
        marks.groupBy("sid").agg(
            F.count(F.lit(1)).alias("courses"),
            F.sum("mark").alias("total"),
            F.collect_list(F.struct("cid", "mark")).alias("marks"),
        )
    )
    mean, eases = _eases(students)
    ease = scores.sparkSession.createDataFrame(eases, "cid string, ease double")
    expected = (
        students.select("sid", "courses", "total", F.explode("marks.cid").alias("cid"))
        .join(broadcast_small(ease), "cid")
        .groupBy("sid", "courses", "total")
        .agg(F.sum("ease").alias("ease"))
    )
    strength = (F.col("total") - mean * F.col("courses") - F.col("ease")) / (F.col("courses") + 1)
    return expected.select(
        "sid", "courses", (F.col("total") / F.col("courses")).alias("avg_mark"), (mean + strength).alias("fair_mark")
    )


def student_fair_marks(spark: SparkSession, folder: str) -> DataFrame:
    """The fair mark of every student in the exam register."""
    return fair_marks(Tables(spark, folder).scores)
