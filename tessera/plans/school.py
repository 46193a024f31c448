"""Reports over the school exam register.

Tables: ``students(sid, sname, sage, ssex)``, ``courses(cid, cname, tid)``,
``teachers(tid, tname)`` and ``scores(sid, cid, score)``.  Ids and names
compare as exact text.  A score row counts each time it occurs.  Where a
report shows a student's name, it takes it from ``students`` by exact
``sid`` and drops scores of unknown students.

Every report aggregates scores per student or course before it joins the
names, so the join moves one row per key instead of one per score.  The
course and teacher lists are broadcast only after a bounded count proves
them small.  Each ``*_SQL`` constant states the same result in plain SQL
over views named after the tables; the tests compare the two.

Each public report takes ``(spark, folder)`` and optional parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.aggregates import share
from tessera.operators.dates import (
    DEFAULT_AS_OF,
    age_by_year,
    anniversary_in,
    calendar_window,
    exact_age,
    parse_ymd,
)
from tessera.operators.membership import compare_with_anchor, covering, missing_some
from tessera.operators.ranking import first_per_group, global_rank, ranks_within, top_k
from tessera.session import join_small, kept
from tessera.sources.tables import Tables

COURSE_A = "01"
COURSE_B = "02"
ANCHOR_SID = "0000000002"
TEACHER_NAME = "李婷宇"
SURNAME = "李"
NAME_FRAGMENT = "伟"
COURSE_NAME = "Chemistry I"


def _names(t: Tables) -> DataFrame:
    return t.students.select("sid", "sname")


def _with_names(per_student: DataFrame, t: Tables) -> DataFrame:
    """Attach ``sname``; rows of sids absent from students drop out."""
    return per_student.join(_names(t), "sid", "inner")


def _teacher_courses(t: Tables, tname: str) -> DataFrame:
    """Courses (cid) taught by every teacher with exactly the name ``tname``."""
    tids = t.teachers.filter(F.col("tname") == F.lit(tname)).select("tid")
    return join_small(t.courses.select("cid", "tid"), tids, "tid", "left_semi").select("cid")


# ---------------------------------------------------------------- comparisons


def higher_in_first_course(spark: SparkSession, folder: str, a: str = COURSE_A, b: str = COURSE_B) -> DataFrame:
    """Pairs of a student's scores in course a and course b with the first higher."""
    t = Tables(spark, folder)
    s = t.scores.filter(F.col("score").isNotNull())
    left = s.filter(F.col("cid") == a).select("sid", "score")
    right = s.filter(F.col("cid") == b).select("sid", F.col("score").alias("score2"))
    pairs = left.join(right, "sid").filter(F.col("score") > F.col("score2"))
    return _with_names(pairs, t).select(
        "sname", "sid", F.lit(a).alias("cid"), "score", F.lit(b).alias("cid2"), "score2"
    )


HIGHER_IN_FIRST_COURSE_SQL = """
SELECT st.sname, a.sid, a.cid, a.score, b.cid AS cid2, b.score AS score2
FROM scores a JOIN scores b ON a.sid = b.sid
JOIN students st ON st.sid = a.sid
WHERE a.cid = '01' AND b.cid = '02' AND a.score > b.score
"""


def took_both_courses(spark: SparkSession, folder: str, a: str = COURSE_A, b: str = COURSE_B) -> DataFrame:
    """Students with score rows in both course ``a`` and course ``b``."""
    t = Tables(spark, folder)
    per = (
        t.scores.filter(F.col("cid").isin(a, b))
        .groupBy("sid")
        .agg(F.count_distinct("cid").alias("nums"))
        .filter(F.col("nums") == 2)
    )
    return _with_names(per, t).select("sname", "sid", "nums")


TOOK_BOTH_COURSES_SQL = """
SELECT st.sname, s.sid, count(DISTINCT s.cid) AS nums
FROM scores s JOIN students st ON st.sid = s.sid
WHERE s.cid IN ('01', '02')
GROUP BY st.sname, s.sid HAVING count(DISTINCT s.cid) = 2
"""


# ---------------------------------------------------------------- averages and totals


def _averages(t: Tables) -> DataFrame:
    return t.scores.groupBy("sid").agg(F.avg("score").alias("avg_score"))


def average_at_least(spark: SparkSession, folder: str, threshold: float = 60.0) -> DataFrame:
    """Students averaging at least ``threshold``."""
    t = Tables(spark, folder)
    per = _averages(t).filter(F.col("avg_score") >= threshold)
    return _with_names(per, t).select("sname", "sid", "avg_score")


AVERAGE_AT_LEAST_SQL = """
SELECT st.sname, s.sid, avg(s.score) AS avg_score
FROM scores s JOIN students st ON st.sid = s.sid
GROUP BY st.sname, s.sid HAVING avg(s.score) >= 60
"""


def average_then_names(spark: SparkSession, folder: str, threshold: float = 60.0) -> DataFrame:
    """The same students as ``average_at_least``: scores aggregated, then named."""
    return average_at_least(spark, folder, threshold).select(
        "sid", "sname", F.col("avg_score").alias("score_avg")
    )


AVERAGE_THEN_NAMES_SQL = """
SELECT a.sid, st.sname, a.score_avg
FROM (SELECT sid, avg(score) AS score_avg FROM scores GROUP BY sid) a
JOIN students st ON st.sid = a.sid
WHERE a.score_avg >= 60
"""


def students_with_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Student rows, unchanged, that have at least one non-null score."""
    t = Tables(spark, folder)
    return t.students.join(t.scores.filter(F.col("score").isNotNull()), "sid", "left_semi")


STUDENTS_WITH_SCORES_SQL = """
SELECT * FROM students st
WHERE EXISTS (SELECT 1 FROM scores s WHERE s.sid = st.sid AND s.score IS NOT NULL)
"""


def _totals(scores: DataFrame) -> DataFrame:
    return scores.groupBy("sid").agg(
        F.count(F.lit(1)).alias("nums"), F.sum("score").alias("score_sum")
    )


def student_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per student with scores: number of score rows and the sum of non-null scores."""
    t = Tables(spark, folder)
    return _with_names(_totals(t.scores), t).select("sname", "sid", "nums", "score_sum")


STUDENT_TOTALS_SQL = """
SELECT st.sname, s.sid, count(*) AS nums, sum(s.score) AS score_sum
FROM scores s JOIN students st ON st.sid = s.sid
GROUP BY st.sname, s.sid
"""


def student_totals_all(spark: SparkSession, folder: str) -> DataFrame:
    """Totals for every student; those without scores get 0 rows and a null sum."""
    t = Tables(spark, folder)
    return (
        _names(t)
        .join(_totals(t.scores), "sid", "left")
        .select("sname", "sid", F.coalesce("nums", F.lit(0)).alias("nums"), "score_sum")
    )


STUDENT_TOTALS_ALL_SQL = """
SELECT st.sname, st.sid, coalesce(a.nums, 0) AS nums, a.score_sum
FROM students st
LEFT JOIN (SELECT sid, count(*) AS nums, sum(score) AS score_sum FROM scores GROUP BY sid) a
  ON a.sid = st.sid
"""


def teachers_with_surname(spark: SparkSession, folder: str, prefix: str = SURNAME) -> DataFrame:
    """Number of teachers whose name starts with ``prefix``."""
    t = Tables(spark, folder)
    return t.teachers.filter(F.col("tname").startswith(prefix)).agg(F.count(F.lit(1)).alias("nums"))


TEACHERS_WITH_SURNAME_SQL = """
SELECT count(*) AS nums FROM teachers WHERE starts_with(tname, '李')
"""


def taught_by(spark: SparkSession, folder: str, tname: str = TEACHER_NAME) -> DataFrame:
    """Every score row in a course of a teacher named ``tname``, with all details."""
    t = Tables(spark, folder)
    tids = t.teachers.filter(F.col("tname") == F.lit(tname))
    courses = join_small(t.courses, tids, "tid")  # cid, cname, tid, tname
    rows = join_small(t.scores, courses, "cid")
    return rows.join(t.students, "sid").select(
        "sid", "sname", "sage", "ssex", "cid", "score", "cname", "tid", "tname"
    )


TAUGHT_BY_SQL = """
SELECT st.sid, st.sname, st.sage, st.ssex, s.cid, s.score, c.cname, c.tid, te.tname
FROM scores s
JOIN courses c ON c.cid = s.cid
JOIN teachers te ON te.tid = c.tid
JOIN students st ON st.sid = s.sid
WHERE te.tname = '李婷宇'
"""


# ---------------------------------------------------------------- course sets


def _universe(t: Tables, universe: str) -> DataFrame | None:
    """The courses to cover: the course list, or nothing for those seen in the scores."""
    if universe == "scores":
        return None
    if universe == "courses":
        return t.courses.select("cid")
    raise ValueError(f"unknown universe {universe!r}")


def missing_courses(spark: SparkSession, folder: str, universe: str = "scores") -> DataFrame:
    """Students with scores lacking a course of the universe (``"scores"``: every
    course seen in the scores; ``"courses"``: the course list)."""
    t = Tables(spark, folder)
    per = missing_some(t.scores, "sid", "cid", _universe(t, universe))
    return _with_names(per, t).select("sname", "sid", "nums")


MISSING_COURSES_SQL = """
SELECT st.sname, s.sid, count(DISTINCT s.cid) AS nums
FROM scores s JOIN students st ON st.sid = s.sid
GROUP BY st.sname, s.sid
HAVING count(DISTINCT s.cid) < (SELECT count(DISTINCT cid) FROM scores)
"""


def shares_a_course(spark: SparkSession, folder: str, anchor: str = ANCHOR_SID) -> DataFrame:
    """Other students sharing at least one course with the anchor student; ``nums`` counts the shared courses."""
    t = Tables(spark, folder)
    return compare_with_anchor(t.scores, "sid", "cid", anchor, "overlap")


SHARES_A_COURSE_SQL = """
WITH pairs AS (SELECT DISTINCT sid, cid FROM scores),
     anchor AS (SELECT cid FROM pairs WHERE sid = '0000000002')
SELECT p.sid, count(*) AS nums
FROM pairs p JOIN anchor a ON a.cid = p.cid
WHERE p.sid <> '0000000002'
GROUP BY p.sid
"""


def covers_anchor_courses(spark: SparkSession, folder: str, anchor: str = ANCHOR_SID) -> DataFrame:
    """Other students whose course set contains the anchor student's whole set; ``nums`` is their set's size."""
    t = Tables(spark, folder)
    return compare_with_anchor(t.scores, "sid", "cid", anchor, "superset")


COVERS_ANCHOR_COURSES_SQL = """
WITH pairs AS (SELECT DISTINCT sid, cid FROM scores),
     anchor AS (SELECT cid FROM pairs WHERE sid = '0000000002'),
     counts AS (
       SELECT p.sid, count(*) AS n, count(a.cid) AS m
       FROM pairs p LEFT JOIN anchor a ON a.cid = p.cid
       WHERE p.sid <> '0000000002' GROUP BY p.sid)
SELECT sid, n AS nums FROM counts
WHERE m = (SELECT count(*) FROM anchor) AND m > 0
"""


def same_courses_as_anchor(spark: SparkSession, folder: str, anchor: str = ANCHOR_SID) -> DataFrame:
    """Other students whose course set equals the anchor student's; ``nums`` is its size."""
    t = Tables(spark, folder)
    return compare_with_anchor(t.scores, "sid", "cid", anchor, "equal")


SAME_COURSES_AS_ANCHOR_SQL = """
WITH pairs AS (SELECT DISTINCT sid, cid FROM scores),
     anchor AS (SELECT cid FROM pairs WHERE sid = '0000000002'),
     counts AS (
       SELECT p.sid, count(*) AS n, count(a.cid) AS m
       FROM pairs p LEFT JOIN anchor a ON a.cid = p.cid
       WHERE p.sid <> '0000000002' GROUP BY p.sid)
SELECT sid, n AS nums FROM counts
WHERE m = (SELECT count(*) FROM anchor) AND n = m AND m > 0
"""


def teacher_overlap(spark: SparkSession, folder: str, tname: str = TEACHER_NAME) -> DataFrame:
    """For every student, how many distinct courses of the named teacher(s) they took."""
    t = Tables(spark, folder)
    tc = _teacher_courses(t, tname)
    taken = join_small(t.scores.select("sid", "cid").distinct(), tc, "cid", "left_semi")
    per = taken.groupBy("sid").agg(F.count(F.lit(1)).alias("nums"))
    return _names(t).join(per, "sid", "left").select(
        "sid", "sname", F.coalesce("nums", F.lit(0)).alias("nums")
    )


TEACHER_OVERLAP_SQL = """
WITH tc AS (SELECT c.cid FROM courses c JOIN teachers te ON te.tid = c.tid WHERE te.tname = '李婷宇'),
     per AS (SELECT s.sid, count(DISTINCT s.cid) AS nums FROM scores s JOIN tc ON tc.cid = s.cid GROUP BY s.sid)
SELECT st.sid, st.sname, coalesce(per.nums, 0) AS nums
FROM students st LEFT JOIN per ON per.sid = st.sid
"""


def none_of_teacher(spark: SparkSession, folder: str, tname: str = TEACHER_NAME) -> DataFrame:
    """Students (with or without scores) who took none of the named teacher's courses."""
    t = Tables(spark, folder)
    tc = _teacher_courses(t, tname)
    taken = join_small(t.scores.select("sid", "cid"), tc, "cid", "left_semi")
    return _names(t).join(taken, "sid", "left_anti")


NONE_OF_TEACHER_SQL = """
SELECT st.sid, st.sname FROM students st
WHERE NOT EXISTS (
  SELECT 1 FROM scores s JOIN courses c ON c.cid = s.cid JOIN teachers te ON te.tid = c.tid
  WHERE te.tname = '李婷宇' AND s.sid = st.sid)
"""


def all_courses(spark: SparkSession, folder: str, universe: str = "scores") -> DataFrame:
    """Students whose distinct courses cover the universe (``"scores"``: every
    course seen in the scores; ``"courses"``: the course list)."""
    t = Tables(spark, folder)
    return covering(t.scores, "sid", "cid", _universe(t, universe))


MISSING_LISTED_COURSES_SQL = """
SELECT st.sname, s.sid, count(DISTINCT s.cid) AS nums
FROM scores s JOIN students st ON st.sid = s.sid
GROUP BY st.sname, s.sid
HAVING count(DISTINCT s.cid) FILTER (WHERE s.cid IN (SELECT cid FROM courses))
     < (SELECT count(DISTINCT cid) FROM courses)
"""


ALL_LISTED_COURSES_SQL = """
SELECT sid, count(DISTINCT cid) FILTER (WHERE cid IN (SELECT cid FROM courses)) AS nums
FROM scores GROUP BY sid
HAVING count(DISTINCT cid) FILTER (WHERE cid IN (SELECT cid FROM courses)) = (SELECT count(DISTINCT cid) FROM courses)
"""


ALL_COURSES_SQL = """
SELECT sid, count(DISTINCT cid) AS nums FROM scores GROUP BY sid
HAVING count(DISTINCT cid) = (SELECT count(DISTINCT cid) FROM scores)
"""


# ---------------------------------------------------------------- failures and thresholds


def repeated_failures(spark: SparkSession, folder: str, fail_at_most: float = 60.0, times: int = 2) -> DataFrame:
    """Students with at least ``times`` scores at or below ``fail_at_most``, with their mean score."""
    t = Tables(spark, folder)
    per = (
        t.scores.groupBy("sid")
        .agg(
            F.count_if(F.col("score") <= fail_at_most).alias("_fails"),
            F.avg("score").alias("score_mean"),
        )
        .filter(F.col("_fails") >= times)
    )
    return _with_names(per, t).select("sname", "sid", "score_mean")


REPEATED_FAILURES_SQL = """
SELECT st.sname, s.sid, avg(s.score) AS score_mean
FROM scores s JOIN students st ON st.sid = s.sid
GROUP BY st.sname, s.sid HAVING count(*) FILTER (WHERE s.score <= 60) >= 2
"""


def low_in_course(spark: SparkSession, folder: str, course: str = COURSE_A, fail_at_most: float = 60.0) -> DataFrame:
    """All score rows of students who failed ``course``, by sid, then score descending."""
    t = Tables(spark, folder)
    failed = t.scores.filter((F.col("cid") == course) & (F.col("score") <= fail_at_most)).select("sid")
    return (
        t.scores.join(failed.distinct(), "sid", "left_semi")
        .select("sid", "cid", "score")
        .orderBy(F.col("sid").asc(), F.col("score").desc_nulls_last(), F.col("cid").asc())
    )


LOW_IN_COURSE_SQL = """
SELECT sid, cid, score FROM scores
WHERE sid IN (SELECT sid FROM scores WHERE cid = '01' AND score <= 60)
ORDER BY sid, score DESC NULLS LAST, cid
"""


def low_in_course_rows(spark: SparkSession, folder: str, course: str = COURSE_A, fail_at_most: float = 60.0) -> DataFrame:
    """The failing rows of ``course`` themselves, with names."""
    t = Tables(spark, folder)
    rows = t.scores.filter((F.col("cid") == course) & (F.col("score") <= fail_at_most))
    return (
        _with_names(rows, t)
        .select("sid", "sname", "cid", "score")
        .orderBy(F.col("sid").asc(), F.col("score").desc_nulls_last())
    )


LOW_IN_COURSE_ROWS_SQL = """
SELECT s.sid, st.sname, s.cid, s.score
FROM scores s JOIN students st ON st.sid = s.sid
WHERE s.cid = '01' AND s.score <= 60
ORDER BY s.sid, s.score DESC
"""


def average_ranking(spark: SparkSession, folder: str, detail: bool = False) -> DataFrame:
    """Mean score per student, highest first (nulls last), ties by sid.

    With ``detail``, ``scores`` lists the student's (cid, score) rows sorted
    by course, then score with nulls first.
    """
    t = Tables(spark, folder)
    aggs = [F.avg("score").alias("score_avg")]
    if detail:
        aggs.append(F.sort_array(F.collect_list(F.struct("cid", "score"))).alias("scores"))
    return (
        t.scores.groupBy("sid")
        .agg(*aggs)
        .orderBy(F.col("score_avg").desc_nulls_last(), F.col("sid").asc())
    )


AVERAGE_RANKING_DETAIL_SQL = """
SELECT sid, avg(score) AS score_avg,
       list({'cid': cid, 'score': score} ORDER BY cid, score NULLS FIRST) AS scores
FROM scores GROUP BY sid
ORDER BY score_avg DESC NULLS LAST, sid
"""


AVERAGE_RANKING_SQL = """
SELECT sid, avg(score) AS score_avg FROM scores GROUP BY sid
ORDER BY score_avg DESC NULLS LAST, sid
"""


def grade_bands(spark: SparkSession, folder: str, detail: bool = False) -> DataFrame:
    """Per course, shares of rows passing and in the 70s, 80s and 90+ bands.

    With ``detail``, the highest, lowest and mean non-null score of the
    course follow the shares.
    """
    t = Tables(spark, folder)
    s = F.col("score")
    n = F.count(F.lit(1))
    extra = [F.max("score").alias("max_score"), F.min("score").alias("min_score"), F.avg("score").alias("avg_score")]
    per = t.scores.groupBy("cid").agg(
        share(F.count_if(s >= 60), n).alias("pass_rate"),
        share(F.count_if((s >= 70) & (s < 80)), n).alias("mid_rate"),
        share(F.count_if((s >= 80) & (s < 90)), n).alias("good_rate"),
        share(F.count_if(s >= 90), n).alias("top_rate"),
        n.alias("nums"),
        *(extra if detail else []),
    )
    cols = ["cname", "cid", "pass_rate", "mid_rate", "good_rate", "top_rate", "nums"]
    if detail:
        cols += ["max_score", "min_score", "avg_score"]
    return (
        join_small(per, t.courses.select("cid", "cname"), "cid")
        .select(*cols)
        .orderBy(F.col("nums").desc(), F.col("cid").asc())
    )


GRADE_BANDS_SQL = """
SELECT c.cname, s.cid,
  count(*) FILTER (WHERE score >= 60) / count(*) AS pass_rate,
  count(*) FILTER (WHERE score >= 70 AND score < 80) / count(*) AS mid_rate,
  count(*) FILTER (WHERE score >= 80 AND score < 90) / count(*) AS good_rate,
  count(*) FILTER (WHERE score >= 90) / count(*) AS top_rate,
  count(*) AS nums
FROM scores s JOIN courses c ON c.cid = s.cid
GROUP BY c.cname, s.cid
ORDER BY nums DESC, s.cid
"""


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per course, counts and shares of non-null scores in four bands."""
    t = Tables(spark, folder)
    s = F.col("score")
    valid = F.count("score")
    bands = {
        "b85": (s >= 85) & (s <= 100),
        "b70": (s >= 70) & (s < 85),
        "b60": (s >= 60) & (s < 70),
        "b0": s < 60,
    }
    aggs = []
    for name, cond in bands.items():
        aggs += [F.count_if(cond).alias(f"n_{name}"), share(F.count_if(cond), valid).alias(f"p_{name}")]
    per = t.scores.groupBy("cid").agg(*aggs)
    cols = ["cid", "cname"] + [f"{k}_{b}" for b in bands for k in ("n", "p")]
    return join_small(per, t.courses.select("cid", "cname"), "cid").select(*cols)


GRADE_BANDS_DETAIL_SQL = """
SELECT c.cname, s.cid,
  count(*) FILTER (WHERE score >= 60) / count(*) AS pass_rate,
  count(*) FILTER (WHERE score >= 70 AND score < 80) / count(*) AS mid_rate,
  count(*) FILTER (WHERE score >= 80 AND score < 90) / count(*) AS good_rate,
  count(*) FILTER (WHERE score >= 90) / count(*) AS top_rate,
  count(*) AS nums, max(score) AS max_score, min(score) AS min_score, avg(score) AS avg_score
FROM scores s JOIN courses c ON c.cid = s.cid
GROUP BY c.cname, s.cid
ORDER BY nums DESC, s.cid
"""


SCORE_HISTOGRAM_SQL = """
SELECT s.cid, c.cname,
  count(*) FILTER (WHERE score >= 85 AND score <= 100) AS n_b85,
  CASE WHEN count(score) = 0 THEN NULL ELSE (count(*) FILTER (WHERE score >= 85 AND score <= 100)) / count(score) END AS p_b85,
  count(*) FILTER (WHERE score >= 70 AND score < 85) AS n_b70,
  CASE WHEN count(score) = 0 THEN NULL ELSE (count(*) FILTER (WHERE score >= 70 AND score < 85)) / count(score) END AS p_b70,
  count(*) FILTER (WHERE score >= 60 AND score < 70) AS n_b60,
  CASE WHEN count(score) = 0 THEN NULL ELSE (count(*) FILTER (WHERE score >= 60 AND score < 70)) / count(score) END AS p_b60,
  count(*) FILTER (WHERE score < 60) AS n_b0,
  CASE WHEN count(score) = 0 THEN NULL ELSE (count(*) FILTER (WHERE score < 60)) / count(score) END AS p_b0
FROM scores s JOIN courses c ON c.cid = s.cid
GROUP BY s.cid, c.cname
"""


# ---------------------------------------------------------------- ranking


def rank_in_course(spark: SparkSession, folder: str) -> DataFrame:
    """Rank, dense rank and row number (ties by sid) of every score within its course."""
    t = Tables(spark, folder)
    return ranks_within(t.scores.select("sid", "cid", "score"), ["cid"], "score", ["sid"]).select(
        "sid", "cid", "score", "rank1", "rank2", "rank3"
    )


RANK_IN_COURSE_SQL = """
SELECT sid, cid, score,
  CAST(rank() OVER (PARTITION BY cid ORDER BY score DESC NULLS LAST) AS INT) AS rank1,
  CAST(dense_rank() OVER (PARTITION BY cid ORDER BY score DESC NULLS LAST) AS INT) AS rank2,
  CAST(row_number() OVER (PARTITION BY cid ORDER BY score DESC NULLS LAST, sid) AS INT) AS rank3
FROM scores
"""


def rank_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks of every student's total score over the whole table."""
    t = Tables(spark, folder)
    totals = t.scores.groupBy("sid").agg(F.sum("score").alias("score_sum"))
    return global_rank(
        totals, "score_sum", tiebreak=["sid"], names=["rank1", "rank2", "rank3"]
    ).select("sid", "score_sum", "rank1", "rank2", "rank3")


RANK_TOTALS_SQL = """
SELECT sid, score_sum,
  CAST(rank() OVER (ORDER BY score_sum DESC NULLS LAST) AS INT) AS rank1,
  CAST(dense_rank() OVER (ORDER BY score_sum DESC NULLS LAST) AS INT) AS rank2,
  CAST(row_number() OVER (ORDER BY score_sum DESC NULLS LAST, sid) AS INT) AS rank3
FROM (SELECT sid, sum(score) AS score_sum FROM scores GROUP BY sid)
"""


def _ranked_scores(t: Tables, k: int, descending: bool) -> DataFrame:
    rows = t.scores.filter(F.col("score").isNotNull()).select("sid", "cid", "score")
    return top_k(rows, ["cid"], "score", k, descending=descending)


def top_three(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Per course, the non-null score rows ranked in the top ``k`` (rank with gaps), ties kept."""
    t = Tables(spark, folder)
    return _ranked_scores(t, k, True).select("sid", "cid", "score", "rank1")


TOP_THREE_SQL = """
SELECT sid, cid, score, rank1 FROM (
  SELECT sid, cid, score, CAST(rank() OVER (PARTITION BY cid ORDER BY score DESC) AS INT) AS rank1
  FROM scores WHERE score IS NOT NULL)
WHERE rank1 <= 3
"""


def top_two(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Per course, the non-null score rows ranked in the top ``k`` (rank with gaps), ties kept."""
    t = Tables(spark, folder)
    return _ranked_scores(t, k, True).select("cid", "sid", "score", "rank1")


TOP_TWO_SQL = """
SELECT cid, sid, score, rank1 FROM (
  SELECT sid, cid, score, CAST(rank() OVER (PARTITION BY cid ORDER BY score DESC) AS INT) AS rank1
  FROM scores WHERE score IS NOT NULL)
WHERE rank1 <= 2
"""


def bottom_two(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Per course, the non-null score rows ranked in the bottom ``k`` (rank with gaps, ascending), ties kept."""
    t = Tables(spark, folder)
    return _ranked_scores(t, k, False).select("cid", "sid", "score", "rank1")


BOTTOM_TWO_SQL = """
SELECT cid, sid, score, rank1 FROM (
  SELECT sid, cid, score, CAST(rank() OVER (PARTITION BY cid ORDER BY score ASC) AS INT) AS rank1
  FROM scores WHERE score IS NOT NULL)
WHERE rank1 <= 2
"""


def course_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Courses numbered 1, 2, ... by descending average, ties by cid.

    The window runs over one row per course; the course list is fixed in
    size, so this single-partition step does not grow with the scores.
    """
    t = Tables(spark, folder)
    avgs = t.scores.groupBy("cid").agg(F.avg("score").alias("score_avg"))
    w = Window.orderBy(F.col("score_avg").desc_nulls_last(), F.col("cid").asc())
    return avgs.select("cid", "score_avg", F.row_number().over(w).cast("int").alias("rank1"))


COURSE_AVERAGES_SQL = """
SELECT cid, score_avg,
  CAST(row_number() OVER (ORDER BY score_avg DESC NULLS LAST, cid) AS INT) AS rank1
FROM (SELECT cid, avg(score) AS score_avg FROM scores GROUP BY cid)
"""


def _teacher_scores(t: Tables, tname: str) -> DataFrame:
    """Non-null scores in the courses of the named teacher(s), unknown students included."""
    rows = t.scores.filter(F.col("score").isNotNull()).select("sid", "cid", "score")
    return join_small(rows, _teacher_courses(t, tname), "cid", "left_semi")


def best_for_teacher(spark: SparkSession, folder: str, tname: str = TEACHER_NAME) -> DataFrame:
    """Top-scoring rows, ties kept, in each course of the named teacher(s).

    Scores of unknown students count for a course's highest score but are not shown.
    """
    t = Tables(spark, folder)
    ranked = top_k(_teacher_scores(t, tname), ["cid"], "score", 1)
    return _with_names(ranked, t).select("cid", "sid", "sname", "score", "rank1")


BEST_FOR_TEACHER_SQL = """
SELECT r.cid, r.sid, st.sname, r.score, r.rank1 FROM (
  SELECT s.cid, s.sid, s.score,
    CAST(rank() OVER (PARTITION BY s.cid ORDER BY s.score DESC) AS INT) AS rank1
  FROM scores s
  JOIN courses c ON c.cid = s.cid JOIN teachers te ON te.tid = c.tid
  WHERE te.tname = '李婷宇' AND s.score IS NOT NULL) r
JOIN students st ON st.sid = r.sid
WHERE rank1 = 1
"""


def single_best_for_teacher(spark: SparkSession, folder: str, tname: str = TEACHER_NAME) -> DataFrame:
    """One best row per course of the named teacher(s): highest score, ties broken by sid."""
    t = Tables(spark, folder)
    best = first_per_group(_with_names(_teacher_scores(t, tname), t), ["cid"], "score", ["sid"])
    return best.select("cid", "sid", "sname", "score")


SINGLE_BEST_FOR_TEACHER_SQL = """
SELECT cid, sid, sname, score FROM (
  SELECT s.cid, s.sid, st.sname, s.score,
    row_number() OVER (PARTITION BY s.cid ORDER BY s.score DESC, s.sid) AS rn
  FROM scores s JOIN students st ON st.sid = s.sid
  JOIN courses c ON c.cid = s.cid JOIN teachers te ON te.tid = c.tid
  WHERE te.tname = '李婷宇' AND s.score IS NOT NULL)
WHERE rn = 1
"""


def tied_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rows sharing their (course, score) with another row.

    Counted by a grouped aggregate (combined map-side) and joined back,
    instead of a window that would sort each course in one task.
    """
    t = Tables(spark, folder)
    rows = t.scores.filter(F.col("score").isNotNull()).select("sid", "cid", "score")
    counts = kept(rows.groupBy("cid", "score").agg(F.count(F.lit(1)).alias("nums")).filter("nums > 1"))
    return join_small(rows, counts, ["cid", "score"]).select("sid", "cid", "score", "nums")


TIED_SCORES_SQL = """
SELECT sid, cid, score, nums FROM (
  SELECT sid, cid, score, count(*) OVER (PARTITION BY cid, score) AS nums
  FROM scores WHERE score IS NOT NULL)
WHERE nums > 1
"""


# ---------------------------------------------------------------- counts


def enrollment(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct students per course seen in the scores."""
    t = Tables(spark, folder)
    return t.scores.groupBy("cid").agg(F.count_distinct("sid").alias("nums"))


ENROLLMENT_SQL = "SELECT cid, count(DISTINCT sid) AS nums FROM scores GROUP BY cid"


def popular_courses(spark: SparkSession, folder: str, minimum: int = 5) -> DataFrame:
    """Courses with at least ``minimum`` distinct students."""
    return enrollment(spark, folder).filter(F.col("nums") >= minimum)


POPULAR_COURSES_SQL = """
SELECT cid, count(DISTINCT sid) AS nums FROM scores GROUP BY cid HAVING count(DISTINCT sid) >= 5
"""


def min_courses(spark: SparkSession, folder: str, minimum: int = 2) -> DataFrame:
    """Students with at least ``minimum`` distinct courses."""
    t = Tables(spark, folder)
    return t.scores.groupBy("sid").agg(F.count_distinct("cid").alias("nums")).filter(
        F.col("nums") >= minimum
    )


MIN_COURSES_SQL = """
SELECT sid, count(DISTINCT cid) AS nums FROM scores GROUP BY sid HAVING count(DISTINCT cid) >= 2
"""


def min_scores(spark: SparkSession, folder: str, minimum: int = 2) -> DataFrame:
    """Students with at least ``minimum`` non-null score rows, with names."""
    t = Tables(spark, folder)
    per = t.scores.groupBy("sid").agg(F.count("score").alias("nums")).filter(F.col("nums") >= minimum)
    return _with_names(per, t).select("sid", "sname", "nums")


MIN_SCORES_SQL = """
SELECT s.sid, st.sname, count(s.score) AS nums
FROM scores s JOIN students st ON st.sid = s.sid
GROUP BY s.sid, st.sname HAVING count(s.score) >= 2
"""


def count_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Number of students per sex value; null is a group of its own."""
    t = Tables(spark, folder)
    return t.students.groupBy("ssex").agg(F.count(F.lit(1)).alias("nums"))


COUNT_BY_SEX_SQL = "SELECT ssex, count(*) AS nums FROM students GROUP BY ssex"


def name_contains(spark: SparkSession, folder: str, fragment: str = NAME_FRAGMENT) -> DataFrame:
    """Students whose name contains ``fragment`` as an exact substring."""
    t = Tables(spark, folder)
    return t.students.filter(F.col("sname").contains(fragment))


NAME_CONTAINS_SQL = "SELECT * FROM students WHERE contains(sname, '伟')"


def duplicate_names(spark: SparkSession, folder: str, keys: tuple[str, ...] = ("sname",)) -> DataFrame:
    """Name (or name and other key) combinations held by two or more students."""
    t = Tables(spark, folder)
    return (
        t.students.filter(F.col("sname").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("nums"))
        .filter(F.col("nums") >= 2)
    )


DUPLICATE_NAMES_SQL = """
SELECT sname, count(*) AS nums FROM students WHERE sname IS NOT NULL
GROUP BY sname HAVING count(*) >= 2
"""


def duplicate_names_and_sex(spark: SparkSession, folder: str) -> DataFrame:
    """(name, sex) pairs held by two or more students."""
    return duplicate_names(spark, folder, ("sname", "ssex"))


DUPLICATE_NAMES_AND_SEX_SQL = """
SELECT sname, ssex, count(*) AS nums FROM students WHERE sname IS NOT NULL
GROUP BY sname, ssex HAVING count(*) >= 2
"""


# ---------------------------------------------------------------- named lookups


def failed_named_course(spark: SparkSession, folder: str, cname: str = COURSE_NAME, fail_below: float = 60.0) -> DataFrame:
    """Failing score rows (below ``fail_below``) in every course named ``cname``, with names."""
    t = Tables(spark, folder)
    cids = t.courses.filter(F.col("cname") == F.lit(cname)).select("cid")
    rows = join_small(t.scores.filter(F.col("score") < fail_below), cids, "cid", "left_semi")
    return _with_names(rows, t).select("sname", "sid", "cid", "score")


FAILED_NAMED_COURSE_SQL = """
SELECT st.sname, s.sid, s.cid, s.score
FROM scores s JOIN students st ON st.sid = s.sid
WHERE s.score < 60 AND s.cid IN (SELECT cid FROM courses WHERE cname = 'Chemistry I')
"""


def all_enrollments(spark: SparkSession, folder: str) -> DataFrame:
    """Every student with each of their score rows; a student without scores gives one row of nulls."""
    t = Tables(spark, folder)
    return _names(t).join(t.scores, "sid", "left").select("sname", "sid", "cid", "score")


ALL_ENROLLMENTS_SQL = """
SELECT st.sname, st.sid, s.cid, s.score FROM students st LEFT JOIN scores s ON s.sid = st.sid
"""


def course_failures(spark: SparkSession, folder: str, pass_mark: float = 60) -> DataFrame:
    """Every listed course with its number of scores below ``pass_mark`` and the lowest of them.

    Courses without such scores stay, with 0 and null.  Scores are added up before
    the join, so a popular course does not weigh on one task.
    """
    t = Tables(spark, folder)
    failing = t.scores.filter(F.col("score") < pass_mark).groupBy("cid").agg(
        F.count(F.lit(1)).alias("failures"), F.min("score").alias("lowest")
    )
    return failing.join(t.courses.select("cid", "cname"), "cid", "right").select(
        "cid", "cname", F.coalesce("failures", F.lit(0)).alias("failures"), "lowest"
    )


COURSE_FAILURES_SQL = """
SELECT c.cid, c.cname, count(s.score) AS failures, min(s.score) AS lowest
FROM (SELECT cid, score FROM scores WHERE score < 60) s RIGHT JOIN
     (SELECT row_number() OVER () AS listed, cid, cname FROM courses) c ON c.cid = s.cid
GROUP BY c.listed, c.cid, c.cname
"""


def high_scores(spark: SparkSession, folder: str, above: float = 70.0) -> DataFrame:
    """Score rows above ``above`` of known students and courses, with both names."""
    t = Tables(spark, folder)
    rows = join_small(t.scores.filter(F.col("score") > above), t.courses.select("cid", "cname"), "cid")
    return _with_names(rows, t).select("sname", "sid", "cid", "cname", "score")


HIGH_SCORES_SQL = """
SELECT st.sname, s.sid, s.cid, c.cname, s.score
FROM scores s JOIN students st ON st.sid = s.sid JOIN courses c ON c.cid = s.cid
WHERE s.score > 70
"""


def failing_scores(spark: SparkSession, folder: str, fail_below: float = 60.0) -> DataFrame:
    """Every score row below ``fail_below``, unknown students and courses included."""
    t = Tables(spark, folder)
    return t.scores.filter(F.col("score") < fail_below).select("sid", "cid", "score")


FAILING_SCORES_SQL = "SELECT sid, cid, score FROM scores WHERE score < 60"


def above_in_course(spark: SparkSession, folder: str, course: str = COURSE_A, above: float = 40.0) -> DataFrame:
    """Students with a score above ``above`` (strict) in ``course``."""
    t = Tables(spark, folder)
    sids = t.scores.filter((F.col("cid") == course) & (F.col("score") > above)).select("sid").distinct()
    return _with_names(sids, t).select("sname", "sid")


ABOVE_IN_COURSE_SQL = """
SELECT st.sname, st.sid FROM students st
WHERE st.sid IN (SELECT sid FROM scores WHERE cid = '01' AND score > 40)
"""


# ---------------------------------------------------------------- birth dates


def born_in_year(spark: SparkSession, folder: str, year: int = 2003) -> DataFrame:
    """Students whose parsed birth date falls in ``year``; unparsable dates never match."""
    t = Tables(spark, folder)
    birth = parse_ymd(F.col("sage"))
    return t.students.filter(F.year(birth) == year)


# DuckDB: the same yyyy-M-d rule as parse_ymd.
_BIRTH_SQL = (
    "CASE WHEN regexp_full_match(trim(sage), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
    "THEN try_strptime(trim(sage), '%Y-%m-%d')::DATE END"
)

BORN_IN_YEAR_SQL = f"SELECT * FROM students WHERE year({_BIRTH_SQL}) = 2003"


def age_by_calendar_year(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every student's age as the calendar year of ``as_of`` minus the birth year."""
    t = Tables(spark, folder)
    return t.students.select("sid", age_by_year(parse_ymd(F.col("sage")), as_of).alias("age1"))


AGE_BY_CALENDAR_YEAR_SQL = f"SELECT sid, CAST(2026 - year({_BIRTH_SQL}) AS INT) AS age1 FROM students"


def age_in_years(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every student's age in completed years on ``as_of``; 29 February turns over on 1 March."""
    t = Tables(spark, folder)
    return t.students.select("sid", exact_age(parse_ymd(F.col("sage")), as_of).alias("age2"))


AGE_IN_YEARS_SQL = f"""
SELECT sid, CAST(2026 - year(b) - CASE WHEN 12 < month(b) OR (12 = month(b) AND 25 < day(b)) THEN 1 ELSE 0 END AS INT) AS age2
FROM (SELECT sid, {_BIRTH_SQL} AS b FROM students)
"""


def birthdays_in(spark: SparkSession, folder: str, which: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Students with a birthday in the calendar window ``which`` around ``as_of``."""
    t = Tables(spark, folder)
    start, end = calendar_window(as_of, which)
    birth = parse_ymd(F.col("sage"))
    return t.students.select("sid", "sname", birth.alias("birth_date")).filter(
        anniversary_in(F.col("birth_date"), start, end)
    )


def birthdays_this_week(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Students with a birthday in the Monday-to-Sunday week holding ``as_of``."""
    return birthdays_in(spark, folder, "this_week", as_of)


def birthdays_next_week(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Students with a birthday in the Monday-to-Sunday week after ``as_of``'s week."""
    return birthdays_in(spark, folder, "next_week", as_of)


def birthdays_this_month(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Students with a birthday in ``as_of``'s calendar month."""
    return birthdays_in(spark, folder, "this_month", as_of)


def birthdays_next_month(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Students with a birthday in the calendar month after ``as_of``'s month."""
    return birthdays_in(spark, folder, "next_month", as_of)


def _birthday_sql(start: str, end: str) -> str:
    # An anniversary in year y is the birth date moved by whole years; DuckDB's
    # interval arithmetic also turns 29 February into 28 February.
    return f"""
SELECT sid, sname, b AS birth_date FROM (SELECT sid, sname, {_BIRTH_SQL} AS b FROM students)
WHERE b IS NOT NULL AND (
  CAST(b + to_years(CAST(year(DATE '{start}') - year(b) AS INT)) AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
  OR CAST(b + to_years(CAST(year(DATE '{end}') - year(b) AS INT)) AS DATE) BETWEEN DATE '{start}' AND DATE '{end}')
"""


BIRTHDAYS_THIS_WEEK_SQL = _birthday_sql("2026-12-21", "2026-12-27")
BIRTHDAYS_NEXT_WEEK_SQL = _birthday_sql("2026-12-28", "2027-01-03")
BIRTHDAYS_THIS_MONTH_SQL = _birthday_sql("2026-12-01", "2026-12-31")
BIRTHDAYS_NEXT_MONTH_SQL = _birthday_sql("2027-01-01", "2027-01-31")


# ---------------------------------------------------------------- reports


def student_report(spark: SparkSession, folder: str) -> DataFrame:
    """One line per student: birth date, courses, average, passes and total rank."""
    t = Tables(spark, folder)
    per = t.scores.groupBy("sid").agg(
        F.count_distinct("cid").alias("courses"),
        F.avg("score").alias("avg_score"),
        F.count_if(F.col("score") >= 60).alias("passed"),
        F.sum("score").alias("_total"),
    )
    base = t.students.select("sid", "sname", parse_ymd(F.col("sage")).alias("birth_date")).join(
        per, "sid", "left"
    )
    ranked = global_rank(
        base.filter(F.col("_total").isNotNull()).select("sid", "_total"),
        "_total",
        kinds=["rank"],
        names=["total_rank"],
    ).select("sid", "total_rank")
    return base.join(ranked, "sid", "left").select(
        "sid",
        "sname",
        "birth_date",
        F.coalesce("courses", F.lit(0)).alias("courses"),
        "avg_score",
        F.coalesce("passed", F.lit(0)).alias("passed"),
        "total_rank",
    )


STUDENT_REPORT_SQL = f"""
WITH per AS (
  SELECT s.sid, count(DISTINCT s.cid) AS courses, avg(s.score) AS avg_score,
         count(*) FILTER (WHERE s.score >= 60) AS passed, sum(s.score) AS total
  FROM scores s GROUP BY s.sid),
base AS (
  SELECT st.sid, st.sname, {_BIRTH_SQL} AS birth_date, per.courses, per.avg_score, per.passed, per.total
  FROM students st LEFT JOIN per ON per.sid = st.sid)
SELECT sid, sname, birth_date, coalesce(courses, 0) AS courses, avg_score, coalesce(passed, 0) AS passed,
  CASE WHEN total IS NULL THEN NULL
       ELSE CAST(rank() OVER (PARTITION BY total IS NULL ORDER BY total DESC) AS INT) END AS total_rank
FROM base
"""


def course_report(spark: SparkSession, folder: str) -> DataFrame:
    """One line per course: teacher, enrollment, average, pass rate and best student.

    The best student is found apart from the other figures: the highest
    score per course first, then the smallest sid among the rows with it.
    Keeping the text-valued pick out of the main aggregate lets that one
    stay a hash aggregate; only the tied top rows reach the second step.
    """
    t = Tables(spark, folder)
    s = F.col("score")
    per = t.scores.groupBy("cid").agg(
        F.count_distinct("sid").alias("students"),
        F.avg("score").alias("avg_score"),
        share(F.count_if(s >= 60), F.count("score")).alias("pass_rate"),
        F.max("score").alias("_top"),
    )
    tops = per.select("cid", F.col("_top").alias("score")).filter(F.col("score").isNotNull())
    best = (
        t.scores.select("cid", "score", "sid")
        .join(tops, ["cid", "score"], "left_semi")
        .groupBy("cid")
        .agg(F.min("sid").alias("best_sid"))
    )
    courses = t.courses.join(t.teachers, "tid", "left").select("cid", "cname", "tname")
    return (
        courses.join(per, "cid", "left")
        .join(best, "cid", "left")
        .select(
            "cid",
            "cname",
            "tname",
            F.coalesce("students", F.lit(0)).alias("students"),
            "avg_score",
            "pass_rate",
            "best_sid",
        )
    )


COURSE_REPORT_SQL = """
WITH per AS (
  SELECT cid, count(DISTINCT sid) AS students, avg(score) AS avg_score,
    CASE WHEN count(score) = 0 THEN NULL ELSE (count(*) FILTER (WHERE score >= 60)) / count(score) END AS pass_rate,
    arg_min(sid, (-score, sid)) FILTER (WHERE score IS NOT NULL) AS best_sid
  FROM scores GROUP BY cid)
SELECT c.cid, c.cname, te.tname, coalesce(per.students, 0) AS students, per.avg_score, per.pass_rate, per.best_sid
FROM courses c LEFT JOIN teachers te ON te.tid = c.tid LEFT JOIN per ON per.cid = c.cid
"""


def teacher_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per teacher: courses taught, distinct students with a score row in them,
    and the mean of those courses' non-null scores.

    Scores are reduced to one row per (course, student) and per course
    before they meet the small course list, so the join carries no score rows.
    """
    t = Tables(spark, folder)
    per_course = t.scores.groupBy("cid").agg(
        F.sum("score").alias("_sum"), F.count("score").alias("_n")
    )
    enrolled = t.scores.select("cid", "sid").distinct()
    courses = t.courses.filter(F.col("tid").isNotNull()).select("cid", "tid")
    students = join_small(enrolled, courses, "cid").groupBy("tid").agg(
        F.count_distinct("sid").alias("students")
    )
    sums = join_small(per_course, courses, "cid").groupBy("tid").agg(
        F.try_divide(F.sum("_sum"), F.sum("_n")).alias("avg_score")
    )
    taught = courses.groupBy("tid").agg(F.count(F.lit(1)).alias("courses"))
    return (
        t.teachers.join(taught, "tid", "left")
        .join(students, "tid", "left")
        .join(sums, "tid", "left")
        .select(
            "tid",
            "tname",
            F.coalesce("courses", F.lit(0)).alias("courses"),
            F.coalesce("students", F.lit(0)).alias("students"),
            "avg_score",
        )
    )


TEACHER_LOAD_SQL = """
SELECT te.tid, te.tname,
  (SELECT count(*) FROM courses c WHERE c.tid = te.tid) AS courses,
  (SELECT count(DISTINCT s.sid) FROM scores s JOIN courses c ON c.cid = s.cid WHERE c.tid = te.tid) AS students,
  (SELECT avg(s.score) FROM scores s JOIN courses c ON c.cid = s.cid WHERE c.tid = te.tid) AS avg_score
FROM teachers te
"""


# ---------------------------------------------------------------- courses side by side


def failing_by_course(spark: SparkSession, folder: str, passing: float = 60) -> DataFrame:
    """Every listed course with its failing scores; a course without any has one row of nulls.

    Spark cannot broadcast the side that an outer join keeps.  So the scores meet the
    courses in an inner join, which needs no shuffle while the course list is small, and
    the courses that nobody failed are added.
    """
    t = Tables(spark, folder)
    courses = t.courses.select("cid", "cname")
    failing = t.scores.filter(F.col("score") < passing).select("cid", "sid", "score")
    failed = join_small(failing, courses, "cid").select("cid", "cname", "sid", "score")
    others = courses.join(failing.select("cid").distinct(), "cid", "left_anti")
    nothing = [F.lit(None).cast("string").alias("sid"), F.lit(None).cast("double").alias("score")]
    return failed.unionByName(others.select("cid", "cname", *nothing))


FAILING_BY_COURSE_SQL = """
SELECT c.cid, c.cname, s.sid, s.score
FROM scores s RIGHT JOIN courses c ON c.cid = s.cid AND s.score < 60
"""


def course_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """For every two courses with a common student: how many they share, the mean gap
    between the two marks, and their correlation.

    A student's mark is their highest score in the course.  Pairs are made from each
    student's own list of marks, which the number of courses bounds, so no popular course
    is joined with itself.  The figures are merged from partial ones of every task.
    """
    marks = Tables(spark, folder).scores.filter(F.col("score").isNotNull()).groupBy("sid", "cid").agg(F.max("score").alias("mark"))
    lists = marks.groupBy("sid").agg(F.array_sort(F.collect_list(F.struct("cid", "mark"))).alias("marks"))

    def later(first, place):
        rest = F.slice(F.col("marks"), place + 2, F.size("marks"))
        return F.transform(rest, lambda second: F.struct(first.alias("a"), second.alias("b")))

    pairs = lists.select(F.explode(F.flatten(F.transform("marks", later))).alias("pair"))
    a, b = F.col("pair.a.mark"), F.col("pair.b.mark")
    varied = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return pairs.groupBy(F.col("pair.a.cid").alias("cid_a"), F.col("pair.b.cid").alias("cid_b")).agg(
        F.count("*").alias("students"),
        F.avg(a - b).alias("mean_gap"),
        F.when(varied, F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))).alias("correlation"),
    )


COURSE_PAIRS_SQL = """
WITH m AS (SELECT sid, cid, max(score) AS mark FROM scores WHERE score IS NOT NULL GROUP BY sid, cid)
SELECT a.cid AS cid_a, b.cid AS cid_b, count(*) AS students, avg(a.mark - b.mark) AS mean_gap,
  CASE WHEN min(a.mark) < max(a.mark) AND min(b.mark) < max(b.mark) THEN corr(a.mark, b.mark) END AS correlation
FROM m a JOIN m b ON a.sid = b.sid AND a.cid < b.cid GROUP BY a.cid, b.cid
"""
