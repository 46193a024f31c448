"""Per-student score arrays and the array operators applied to them.

``score_lists`` packs each student's rows into two parallel arrays,
ordered by course and then score (nulls first): ``cid_list`` and
``score_list``.  A student's array is bounded by the number of courses
times the few repeats a pair can have, so one ``collect_list`` per
student is safe; it is combined map-side like any aggregate.  Every other
report here is a projection of those arrays with native higher-order
functions, so none needs a Python worker.  Indexes start at 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import double_text
from tessera.operators import nested as N
from tessera.sources.tables import Tables

ANCHOR_SID = "0000000002"


def score_lists(scores: DataFrame) -> DataFrame:
    """``sid, cid_list, score_list`` for every sid in ``scores``."""
    pairs = F.sort_array(F.collect_list(F.struct("cid", "score")))
    return scores.groupBy("sid").agg(pairs.alias("_pairs")).select(
        "sid",
        F.transform("_pairs", lambda p: p["cid"]).alias("cid_list"),
        F.transform("_pairs", lambda p: p["score"]).alias("score_list"),
        "_pairs",
    )


def _lists(spark: SparkSession, folder: str) -> DataFrame:
    return score_lists(Tables(spark, folder).scores)


def score_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Per student in the scores: parallel course and score arrays ordered by course, then score (nulls first)."""
    return _lists(spark, folder).select("sid", "cid_list", "score_list")


SCORE_ARRAYS_SQL = """
SELECT sid, list(cid ORDER BY cid, score NULLS FIRST) AS cid_list,
       list(score ORDER BY cid, score NULLS FIRST) AS score_list
FROM scores GROUP BY sid
"""


def course_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Per student, the sorted distinct courses with a score row."""
    t = Tables(spark, folder)
    return t.scores.groupBy("sid").agg(F.sort_array(F.collect_set("cid")).alias("courses"))


COURSE_SETS_SQL = "SELECT sid, list(DISTINCT cid ORDER BY cid) AS courses FROM scores GROUP BY sid"


def score_array_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per student: list length, and sum, minimum, maximum and passes (>= 60) of the non-null scores."""
    sl = F.col("score_list")
    present = F.filter(sl, lambda x: x.isNotNull())
    return _lists(spark, folder).select(
        "sid",
        F.size(sl).alias("n"),
        F.when(F.size(present) > 0, F.aggregate(present, F.lit(0.0), lambda a, x: a + x)).alias("total"),
        F.array_min(sl).alias("lo"),
        F.array_max(sl).alias("hi"),
        F.size(F.filter(sl, lambda x: x >= 60)).alias("passed"),
    )


SCORE_ARRAY_STATS_SQL = """
SELECT sid, CAST(count(*) AS INT) AS n, sum(score) AS total, min(score) AS lo, max(score) AS hi,
       CAST(count(*) FILTER (WHERE score >= 60) AS INT) AS passed
FROM scores GROUP BY sid
"""


def score_array_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Per student: append 100, insert -1 at index 2, drop index 0, drop the first 60, set index 1 to 0."""
    sl = F.col("score_list")
    return _lists(spark, folder).select(
        "sid",
        N.append(sl, F.lit(100.0)).alias("appended"),
        N.insert_at(sl, 2, F.lit(-1.0)).alias("inserted"),
        N.delete_at(sl, 0).alias("removed_at"),
        N.remove_first(sl, F.lit(60.0)).alias("removed_value"),
        N.update_at(sl, 1, F.lit(0.0)).alias("updated"),
    )


def score_array_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Per student: indexes [1, 4), all but the first two, all but the last two, and the list after its leading run below 60."""
    sl = F.col("score_list")
    return _lists(spark, folder).select(
        "sid",
        N.half_open(sl, 1, 4).alias("mid"),
        N.drop_left(sl, 2).alias("drop_left"),
        N.drop_right(sl, 2).alias("drop_right"),
        N.drop_while(sl, lambda x: x < 60).alias("drop_low"),
    )


def score_array_search(spark: SparkSession, folder: str) -> DataFrame:
    """Per student: element at index 3, first score of 90 or more, and index of the first 60 (-1 if none)."""
    sl = F.col("score_list")
    return _lists(spark, folder).select(
        "sid",
        N.element_at(sl, 3).alias("at3"),
        N.first_match(sl, lambda x: x >= 90).alias("first_high"),
        N.index_of(sl, F.lit(60.0)).alias("pos60"),
    )


def score_array_dedup_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Per student: first occurrences, ascending and descending sorts, and the reversed list."""
    sl = F.col("score_list")
    return _lists(spark, folder).select(
        "sid",
        N.distinct_first(sl).alias("distinct_first"),
        N.sort_nulls_first(sl).alias("asc"),
        N.sort_desc_nulls_last(sl).alias("desc"),
        F.reverse(sl).alias("reversed"),
    )


def score_array_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Per student: natural logarithm (null unless positive), times 1.5, and squared, element by element."""
    sl = F.col("score_list")
    return _lists(spark, folder).select(
        "sid",
        F.transform(sl, lambda x: F.when(x > 0, F.log(x))).alias("logs"),
        F.transform(sl, lambda x: x * 1.5).alias("scaled"),
        F.transform(sl, lambda x: x * x).alias("squared"),
    )


SCORE_ARRAY_TRANSFORM_SQL = """
SELECT sid,
  list(CASE WHEN score > 0 THEN ln(score) END ORDER BY cid, score NULLS FIRST) AS logs,
  list(score * 1.5 ORDER BY cid, score NULLS FIRST) AS scaled,
  list(score * score ORDER BY cid, score NULLS FIRST) AS squared
FROM scores GROUP BY sid
"""


def score_array_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Per student: scores below 60, and the (course, score) pairs at 90 or more."""
    pairs = F.col("_pairs")
    return _lists(spark, folder).select(
        "sid",
        F.filter("score_list", lambda x: x < 60).alias("failing"),
        F.filter(pairs, lambda p: p["score"] >= 90).alias("high"),
    )


def score_array_to_string(spark: SparkSession, folder: str) -> DataFrame:
    """Per student, the non-null scores joined by ',' as shortest decimal text."""
    sl = F.col("score_list")
    return _lists(spark, folder).select(
        "sid", F.array_join(F.transform(sl, double_text), ",").alias("joined")
    )


def _with_anchor(lists: DataFrame, anchor: str) -> DataFrame:
    """Add ``_anchor``, the anchor's cid_list (empty when the anchor is unknown).

    The list comes from a scalar subquery, evaluated once; it is projected
    into a column because higher-order functions cannot hold a subquery.
    """
    sub = lists.filter(F.col("sid") == F.lit(anchor)).select("cid_list").scalar()
    return lists.withColumn("_anchor", F.coalesce(sub, F.array().cast("array<string>")))


def course_bag_intersect(spark: SparkSession, folder: str, anchor: str = ANCHOR_SID) -> DataFrame:
    """Per student, their course list intersected with the anchor's, as multisets, and its length."""
    lists = _with_anchor(_lists(spark, folder), anchor)
    common = N.bag_intersect(F.col("cid_list"), F.col("_anchor"))
    return lists.select("sid", common.alias("common")).select(
        "sid", "common", F.size("common").alias("shared")
    )


def course_bag_diff(spark: SparkSession, folder: str, anchor: str = ANCHOR_SID) -> DataFrame:
    """Per student, their course list minus the anchor's, as multisets, in their own order."""
    lists = _with_anchor(_lists(spark, folder), anchor)
    return lists.select("sid", N.bag_difference(F.col("cid_list"), F.col("_anchor")).alias("rest"))


__all__ = [
    "score_lists",
    "score_arrays",
    "course_sets",
    "score_array_stats",
    "score_array_edits",
    "score_array_slices",
    "score_array_search",
    "score_array_dedup_sort",
    "score_array_transform",
    "score_array_filter",
    "score_array_to_string",
    "course_bag_intersect",
    "course_bag_diff",
]
