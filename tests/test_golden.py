"""Answers worked out by hand on a small exam register that is made up here.

Five students with the ids 11-15 and four courses; teacher n teaches course n.
Students 13 and 15 share a name, and some scores are tied within a course.
"""

from __future__ import annotations

import pytest

from tessera.plans import school as S

# Score rows: student, course, score.
SCORES = [
    ("11", "01", 90.0), ("11", "02", 85.0), ("11", "03", 60.0),
    ("12", "01", 55.0), ("12", "02", 72.0), ("12", "04", 40.0),
    ("13", "02", 50.0),
    ("14", "01", 77.0), ("14", "02", 77.0), ("14", "03", 88.0), ("14", "04", 95.0),
    ("15", "01", 40.0), ("15", "03", 60.0), ("15", "04", 95.0),
]
STUDENTS = [
    ("11", "林一", "2001-02-03", "男"), ("12", "何二", "2002-03-04", "男"), ("13", "白三", "2003-04-05", "女"),
    ("14", "高四", "2004-05-06", "女"), ("15", "白三", "2005-06-07", "女"),
]
COURSES = ["01", "02", "03", "04"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("register")
    tables = {
        "students": (STUDENTS, "sid string, sname string, sage string, ssex string"),
        "courses": ([(c, "Maths" if c == "02" else f"Course {c}", c) for c in COURSES], "cid string, cname string, tid string"),
        "teachers": ([(t, f"Teacher {t}") for t in COURSES], "tid string, tname string"),
        "scores": (SCORES, "sid string, cid string, score double"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def sids(df):
    return sorted(r.sid for r in df.collect())


def test_comparisons_and_averages(spark, folder):
    assert [(r.sid, r.score, r.score2) for r in S.higher_in_first_course(spark, folder).collect()] == [("11", 90.0, 85.0)]
    assert sids(S.took_both_courses(spark, folder)) == ["11", "12", "14"]
    got = {r.sid: r.avg_score for r in S.average_at_least(spark, folder).collect()}
    assert got == pytest.approx({"11": 235 / 3, "14": 84.25, "15": 65.0}, abs=0.01)
    totals = {r.sid: (r.nums, r.score_sum) for r in S.student_totals(spark, folder).collect()}
    assert totals == {"11": (3, 235), "12": (3, 167), "13": (1, 50), "14": (4, 337), "15": (3, 195)}


def test_course_sets(spark, folder):
    assert sids(S.missing_courses(spark, folder)) == ["11", "12", "13", "15"]
    overlap = {r.sid: r.nums for r in S.shares_a_course(spark, folder, anchor="11").collect()}
    assert overlap == {"12": 2, "13": 1, "14": 3, "15": 2}
    assert sids(S.covers_anchor_courses(spark, folder, anchor="11")) == ["14"]
    assert sids(S.same_courses_as_anchor(spark, folder, anchor="11")) == []
    assert sids(S.all_courses(spark, folder)) == ["14"]
    overlap_t1 = {r.sid: r.nums for r in S.teacher_overlap(spark, folder, tname="Teacher 01").collect()}
    assert overlap_t1 == {"11": 1, "12": 1, "13": 0, "14": 1, "15": 1}
    assert sids(S.none_of_teacher(spark, folder, tname="Teacher 01")) == ["13"]


def test_failures_and_orderings(spark, folder):
    assert sids(S.repeated_failures(spark, folder)) == ["12", "15"]
    assert S.low_in_course(spark, folder).count() == 6
    assert S.low_in_course_rows(spark, folder).count() == 2
    assert [r.sid for r in S.average_ranking(spark, folder).collect()] == ["14", "11", "15", "12", "13"]
    shares = {r.cid: r.pass_rate for r in S.grade_bands(spark, folder).collect()}
    assert shares == pytest.approx({"01": 2 / 4, "02": 3 / 4, "03": 1.0, "04": 2 / 3})
    assert S.failing_scores(spark, folder).count() == 4
    assert sids(S.above_in_course(spark, folder)) == ["11", "12", "14"]
    got = [(r.sid, r.score) for r in S.failed_named_course(spark, folder, cname="Maths").collect()]
    assert got == [("13", 50.0)]
    high = sorted((r.sid, r.score) for r in S.high_scores(spark, folder).collect())
    assert high == [
        ("11", 85.0), ("11", 90.0), ("12", 72.0), ("14", 77.0), ("14", 77.0), ("14", 88.0), ("14", 95.0), ("15", 95.0)
    ]


def test_ranks(spark, folder):
    c04 = sorted((r.rank1, r.rank2) for r in S.rank_in_course(spark, folder).collect() if r.cid == "04")
    assert c04 == [(1, 1), (1, 1), (3, 2)]
    order = sorted(S.rank_totals(spark, folder).collect(), key=lambda r: r.rank3)
    assert [r.sid for r in order] == ["14", "11", "15", "12", "13"]
    assert S.top_three(spark, folder).count() == 12
    assert S.top_two(spark, folder).count() == 9
    assert S.bottom_two(spark, folder).count() == 9
    ordered = sorted(S.course_averages(spark, folder).collect(), key=lambda r: r.rank1)
    assert [r.cid for r in ordered] == ["04", "02", "03", "01"]
    best = [(r.cid, r.sid, r.score) for r in S.best_for_teacher(spark, folder, tname="Teacher 01").collect()]
    assert best == [("01", "11", 90.0)]
    assert S.tied_scores(spark, folder).count() == 4


def test_counts(spark, folder):
    sizes = {r.cid: r.nums for r in S.enrollment(spark, folder).collect()}
    assert sizes == {"01": 4, "02": 4, "03": 3, "04": 3}
    assert sorted(r.cid for r in S.popular_courses(spark, folder, minimum=4).collect()) == ["01", "02"]
    assert sids(S.min_scores(spark, folder)) == ["11", "12", "14", "15"]
    assert sids(S.min_courses(spark, folder)) == ["11", "12", "14", "15"]
    assert {r.ssex: r.nums for r in S.count_by_sex(spark, folder).collect()} == {"男": 2, "女": 3}
    assert [(r.sname, r.nums) for r in S.duplicate_names(spark, folder).collect()] == [("白三", 2)]
    assert S.all_enrollments(spark, folder).count() == 14
