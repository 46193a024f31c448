"""Questions in SQL text, with views and functions that stay with the question."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans import questions as Q

from compare import assert_same, duck


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_default_question(spark, folder, odd_folder, which):
    path = folder if which == "sf0.01" else odd_folder
    assert_same(Q.answer(spark, path), duck(path), Q.ALWAYS_ABOVE_AVERAGE_SQL)


def test_any_question_leaves_no_views(spark, folder):
    before = {t.name for t in spark.catalog.listTables()}
    text = "SELECT c.cname, t.tname FROM Course c, Teacher t WHERE c.tid = t.tid"
    want = "SELECT c.cname, t.tname FROM courses c, teachers t WHERE c.tid = t.tid"
    assert_same(Q.answer(spark, folder, text), duck(folder), want)
    assert {t.name for t in spark.catalog.listTables()} == before


def test_questions_keep_the_callers_settings(spark, folder):
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        assert Q.own_session(spark).conf.get("spark.sql.shuffle.partitions") == "5"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_callers_function_runs_from_sql(spark, folder):
    @F.pandas_udf("double")
    def halved(v):
        return v / 2

    text = "SELECT sid, half(score) AS h FROM Score"
    got = Q.answer(spark, folder, text, {"half": halved})
    assert_same(got, duck(folder), "SELECT sid, score / 2 AS h FROM scores")
    with pytest.raises(Exception, match="half"):
        spark.sql("SELECT half(1.0D)")


def test_clean_names(spark, folder):
    made_up = {
        None: None, "": "", "  Ann\t　Lee ": "Ann Lee", "李伟😀": "李伟", "\U0001f600": "", "Ｊｏ‍": "Jo",
        "O'Neil-É": "O'Neil-É", "a\x00b\x1cc": "abc", "x\x85y": "x y", "½": "12", "a + b": "a b",
    }
    assert {k: Q.clean_name(k) for k in made_up} == made_up
    rows = Q.clean_student_names(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/students.parquet").count()
    assert all(r.clean_name == Q.clean_name(r.sname) for r in rows)
    upper = Q.clean_student_names(spark, folder, "SELECT loud(cname) AS c FROM Course", "loud", str.upper)
    assert {r.c for r in upper.collect()} == {r.cname.upper() for r in spark.read.parquet(f"{folder}/courses.parquet").collect()}
