"""Order register, cohorts, headerless price list, price model, next words, course pairs.

All rows that a test builds itself are made up.
"""

from __future__ import annotations

import re
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.operators.text import next_words
from tessera.plans import gem_prices, gems, orders, school, words
from tessera.session import fresh_folder
from tessera.sources import orders as order_sources
from tessera.sources.gems import RAW_COLUMNS, read_gem_csv, write_gem_csv
from tessera.sources.text import read_lines, write_lines

from compare import assert_rows, assert_same, duck, spark_rows

CASES = [
    (orders.order_register, orders.ORDER_REGISTER_SQL),
    (orders.buyer_cohorts, orders.BUYER_COHORTS_SQL),
    (gems.headerless_load, gems.HEADERLESS_LOAD_SQL),
    (school.failing_by_course, school.FAILING_BY_COURSE_SQL),
    (school.course_pairs, school.COURSE_PAIRS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder, odd_folder, fn, sql, which):
    path = folder if which == "sf0.01" else odd_folder
    assert_same(fn(spark, path), duck(path), sql)


def test_conflicting_orders_go_whole_to_the_quarantine(spark):
    columns = "order_id string, play_uid string, god_uid string, price double, num int, order_amount double, order_status int, create_time string"
    rows = [
        ("a", "p", "g", 1.0, 1, 1.0, 5, "t"), ("a", None, "g", None, 1, 1.0, 0, "t"), ("a", "p", "g", 1.0, 1, 1.0, None, None),
        ("b", "p", "g", 1.0, 1, 1.0, 5, "t"), ("b", "p", "g", 1.0, 1, 1.0, 5, "t"), ("b", "p", "g", 2.0, 1, 1.0, 5, "t"),
        ("c", None, "g", None, None, None, None, None),
    ]
    out = fresh_folder(spark, "register")
    log = spark.createDataFrame(rows, columns).repartition(3)
    register, quarantine = order_sources.write_order_register(spark, log, out + "/orders", out + "/quarantine")
    assert_rows(spark_rows(register), [("a", "p", "g", 1.0, 1, 1.0, "t", (0, 5), 3), ("c", None, "g", None, None, None, None, (), 1)])
    assert_rows(spark_rows(quarantine), [r for r in rows if r[0] == "b"])
    out = fresh_folder(spark, "register")
    register, quarantine = order_sources.write_order_register(spark, log.limit(0), out + "/orders", out + "/quarantine")
    assert register.count() == quarantine.count() == 0


def test_price_list_survives_csv_without_header(spark):
    odd = ["", None, " a ", '"', '""x"', "\\", '\\"', "a,b", "a\nb", "a\r\nb", "a\rb", "\t", "#", ",", "é😀", "\\N", "null"]
    rows = [(i, "1.5", text, text, text, "x", None, " 7 ", "1,0", "-1e2", "") for i, text in enumerate(odd)]
    df = spark.createDataFrame(rows, "gem_id long, " + ", ".join(f"{c} string" for c in RAW_COLUMNS[1:])).repartition(2)
    path = fresh_folder(spark, "gems.csv")
    write_gem_csv(df, path, header=False)
    got = gems.with_measures(read_gem_csv(spark, path, header=False)).orderBy("gem_id").collect()
    assert [(r.gem_id, r.cut, r.color, r.clarity) for r in got] == [(i, t, t, t) for i, t in enumerate(odd)]
    assert {tuple(r)[1:2] + tuple(r)[5:] for r in got} == {(1.5, None, None, 7.0, None, -100.0, None)}


def test_price_model_is_close_and_blind_to_held_back_prices(spark, folder):
    rows = gem_prices.appraise_held_back(spark, folder).collect()
    errors = [abs(r.predicted - r.price) / r.price for r in rows]
    assert len(rows) > 1000 and statistics.median(errors) < 0.2
    stones = gem_prices.priced(gems.raw(spark, folder))
    assert stones.filter("held_back").count() == len(rows)
    changed = fresh_folder(spark, "gems")
    held = stones.filter("held_back").select("gem_id", F.lit("9").alias("other"))
    list_ = gems.raw(spark, folder).join(held, "gem_id", "left")
    list_.withColumn("price", F.coalesce("other", "price")).drop("other").write.parquet(f"{changed}/gems.parquet")
    again = {r.gem_id: r for r in gem_prices.appraise_held_back(spark, changed).collect()}
    for r in rows:
        assert again[r.gem_id].price == 9 and again[r.gem_id].predicted == pytest.approx(r.predicted, rel=1e-6)
    assert spark.range(1).select(gem_prices.fit(stones.limit(0))).first()[0] == 1.0


def brute_next_words(lines):
    follow = defaultdict(Counter)
    for line in lines:
        found = re.split(r"[\t-\r \x85\xa0  -     　]+", line)
        found = [w for w in found if w]
        for a, b in zip(found, found[1:]):
            follow[a][b] += 1
    return [(w, *min(((b, n) for b, n in c.items()), key=lambda x: (-x[1], x[0])), sum(c.values())) for w, c in follow.items()]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_next_words_of_text_files(spark, folder, odd_folder, which):
    path = folder if which == "sf0.01" else odd_folder
    lines = [r[0] for r in duck(path).execute("SELECT line FROM text_lines WHERE line IS NOT NULL").fetchall()]
    want = brute_next_words([part for line in lines for part in re.split("\r\n|\r|\n", line)])
    assert_rows(spark_rows(words.most_frequent_next_words(spark, path)), want)


def test_next_words_stop_at_line_ends(spark):
    values = ["a b\na c", "a c\r\nx", "b\ra", None, "", "  ", "a", "B b B é　é"]
    path = fresh_folder(spark, "lines")
    write_lines(spark.createDataFrame([(v,) for v in values], "line string"), "line", path)
    got = spark_rows(next_words(read_lines(spark, path), "line"))
    assert_rows(got, [("a", "c", 2, 3), ("B", "b", 1, 2), ("b", "B", 1, 1), ("é", "é", 1, 1)])


def test_best_scores_of_unknown_students_hide_the_course(spark):
    folder = fresh_folder(spark, "school")
    tables = {
        "students": ([("1", "Ann")], "sid string, sname string"),
        "courses": ([("a", "A", "t"), ("b", "B", "t")], "cid string, cname string, tid string"),
        "teachers": ([("t", "Lee")], "tid string, tname string"),
        "scores": ([("9", "a", 100.0), ("1", "a", 90.0), ("1", "b", 80.0), ("9", "b", 80.0)], "sid string, cid string, score double"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    assert spark_rows(school.best_for_teacher(spark, folder, "Lee")) == [("b", "1", "Ann", 80.0, 1)]
    assert len(school.single_best_for_teacher(spark, folder, "Lee").collect()) == 2
