"""Operators on small rows built here, checked against plain Python versions."""

from __future__ import annotations

import datetime as dt
import random
import time
from collections import Counter

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.sql import register_sql_functions
from tessera.operators import nested as N
from tessera.operators import ranking
from tessera.operators.aggregates import discrete_quantiles, fold_as_combined, ordered_fold
from tessera.operators.dates import anniversary_in, calendar_window, exact_age, parse_ymd
from tessera.operators.membership import compare_with_anchor, covering, missing_some
from tessera.operators.ranking import global_rank, ordered_slices, ranks_within, top_k
from tessera.operators.text import split_spaces, split_whitespace, word_count


def _values(rows, n_keys=3, seed=1):
    rng = random.Random(seed)
    out = []
    for i in range(rows):
        v = rng.choice([None, 1.0, 2.0, 2.0, 3.5, float(rng.randint(0, 40))])
        out.append((f"k{rng.randint(0, n_keys - 1)}", f"id{i:04d}", v))
    return out


def test_global_rank_matches_plain_window(spark):
    rows = _values(400)
    df = spark.createDataFrame(rows, "g string, id string, v double").repartition(5)
    got = global_rank(df, "v", tiebreak=["id"]).select("id", "rank", "dense_rank", "row_number")
    order = [F.col("v").desc_nulls_last()]
    want = df.select(
        "id",
        F.rank().over(Window.orderBy(*order)).alias("rank"),
        F.dense_rank().over(Window.orderBy(*order)).alias("dense_rank"),
        F.row_number().over(Window.orderBy(*order, F.col("id"))).alias("row_number"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_global_rank_ascending_and_single_value(spark):
    df = spark.createDataFrame([("a", 5.0), ("b", 5.0), ("c", None)], "id string, v double")
    got = {r.id: (r.rank, r.row_number) for r in global_rank(df, "v", ["id"], descending=False, kinds=["rank", "row_number"]).collect()}
    assert got == {"a": (1, 1), "b": (1, 2), "c": (3, 3)}


def test_ranks_within_matches_plain_window(spark):
    rows = _values(500, n_keys=4, seed=3)
    df = spark.createDataFrame(rows, "g string, id string, v double").repartition(3)
    got = ranks_within(df, ["g"], "v", ["id"]).select("id", "rank1", "rank2", "rank3")
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    want = df.select(
        "id",
        F.rank().over(w).alias("rank1"),
        F.dense_rank().over(w).alias("rank2"),
        F.row_number().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last(), "id")).alias("rank3"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([("c", 1, 9.0), ("c", 2, 8.0), ("c", 3, 8.0), ("c", 4, 7.0)], "g string, id int, v double")
    assert sorted(r.id for r in top_k(df, ["g"], "v", 2).collect()) == [1, 2, 3]


def test_discrete_quantiles_against_python(spark):
    rng = random.Random(5)
    rows = [(rng.choice("ab"), rng.choice([None, 0.2, 1.0, 5.0, 5.0, 20.0, 88.0, 3.33])) for _ in range(300)]
    rows.append(("c", 7.0))
    df = spark.createDataFrame(rows, "g string, p double")
    got = {r.g: (r.q50, r.q80) for r in discrete_quantiles(df, ["g"], "p", {"q50": 0.5, "q80": 0.8}).collect()}
    for g in "abc":
        vals = sorted(p for k, p in rows if k == g and p is not None)
        n = len(vals)
        # smallest v with at least q*n values <= v
        want = tuple(next(v for v in vals if sum(x <= v for x in vals) * 10 >= q * n) for q in (5, 8))
        assert got[g] == want


def test_ordered_fold_across_chunks(spark):
    rows = [("g1", i, c) for i, c in enumerate("abcdefg")] + [("g2", 100, "z"), ("g1", 50, None)]
    df = spark.createDataFrame(rows, "k string, o long, v string").repartition(4)
    got = {r.k: r.folded for r in ordered_fold(df, ["k"], "v", "o", chunk=2).collect()}
    assert got == {"g1": "a_b*_c*_d*_e*_f*_g*", "g2": "z"}


def test_fold_as_combined_keeps_every_value(spark):
    rows = [("g", i, c) for i, c in enumerate("abcdefgh")]
    df = spark.createDataFrame(rows, "k string, o long, v string").repartition(3)
    folded = fold_as_combined(df, ["k"], "v").collect()[0].folded
    assert Counter(c for c in folded if c.isalpha()) == Counter("abcdefgh")


def test_bag_operators_against_counter(spark):
    rng = random.Random(9)
    cases = []
    for _ in range(60):
        left = [rng.choice(["a", "b", "c", None]) for _ in range(rng.randint(0, 8))]
        right = [rng.choice(["a", "b", "c"]) for _ in range(rng.randint(0, 6))]
        cases.append(Row(l=left, r=right))
    df = spark.createDataFrame(cases, "l array<string>, r array<string>")
    got = df.select("l", "r", N.bag_intersect(F.col("l"), F.col("r")).alias("i"), N.bag_difference(F.col("l"), F.col("r")).alias("d")).collect()
    for row in got:
        rc, seen, inter, diff = Counter(row.r), Counter(), [], []
        for x in row.l:
            seen[x] += 1
            if x is not None and rc[x] >= seen[x]:
                inter.append(x)
            if x is None or rc[x] < seen[x]:
                diff.append(x)
        assert row.i == inter and row.d == diff


def test_bag_operators_on_long_arrays(spark):
    rng = random.Random(4)
    left = [rng.choice([None, "hot", "hot", str(rng.randint(0, 60_000))]) for _ in range(100_000)]
    right = [rng.choice(["hot", str(rng.randint(0, 60_000))]) for _ in range(100_000)]
    df = spark.createDataFrame([Row(l=left, r=right), Row(l=None, r=right[:3]), Row(l=left[:3], r=None)], "l array<string>, r array<string>")
    register_sql_functions(spark)
    started = time.monotonic()
    got = df.select(
        N.bag_intersect(F.col("l"), F.col("r")).alias("i"),
        N.bag_difference(F.col("l"), F.col("r")).alias("d"),
        F.expr("bag_intersect(l, r)").alias("s"),
    ).collect()
    assert time.monotonic() - started < 60
    budget, inter, diff = Counter(right), [], []
    for x in left:
        if x is not None and budget[x] > 0:
            budget[x] -= 1
            inter.append(x)
        else:
            diff.append(x)
    assert [tuple(r) for r in got] == [(inter, diff, inter), (None, None, None), ([], left[:3], [])]


def test_array_edits_and_search(spark):
    df = spark.createDataFrame([Row(a=[50.0, None, 60.0, 70.0, 60.0]), Row(a=[1.0])], "a array<double>")
    a = F.col("a")
    got = df.select(
        N.insert_at(a, 2, -1.0).alias("ins"),
        N.remove_first(a, 60.0).alias("rm"),
        N.update_at(a, 1, 0.0).alias("upd"),
        N.delete_at(a, 0).alias("del"),
        N.index_of(a, 60.0).alias("pos"),
        N.drop_while(a, lambda x: x < 60).alias("dw"),
        N.drop_right(a, 2).alias("dr"),
        N.half_open(a, 1, 4).alias("mid"),
    ).collect()
    assert got[0].ins == [50.0, None, -1.0, 60.0, 70.0, 60.0]
    assert got[0].rm == [50.0, None, 70.0, 60.0]
    assert got[0].upd == [50.0, 0.0, 60.0, 70.0, 60.0]
    assert got[0].dw == [None, 60.0, 70.0, 60.0]
    assert got[0].pos == 2 and got[0].dr == [50.0, None, 60.0] and got[0].mid == [None, 60.0, 70.0]
    assert got[1].ins == [1.0, None, -1.0] and got[1].upd == [1.0] and got[1]["del"] == []
    assert got[1].pos == -1 and got[1].dw == [] and got[1].dr == []


def test_map_edits(spark):
    df = spark.createDataFrame([Row(m={"0": 3, "1": 2, "7": 5})], "m map<string,bigint>")
    m = F.col("m")
    out = df.select(F.map_concat(N.map_with(N.map_without(m, "1"), "7", 0), F.create_map(F.lit("total"), N.map_total(m))).alias("e")).collect()[0].e
    assert out == {"0": 3, "7": 0, "total": 10}


def test_split_spaces_follows_jvm_split(spark):
    def jvm_split(s):
        if s == "":
            return [""]
        parts = s.split(" ")
        while parts and parts[-1] == "":
            parts.pop()
        return parts

    lines = ["", " ", "   ", "a  b ", " a", "a\tb c", "x　y", "  lead", "trail  ", None]
    df = spark.createDataFrame([(x,) for x in lines], "l string")
    got = [r.w for r in df.select(split_spaces(F.col("l")).alias("w")).collect()]
    assert got == [None if x is None else jvm_split(x) for x in lines]


def test_split_whitespace(spark):
    lines = ["a　b\tc  d ", " ", "", " x y\n"]
    df = spark.createDataFrame([(x,) for x in lines], "l string")
    got = [r.w for r in df.select(split_whitespace(F.col("l")).alias("w")).collect()]
    assert got == [["a", "b", "c", "d"], [], [], ["x", "y"]]


def test_word_count_orders_by_code_point(spark):
    df = spark.createDataFrame([("b a a",), ("Z é a",)], "l string")
    got = [tuple(r) for r in word_count(df, "l").collect()]
    assert got == [("Z", 1), ("a", 3), ("b", 1), ("é", 1)]


def test_dates(spark):
    rows = [("2000-02-29",), (" 2003-1-5 ",), ("2003/01/05",), ("2003-02-30",), ("",), (None,), ("1999-12-31",), ("2001-01-01",)]
    df = spark.createDataFrame(rows, "s string").select("s", parse_ymd(F.col("s")).alias("b"))
    parsed = [r.b for r in df.collect()]
    assert parsed == [dt.date(2000, 2, 29), dt.date(2003, 1, 5), None, None, None, None, dt.date(1999, 12, 31), dt.date(2001, 1, 1)]
    ages = [r.a for r in df.select(exact_age(F.col("b"), "2023-02-28").alias("a")).collect()]
    assert ages[0] == 22
    assert [r.a for r in df.select(exact_age(F.col("b"), "2023-03-01").alias("a")).collect()][0] == 23
    start, end = calendar_window("2026-12-25", "next_week")
    hits = [r.h for r in df.select(anniversary_in(F.col("b"), start, end).alias("h")).collect()]
    assert hits == [False, False, False, False, False, False, True, True]
    s2, e2 = calendar_window("2027-01-10", "next_month")  # February of a non-leap year
    assert [r.h for r in df.select(anniversary_in(F.col("b"), s2, e2).alias("h")).collect()][0] is True


def test_membership_modes(spark):
    pairs = [("A", 1), ("A", 2), ("B", 1), ("B", 2), ("B", 3), ("C", 1), ("C", 2), ("D", 3), ("E", 2), ("E", 1), ("E", 1)]
    df = spark.createDataFrame(pairs, "e string, i int")

    def run(mode, anchor="A"):
        return sorted(map(tuple, compare_with_anchor(df, "e", "i", anchor, mode).collect()))

    assert run("overlap") == [("B", 2), ("C", 2), ("E", 2)]
    assert run("superset") == [("B", 3), ("C", 2), ("E", 2)]
    assert run("equal") == [("C", 2), ("E", 2)]
    assert run("superset", anchor="nobody") == []
    assert sorted(map(tuple, covering(df, "e", "i").collect())) == [("B", 3)]


@pytest.fixture
def small_slices(spark, monkeypatch):
    """Small tables are cut into slices too, as large ones are."""
    monkeypatch.setattr(ranking, "ONE_TASK_ROWS", 0)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)


def test_no_slice_holds_a_whole_tie(spark, small_slices):
    rows = [(f"id{i:05d}", 50.0 if i % 10 else float(i)) for i in range(10_000)]
    df = spark.createDataFrame(rows, "id string, v double").repartition(6)
    sizes = [r["count"] for r in ordered_slices(df, [], "v", ["id"]).groupBy("_slice").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2_500
    got = {r.id: tuple(r)[2:] for r in global_rank(df, "v", ["id"]).collect()}
    order = F.col("v").desc_nulls_last()
    want = df.select("id", F.rank().over(Window.orderBy(order)), F.dense_rank().over(Window.orderBy(order)), F.row_number().over(Window.orderBy(order, "id")))
    assert got == {r.id: tuple(r)[1:] for r in want.collect()}
    # Without a tiebreak, rows that tie are still dealt over several slices.
    sizes = [r["count"] for r in ordered_slices(df, [], "v", []).groupBy("_slice").count().collect()]
    assert max(sizes) < 2_500


def test_top_k_with_missing_values_and_groups(spark):
    rows = [("a", 1, None), ("a", 2, 5.0), (None, 3, 1.0), (None, 4, 1.0), (None, 5, 0.5), ("b", 6, None)]
    df = spark.createDataFrame(rows, "g string, id int, v double")
    assert sorted((r.id, r.rank1) for r in top_k(df, ["g"], "v", 2).collect()) == [(1, 2), (2, 1), (3, 1), (4, 1), (6, 1)]


def test_global_rank_with_a_heavy_value(spark, small_slices):
    # A third of the rows share one value, and a few share another.
    rng = random.Random(11)
    rows = [(f"id{i:05d}", 50.0 if i % 3 == 0 else (7.0 if i % 17 == 0 else float(rng.randint(0, 99)))) for i in range(3000)]
    rows += [("nul1", None), ("nul2", None)]
    df = spark.createDataFrame(rows, "id string, v double").repartition(6)
    for descending in (True, False):
        got = global_rank(df, "v", tiebreak=["id"], descending=descending)
        order = [F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last()]
        want = df.select(
            "id",
            "v",
            F.rank().over(Window.orderBy(*order)).alias("rank"),
            F.dense_rank().over(Window.orderBy(*order)).alias("dense_rank"),
            F.row_number().over(Window.orderBy(*order, F.col("id"))).alias("row_number"),
        )
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_ranks_within_splits_hot_ties(spark, small_slices):
    # One (group, value) tie holds a third of the rows.
    rng = random.Random(13)
    rows = [("g1" if i % 2 else "g2", f"id{i:05d}", 60.0 if i % 3 == 0 else float(rng.randint(0, 5))) for i in range(2400)]
    rows += [("g1", "idnull", None), (None, "nogroup", 60.0)]
    df = spark.createDataFrame(rows, "g string, id string, v double").repartition(4)
    got = ranks_within(df, ["g"], "v", ["id"]).select("id", "rank1", "rank2", "rank3")
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    want = df.select(
        "id",
        F.rank().over(w).alias("rank1"),
        F.dense_rank().over(w).alias("rank2"),
        F.row_number().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last(), "id")).alias("rank3"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_join_small_both_ways(spark):
    from tessera.session import at_most, join_small

    big = spark.createDataFrame([(i % 7, i) for i in range(200)], "k int, v int")
    small = spark.createDataFrame([(k, f"n{k}") for k in range(5)], "k int, name string")
    assert at_most(small, 5) and not at_most(small, 4)
    want = sorted(map(tuple, big.join(small, "k").collect()))
    hinted = join_small(big, small, "k", max_rows=10)
    assert "BroadcastHashJoin" in hinted._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, hinted.collect())) == want
    # Beyond the bound no hint is given; the planner chooses, and the rows are the same.
    plain = join_small(big, small, "k", max_rows=2)
    assert sorted(map(tuple, plain.collect())) == want


def test_order_time_layouts(spark):
    from tessera.sources.orders import order_time

    rows = [
        ("2026-03-01 00:12:05.0", dt.datetime(2026, 3, 1, 0, 12, 5)),
        ("2026-03-01 00:12:05", dt.datetime(2026, 3, 1, 0, 12, 5)),
        ("2026-03-01 00:12:05.25", dt.datetime(2026, 3, 1, 0, 12, 5, 250000)),
        ("2026/03/01 23:59:59", dt.datetime(2026, 3, 1, 23, 59, 59)),
        ("2026-03-01T08:00:00Z", dt.datetime(2026, 3, 1, 8, 0, 0)),
        ("0000-00-00 00:00:00", None),
        ("2026-02-30 10:00:00", None),
        ("2026-03-01", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "t string")
    got = [r.ts for r in df.select(order_time(F.col("t")).alias("ts")).collect()]
    assert got == [r[1] for r in rows]


def test_division_ignores_items_outside_the_universe(spark):
    pairs = [("A", 1), ("A", 2), ("B", 1), ("B", 9), ("C", 1)]
    df = spark.createDataFrame(pairs, "e string, i int")
    universe = spark.createDataFrame([(1,), (2,)], "i int")
    # B has two items, but 9 is outside the universe and does not replace 2.
    assert sorted(map(tuple, covering(df, "e", "i", universe).collect())) == [("A", 2)]
    assert sorted(map(tuple, missing_some(df, "e", "i", universe).collect())) == [("B", 2), ("C", 1)]


def test_global_rank_with_many_nulls(spark, small_slices):
    rows = [(f"id{i:04d}", None if i % 3 == 0 else float(i % 11)) for i in range(900)]
    df = spark.createDataFrame(rows, "id string, v double").repartition(5)
    got = global_rank(df, "v", tiebreak=["id"])
    order = [F.col("v").desc_nulls_last()]
    want = df.select(
        "id",
        "v",
        F.rank().over(Window.orderBy(*order)).alias("rank"),
        F.dense_rank().over(Window.orderBy(*order)).alias("dense_rank"),
        F.row_number().over(Window.orderBy(*order, F.col("id"))).alias("row_number"),
    )
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
