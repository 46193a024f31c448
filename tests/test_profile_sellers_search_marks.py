"""Column profiles, seller periods and trade, text search and fair marks.

All rows that a test builds itself are made up.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex

from tessera.plans import fair_marks, profile, questions, search, sellers
from tessera.session import fresh_folder

from compare import TABLES, assert_rows, assert_same, duck, spark_rows


@pytest.fixture(params=["sf0.01", "odd"])
def path(request, folder, odd_folder):
    return folder if request.param == "sf0.01" else odd_folder


def brute_profile(con, table):
    rows = con.execute(f"SELECT * FROM {table}").fetchall()
    for i, (name, kind, *_) in enumerate(con.execute(f"DESCRIBE {table}").fetchall()):
        values = [r[i] for r in rows]
        counts = Counter(v for v in values if v is not None)
        blanks = sum(kind == "VARCHAR" and v is not None and not regex.search(r"\P{White_Space}", v) for v in values)
        yield (table, name), (len(values), values.count(None), blanks, len(counts), max(counts.values(), default=0)), counts


def test_profile_of_every_column(spark, path):
    got = {(r.table_name, r.column_name): r for r in profile.table_profile(spark, path).collect()}
    con = duck(path)
    want = [column for table in TABLES for column in brute_profile(con, table)]
    assert set(got) == {key for key, _, _ in want}
    for key, figures, counts in want:
        assert tuple(got[key])[2:7] == figures, key
        if counts:
            value = got[key].top_value
            assert counts[type(next(iter(counts)))(value)] == figures[-1], key


def test_profile_compares_values_exactly(spark):
    numbers = [0.0, -0.0, float("nan"), float("nan"), None]
    texts = ["", " 　\n", "a", "A", None]
    df = spark.createDataFrame(list(zip(numbers, texts)), "`a number` double, text string").repartition(3)
    got = {r[:2]: r[2:] for r in spark_rows(profile.profile({"t": df, "none": df.limit(0)}))}
    assert got["t", "a number"][:5] == (5, 1, 0, 2, 2)
    assert got["t", "text"] == (5, 1, 2, 4, 1, "a")
    assert got["none", "text"] == (0, 0, 0, 0, 0, None)


def test_profile_counts_each_column_alone_and_sorts_nothing(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (None, "b")], "number int, text string")
    counted = profile.profile({"t": df})
    plan = counted._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", plan)
    assert keys and all("," not in key for key in keys)
    assert "Generate" not in plan and not re.search(r"\bSort \[", plan)
    assert sorted(map(tuple, counted.collect())) == [
        ("t", "number", 3, 1, 0, 1, 2, "1"), ("t", "text", 3, 1, 0, 2, 1, "b"),
    ]


def test_stored_days_answer_any_period(spark, path):
    stored = fresh_folder(spark, "days")
    sellers.write_daily_summaries(sellers.orders(spark, path), stored)
    days = spark.read.parquet(stored)
    first, last = dt.date(2026, 3, 10), dt.date(2026, 5, 2)
    rows = duck(path).execute(
        f"SELECT god_uid, CAST({sellers.ORDER_TS_SQL} AS DATE) AS day, order_id, num, price FROM play_orders"
    ).fetchall()
    rows = [r for r in rows if r[1]]
    by_month, by_range = defaultdict(list), defaultdict(list)
    for row in rows:
        by_month[row[0], row[1].replace(day=1)].append(row)
        for start, end in ((first, last), (last, last)):
            if start <= row[1] <= end:
                by_range[row[0], start].append(row)
    for ranges, want in ((None, by_month), ([(first, last), (last, last)], by_range)):
        got = {(r.god_uid, r.first_day): r for r in sellers.period_summary(days, ranges).collect()}
        assert set(got) == set(want)
        for key, group in want.items():
            r, prices = got[key], sorted(p for *_, p in group if p is not None)
            units = [n for *_, n, _ in group if n is not None]
            exact = len({order for _, _, order, _, _ in group})
            assert r.units == (sum(units) if units else None)
            assert abs(r.orders - exact) <= math.ceil(0.15 * exact)
            if prices:
                assert r.avg_price == pytest.approx(sum(prices) / len(prices))
                place, slack = math.ceil(0.8 * len(prices)) - 1, math.ceil(len(prices) / 10_000)
                assert prices[max(place - slack, 0)] <= r.p80_price <= prices[min(place + slack, len(prices) - 1)]
            else:
                assert r.avg_price is None and r.p80_price is None
    with pytest.raises(ValueError):
        sellers.period_summary(days, [])


def test_stored_days_stay_small_and_merge_closely(spark, monkeypatch):
    """A seller's day with few prices takes little room; one with many is thinned."""
    columns = "order_id string, play_uid string, god_uid string, price double, num int, order_amount double, order_status int, create_time string"
    rng = np.random.default_rng(5)
    prices = [50.0 if rng.random() < 0.3 else float(rng.integers(1, 5000)) / 7 for _ in range(6000)]
    rows = [(str(i), "a", "g", p, 1, p, 5, f"2026-01-{1 + i % 3:02} 10:00:00") for i, p in enumerate(prices)]
    log = spark.createDataFrame(rows, columns)
    assert log.count() == 6000
    monkeypatch.setattr(sellers, "PRICE_STEPS", 200)
    stored = fresh_folder(spark, "days")
    sellers.write_daily_summaries(log, stored)
    days = spark.read.parquet(stored)
    assert all(len(r.price_counts) <= 402 for r in days.collect())
    got, want = sellers.period_summary(days).first().p80_price, sorted(prices)
    assert abs(sum(p <= got for p in want) - 4800) <= 6000 / 100 + 1


def test_trade_change_matches_sql(spark, path):
    assert_same(sellers.seller_trade_change(spark, path), duck(path), sellers.TRADE_CHANGE_SQL)


def test_large_tables_are_dealt_over_more_tasks(spark, folder, monkeypatch):
    """A task's share of the rows stays the same when a table grows."""
    asked = []

    def few_rows(spark, rows, per_task=None):
        asked.append(rows)
        return 23

    monkeypatch.setattr(sellers, "partitions_for", few_rows)
    monkeypatch.setattr(search, "partitions_for", few_rows)
    plan = sellers.seller_trade_change(spark, folder)._jdf.queryExecution().toString()
    assert "god_uid" in plan and ", 23)" in plan and asked == [sellers.orders(spark, folder).count()]
    path = fresh_folder(spark, "index")
    search.write_index(spark.range(400).selectExpr("id AS line_id", "concat('w', id) AS line"), path)
    assert len(spark.read.parquet(f"{path}/entries").inputFiles()) > 16
    scores = questions.spread(spark.range(1000), per_task=50)
    assert scores.rdd.getNumPartitions() == 20 and scores.count() == 1000


def test_trade_change_buyer_by_buyer(spark):
    def order(seller, buyer, number, month):
        return number, buyer, seller, 1.0, 1, 1.0, 5, f"2026-{month:02}-03 10:00:00"

    rows = [order("g", "a", "1", 1), order("g", "a", "1", 1), order("g", "a", "2", 1), order("g", "b", "3", 1),
            order("g", "a", "4", 2), order("g", "c", "5", 2), order("g", None, "6", 4), order("h", "a", "7", 3)]
    columns = "order_id string, play_uid string, god_uid string, price double, num int, order_amount double, order_status int, create_time string"
    log = spark.createDataFrame(rows, columns)
    jan, feb, mar = (dt.date(2026, m, 1) for m in (1, 2, 3))
    assert_rows(spark_rows(sellers.trade_change(log)), [
        ("g", jan, 3, 0, 0, 3), ("g", feb, 2, 1, 2, 1), ("g", mar, 0, 0, 2, 0), ("h", mar, 1, 0, 0, 1),
    ])
    assert sellers.trade_change(log.limit(0)).collect() == []


def brute_search(lines, questions, k):
    def words_of(text):
        return [w.lower() for w in regex.findall(r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*", text or "")]

    split = [(i, line, Counter(words_of(line))) for i, line in lines]
    split = [entry for entry in split if entry[2]]
    mean = sum(c.total() for *_, c in split) / max(len(split), 1)
    holders = Counter(w for *_, c in split for w in c)
    for q in questions:
        scored = []
        for i, line, c in split:
            held = set(words_of(q)) & set(c)
            if held:
                score = sum(math.log(1 + (len(split) - holders[w] + 0.5) / (holders[w] + 0.5)) * 2.2 * c[w]
                            / (c[w] + 0.3 + 0.9 * c.total() / mean) for w in held)
                scored.append((-round(score, 6), i, line))
        yield from ((q, n, i, line, -s) for n, (s, i, line) in enumerate(sorted(scored)[:k], 1))


def test_search_finds_the_best_lines(spark, path):
    lines = duck(path).execute("SELECT line_id, line FROM text_lines").fetchall()
    assert_rows(spark_rows(search.text_search(spark, path)), list(brute_search(lines, search.QUESTIONS, 10)))


def test_search_in_odd_lines(spark):
    texts = ["a b", "B a", "a a a", None, "", " . ", "É é", "ＡＢ 1st", "a b", "ΟΔΟΣ", "x " * 3000 + "b"]
    lines = list(enumerate(texts))
    stored = fresh_folder(spark, "index")
    search.write_index(spark.createDataFrame(lines, "line_id long, line string").repartition(3), stored)
    questions = ["b A", "a", "a", "é", "none", "", "?", "ab ａｂ", "οδος"]
    want = list(brute_search(lines, dict.fromkeys(questions), 3))
    assert_rows(spark_rows(search.answers(spark, stored, questions, 3)), want)
    assert search.answers(spark, stored, ["none"]).collect() == []
    stored = fresh_folder(spark, "index")
    search.write_index(spark.createDataFrame([(1, None)], "line_id long, line string"), stored)
    assert search.answers(spark, stored).collect() == []


def brute_fair_marks(scores):
    """Least squares over one row for each mark and one for each strength and ease."""
    marks = {}
    for sid, cid, score in scores:
        if score is not None and math.isfinite(score):
            marks[sid, cid] = max(score, marks.get((sid, cid), score))
    mean = sum(marks.values()) / len(marks)
    sids, cids = sorted({s for s, _ in marks}), sorted({c for _, c in marks})
    size = len(sids) + len(cids)
    left, right = np.zeros((len(marks) + size, size)), np.zeros(len(marks) + size)
    for row, ((sid, cid), mark) in enumerate(marks.items()):
        left[row, sids.index(sid)] = left[row, len(sids) + cids.index(cid)] = 1
        right[row] = mark - mean
    left[len(marks):] = np.eye(size)
    strengths = np.linalg.lstsq(left, right)[0]
    for sid, strength in zip(sids, strengths):
        own = [m for (s, _), m in marks.items() if s == sid]
        yield sid, len(own), sum(own) / len(own), mean + strength


def test_fair_marks_are_least_squares(spark, odd_folder):
    scores = duck(odd_folder).execute("SELECT sid, cid, score FROM scores ORDER BY sid LIMIT 2000").fetchall()
    scores += [("only nulls", "01", None), ("x", "01", float("nan")), ("x", "02", float("inf")), ("x", "new", 50.0), ("x", "new", 40.0)]
    df = spark.createDataFrame(scores, "sid string, cid string, score double").repartition(3)
    assert_rows(spark_rows(fair_marks.fair_marks(df)), list(brute_fair_marks(scores)))
    assert fair_marks.fair_marks(df.limit(0)).collect() == []


def test_fair_marks_move_with_the_scores(spark, folder):
    scores = spark.read.parquet(f"{folder}/scores.parquet")
    plain = {r.sid: r.fair_mark for r in fair_marks.fair_marks(scores).collect()}
    moved = {r.sid: r.fair_mark for r in fair_marks.fair_marks(scores.selectExpr("sid", "cid", "score + 7 AS score")).collect()}
    assert plain.keys() == moved.keys() and all(moved[s] == pytest.approx(m + 7, abs=1e-6) for s, m in plain.items())
