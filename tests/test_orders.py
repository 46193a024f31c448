"""Order reports: exact ones against reference SQL, sketches against error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from tessera.plans import orders as O

from compare import assert_same, duck, duck_rows

SQL_CASES = [
    (O.order_summary_exact, O.ORDER_SUMMARY_EXACT_SQL, False),
    (O.top_sellers, O.TOP_SELLERS_SQL, True),
    (O.seller_daily_summary, O.SELLER_DAILY_SUMMARY_SQL, False),
    (O.seller_status_entries, O.SELLER_STATUS_ENTRIES_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder, odd_folder, fn, sql, ordered, which):
    path = folder if which == "sf0.01" else odd_folder
    assert_same(fn(spark, path), duck(path), sql, ordered=ordered)


def _prices(con):
    by = defaultdict(list)
    for g, p in con.execute("SELECT god_uid, price FROM play_orders WHERE price IS NOT NULL").fetchall():
        by[g].append(p)
    return {g: sorted(v) for g, v in by.items()}


def _rank_ok(vals, got, q):
    n = len(vals)
    exact_pos = next(i for i, v in enumerate(vals) if (i + 1) * 100 >= round(q * 100) * n)
    tol = math.ceil(n / 10000)
    lo, hi = max(0, exact_pos - tol), min(n - 1, exact_pos + tol)
    return got in vals[lo:hi + 1]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_summary_within_error_bounds(spark, folder, odd_folder, which):
    path = folder if which == "sf0.01" else odd_folder
    con = duck(path)
    exact = {r[0]: r for r in duck_rows(con, O.ORDER_SUMMARY_EXACT_SQL)}
    prices = _prices(con)
    got = O.order_summary(spark, path).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r.god_uid]
        assert r.total_sum == e[1]
        assert abs(r.order_num - e[2]) <= 0.15 * e[2]
        assert (r.avg_price is None and e[3] is None) or math.isclose(r.avg_price, e[3], rel_tol=1e-9)
        if r.god_uid in prices:
            assert _rank_ok(prices[r.god_uid], r.p80_price, 0.8)
        else:
            assert r.p80_price is None


def test_price_quantiles_within_rank_error(spark, folder):
    prices = _prices(duck(folder))
    got = O.seller_price_quantiles(spark, folder).collect()
    assert {r.god_uid for r in got} == set(prices)
    for r in got:
        for q, v in ((0.5, r.p50), (0.8, r.p80), (0.95, r.p95)):
            assert _rank_ok(prices[r.god_uid], v, q)


def test_status_maps(spark, odd_folder):
    con = duck(odd_folder)
    counts = defaultdict(Counter)
    sellers = set()
    for g, s in con.execute("SELECT god_uid, order_status FROM play_orders").fetchall():
        sellers.add(g)
        if s is not None:
            counts[g][str(s)] += 1
    got = {r.god_uid: r for r in O.seller_status_map(spark, odd_folder).collect()}
    assert set(got) == sellers
    for g in sellers:
        m = dict(counts[g])
        assert got[g].status_counts == m
        assert got[g].paid_count == m.get("0")
        assert got[g].status_keys == sorted(m)
    edited = {r.god_uid: r.edited for r in O.seller_status_map_edit(spark, odd_folder).collect()}
    for g in sellers:
        m = dict(counts[g])
        want = {k: v for k, v in m.items() if k != "1"}
        want["7"] = 0
        want["total"] = sum(m.values())
        assert edited[g] == want


def test_summary_median_option(spark, folder):
    prices = _prices(duck(folder))
    exact = {r.god_uid: r.p50_price for r in O.exact_summary(O.orders(spark, folder), 0.5, "p50_price").collect()}
    approx = {r.god_uid: r.p50_price for r in O.summary(O.orders(spark, folder), 0.5, "p50_price").collect()}
    for g, vals in prices.items():
        n = len(vals)
        assert exact[g] == vals[(n + 1) // 2 - 1]
        assert _rank_ok(vals, approx[g], 0.5)
