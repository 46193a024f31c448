"""Score-array reports against Python versions of each array operation."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tessera.plans import score_arrays as A

from compare import assert_same, duck

SQL_CASES = [
    (A.score_arrays, A.SCORE_ARRAYS_SQL),
    (A.course_sets, A.COURSE_SETS_SQL),
    (A.score_array_stats, A.SCORE_ARRAY_STATS_SQL),
    (A.score_array_transform, A.SCORE_ARRAY_TRANSFORM_SQL),
]


@pytest.mark.parametrize("fn,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder, odd_folder, fn, sql, which):
    path = folder if which == "sf0.01" else odd_folder
    assert_same(fn(spark, path), duck(path), sql)


def _lists(folder):
    rows = duck(folder).execute("SELECT sid, cid, score FROM scores").fetchall()
    by = defaultdict(list)
    for sid, cid, score in rows:
        by[sid].append((cid, score))
    out = {}
    for sid, pairs in by.items():
        pairs.sort(key=lambda p: (p[0], p[1] is not None, p[1] if p[1] is not None else 0))
        out[sid] = ([c for c, _ in pairs], [s for _, s in pairs], pairs)
    return out


def _text(v):
    r = repr(v)
    return r if "." in r else r + ".0"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, folder, odd_folder):
    path = folder if request.param == "sf0.01" else odd_folder
    return path, _lists(path)


def _rows(df):
    return {r.sid: r for r in df.collect()}


def test_edits(spark, data):
    path, lists = data
    got = _rows(A.score_array_edits(spark, path))
    assert got.keys() == lists.keys()
    for sid, (_, sl, _) in lists.items():
        r = got[sid]
        assert r.appended == sl + [100.0]
        ins = list(sl) + [None] * max(0, 2 - len(sl))
        ins.insert(2, -1.0)
        assert r.inserted == ins
        assert r.removed_at == sl[1:]
        rv = list(sl)
        if 60.0 in rv:
            rv.remove(60.0)
        assert r.removed_value == rv
        up = list(sl)
        if len(up) > 1:
            up[1] = 0.0
        assert r.updated == up


def test_slices_and_search(spark, data):
    path, lists = data
    sl_rows = _rows(A.score_array_slices(spark, path))
    se_rows = _rows(A.score_array_search(spark, path))
    for sid, (_, sl, _) in lists.items():
        r = sl_rows[sid]
        assert r.mid == sl[1:4] and r.drop_left == sl[2:] and r.drop_right == sl[: max(0, len(sl) - 2)]
        k = 0
        while k < len(sl) and sl[k] is not None and sl[k] < 60:
            k += 1
        assert r.drop_low == sl[k:]
        s = se_rows[sid]
        assert s.at3 == (sl[3] if len(sl) > 3 else None)
        assert s.first_high == next((x for x in sl if x is not None and x >= 90), None)
        assert s.pos60 == (sl.index(60.0) if 60.0 in sl else -1)


def test_dedup_sort_filter_and_text(spark, data):
    path, lists = data
    ds = _rows(A.score_array_dedup_sort(spark, path))
    fl = _rows(A.score_array_filter(spark, path))
    tx = _rows(A.score_array_to_string(spark, path))
    for sid, (cl, sl, pairs) in lists.items():
        first = []
        for x in sl:
            if x not in first:
                first.append(x)
        nulls = [x for x in sl if x is None]
        vals = sorted(x for x in sl if x is not None)
        assert ds[sid].distinct_first == first
        assert ds[sid].asc == nulls + vals
        assert ds[sid].desc == vals[::-1] + nulls
        assert ds[sid].reversed == sl[::-1]
        assert fl[sid].failing == [x for x in sl if x is not None and x < 60]
        assert [tuple(p) for p in fl[sid].high] == [p for p in pairs if p[1] is not None and p[1] >= 90]
        assert tx[sid].joined == ",".join(_text(x) for x in sl if x is not None)


def test_bag_ops_with_anchor(spark, data):
    path, lists = data
    anchor = A.ANCHOR_SID
    anchor_list = lists.get(anchor, ([], [], []))[0]
    inter = _rows(A.course_bag_intersect(spark, path))
    diff = _rows(A.course_bag_diff(spark, path))
    ac = Counter(anchor_list)
    for sid, (cl, _, _) in lists.items():
        seen, common, rest = Counter(), [], []
        for c in cl:
            seen[c] += 1
            (common if ac[c] >= seen[c] else rest).append(c)
        assert inter[sid].common == common and inter[sid].shared == len(common)
        assert diff[sid].rest == rest


def test_unknown_anchor(spark, folder):
    got = A.course_bag_intersect(spark, folder, anchor="no such student").collect()
    assert all(r.common == [] and r.shared == 0 for r in got)
    lists = _lists(folder)
    rest = _rows(A.course_bag_diff(spark, folder, anchor="no such student"))
    assert all(rest[s].rest == cl for s, (cl, _, _) in lists.items())
