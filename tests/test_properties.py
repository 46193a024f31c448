"""Property tests: multiset operators against Counter, and results that must not
depend on how rows are spread over partitions."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from tessera.operators import nested as N
from tessera.operators import ranking
from tessera.operators.aggregates import discrete_quantiles, ordered_fold
from tessera.operators.ranking import global_rank, ranks_within

items = st.lists(st.sampled_from(["a", "b", "c", "d"]) | st.none(), max_size=10)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cases=st.lists(st.tuples(items, items), min_size=1, max_size=8))
def test_bag_operators_match_counter(spark, cases):
    df = spark.createDataFrame([Row(l=a, r=[x for x in b if x is not None]) for a, b in cases], "l array<string>, r array<string>")
    got = df.select(
        N.bag_intersect(F.col("l"), F.col("r")).alias("i"), N.bag_difference(F.col("l"), F.col("r")).alias("d")
    ).collect()
    for (left, right), row in zip(cases, got):
        right = [x for x in right if x is not None]
        budget = Counter(right)
        inter, diff = [], []
        for x in left:
            if x is not None and budget[x] > 0:
                budget[x] -= 1
                inter.append(x)
            else:
                diff.append(x)
        assert row.i == inter
        assert row.d == diff


def _rows(n=600):
    return [(f"g{i % 5}", i, float(i % 23) if i % 7 else None, "abcdefghij"[i % 10]) for i in range(n)]


def _collect(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("one_task_rows", [0, 1_000_000])
def test_results_do_not_depend_on_partitioning(spark, monkeypatch, one_task_rows):
    monkeypatch.setattr(ranking, "ONE_TASK_ROWS", one_task_rows)
    base = spark.createDataFrame(_rows(), "g string, o long, v double, c string")
    outs = []
    for parts in (1, 3, 11):
        df = base.repartition(parts)
        outs.append(
            (
                _collect(global_rank(df.select("o", "v"), "v", ["o"])),
                _collect(ranks_within(df.select("g", "o", "v"), ["g"], "v", ["o"])),
                _collect(discrete_quantiles(df, ["g"], "v", {"q": 0.8})),
                _collect(ordered_fold(df, ["g"], "c", "o", chunk=16)),
            )
        )
    assert outs[0] == outs[1] == outs[2]
