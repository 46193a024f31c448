"""Plan checks: reports stay JVM-side and never funnel a fact table into one task."""

from __future__ import annotations

import inspect
import os

import pytest

from tessera.plans import gems, orders, school, score_arrays, words

from compare import data_root

MODULES = (school, score_arrays, gems, orders, words)

# Reports whose writes or driver-built rows make their plan a plain read-back.
SKIP = {"typed_ingest", "typed_ingest_strict", "parquet_export", "json_export", "json_explode", "csv_roundtrip", "schema_report", "write_gem_json"}

# Unpartitioned windows over data of bounded size: one row per course
# (course_averages), the k leading sellers (top_sellers), one row per slice
# (global_rank in rank_totals and student_report).
UNPARTITIONED_WINDOW_OK = {"course_averages", "top_sellers", "rank_totals", "student_report"}


def _nodes(node):
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _nodes(node.executedPlan())
        return
    children = node.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def _reports():
    out = []
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_") or name in SKIP:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                out.append((f"{mod.__name__.rsplit('.', 1)[1]}.{name}", fn))
    return out


REPORTS = _reports()


@pytest.mark.parametrize("label,fn", REPORTS, ids=[r[0] for r in REPORTS])
def test_plan_shape(spark, label, fn):
    folder = os.path.join(data_root(), "sf0.001")
    if label.endswith("birthdays_in"):
        pytest.skip("takes a window argument; covered by the four birthday reports")
    root = fn(spark, folder)._jdf.queryExecution().executedPlan()
    plan = root.toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{label}: {bad}"
    name = label.split(".", 1)[1]
    unpartitioned = [n for n in _nodes(root) if n.nodeName() == "Window" and n.partitionSpec().isEmpty()]
    if name in UNPARTITIONED_WINDOW_OK:
        return
    assert not unpartitioned, f"{label}: window over a single partition"


def test_sorts_are_range_partitioned(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plan = school.low_in_course(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" in plan.lower()


def test_detects_unpartitioned_window(spark):
    folder = os.path.join(data_root(), "sf0.001")
    root = school.course_averages(spark, folder)._jdf.queryExecution().executedPlan()
    assert any(n.nodeName() == "Window" and n.partitionSpec().isEmpty() for n in _nodes(root))


@pytest.mark.parametrize("report", ["missing_courses", "shares_a_course", "covers_anchor_courses", "same_courses_as_anchor", "all_courses"])
def test_course_sets_are_compared_without_a_join_on_courses(spark, report):
    folder = os.path.join(data_root(), "sf0.001")
    root = getattr(school, report)(spark, folder)._jdf.queryExecution().executedPlan()
    joins = [n.simpleString(1000) for n in _nodes(root) if "Join" in n.nodeName()]
    assert not [j for j in joins if "[cid#" in j]
