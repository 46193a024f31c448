"""Gem reports: reference SQL where it states the result, Python versions elsewhere."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import gems as G
from tessera.session import fresh_folder, path_exists
from tessera.sources.gems import gem_quarantine, typed_gems, write_strict_typed_gems

from compare import assert_same, duck, duck_rows, spark_rows

SQL_CASES = [
    (G.typed_ingest, G.TYPED_INGEST_SQL, False),
    (G.parquet_export, G.PARQUET_EXPORT_SQL, False),
    (G.json_export, G.JSON_EXPORT_SQL, False),
    (G.json_explode, G.JSON_EXPLODE_SQL, False),
    (G.csv_roundtrip, G.CSV_ROUNDTRIP_SQL, False),
    (G.gem_filter, G.GEM_FILTER_SQL, False),
    (G.drop_nulls, G.DROP_NULLS_SQL, False),
    (G.sorted_gems, G.SORTED_GEMS_SQL, True),
    (G.fahrenheit_x, G.FAHRENHEIT_X_SQL, False),
    (G.lengths, G.LENGTHS_SQL, False),
    (G.numeric_features, G.NUMERIC_FEATURES_SQL, False),
    (G.explode_dims, G.EXPLODE_DIMS_SQL, False),
    (G.color_depth_map, G.COLOR_DEPTH_MAP_SQL, False),
    (G.flat_values, G.FLAT_VALUES_SQL, False),
    (G.vv_count, G.VV_COUNT_SQL, False),
    (G.distinct_gems, G.DISTINCT_GEMS_SQL, False),
    (G.union_filtered, G.UNION_FILTERED_SQL, False),
    (G.join_filtered, G.JOIN_FILTERED_SQL, False),
    (G.hash_sample, G.HASH_SAMPLE_SQL, False),
    (G.color_depth_agg, G.COLOR_DEPTH_AGG_SQL, False),
    (G.sum_max_by_color_clarity, G.SUM_MAX_BY_COLOR_CLARITY_SQL, False),
    (G.z_sum_by_color, G.Z_SUM_BY_COLOR_SQL, False),
    (G.count_by_color_clarity, G.COUNT_BY_COLOR_CLARITY_SQL, False),
    (G.group_rows, G.GROUP_ROWS_SQL, False),
    (G.row_number_by_color, G.ROW_NUMBER_BY_COLOR_SQL, False),
    (G.clarity_fold, G.CLARITY_FOLD_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder, odd_folder, fn, sql, ordered, which):
    path = folder if which == "sf0.01" else odd_folder
    assert_same(fn(spark, path), duck(path), sql, ordered=ordered)


def _java_text(v):
    # Shortest round-trip text with at least one digit after the point.
    if v is None:
        return None
    r = repr(v)
    return r if ("." in r or "e" in r or "n" in r) else r + ".0"


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_intersections_against_python(spark, folder, odd_folder, which):
    path = folder if which == "sf0.01" else odd_folder
    rows = {r.gem_id: r for r in G.typed(spark, path).select("gem_id", "arr1", "arr2").collect()}
    bag = {r.gem_id: r.inter for r in G.bag_intersect_dims(spark, path).collect()}
    sets = {r.gem_id: r.inter for r in G.set_intersect_dims(spark, path).collect()}
    assert bag.keys() == rows.keys() == sets.keys()
    for gid, r in rows.items():
        left = [_java_text(v) for v in r.arr1]
        right = list(r.arr2)
        seen, want_bag = {}, []
        for x in left:
            seen[x] = seen.get(x, 0) + 1
            if x is not None and right.count(x) >= seen[x]:
                want_bag.append(x)
        want_set = []
        for x in left:
            if x in right and x not in want_set:
                want_set.append(x)
        assert bag[gid] == want_bag
        assert sets[gid] == want_set


def test_filtered_stones_are_paired_without_shuffling_the_list(spark):
    rows = [
        (1, "1.0", "D", "-0.0"), (2, "1.00", "D", "3"), (3, "1.0", None, "0"), (4, "n/a", "D", "0"),
        (5, "0.2", "E", "4"), (6, "0.3", "E", "4e0"), (7, "0.3", "E", "4"), (8, "1.0", "D", None),
    ]
    pairs, plan = _pairs(spark, rows)
    assert pairs == [(1, 1), (2, 1), (6, 6), (6, 7), (7, 6), (7, 7)]
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_stones_of_negative_zero_are_paired(spark):
    pairs, _ = _pairs(spark, [(i, str(i), "D", "-0.0") for i in range(1, 2001)])
    assert pairs == [(i, i) for i in range(1, 2001)]


def _pairs(spark, rows):
    """The ids that ``join_filtered`` pairs in a made-up list, and its plan for a list too large to broadcast."""
    path = fresh_folder(spark, "stones")
    gems = spark.createDataFrame(rows, "gem_id long, carat string, color string, y string").coalesce(1)
    other = {"clarity": "IF", "depth": "60", "x": "1", "z": "2"}
    gems.withColumns({c: F.lit(text) for c, text in other.items()}).write.parquet(path + "/gems.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1b")
    try:
        pairs = G.join_filtered(spark, path)
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        return sorted((r.gem_id, r.gem_id_r) for r in pairs.collect()), plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_every_raw_row_lands_once(spark, odd_folder):
    raw = G.raw(spark, odd_folder)
    typed_ids = {r.gem_id for r in typed_gems(raw).select("gem_id").collect()}
    q = gem_quarantine(raw).collect()
    bad_ids = {r.gem_id for r in q}
    assert not typed_ids & bad_ids
    assert typed_ids | bad_ids == {r.gem_id for r in raw.select("gem_id").collect()}
    assert all(r.failing_fields for r in q)


def test_strict_ingest_fails_and_leaves_nothing(spark, folder):
    out = fresh_folder(spark, "strict-test") + "/typed"
    with pytest.raises(Exception, match="not a number"):
        write_strict_typed_gems(spark, G.raw(spark, folder), out)
    assert not path_exists(spark, out)


def test_strict_ingest_on_clean_rows(spark, folder):
    clean = G.raw(spark, folder).join(typed_gems(G.raw(spark, folder)).select("gem_id"), "gem_id", "left_semi")
    out = fresh_folder(spark, "strict-clean") + "/typed"
    got = write_strict_typed_gems(spark, clean, out)
    assert sorted(spark_rows(got)) == sorted(spark_rows(typed_gems(clean)))


def test_sample_size_and_seed(spark, folder):
    n = G.typed(spark, folder).count()
    a = {r.gem_id for r in G.sample_gems(spark, folder, seed=1).collect()}
    b = {r.gem_id for r in G.sample_gems(spark, folder, seed=1).collect()}
    c = {r.gem_id for r in G.sample_gems(spark, folder, seed=2).collect()}
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    assert a == b and a != c


def test_schema_report(spark, folder):
    got = [tuple(r) for r in G.schema_report(spark, folder).collect()]
    assert got == [
        (1, "gem_id", "bigint"), (2, "carat", "double"), (3, "color", "string"), (4, "clarity", "string"),
        (5, "x", "double"), (6, "y", "double"), (7, "z", "double"), (8, "depth", "string"),
        (9, "arr1", "array<double>"), (10, "arr2", "array<string>"),
    ]


def test_reduce_as_combined_keeps_all_values(spark, folder):
    got = {r.color: r.folded for r in G.clarity_reduce_as_combined(spark, folder).collect()}
    con = duck(folder)
    want = dict(duck_rows(con, G.TYPED_GEMS_CTE + "SELECT color, count(clarity) FROM typed WHERE color IS NOT NULL GROUP BY color"))
    for color, n in want.items():
        if n:
            assert got[color].count("_") == n - 1


def test_json_is_text_lines(spark, folder):
    path = G.write_gem_json(spark, folder)
    local = path[len("file:"):] if path.startswith("file:") else path
    parts = [f for f in os.listdir(local) if f.startswith("part-")]
    with open(os.path.join(local, parts[0]), encoding="utf-8") as fh:
        assert fh.readline().lstrip().startswith("{")


def test_sql_functions_match_dataframe_versions(spark, odd_folder):
    got = {r.gem_id: r for r in G.sql_functions(spark, odd_folder).collect()}
    fx = {r.gem_id: r.x_f for r in G.fahrenheit_x(spark, odd_folder).collect()}
    ln = {r.gem_id: r for r in G.lengths(spark, odd_folder).collect()}
    bag = {r.gem_id: r.inter for r in G.bag_intersect_dims(spark, odd_folder).collect()}
    assert got.keys() == fx.keys()
    for gid, r in got.items():
        assert r.x_f == fx[gid]
        assert r.color_len == ln[gid].color_len and r.arr2_len == ln[gid].arr2_len
        assert r.inter == bag[gid]


def test_csv_keeps_line_breaks_quotes_commas_and_backslashes(spark):
    from tessera.session import fresh_folder
    from tessera.sources.gems import RAW_COLUMNS, read_gem_csv, write_gem_csv

    # Made up for this test: fields that are awkward in a CSV file.
    odd = ["two\nlines", 'a "quoted" word', "a, b", "back\\slash", 'ends with \\', 'both \\" at once', "win\r\ndows", "", None, " spaces "]
    rows = [(str(i), *[odd[(i + j) % len(odd)] for j in range(len(RAW_COLUMNS) - 1)]) for i in range(len(odd))]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    path = fresh_folder(spark, "odd-csv")
    write_gem_csv(df, path)
    assert sorted(map(tuple, read_gem_csv(spark, path).collect()), key=str) == sorted(rows, key=str)


def test_csv_without_line_breaks_is_read_by_many_tasks(spark):
    from tessera.session import fresh_folder
    from tessera.sources.gems import RAW_COLUMNS, read_gem_csv, write_gem_csv

    path = fresh_folder(spark, "large-csv")
    write_gem_csv(spark.range(5000).select(*[F.col("id").cast("string").alias(c) for c in RAW_COLUMNS]).coalesce(1), path)
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "20000")
    try:
        whole, split = read_gem_csv(spark, path), read_gem_csv(spark, path, line_breaks=False)
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert sorted(whole.collect()) == sorted(split.collect())
    finally:
        spark.conf.set(size, before)
