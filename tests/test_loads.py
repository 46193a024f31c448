"""Load jobs: written tables read back equal their inputs; daily loads touch one day."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import functions as F

from tessera.plans import loads as L
from tessera.session import fresh_folder
from tessera.sources.orders import load_order_day, read_order_day, timed_orders, write_order_table
from tessera.sources.school import classify_scores, typed_students
from tessera.sources.tables import Tables

from compare import assert_rows, duck, duck_rows, spark_rows
from tessera.plans.orders import ORDER_TS_SQL


def _files(path):
    local = path[len("file:"):] if path.startswith("file:") else path
    out = {}
    for root, _dirs, files in os.walk(local):
        for f in files:
            p = os.path.join(root, f)
            with open(p, "rb") as fh:
                out[os.path.relpath(p, local)] = hashlib.md5(fh.read()).hexdigest()
    return out


def test_backfill_reads_back_timed_rows(spark, odd_folder):
    got = L.order_table_backfill(spark, odd_folder)
    want = duck_rows(
        duck(odd_folder),
        f"SELECT *, CAST(ts AS DATE) AS order_date FROM (SELECT *, {ORDER_TS_SQL} AS ts FROM play_orders) WHERE ts IS NOT NULL",
    )
    cols = ["order_id", "play_uid", "god_uid", "price", "num", "order_amount", "order_status", "create_time", "create_ts", "order_date"]
    assert_rows(spark_rows(got.select(*cols)), want)


def test_daily_load_replaces_one_day(spark, folder):
    orders = Tables(spark, folder).play_orders
    out = fresh_folder(spark, "daily-test")
    table = out + "/table"
    day = dt.date(2026, 4, 15)
    # An older version of the day: only half of its rows, so a reload must change it.
    write_order_table(spark, orders, table, out + "/quarantine")
    old = timed_orders(orders).filter((F.col("order_date") == day) & (F.col("num") == 1))
    old.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("order_date").parquet(table)
    before = {k: v for k, v in _files(table).items() if "order_date=2026-04-15" not in k and not k.startswith("_")}
    first = spark_rows(load_order_day(spark, orders, table, day))
    second = spark_rows(load_order_day(spark, orders, table, day))
    after = {k: v for k, v in _files(table).items() if "order_date=2026-04-15" not in k and not k.startswith("_")}
    assert before == after
    want = spark_rows(timed_orders(orders).filter(F.col("order_date") == day))
    assert_rows(first, want)
    assert_rows(second, want)
    assert len(spark_rows(read_order_day(spark, table, day))) == len(want)


def test_typed_students_and_rejects(spark, odd_folder):
    t = Tables(spark, odd_folder)
    typed = L.student_typed_load(spark, odd_folder)
    assert typed.count() == t.students.count()
    assert typed.columns == ["sid", "sname", "birth_date", "ssex"]
    bad = t.students.join(typed_students(t.students).filter("birth_date IS NULL"), "sid", "left_semi").filter("sage IS NOT NULL")
    assert bad.filter(F.col("sage").rlike(r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\s*$") & ~F.col("sage").rlike("-02-3")).count() == 0


def test_validated_scores_partition_distinct_rows(spark, odd_folder):
    t = Tables(spark, odd_folder)
    valid = L.score_validated_load(spark, odd_folder)
    c = classify_scores(t.scores, t.students, t.courses)
    assert c.count() == t.scores.distinct().count()
    assert sorted(spark_rows(valid)) == sorted(spark_rows(c.filter("reason IS NULL").drop("reason")))
    reasons = {r.reason for r in c.filter("reason IS NOT NULL").select("reason").distinct().collect()}
    assert reasons <= {"unknown student", "unknown course", "missing score"}


def test_catalog_table_replaces(spark, folder):
    first = L.score_catalog_table(spark, folder)
    n = first.count()
    again = L.score_catalog_table(spark, folder)
    assert again.count() == n == Tables(spark, folder).scores.count()


def test_insert_day_into_catalog_table(spark, folder):
    from tessera.sources.orders import insert_order_day, save_order_table

    orders = Tables(spark, folder).play_orders
    location = fresh_folder(spark, "catalog-orders")
    name = "orders_by_day_test"
    day = dt.date(2026, 4, 15)
    table = save_order_table(spark, orders, name, location)
    other = table.filter(F.col("order_date") != day)
    before = spark_rows(other)
    # Replace the day with half its rows, then reload it in full.
    half = orders.filter(F.col("num") == 1)
    insert_order_day(spark, half, name, day)
    got = spark_rows(insert_order_day(spark, orders, name, day))
    assert_rows(got, spark_rows(timed_orders(orders).filter(F.col("order_date") == day)))
    assert_rows(spark_rows(spark.read.table(name).filter(F.col("order_date") != day)), before)


def test_daily_load_job_returns_the_day(spark, odd_folder):
    day = dt.date(2026, 4, 15)
    got = spark_rows(L.order_daily_partition_load(spark, odd_folder, day.isoformat()))
    want = spark_rows(timed_orders(Tables(spark, odd_folder).play_orders).filter(F.col("order_date") == day))
    assert_rows(got, want)


def test_daily_load_of_a_day_without_rows(spark, folder):
    orders = Tables(spark, folder).play_orders
    out = fresh_folder(spark, "daily-empty-test")
    table, day = out + "/table", dt.date(2026, 4, 15)
    # Nothing on a new table.
    none = orders.filter("false")
    assert load_order_day(spark, none, out + "/new", day).count() == 0
    # A day that lost all its rows; the others keep their files.
    write_order_table(spark, orders, table, out + "/quarantine")
    assert read_order_day(spark, table, day).count() > 0
    before = {k: v for k, v in _files(table).items() if "order_date=" in k and "2026-04-15" not in k}
    rest = timed_orders(orders).filter(F.col("order_date") != day)
    assert load_order_day(spark, rest, table, day).count() == 0
    assert before == {k: v for k, v in _files(table).items() if "order_date=" in k and "2026-04-15" not in k}
    # Its rows come back with the next load.
    assert load_order_day(spark, orders, table, day).count() == timed_orders(orders).filter(F.col("order_date") == day).count()


def test_catalog_table_has_few_files_per_course(spark, folder):
    scores = Tables(spark, folder).scores.repartition(16)
    location = fresh_folder(spark, "few-files-test")
    L.save_scores_table(spark, scores, "few_files_test", location)
    files = [f for f in _files(location) if f.endswith(".parquet")]
    courses = {os.path.dirname(f) for f in files}
    assert len(courses) > 1 and len(files) <= 2 * len(courses)
