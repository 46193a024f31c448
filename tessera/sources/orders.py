"""The order log: typed order times, a partitioned order table and daily loads.

``create_time`` arrives in three layouts.  ``order_time`` reads each of them
as a timestamp without zone; rows whose time does not parse go to a
quarantine.  The order table is partitioned by ``order_date``, so a daily
load replaces exactly one partition with dynamic partition overwrite and
leaves every other day's files untouched.  Spark's commit protocol writes
the new partition in full before it replaces the old one, so a rerun, or a
run again after a stop, leaves one copy of the day.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.session import join_small

ORDER_COLUMNS = (
    "order_id", "play_uid", "god_uid", "price", "num", "order_amount", "order_status", "create_time",
)

TABLE_SCHEMA = (
    "order_id string, play_uid string, god_uid string, price double, num int, order_amount double, "
    "order_status int, create_time string, create_ts timestamp_ntz, order_date date"
)

REGISTER_SCHEMA = (
    "order_id string, play_uid string, god_uid string, price double, num int, order_amount double, "
    "create_time string, statuses array<int>, copies bigint, conflict boolean"
)

# The accepted create_time layouts: dashes with an optional fraction,
# slashes, and ISO with 'T' and a trailing 'Z' (taken as written).
DASH_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"
SLASH_LAYOUT = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
ISO_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def order_time(text: Column) -> Column:
    """``create_time`` as a timestamp without zone, or null when it does not parse.

    Each layout is rewritten to ``yyyy-MM-dd HH:mm:ss[.f]`` and cast; an
    impossible date such as all zeros fails the cast and gives null.
    """
    normal = (
        F.when(text.rlike(DASH_LAYOUT), text)
        .when(text.rlike(SLASH_LAYOUT), F.translate(text, "/", "-"))
        .when(text.rlike(ISO_LAYOUT), F.regexp_replace(F.translate(text, "T", " "), "Z$", ""))
    )
    return normal.try_cast("timestamp_ntz")


def with_order_time(orders: DataFrame) -> DataFrame:
    """All raw columns plus ``create_ts`` and ``order_date``; unparsable times give nulls."""
    ts = order_time(F.col("create_time"))
    return orders.select(*ORDER_COLUMNS, ts.alias("create_ts")).withColumn(
        "order_date", F.to_date("create_ts")
    )


def timed_orders(orders: DataFrame) -> DataFrame:
    """Rows whose time parses, with ``create_ts`` and ``order_date``."""
    return with_order_time(orders).filter(F.col("create_ts").isNotNull())


def time_quarantine(orders: DataFrame) -> DataFrame:
    """Raw rows whose ``create_time`` is missing or does not parse."""
    return with_order_time(orders).filter(F.col("create_ts").isNull()).select(*ORDER_COLUMNS)


def write_order_table(spark: SparkSession, orders: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Backfill: write every timed row into a table partitioned by ``order_date``.

    The rows are gathered by day first, so a task writes the files of a few days;
    Spark splits a busy day over several tasks.  Replaces the whole table.
    Returns the table read back.
    """
    (
        timed_orders(orders)
        .hint("rebalance", F.col("order_date"))
        .write.mode("overwrite")
        .partitionBy("order_date")
        .parquet(table_path)
    )
    time_quarantine(orders).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(table_path)


def orders_of_day(orders: DataFrame, day: dt.date) -> DataFrame:
    """Timed rows of one day.

    All layouts begin with the date, so the raw text is compared first; Parquet
    skips what cannot match, and only the day's rows are parsed.
    """
    text = F.col("create_time")
    begins = text.startswith(f"{day:%Y-%m-%d}") | text.startswith(f"{day:%Y/%m/%d}")
    return timed_orders(orders.filter(begins)).filter(F.col("order_date") == F.lit(day))


def load_order_day(spark: SparkSession, orders: DataFrame, table_path: str, day) -> DataFrame:
    """Replace the ``order_date = day`` partition of the order table.

    The day's rows are selected by their parsed order time, so late rows
    land on their own day.  Dynamic partition overwrite replaces only the
    partitions present in the written data; other days are untouched.  A day
    without rows is replaced by an empty partition.  The call is idempotent.
    Returns the day's partition read back.
    """
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    seen = Observation()
    rows = orders_of_day(orders, day)
    (
        rows.hint("rebalance")
        .observe(seen, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("order_date")
        .parquet(table_path)
    )
    if not seen.get["rows"]:
        empty = spark.createDataFrame([], rows.drop("order_date").schema)
        empty.write.mode("overwrite").parquet(f"{table_path}/order_date={day.isoformat()}")
    return read_order_day(spark, table_path, day)


def save_order_table(spark: SparkSession, orders: DataFrame, name: str, location: str) -> DataFrame:
    """Backfill into a catalog table ``name`` partitioned by ``order_date``, stored at ``location``."""
    (
        timed_orders(orders)
        .hint("rebalance", F.col("order_date"))
        .write.mode("overwrite")
        .partitionBy("order_date")
        .option("path", location)
        .saveAsTable(name)
    )
    return spark.read.table(name)


def insert_order_day(spark: SparkSession, orders: DataFrame, name: str, day) -> DataFrame:
    """Replace one day of the catalog order table ``name``.

    ``INSERT OVERWRITE ... PARTITION (order_date = day)`` names the partition
    statically, so exactly that day is replaced whatever the session's
    partition overwrite mode.  Returns the day read back from the table.
    """
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)*", name):
        raise ValueError(f"not a table name: {name!r}")
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    columns = [c for c in spark.read.table(name).columns if c != "order_date"]
    rows = (
        orders_of_day(orders, day)
        .select(*columns)
        .hint("rebalance")
    )
    spark.sql(
        f"INSERT OVERWRITE TABLE {name} PARTITION (order_date = DATE '{day.isoformat()}') "
        f"SELECT {', '.join(columns)} FROM {{rows}}",
        rows=rows,
    )
    return spark.read.table(name).filter(F.col("order_date") == F.lit(day)).select(
        *ORDER_COLUMNS, "create_ts", "order_date"
    )


def read_order_day(spark: SparkSession, table_path: str, day) -> DataFrame:
    """One day of the order table; partition pruning reads only that folder."""
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    table = spark.read.schema(TABLE_SCHEMA).parquet(table_path)
    return table.filter(F.col("order_date") == F.lit(day)).select(
        *ORDER_COLUMNS, "create_ts", "order_date"
    )


#: Fields in which the rows of one order must agree.
ORDER_FIELDS = ("play_uid", "god_uid", "price", "num", "order_amount", "create_time")


def merged_orders(orders: DataFrame) -> DataFrame:
    """One row per order id: its fields, statuses, number of rows and ``conflict``.

    Rows agree in a field if its smallest and largest value are equal; nulls don't
    count.  Both merge, so one aggregate finds the values and the conflicts.
    """
    different = [F.min(c) != F.max(c) for c in ORDER_FIELDS]
    conflict = F.lit(False)
    for d in different:
        conflict = conflict | F.coalesce(d, F.lit(False))
    return orders.groupBy("order_id").agg(
        *[F.min(c).alias(c) for c in ORDER_FIELDS],
        F.sort_array(F.collect_set("order_status")).alias("statuses"),
        F.count(F.lit(1)).alias("copies"),
        conflict.alias("conflict"),
    )


def write_order_register(
    spark: SparkSession, orders: DataFrame, register_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write one clean row per order, and all rows of conflicting orders unchanged.

    Every input row is counted in ``copies`` or stands in the quarantine.  The merged
    orders are written in two partitions, so the ids in conflict are read back without
    merging again.  Returns the register and the quarantine read back.
    """
    merged_orders(orders).write.mode("errorifexists").partitionBy("conflict").parquet(register_path)
    merged = spark.read.schema(REGISTER_SCHEMA).parquet(register_path)
    in_conflict = merged.filter("conflict").select("order_id")
    rows = join_small(orders.select(*ORDER_COLUMNS), in_conflict, "order_id", "left_semi")
    rows.write.mode("errorifexists").parquet(quarantine_path)
    return merged.filter("not conflict").drop("conflict"), spark.read.parquet(quarantine_path)


__all__ = [
    "ORDER_FIELDS",
    "merged_orders",
    "write_order_register",
    "ORDER_COLUMNS",
    "DASH_LAYOUT",
    "SLASH_LAYOUT",
    "ISO_LAYOUT",
    "order_time",
    "with_order_time",
    "timed_orders",
    "time_quarantine",
    "write_order_table",
    "orders_of_day",
    "load_order_day",
    "save_order_table",
    "insert_order_day",
    "read_order_day",
]
