"""Sellers over time: stored daily summaries for any period, and orders kept from month to month."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.aggregates import discrete_quantiles
from tessera.plans.orders import ORDER_TS_SQL, orders
from tessera.session import fresh_folder, partitions_for
from tessera.sources.orders import timed_orders

#: A day's prices are kept one by one up to so many rows; beyond, neighbouring prices
#: are put together.  A quantile's rank is then off by at most one in 20,000 rows.
PRICE_STEPS = 40_000


def daily_prices(log: DataFrame) -> DataFrame:
    """Per seller and day, the prices in use with their numbers of rows.

    On a day with more than ``PRICE_STEPS`` rows, prices that lie within the same step of
    rank count as the largest of them, except those that fill a step alone.
    """
    day = Window.partitionBy("god_uid", "day")
    counts = log.filter(F.col("price").isNotNull()).groupBy("god_uid", "day", "price").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.withColumn("upto", F.sum("n").over(day.orderBy("price"))).withColumn("total", F.sum("n").over(day))
    step = F.expr(f"(upto * {PRICE_STEPS}) div total")
    alone = F.when(F.col("n") * PRICE_STEPS > F.col("total"), F.col("price"))
    return (
        ranked.groupBy("god_uid", "day", step.alias("step"), alone.alias("alone"))
        .agg(F.max("price").alias("price"), F.sum("n").alias("n"))
        .groupBy("god_uid", "day")
        .agg(F.collect_list(F.struct("price", "n")).alias("price_counts"))
    )


def with_columns_of(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``left`` with the columns of its row in ``right``, if any; null keys are equal."""
    same = [left[k].eqNullSafe(right[k]) for k in keys]
    return left.join(right, same, "left").select(left["*"], *[right[c] for c in right.columns if c not in keys])


def write_daily_summaries(log: DataFrame, path: str) -> None:
    """Store one row for each seller and day of the order log.

    Each row holds sums, a sketch of the order ids and the prices with their counts, all
    of which can be merged with those of other days.  Rows are stored in order of the day,
    so that a question about some days skips most of the files.
    """
    timed = timed_orders(log).withColumnRenamed("order_date", "day")
    sums = timed.groupBy("god_uid", "day").agg(
        F.sum("num").cast("bigint").alias("units"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("prices"),
        F.hll_sketch_agg("order_id").alias("order_sketch"),
    )
    (
        with_columns_of(sums, daily_prices(timed), ["god_uid", "day"])
        .repartitionByRange("day", "god_uid")
        .sortWithinPartitions("day")
        .write.parquet(path)
    )


def period_summary(days: DataFrame, ranges: Sequence[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Per range of days and seller with rows in it: units, approximate number of orders,
    mean price and approximate 80th-percentile price, from stored daily summaries.

    A range includes both its ends; ranges may overlap.  The default is every calendar month.
    """
    day = F.col("day")
    if ranges is None:
        periods = F.array(F.struct(F.to_date(F.trunc(day, "month")).alias("first_day"), F.last_day(day).alias("last_day")))
    elif ranges:
        days = days.filter(day.between(min(first for first, _ in ranges), max(last for _, last in ranges)))
        asked = [F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in dict.fromkeys(ranges)]
        periods = F.filter(F.array(*asked), lambda r: day.between(r["first_day"], r["last_day"]))
    else:
        raise ValueError("no range of days given")
    keys = ["god_uid", "first_day", "last_day"]
    in_range = days.select("*", F.inline(periods))
    merged = in_range.groupBy(*keys).agg(
        F.sum("units").alias("units"),
        F.hll_sketch_estimate(F.hll_union_agg("order_sketch")).alias("orders"),
        F.try_divide(F.sum("price_sum"), F.sum("prices")).alias("avg_price"),
    )
    prices = in_range.select(*keys, F.inline("price_counts"))
    return with_columns_of(merged, discrete_quantiles(prices, keys, "price", {"p80_price": 0.8}, weight="n"), keys)


def seller_period_summary(
    spark: SparkSession, folder: str, ranges: Sequence[tuple[dt.date, dt.date]] | None = None
) -> DataFrame:
    """Store the daily summaries of the whole order log, then answer ``ranges`` from them alone."""
    path = fresh_folder(spark, "seller-days")
    write_daily_summaries(orders(spark, folder), path)
    return period_summary(spark.read.parquet(path), ranges)


def trade_change(log: DataFrame) -> DataFrame:
    """Per seller and month: orders, and how many of the month before were kept, lost or gained.

    Each buyer's orders from a seller are compared between the two months.  An order is
    one id of a buyer and seller in a month, however often its row repeats.  A buyer's
    monthly count is passed on to the next month, so no month is joined with another.
    Rows are dealt by buyer and seller before they are grouped, over more tasks if they are many.
    """
    known = timed_orders(log).filter(F.col("play_uid").isNotNull())
    month = F.to_date(F.trunc("order_date", "month"))
    parts = partitions_for(log.sparkSession, log.count())
    dealt = known.select("god_uid", "play_uid", "order_id", month.alias("month")).repartition(parts, "god_uid", "play_uid")
    counts = dealt.groupBy("god_uid", "play_uid", "month").agg(F.count_distinct("order_id").alias("n"))
    none = F.lit(0).cast("bigint")
    both = F.array(
        F.struct(F.col("month"), F.col("n").alias("now"), none.alias("before")),
        F.struct(F.add_months("month", 1).alias("month"), none.alias("now"), F.col("n").alias("before")),
    )
    buyers = (
        counts.select("god_uid", "play_uid", F.inline(both))
        .groupBy("god_uid", "play_uid", "month")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    latest = known.agg(F.max(month)).scalar()
    return (
        buyers.filter(F.col("month") <= latest)
        .groupBy("god_uid", "month")
        .agg(
            F.sum("now").alias("orders"),
            F.sum(F.least("now", "before")).alias("kept"),
            F.sum(F.greatest(F.col("before") - F.col("now"), none)).alias("lost"),
            F.sum(F.greatest(F.col("now") - F.col("before"), none)).alias("gained"),
        )
    )


def seller_trade_change(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that every seller kept, lost and gained from month to month, buyer by buyer."""
    return trade_change(orders(spark, folder))


TRADE_CHANGE_SQL = f"""
WITH o AS (
  SELECT DISTINCT god_uid, play_uid, order_id, CAST(date_trunc('month', ts) AS DATE) AS month
  FROM (SELECT *, {ORDER_TS_SQL} AS ts FROM play_orders) WHERE ts IS NOT NULL AND play_uid IS NOT NULL),
c AS (SELECT god_uid, play_uid, month, count(*) AS n FROM o GROUP BY ALL),
p AS (SELECT god_uid, play_uid, CAST(month + INTERVAL 1 MONTH AS DATE) AS month, n FROM c),
b AS (
  SELECT god_uid, play_uid, month, coalesce(c.n, 0) AS now, coalesce(p.n, 0) AS before
  FROM c FULL JOIN p USING (god_uid, play_uid, month))
SELECT god_uid, month, CAST(sum(now) AS BIGINT) AS orders, CAST(sum(least(now, before)) AS BIGINT) AS kept,
  CAST(sum(greatest(before - now, 0)) AS BIGINT) AS lost, CAST(sum(greatest(now - before, 0)) AS BIGINT) AS gained
FROM b WHERE month <= (SELECT max(month) FROM c) GROUP BY god_uid, month
"""
