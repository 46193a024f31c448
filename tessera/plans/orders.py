"""Reports over the order log ``play_orders``.

Every row counts, re-sent rows and status updates included.  One seller
holds about a tenth of all rows, so every per-seller figure here is a
mergeable aggregate: sums and counts combine map-side, the distinct order
count is planned as an aggregate on (seller, order) before the count per
seller, quantile sketches merge, and exact quantiles come from a
(seller, price) histogram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.aggregates import discrete_quantiles
from tessera.operators.nested import map_total, map_with, map_without
from tessera.session import fresh_folder
from tessera.sources.orders import timed_orders, with_order_time, write_order_register
from tessera.sources.tables import Tables

SKETCH_ACCURACY = 10_000  # percentile sketch: rank error at most n / 10000
DISTINCT_RSD = 0.02  # well inside the 15% error the summary allows, 3 KB of sketch per seller


def orders(spark: SparkSession, folder: str) -> DataFrame:
    """The order log of ``folder``."""
    return Tables(spark, folder).play_orders


def summary(df: DataFrame, quantile: float = 0.8, name: str = "p80_price") -> DataFrame:
    """Per seller: units, approximate distinct orders, mean price and the
    approximate ``quantile`` of the price (an input value, never interpolated)."""
    return df.groupBy("god_uid").agg(
        F.sum("num").cast("bigint").alias("total_sum"),
        F.approx_count_distinct("order_id", DISTINCT_RSD).alias("order_num"),
        F.avg("price").alias("avg_price"),
        F.percentile_approx("price", quantile, SKETCH_ACCURACY).alias(name),
    )


def order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: units, approximate distinct orders, mean price and approximate 80th-percentile price."""
    return summary(orders(spark, folder))


def exact_summary(df: DataFrame, quantile: float = 0.8, name: str = "p80_price") -> DataFrame:
    """Per seller: units, exact distinct orders, mean price and the exact
    discrete ``quantile`` of the price."""
    base = df.groupBy("god_uid").agg(
        F.sum("num").cast("bigint").alias("total_sum"),
        F.count_distinct("order_id").alias("order_num"),
        F.avg("price").alias("avg_price"),
    )
    q = discrete_quantiles(df, ["god_uid"], "price", {name: quantile})
    return base.join(q, "god_uid", "left").select("god_uid", "total_sum", "order_num", "avg_price", name)


def order_summary_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: units, exact distinct orders, mean price and exact discrete 80th-percentile price."""
    return exact_summary(orders(spark, folder))


ORDER_SUMMARY_EXACT_SQL = """
WITH h AS (
  SELECT god_uid, price, count(*) AS n FROM play_orders WHERE price IS NOT NULL GROUP BY god_uid, price),
c AS (
  SELECT god_uid, price, sum(n) OVER (PARTITION BY god_uid ORDER BY price) AS cum,
         sum(n) OVER (PARTITION BY god_uid) AS tot FROM h),
p AS (SELECT god_uid, min(price) FILTER (WHERE cum * 10 >= tot * 8) AS p80_price FROM c GROUP BY god_uid)
SELECT o.god_uid, CAST(sum(num) AS BIGINT) AS total_sum, count(DISTINCT order_id) AS order_num,
       avg(price) AS avg_price, any_value(p.p80_price) AS p80_price
FROM play_orders o LEFT JOIN p ON p.god_uid = o.god_uid GROUP BY o.god_uid
"""


def top_sellers(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k sellers with most units, by units descending then seller id.

    The sort and limit plan as a top-k per task followed by a merge of k
    rows per task, so the numbering window only sees k rows.
    """
    units = orders(spark, folder).groupBy("god_uid").agg(
        F.coalesce(F.sum("num"), F.lit(0)).cast("bigint").alias("units")
    )
    top = units.orderBy(F.col("units").desc(), F.col("god_uid").asc()).limit(k)
    w = Window.orderBy(F.col("units").desc(), F.col("god_uid").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "god_uid", "units")


TOP_SELLERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY units DESC, god_uid) AS INT) AS position, god_uid, units
FROM (SELECT god_uid, CAST(coalesce(sum(num), 0) AS BIGINT) AS units FROM play_orders GROUP BY god_uid)
ORDER BY units DESC, god_uid LIMIT 20
"""


def seller_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller and order day (by parsed order time): units, distinct orders, revenue.

    Rows whose time does not parse form one null-day group per seller,
    dropped after the aggregation, so each row's time is parsed only once.
    """
    return (
        with_order_time(orders(spark, folder))
        .groupBy("god_uid", "order_date")
        .agg(
            F.sum("num").cast("bigint").alias("units"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("order_amount").alias("revenue"),
        )
        .filter(F.col("order_date").isNotNull())
    )


# DuckDB: the same three create_time layouts.
ORDER_TS_SQL = r"""
CASE
  WHEN regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
    THEN TRY_CAST(create_time AS TIMESTAMP)
  WHEN regexp_full_match(create_time, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN TRY_CAST(replace(create_time, '/', '-') AS TIMESTAMP)
  WHEN regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
    THEN TRY_CAST(replace(replace(create_time, 'T', ' '), 'Z', '') AS TIMESTAMP)
END
"""

SELLER_DAILY_SUMMARY_SQL = f"""
SELECT god_uid, CAST(ts AS DATE) AS order_date, CAST(sum(num) AS BIGINT) AS units,
       count(DISTINCT order_id) AS orders, sum(order_amount) AS revenue
FROM (SELECT *, {ORDER_TS_SQL} AS ts FROM play_orders) WHERE ts IS NOT NULL
GROUP BY god_uid, CAST(ts AS DATE)
"""


def seller_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p80 and p95 price per seller from a mergeable sketch."""
    q = F.percentile_approx("price", [0.5, 0.8, 0.95], SKETCH_ACCURACY)
    return (
        orders(spark, folder)
        .filter(F.col("price").isNotNull())
        .groupBy("god_uid")
        .agg(q.alias("_q"))
        .select("god_uid", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p80"), F.col("_q")[2].alias("p95"))
    )


SELLER_PRICE_QUANTILES_SQL = """
SELECT god_uid, quantile_disc(price, 0.5) AS p50, quantile_disc(price, 0.8) AS p80, quantile_disc(price, 0.95) AS p95
FROM play_orders WHERE price IS NOT NULL GROUP BY god_uid
"""


def status_maps(df: DataFrame) -> DataFrame:
    """Per seller, a map from order status (as text) to its number of rows."""
    counts = df.groupBy("god_uid", "order_status").agg(F.count(F.lit(1)).alias("_n"))
    entry = F.when(
        F.col("order_status").isNotNull(),
        F.struct(F.col("order_status").cast("string").alias("k"), F.col("_n").alias("v")),
    )
    return counts.groupBy("god_uid").agg(
        F.map_from_entries(F.collect_list(entry)).alias("status_counts")
    )


def seller_status_map(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: status -> row count map, the count at status '0', and the sorted statuses."""
    m = F.col("status_counts")
    return status_maps(orders(spark, folder)).select(
        "god_uid",
        "status_counts",
        F.try_element_at(m, F.lit("0")).alias("paid_count"),
        F.array_sort(F.map_keys(m)).alias("status_keys"),
    )


def seller_status_map_edit(spark: SparkSession, folder: str) -> DataFrame:
    """Drop key '1', set key '7' to 0 and add 'total', the sum of the original counts."""
    m = F.col("status_counts")
    edited = F.map_concat(
        map_with(map_without(m, "1"), "7", 0),
        F.create_map(F.lit("total"), map_total(m)),
    )
    return status_maps(orders(spark, folder)).select("god_uid", edited.alias("edited"))


def seller_status_entries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (seller, status) with its number of rows, from the status maps."""
    return status_maps(orders(spark, folder)).select(
        "god_uid", F.explode("status_counts").alias("status", "n")
    )


SELLER_STATUS_ENTRIES_SQL = """
SELECT god_uid, CAST(order_status AS VARCHAR) AS status, count(*) AS n
FROM play_orders WHERE order_status IS NOT NULL GROUP BY god_uid, order_status
"""


def order_register(spark: SparkSession, folder: str) -> DataFrame:
    """One clean row per order from its re-sent rows and status changes.

    Rows of orders that contradict themselves go to a quarantine beside the register.
    """
    out = fresh_folder(spark, "order-register")
    return write_order_register(spark, orders(spark, folder), out + "/orders", out + "/quarantine")[0]


ORDER_REGISTER_SQL = """
SELECT order_id, min(play_uid) AS play_uid, min(god_uid) AS god_uid, min(price) AS price, min(num) AS num,
  min(order_amount) AS order_amount, min(create_time) AS create_time,
  coalesce(list_sort(list(DISTINCT order_status) FILTER (WHERE order_status IS NOT NULL)), []) AS statuses,
  count(*) AS copies
FROM play_orders GROUP BY order_id
HAVING greatest(count(DISTINCT play_uid), count(DISTINCT god_uid), count(DISTINCT price), count(DISTINCT num),
  count(DISTINCT order_amount), count(DISTINCT create_time)) < 2
"""


def buyer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Of the buyers who first ordered in a week, how many ordered again in each later week.

    A buyer's orders shrink to a set of weeks before anything else, so a busy buyer
    costs no more than others.  Buyers then only add to counts per cohort and week.
    """
    week = F.to_date(F.trunc("order_date", "week"))
    buyers = (
        timed_orders(orders(spark, folder))
        .filter(F.col("play_uid").isNotNull())
        .groupBy("play_uid")
        .agg(F.collect_set(week).alias("weeks"))
    )
    counts = (
        buyers.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
        .groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_no"))
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    # All buyers of a cohort ordered in its first week.
    first = F.max(F.when(F.col("week_no") == 0, F.col("buyers")))
    sized = counts.withColumn("cohort_size", first.over(Window.partitionBy("cohort_week")))
    return sized.withColumn("retained", F.col("buyers") / F.col("cohort_size"))


BUYER_COHORTS_SQL = f"""
WITH w AS (
  SELECT DISTINCT play_uid, CAST(date_trunc('week', ts) AS DATE) AS week
  FROM (SELECT play_uid, {ORDER_TS_SQL} AS ts FROM play_orders) WHERE ts IS NOT NULL AND play_uid IS NOT NULL),
f AS (SELECT play_uid, min(week) AS cohort_week FROM w GROUP BY play_uid),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY cohort_week)
SELECT f.cohort_week, CAST((w.week - f.cohort_week) / 7 AS INT) AS week_no, count(*) AS buyers,
  any_value(s.cohort_size) AS cohort_size, count(*) / any_value(s.cohort_size) AS retained
FROM w JOIN f USING (play_uid) JOIN s ON s.cohort_week = f.cohort_week GROUP BY f.cohort_week, w.week
"""
