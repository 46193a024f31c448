"""The exact per-seller order summary, kept up to date from a stream of order rows.

One streaming query reads the order rows and, beside them, the (seller, order id)
pairs not seen before, which Spark's state store tells.  Every micro-batch is
reduced to one small table: per seller and price, the units, the number of rows
and the number of new order ids.  Each batch replaces its own partition, so
figures of one batch always appear together, and a replayed batch counts once.

The published summary only adds these partials up: the price histograms give the
exact discrete 80th percentile, and the new ids the exact number of distinct
orders.  Late rows count wherever they arrive.  The state of seen ids grows with
the number of orders, since a late row may repeat any earlier id; a large
deployment should use the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.aggregates import discrete_quantiles
from tessera.session import fresh_folder
from tessera.streaming.sinks import table_files, write_batch

ORDER_SCHEMA = (
    "order_id string, play_uid string, god_uid string, price double, num int, "
    "order_amount double, order_status int, create_time string"
)


def _write_partials(batch: DataFrame, batch_id: int, state: str) -> None:
    partials = batch.groupBy("god_uid", "price").agg(
        F.sum("num").cast("bigint").alias("units"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("n"),
        F.sum("new_order").alias("new_orders"),
    )
    write_batch(partials, batch_id, f"{state}/partials")


def start_order_summary(
    spark: SparkSession,
    source: str,
    state: str,
    files: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over the Parquet files at ``source`` matching ``files``.

    ``state`` holds the checkpoint and the partial tables; reuse it to
    resume where a stopped run ended.
    """
    reader = spark.readStream.option("pathGlobFilter", files).schema(ORDER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    orders = reader.parquet(source)
    rows = orders.select("god_uid", "price", "num", F.lit(0).alias("new_order"))
    # Both sides come from the same source, so a batch holds the same files for both.
    new_ids = (
        orders.filter(F.col("order_id").isNotNull())
        .select("god_uid", "order_id")
        .dropDuplicates(["god_uid", "order_id"])
        .select("god_uid", F.lit(None).cast("double").alias("price"), F.lit(None).cast("int").alias("num"), F.lit(1).alias("new_order"))
    )
    writer = (
        rows.union(new_ids)
        .writeStream.foreachBatch(lambda df, batch_id: _write_partials(df, batch_id, state))
        .option("checkpointLocation", f"{state}/checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_summary(spark: SparkSession, state: str) -> DataFrame:
    """The exact summary of every batch written so far."""
    partials = spark.read.parquet(f"{state}/partials")
    sums = partials.groupBy("god_uid").agg(
        F.sum("units").cast("bigint").alias("total_sum"),
        F.sum("new_orders").alias("order_num"),
        F.try_divide(F.sum("price_sum"), F.sum("n")).alias("avg_price"),
    )
    prices = partials.filter(F.col("price").isNotNull()).select("god_uid", "price", "n")
    p80 = discrete_quantiles(prices, ["god_uid"], "price", {"p80_price": 0.8}, weight="n")
    return sums.join(p80, "god_uid", "left").select("god_uid", "total_sum", "order_num", "avg_price", "p80_price")


def publish_summary(spark: SparkSession, state: str) -> DataFrame:
    """Write the current summary as the result table and return it read back."""
    path = f"{state}/result"
    current_summary(spark, state).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def order_summary_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the whole order log as a stream, then publish the summary."""
    state = fresh_folder(spark, "order-summary-stream")
    start_order_summary(spark, table_files(folder, "play_orders"), state).awaitTermination()
    return publish_summary(spark, state)


__all__ = [
    "ORDER_SCHEMA",
    "start_order_summary",
    "current_summary",
    "publish_summary",
    "order_summary_stream",
]
