"""Ranking and top-k that no large group or heavy tie can slow down.

A window sorts each of its partitions in one task, so ranking a whole table, a
hot group or a value that a third of the rows share needs care.  Where a count
finds a group too large for one task, rows are first dealt into ordered slices of
similar size, whatever their groups and values; each slice is ranked on its own,
and small figures about the slices before it put its ranks in place.

The counts and slices are made when a query is built, so building one runs jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.session import broadcast_small, kept

RANK_KINDS = ("rank", "dense_rank", "row_number")

#: One task sorts a group of at most so many rows; larger groups are sliced.
ONE_TASK_ROWS = 1_000_000


def _order(col: str, descending: bool) -> Column:
    return F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last()


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on ``keys`` with nulls matching nulls; the right side's keys are dropped."""
    renamed = right.select(*[F.col(c).alias(f"_rk{i}") for i, c in enumerate(keys)], *[c for c in right.columns if c not in keys])
    cond = [F.col(c).eqNullSafe(F.col(f"_rk{i}")) for i, c in enumerate(keys)]
    return left.join(renamed, cond).drop(*[f"_rk{i}" for i in range(len(keys))])


def top_k(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    k: int,
    descending: bool = True,
    rank_col: str = "rank1",
) -> DataFrame:
    """Rows whose rank (with gaps) by ``value`` within ``group`` is at most k.

    Ties at place k are all kept.  The rank is that of a value among the counts of
    its group's values, which tasks add up before they are shuffled; the rows are
    then picked by a join with the at most k leading values of each group.
    """
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    ahead = Window.partitionBy(*group).orderBy(_order(value, descending)).rowsBetween(Window.unboundedPreceding, -1)
    rank = (F.coalesce(F.sum("_n").over(ahead), F.lit(0)) + 1).cast("int")
    leading = kept(counts.withColumn(rank_col, rank).where(F.col(rank_col) <= k).drop("_n"))
    return _null_safe_join(df, broadcast_small(leading), [*group, value])


def first_per_group(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    tiebreak: Sequence[str],
    descending: bool = True,
) -> DataFrame:
    """The single leading row of each group, ties broken by ``tiebreak`` ascending."""
    w = Window.partitionBy(*group).orderBy(
        _order(value, descending), *[F.col(c).asc_nulls_last() for c in tiebreak]
    )
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def ordered_slices(
    df: DataFrame, group: Sequence[str], value: str, tiebreak: Sequence[str], descending: bool = True
) -> DataFrame:
    """Add ``_slice``: numbered runs of the rows ordered by group, value and tiebreak.

    A group or a tie larger than a slice goes on in the next one.  Without a
    tiebreak, ties are spread by a hash of the row.  The rows are kept in the
    shared folder, so all that follows sees the same slices.
    """
    spread = [F.col(c).asc_nulls_last() for c in tiebreak] or [F.xxhash64(*df.columns)]
    groups = [F.col(g).asc_nulls_first() for g in group]
    dealt = df.repartitionByRange(*groups, _order(value, descending), *spread)
    return kept(dealt.withColumn("_slice", F.spark_partition_id()))


def ranks_within(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    tiebreak: Sequence[str],
    descending: bool = True,
    names: Sequence[str] = ("rank1", "rank2", "rank3"),
) -> DataFrame:
    """Rank, dense rank and row number of every row by ``value`` within ``group``.

    Nulls sort last.  Groups that fit one task are ranked by plain windows.  Else
    ranks count from 1 in each slice first.  Rows of the slices before are added
    then, and a value that began in an earlier slice takes the rank that it has there.
    """
    rank_name, dense_name, row_name = names
    tb = [F.col(c).asc_nulls_last() for c in tiebreak]
    largest = df.groupBy(*group).count().agg(F.max("count")).first()[0] or 0
    if largest <= ONE_TASK_ROWS:
        ties = Window.partitionBy(*group).orderBy(_order(value, descending))
        rows = Window.partitionBy(*group).orderBy(_order(value, descending), *tb)
        return df.select(
            "*", F.rank().over(ties).alias(rank_name), F.dense_rank().over(ties).alias(dense_name), F.row_number().over(rows).alias(row_name)
        )
    inside = Window.partitionBy(*group, "_slice").orderBy(_order(value, descending))
    ranked = (
        ordered_slices(df, group, value, tiebreak, descending)
        .withColumn("_rank", F.rank().over(inside))
        .withColumn("_dense", F.dense_rank().over(inside))
        .withColumn("_row", F.row_number().over(Window.partitionBy(*group, "_slice").orderBy(_order(value, descending), *tb)))
    )
    along = Window.partitionBy(*group).orderBy("_slice")
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    # One row for each slice, or for each group in it.
    slices = (
        ranked.groupBy(*group, "_slice")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.max("_dense").alias("_values"),
            F.max("_rank").alias("_last_rank"),
            F.min_by(value, "_row").alias("_first"),
            F.max_by(value, "_row").alias("_last"),
        )
        .withColumn("_goes_on", (F.row_number().over(along) > 1) & F.col("_first").eqNullSafe(F.lag("_last").over(along)))
        .withColumn("_rows_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .withColumn(
            "_values_before",
            F.coalesce(F.sum("_values").over(before), F.lit(0)) - F.sum(F.col("_goes_on").cast("int")).over(along),
        )
        # The rank of a slice's last value, where that value begins in the slice.
        .withColumn(
            "_begun", F.when(~(F.col("_goes_on") & (F.col("_values") == 1)), F.col("_rows_before") + F.col("_last_rank"))
        )
        .withColumn("_first_rank", F.last("_begun", ignorenulls=True).over(before))
        .select(*group, "_slice", "_goes_on", "_rows_before", "_values_before", "_first_rank")
    )
    placed = _null_safe_join(ranked, broadcast_small(kept(slices)), [*group, "_slice"])
    rank = F.when(F.col("_goes_on") & (F.col("_dense") == 1), F.col("_first_rank")).otherwise(F.col("_rows_before") + F.col("_rank"))
    return placed.select(
        *df.columns,
        rank.cast("int").alias(rank_name),
        (F.col("_values_before") + F.col("_dense")).cast("int").alias(dense_name),
        (F.col("_rows_before") + F.col("_row")).cast("int").alias(row_name),
    )


def global_rank(
    df: DataFrame,
    value: str,
    tiebreak: Sequence[str] = (),
    descending: bool = True,
    kinds: Sequence[str] = RANK_KINDS,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Rank every row of ``df`` by ``value`` over the whole table, nulls last.

    ``kinds`` picks among rank (gaps after ties), dense_rank and row_number;
    row_number breaks ties by ``tiebreak`` ascending.  Beyond ``ONE_TASK_ROWS`` rows,
    the only step in a single task is a running sum over one row for each slice.
    """
    if unknown := set(kinds) - set(RANK_KINDS):
        raise ValueError(f"unknown rank kinds {sorted(unknown)}")
    if "row_number" in kinds and not tiebreak:
        raise ValueError("row_number needs a tiebreak so that its result is defined")
    every = [f"_{kind}_over_all" for kind in RANK_KINDS]
    ranked = ranks_within(df, [], value, tiebreak, descending, every)
    return ranked.select(*df.columns, *[F.col(f"_{k}_over_all").alias(n) for k, n in zip(kinds, names or kinds)])


__all__ = ["top_k", "first_per_group", "ordered_slices", "ranks_within", "global_rank", "RANK_KINDS"]
