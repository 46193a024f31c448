"""Grouped aggregates that stay distributed when a group is hot.

Everything here is combined map-side before a shuffle: exact quantiles
from a (group, value) histogram, ordered string folds from per-chunk
partial strings, and conditional shares from ``count_if``.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def share(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def discrete_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    quantiles: dict[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Exact discrete quantiles of ``value`` per group.

    For each name and fraction q in ``quantiles``, the result is the
    smallest value v such that at least q of the group's non-null values
    are at most v; it is always an input value.  The rows are first
    reduced to a histogram of ``(group, value)`` counts (``weight`` sums
    pre-counted rows), so a group holding a third of the table costs no
    more than its number of distinct values.  The comparison uses exact
    rational arithmetic on the counts.
    """
    keys = list(group)
    counted = df.filter(F.col(value).isNotNull())
    w = F.sum(weight) if weight else F.count(F.lit(1))
    hist = counted.groupBy(*keys, value).agg(w.alias("_n"))
    run = Window.partitionBy(*keys).orderBy(F.col(value).asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total = Window.partitionBy(*keys)
    hist = hist.select(
        *keys,
        value,
        F.sum("_n").over(run).alias("_cum"),
        F.sum("_n").over(total).alias("_tot"),
    )
    picks = []
    for name, q in quantiles.items():
        frac = Fraction(str(q)).limit_denominator(1_000_000)
        reached = F.col("_cum") * F.lit(frac.denominator) >= F.col("_tot") * F.lit(frac.numerator)
        picks.append(F.min(F.when(reached, F.col(value))).alias(name))
    return hist.groupBy(*keys).agg(*picks)


def ordered_fold(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    order: str,
    chunk: int = 1 << 16,
) -> DataFrame:
    """Fold each group's values, in ``order`` ascending, as ``v1 + "_" + vk + "*" ...``.

    ``a, b, c`` gives ``a_b*_c*`` and one value gives itself.  The fold is a
    plain concatenation of per-value pieces, so it is built in two levels:
    ordered partial strings per chunk of ``chunk`` consecutive order values,
    then the chunks joined in chunk order.  No task sorts a whole group;
    only the final string of a group is held whole, as the result requires.
    ``order`` must be an integral column that is unique within a group.
    """
    keys = list(group)
    rows = df.filter(F.col(value).isNotNull()).select(
        *keys, F.col(order).alias("_o"), F.col(value).alias("_v")
    )
    partial = rows.groupBy(*keys, F.floor(F.col("_o") / chunk).alias("_chunk")).agg(
        F.expr("listagg(concat('_', _v, '*')) WITHIN GROUP (ORDER BY _o)").alias("_s"),
        F.min_by("_v", "_o").alias("_first"),
        F.min("_o").alias("_start"),
    )
    whole = partial.groupBy(*keys).agg(
        F.expr("listagg(_s) WITHIN GROUP (ORDER BY _chunk)").alias("_all"),
        F.min_by("_first", "_start").alias("_head"),
    )
    # The first value enters without its "_" and "*".
    return whole.select(
        *keys,
        F.concat(F.col("_head"), F.expr("substr(_all, length(_head) + 3)")).alias("folded"),
    )


def fold_as_combined(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """The string reducer ``(acc, v) -> acc + "_" + v + "*"`` applied the way a
    key/value reduction applies it: first within each input partition, in
    arrival order, then across the partial results.

    The reducer is neither associative nor commutative, so the result
    depends on how the rows are spread over partitions; this is the
    order-free counterpart of ``ordered_fold``.
    """
    keys = list(group)

    def fold(arr):
        # The pieces are joined once; adding them one by one copies the text each time.
        rest = F.slice(arr, 2, F.greatest(F.size(arr) - 1, F.lit(0)))
        return F.concat(F.get(arr, 0), F.array_join(F.transform(rest, lambda v: F.concat(F.lit("_"), v, F.lit("*"))), ""))

    rows = df.filter(F.col(value).isNotNull())
    partial = rows.groupBy(*keys, F.spark_partition_id().alias("_p")).agg(
        F.collect_list(value).alias("_vals")
    ).select(*keys, fold(F.col("_vals")).alias("_part"))
    return partial.groupBy(*keys).agg(F.collect_list("_part").alias("_parts")).select(
        *keys, fold(F.col("_parts")).alias("folded")
    )


__all__ = ["share", "discrete_quantiles", "ordered_fold", "fold_as_combined"]
