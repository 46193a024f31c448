"""Comparing the item sets of entities without building a set per entity.

Each entity's set is the distinct ``(entity, item)`` pairs.  An anchor's set is
one small array, so comparing with it takes two counts per entity and no join:
``m`` matched items and ``n`` items; with ``t`` the anchor's size, overlap
is ``m > 0``, superset is ``m = t`` and equality is ``m = t = n``.
Relational division against a universe is the same count against the
universe's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_pairs(df: DataFrame, entity: str, item: str) -> DataFrame:
    """Distinct (entity, item) pairs."""
    return df.select(entity, item).distinct()


def compare_with_anchor(
    df: DataFrame, entity: str, item: str, anchor, mode: str
) -> DataFrame:
    """Entities other than ``anchor`` whose item set relates to the anchor's.

    ``mode`` is ``"overlap"`` (at least one common item; ``nums`` is the
    number in common), ``"superset"`` (every anchor item; ``nums`` is the
    entity's set size) or ``"equal"`` (same set; ``nums`` is its size).  An
    anchor without items yields no rows.
    """
    # Items are wrapped, so that a missing one counts as an item that nothing matches.
    own = df.filter(F.col(entity) == F.lit(anchor)).agg(F.collect_set(F.struct(item))).scalar()
    pairs = item_pairs(df.filter(F.col(entity) != F.lit(anchor)), entity, item)
    matches = F.col(item).isNotNull() & F.array_contains(own, F.struct(item))
    counts = pairs.groupBy(entity).agg(F.count(F.lit(1)).alias("n"), F.count_if(matches).alias("m"))
    t = F.size(own)
    if mode == "overlap":
        kept = counts.filter(F.col("m") > 0).select(entity, F.col("m").alias("nums"))
    elif mode == "superset":
        kept = counts.filter((F.col("m") == t) & (t > 0)).select(entity, F.col("n").alias("nums"))
    elif mode == "equal":
        kept = counts.filter((F.col("m") == t) & (F.col("n") == t) & (t > 0)).select(
            entity, F.col("n").alias("nums")
        )
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return kept


def distinct_counts(df: DataFrame, entity: str, item: str, name: str = "nums") -> DataFrame:
    """Number of distinct items per entity, from deduplicated pairs."""
    return df.groupBy(entity).agg(F.count_distinct(item).alias(name))


def universe_size(df: DataFrame, item: str):
    """Scalar subquery: the number of distinct items in ``df``."""
    return df.agg(F.count_distinct(item)).scalar()


def _in_universe(df: DataFrame, item: str, universe: DataFrame) -> DataFrame:
    """Rows of ``df`` whose item is one of the universe's items."""
    return df.join(universe.select(item).distinct(), item, "left_semi")


def covering(df: DataFrame, entity: str, item: str, universe: DataFrame | None = None) -> DataFrame:
    """Entities whose distinct items cover the whole universe (relational division).

    The universe is the distinct items of ``universe`` or, by default, of
    ``df`` itself.  Only an entity's items inside the universe count, so an
    item the universe lacks never stands in for a missing one.  ``nums`` is
    the universe's size.
    """
    if universe is None:
        size = universe_size(df, item)
        return distinct_counts(df, entity, item).filter(F.col("nums") == size)
    size = universe_size(universe, item)
    counts = distinct_counts(_in_universe(df, item, universe), entity, item)
    return counts.filter(F.col("nums") == size)


def missing_some(df: DataFrame, entity: str, item: str, universe: DataFrame | None = None) -> DataFrame:
    """Entities with at least one item, lacking at least one universe item.

    ``nums`` is the entity's number of distinct items, inside the universe
    or not.
    """
    if universe is None:
        size = universe_size(df, item)
        return distinct_counts(df, entity, item).filter(F.col("nums") < size)
    size = universe_size(universe, item)
    matched = distinct_counts(_in_universe(df, item, universe), entity, item, "_m")
    return (
        distinct_counts(df, entity, item)
        .join(matched, entity, "left")
        .filter(F.coalesce(F.col("_m"), F.lit(0)) < size)
        .select(entity, "nums")
    )


__all__ = [
    "item_pairs",
    "compare_with_anchor",
    "distinct_counts",
    "universe_size",
    "covering",
    "missing_some",
]
