"""Array and map column operators, applied row by row with native expressions.

Indexes start at 0 here; Spark's ``slice``, ``array_insert`` and
``array_position`` start at 1, and the conversion happens inside.
Multiset operators sort both arrays together, so that long arrays stay cheap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, not again for every element that needs it."""
    return F.get(F.transform(F.array(value), use), 0)


def _runs_of_equals(left: Column, right: Column, keep: Callable[[Column, Column], Column]) -> Column:
    """The elements of ``left`` that ``keep`` leaves of each run of equal elements, in ``left``'s order.

    Both arrays are sorted together.  ``keep`` gets a run, in which the elements of
    ``right`` come first, and their number.
    """
    wanted = F.transform(
        F.filter(F.coalesce(right, F.array()), lambda x: x.isNotNull()), lambda x: F.struct(x.alias("v"), F.lit(-1).alias("i"))
    )
    both = F.array_sort(F.concat(wanted, F.transform(left, lambda x, i: F.struct(x.alias("v"), i.alias("i")))))

    def picked(items: Column) -> Column:
        begins = lambda e, p: (p == 0) | ~e["v"].eqNullSafe(F.get(items, p - 1)["v"])
        starts = F.filter(F.transform(items, lambda e, p: F.when(begins(e, p), p)), lambda p: p.isNotNull())
        return _once(starts, lambda at: F.flatten(F.transform(at, lambda start, n: run(items, at, start, n))))

    def run(items: Column, starts: Column, start: Column, n: Column) -> Column:
        end = F.coalesce(F.get(starts, n + 1), F.size(items))
        return _once(
            F.slice(items, start + 1, end - start),
            lambda equal: _once(F.size(F.filter(equal, lambda e: e["i"] < 0)), lambda others: keep(equal, others)),
        )

    in_order = F.array_sort(F.transform(_once(both, picked), lambda e: F.struct(e["i"], e["v"])))
    return F.when(left.isNotNull(), F.transform(in_order, lambda e: e["v"]))


def bag_intersect(left: Column, right: Column) -> Column:
    """Multiset intersection in ``left``'s order.

    The k-th occurrence of a value in ``left`` survives when ``right``
    holds the value at least k times.  Null elements never match.
    """
    return _runs_of_equals(left, right, lambda equal, others: F.slice(equal, others + 1, others))


def bag_difference(left: Column, right: Column) -> Column:
    """Multiset difference in ``left``'s order.

    The k-th occurrence of a value in ``left`` survives when ``right``
    holds the value fewer than k times.  Null elements always survive.
    """
    return _runs_of_equals(left, right, lambda equal, others: F.slice(equal, others * 2 + 1, F.size(equal)))


def append(arr: Column, value) -> Column:
    return F.array_append(arr, F.lit(value) if not isinstance(value, Column) else value)


def insert_at(arr: Column, index: int, value) -> Column:
    """Insert before the 0-based ``index``; a short array is padded with nulls."""
    v = F.lit(value) if not isinstance(value, Column) else value
    return F.array_insert(arr, F.lit(index + 1), v)


def delete_at(arr: Column, index: int) -> Column:
    """Remove the element at the 0-based ``index`` (unchanged if out of range)."""
    return F.filter(arr, lambda _x, i: i != index)


def remove_first(arr: Column, value) -> Column:
    """Remove the first element equal to ``value``; later equal elements stay."""
    v = F.lit(value) if not isinstance(value, Column) else value
    pos = F.array_position(arr, v)
    return F.filter(arr, lambda _x, i: (pos == 0) | (i != pos - 1))


def update_at(arr: Column, index: int, value) -> Column:
    """Replace the element at the 0-based ``index``; unchanged if out of range."""
    v = F.lit(value) if not isinstance(value, Column) else value
    return F.transform(arr, lambda x, i: F.when(i == index, v).otherwise(x))


def element_at(arr: Column, index: int) -> Column:
    """Element at the 0-based ``index``; null when the array is too short."""
    return F.get(arr, index)


def first_match(arr: Column, predicate) -> Column:
    """First element meeting ``predicate``; null if none."""
    return F.get(F.filter(arr, predicate), 0)


def index_of(arr: Column, value) -> Column:
    """0-based index of the first element equal to ``value``, -1 if absent."""
    v = F.lit(value) if not isinstance(value, Column) else value
    return (F.array_position(arr, v) - 1).cast("int")


def half_open(arr: Column, start: int, stop: int) -> Column:
    """Elements at 0-based indexes [start, stop)."""
    return F.slice(arr, start + 1, stop - start)


def drop_left(arr: Column, n: int) -> Column:
    return F.filter(arr, lambda _x, i: i >= n)


def drop_right(arr: Column, n: int) -> Column:
    return F.filter(arr, lambda _x, i: i < F.size(arr) - n)


def drop_while(arr: Column, predicate) -> Column:
    """Remove the longest leading run of elements meeting ``predicate``.

    A null element, or one for which the predicate is false, ends the run.
    """
    stops = F.transform(arr, lambda x: F.coalesce(~predicate(x), F.lit(True)))
    first_stop = F.array_position(stops, F.lit(True))
    return F.filter(arr, lambda _x, i: (first_stop > 0) & (i >= first_stop - 1))


def distinct_first(arr: Column) -> Column:
    """First occurrence of each value, in order; nulls count as one value."""
    return F.array_distinct(arr)


def sort_nulls_first(arr: Column) -> Column:
    return F.sort_array(arr, asc=True)


def sort_desc_nulls_last(arr: Column) -> Column:
    return F.sort_array(arr, asc=False)


def map_without(m: Column, key) -> Column:
    return F.map_filter(m, lambda k, _v: k != F.lit(key))


def map_with(m: Column, key, value) -> Column:
    """Set ``key`` to ``value``, replacing an existing entry."""
    rest = F.map_filter(m, lambda k, _v: k != F.lit(key))
    return F.map_concat(rest, F.create_map(F.lit(key), F.lit(value).cast("bigint") if not isinstance(value, Column) else value))


def map_total(m: Column) -> Column:
    """Sum of a map's values."""
    return F.aggregate(F.map_values(m), F.lit(0).cast("bigint"), lambda acc, v: acc + v)


__all__ = [
    "bag_intersect",
    "bag_difference",
    "append",
    "insert_at",
    "delete_at",
    "remove_first",
    "update_at",
    "element_at",
    "first_match",
    "index_of",
    "half_open",
    "drop_left",
    "drop_right",
    "drop_while",
    "distinct_first",
    "sort_nulls_first",
    "sort_desc_nulls_last",
    "map_without",
    "map_with",
    "map_total",
]
