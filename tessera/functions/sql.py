"""Register the library's scalar functions for use from SQL text.

Spark SQL functions declared with ``CREATE TEMPORARY FUNCTION ... RETURN``
are inlined as native expressions, so queries that call them keep
whole-stage code generation and need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Both arrays are sorted together, the elements of r first among equals.  Of each run
# of equals with k elements of r, the first k elements of l stay, in l's order.
# transform(array(x), y -> ...)[0] computes x once.
_BAG_INTERSECT = """
CASE WHEN l IS NOT NULL THEN transform(array_sort(transform(
  transform(
    array(array_sort(concat(
      transform(filter(coalesce(r, array()), x -> x IS NOT NULL), x -> struct(x AS v, -1 AS i)),
      transform(l, (x, i) -> struct(x AS v, i AS i))))),
    items -> transform(
      array(filter(
        transform(items, (e, p) -> CASE WHEN p = 0 OR NOT (e.v <=> get(items, p - 1).v) THEN p END),
        p -> p IS NOT NULL)),
      starts -> flatten(transform(starts, (start, n) -> transform(
        array(slice(items, start + 1, coalesce(get(starts, n + 1), size(items)) - start)),
        equal -> transform(array(size(filter(equal, e -> e.i < 0))), k -> slice(equal, k + 1, k))[0])[0])))[0])[0],
  e -> struct(e.i AS i, e.v AS v))), e -> e.v) END
"""

# name -> (parameters, return type, body); each body is plain Spark SQL.
SQL_FUNCTIONS = {
    "to_fahrenheit": ("a DOUBLE", "DOUBLE", "((a * 9.0D) / 5.0D) + 32.0D"),
    "strlen": ("s STRING", "INT", "char_length(s)"),
    "arr_len": ("a ARRAY<STRING>", "INT", "CASE WHEN a IS NULL THEN NULL ELSE size(a) END"),
    "bag_intersect": (
        "l ARRAY<STRING>, r ARRAY<STRING>",
        "ARRAY<STRING>",
        _BAG_INTERSECT,
    ),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the temporary SQL functions; returns their names."""
    for name, (params, ret, body) in SQL_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {ret} RETURN {body}"
        )
    return list(SQL_FUNCTIONS)


__all__ = ["SQL_FUNCTIONS", "register_sql_functions"]
