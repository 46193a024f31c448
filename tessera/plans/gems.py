"""Reports over the gem price list.

The raw list is text as read from a CSV with a header.  ``typed`` applies
the typed ingest lazily, so a report that needs three columns still reads
three columns from the scan.  Export reports write under a fresh folder
inside the cluster's shared checkpoint folder and read their output back.
Each ``*_SQL`` constant states the report over views named after the
tables, starting from ``TYPED_GEMS_CTE``, which types the rows by the same
number rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.sql import register_sql_functions
from tessera.functions.numeric import (
    double_text,
    fahrenheit,
    power_of_sum,
    root_of_product,
    safe_quotient,
    sum_of_squares,
    truncated_remainder,
)
from tessera.operators.aggregates import fold_as_combined, ordered_fold
from tessera.operators.nested import bag_intersect
from tessera.operators.ranking import ranks_within
from tessera.session import fresh_folder, join_small
from tessera.sources.gems import (
    RAW_COLUMNS,
    number_text,
    read_gem_csv,
    typed_gems,
    write_gem_csv,
    write_strict_typed_gems,
    write_typed_gems,
)
from tessera.sources.tables import Tables

VALUE_COLUMNS = ("carat", "color", "clarity", "x", "y", "z", "depth", "arr1", "arr2")

#: Filtered stones that a join broadcasts at most: about 10 MB, Spark's own limit.
FEW_STONES = 100_000

JSON_SCHEMA = T.StructType(
    [
        T.StructField("gem_id", T.LongType()),
        T.StructField("carat", T.DoubleType()),
        T.StructField("color", T.StringType()),
        T.StructField("arr1", T.ArrayType(T.DoubleType())),
    ]
)

# DuckDB: the typed rows under the same number rule as the library.
TYPED_GEMS_CTE = r"""
WITH num AS (
  SELECT *,
    CAST(NULLIF(regexp_extract(carat, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS c_n,
    CAST(NULLIF(regexp_extract(x, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS x_n,
    CAST(NULLIF(regexp_extract(y, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS y_n,
    CAST(NULLIF(regexp_extract(z, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS z_n
  FROM gems),
typed AS (
  SELECT gem_id, c_n AS carat, color, clarity, x_n AS x, y_n AS y, z_n AS z, depth,
         [x_n, y_n, z_n] AS arr1, [color, clarity, depth] AS arr2
  FROM num WHERE c_n IS NOT NULL AND x_n IS NOT NULL AND y_n IS NOT NULL AND z_n IS NOT NULL)
"""


def raw(spark: SparkSession, folder: str) -> DataFrame:
    """The raw gem list as text columns."""
    return Tables(spark, folder).gems


def typed(spark: SparkSession, folder: str) -> DataFrame:
    """The typed stones of ``folder``'s raw gem list (see ``sources.gems.typed_gems``)."""
    return typed_gems(raw(spark, folder))


def filtered(df: DataFrame, min_carat: float = 0.2, y_values=(0.0, 4.0)) -> DataFrame:
    """Stones heavier than ``min_carat`` whose y is one of ``y_values``."""
    return df.filter((F.col("carat") > min_carat) & F.col("y").isin(*y_values))


# ---------------------------------------------------------------- ingest and exports


def typed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Type the raw list, quarantine bad rows, write both, return the typed table."""
    out = fresh_folder(spark, "gems-typed")
    typed_df, _quarantine = write_typed_gems(spark, raw(spark, folder), out + "/typed", out + "/quarantine")
    return typed_df


TYPED_INGEST_SQL = TYPED_GEMS_CTE + "SELECT * FROM typed"


def typed_ingest_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Strict typed ingest: fails on the first unparsable number, leaving no output."""
    out = fresh_folder(spark, "gems-strict")
    return write_strict_typed_gems(spark, raw(spark, folder), out + "/typed")


def parquet_export(spark: SparkSession, folder: str) -> DataFrame:
    """gem_id, color and clarity written to a new Parquet folder and read back."""
    path = fresh_folder(spark, "gems-parquet")
    raw(spark, folder).select("gem_id", "color", "clarity").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


PARQUET_EXPORT_SQL = "SELECT gem_id, color, clarity FROM gems"


def write_gem_json(spark: SparkSession, folder: str) -> str:
    """Write typed (gem_id, carat, color, arr1) as JSON lines; returns the folder."""
    path = fresh_folder(spark, "gems.json")
    typed(spark, folder).select("gem_id", "carat", "color", "arr1").write.mode("errorifexists").option(
        "ignoreNullFields", "false"
    ).json(path)
    return path


def json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Typed (gem_id, carat, color, arr1) written as JSON lines and read back with a declared schema."""
    return spark.read.schema(JSON_SCHEMA).json(write_gem_json(spark, folder))


JSON_EXPORT_SQL = TYPED_GEMS_CTE + "SELECT gem_id, carat, color, arr1 FROM typed"


def json_explode(spark: SparkSession, folder: str) -> DataFrame:
    """JSON lines read back with a declared schema, one row per dimension."""
    back = spark.read.schema(JSON_SCHEMA).json(write_gem_json(spark, folder))
    return back.select("gem_id", F.posexplode("arr1").alias("pos", "dim")).select(
        "gem_id", F.col("pos").cast("int").alias("pos"), "dim"
    )


JSON_EXPLODE_SQL = TYPED_GEMS_CTE + """
SELECT gem_id, CAST(p - 1 AS INT) AS pos, arr1[p] AS dim FROM typed, range(1, 4) t(p)
"""


def csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw list as CSV with a header and read it back as text.

    Nulls are written as nothing and empty text as ``""``, so the two stay
    apart; white space around fields is kept on both sides.
    """
    path = fresh_folder(spark, "gems-csv")
    write_gem_csv(raw(spark, folder), path)
    return read_gem_csv(spark, path)


CSV_ROUNDTRIP_SQL = """
SELECT CAST(gem_id AS VARCHAR) AS gem_id, carat, cut, color, clarity, depth, table_pct, price, x, y, z FROM gems
"""


def schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name and SQL type of each column of the typed table."""
    fields = typed(spark, folder).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, col_name string, data_type string")


# ---------------------------------------------------------------- projections and filters


def gem_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Stones heavier than 0.2 carat whose y is exactly 0 or 4."""
    return filtered(typed(spark, folder))


GEM_FILTER_SQL = TYPED_GEMS_CTE + "SELECT * FROM typed WHERE carat > 0.2 AND y IN (0, 4)"


def drop_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows without a null in any column or a NaN in any double column."""
    return typed(spark, folder).na.drop(how="any")


DROP_NULLS_SQL = TYPED_GEMS_CTE + """
SELECT * FROM typed
WHERE color IS NOT NULL AND clarity IS NOT NULL AND depth IS NOT NULL
  AND NOT isnan(carat) AND NOT isnan(x) AND NOT isnan(y) AND NOT isnan(z)
"""


def sorted_gems(spark: SparkSession, folder: str) -> DataFrame:
    """All typed stones by x descending, y ascending, then gem_id."""
    return typed(spark, folder).orderBy(
        F.col("x").desc_nulls_last(), F.col("y").asc_nulls_last(), F.col("gem_id").asc()
    )


SORTED_GEMS_SQL = TYPED_GEMS_CTE + "SELECT * FROM typed ORDER BY x DESC NULLS LAST, y NULLS LAST, gem_id"


def fahrenheit_x(spark: SparkSession, folder: str) -> DataFrame:
    """``x * 9 / 5 + 32`` for every stone."""
    return typed(spark, folder).select("gem_id", "color", "clarity", fahrenheit(F.col("x")).alias("x_f"))


FAHRENHEIT_X_SQL = TYPED_GEMS_CTE + "SELECT gem_id, color, clarity, ((x * 9.0) / 5.0) + 32.0 AS x_f FROM typed"


def lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Per stone: code points in color and elements in the text array."""
    return typed(spark, folder).select(
        "gem_id", F.char_length("color").alias("color_len"), F.size("arr2").alias("arr2_len")
    )


LENGTHS_SQL = TYPED_GEMS_CTE + """
SELECT gem_id, CAST(length(color) AS INT) AS color_len, CAST(len(arr2) AS INT) AS arr2_len FROM typed
"""


def numeric_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per stone: x / y, the truncated remainder, sqrt(x * y), (x + y)^2 and x^2 + y^2 + z^2."""
    x, y, z = F.col("x"), F.col("y"), F.col("z")
    return typed(spark, folder).select(
        "gem_id",
        safe_quotient(x, y).alias("quotient"),
        truncated_remainder(x, y).alias("remainder"),
        root_of_product(x, y).alias("mul_root"),
        power_of_sum(x, y, 2).alias("pow_sum"),
        sum_of_squares(x, y, z).alias("sum_square"),
    )


NUMERIC_FEATURES_SQL = TYPED_GEMS_CTE + """
SELECT gem_id,
  CASE WHEN y = 0 THEN NULL ELSE x / y END AS quotient,
  CASE WHEN y = 0 THEN NULL ELSE x - y * trunc(x / y) END AS remainder,
  CASE WHEN x * y < 0 THEN 'nan'::DOUBLE ELSE sqrt(x * y) END AS mul_root,
  (x + y) * (x + y) AS pow_sum,
  x * x + y * y + z * z AS sum_square
FROM typed
"""


def explode_dims(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of each stone's dimension array, with all typed columns."""
    return typed(spark, folder).withColumn("new_clo_from_arr", F.explode("arr1"))


EXPLODE_DIMS_SQL = TYPED_GEMS_CTE + "SELECT *, unnest(arr1) AS new_clo_from_arr FROM typed"


def color_depth_map(spark: SparkSession, folder: str) -> DataFrame:
    """A one-entry map {color: depth} per stone, expanded back into key and value rows."""
    m = F.create_map(F.col("color"), F.col("depth"))
    return (
        typed(spark, folder)
        .filter(F.col("color").isNotNull())
        .select("gem_id", F.explode(m).alias("key", "value"))
    )


COLOR_DEPTH_MAP_SQL = TYPED_GEMS_CTE + "SELECT gem_id, color AS key, depth AS value FROM typed WHERE color IS NOT NULL"


def flat_values(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of each stone's text array, with its color.

    Grouping by color and expanding the groups again returns the same bag
    of rows, so the plan skips the grouping and its shuffle.
    """
    return typed(spark, folder).select("color", F.explode("arr2").alias("value"))


FLAT_VALUES_SQL = TYPED_GEMS_CTE + "SELECT color, unnest(arr2) AS value FROM typed"


def vv_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of text-array elements, over all stones, containing 'VV'."""
    hits = F.size(F.filter("arr2", lambda e: e.contains("VV")))
    return typed(spark, folder).agg(F.coalesce(F.sum(hits), F.lit(0)).cast("bigint").alias("vv_count"))


VV_COUNT_SQL = TYPED_GEMS_CTE + """
SELECT CAST(coalesce(sum(len(list_filter(arr2, lambda e: contains(e, 'VV')))), 0) AS BIGINT) AS vv_count FROM typed
"""


def bag_intersect_dims(spark: SparkSession, folder: str) -> DataFrame:
    """Per stone, the multiset intersection of its dimensions (as text) with its text array.

    The text form of the dimensions is projected once as a column, so the
    occurrence counts inside the filter read it instead of recomputing it.
    """
    dims = typed(spark, folder).select("gem_id", F.transform("arr1", double_text).alias("_t"), "arr2")
    return dims.select("gem_id", bag_intersect(F.col("_t"), F.col("arr2")).alias("inter"))


def set_intersect_dims(spark: SparkSession, folder: str) -> DataFrame:
    """Per stone, the distinct values in both its dimension text and its text array."""
    left = F.transform("arr1", double_text)
    return typed(spark, folder).select("gem_id", F.array_intersect(left, F.col("arr2")).alias("inter"))


# ---------------------------------------------------------------- set operations and joins


def distinct_gems(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct typed stones over the nine value columns, arrays included."""
    return typed(spark, folder).select(*VALUE_COLUMNS).distinct()


DISTINCT_GEMS_SQL = TYPED_GEMS_CTE + "SELECT DISTINCT carat, color, clarity, x, y, z, depth, arr1, arr2 FROM typed"


def union_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stones followed by the filtered stones, duplicates kept."""
    t = typed(spark, folder)
    return t.select(*VALUE_COLUMNS).distinct().unionByName(filtered(t).select(*VALUE_COLUMNS))


UNION_FILTERED_SQL = TYPED_GEMS_CTE + """
SELECT DISTINCT carat, color, clarity, x, y, z, depth, arr1, arr2 FROM typed
UNION ALL
SELECT carat, color, clarity, x, y, z, depth, arr1, arr2 FROM typed WHERE carat > 0.2 AND y IN (0, 4)
"""


def join_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Every typed stone paired with every filtered stone of equal carat and color.

    The typed list is written once and both sides read it, so its text is converted once
    and not again for every pair.  If a count finds few filtered stones they are broadcast
    and the list stays where it is; otherwise both sides shuffle and skewed keys are split.
    """
    path = fresh_folder(spark, "gems-to-pair")
    columns = ("carat", "color", "gem_id", "clarity", "x", "y", "z")
    typed(spark, folder).select(*columns).write.mode("errorifexists").parquet(path)
    left = spark.read.parquet(path)
    right = left.select("carat", "color", "y", *[F.col(c).alias(f"{c}_r") for c in columns[2:]])
    # Parquet skips rows of -0.0 where 0.0 is asked for; the sum is 0.0 for both.
    right = filtered(right.withColumn("y", F.col("y") + F.lit(0.0))).drop("y")
    return join_small(left, right, ["carat", "color"], max_rows=FEW_STONES)


JOIN_FILTERED_SQL = TYPED_GEMS_CTE + """
SELECT l.carat, l.color, l.gem_id, l.clarity, l.x, l.y, l.z,
       r.gem_id AS gem_id_r, r.clarity AS clarity_r, r.x AS x_r, r.y AS y_r, r.z AS z_r
FROM typed l JOIN (SELECT * FROM typed WHERE carat > 0.2 AND y IN (0, 4)) r
  ON l.carat = r.carat AND l.color = r.color
"""


def sample_gems(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Bernoulli sample: each row kept independently; the seed makes it repeatable."""
    return typed(spark, folder).sample(withReplacement=False, fraction=fraction, seed=seed)


def hash_sample(spark: SparkSession, folder: str, modulus: int = 100) -> DataFrame:
    """Rows whose id's MD5, first 8 hex digits as an unsigned integer, divides by ``modulus``."""
    digits = F.conv(F.substring(F.md5(F.col("gem_id").cast("string")), 1, 8), 16, 10).cast("bigint")
    return typed(spark, folder).filter(digits % modulus == 0)


HASH_SAMPLE_SQL = TYPED_GEMS_CTE + """
SELECT * FROM typed WHERE ('0x' || substr(md5(CAST(gem_id AS VARCHAR)), 1, 8))::UBIGINT % 100 = 0
"""


# ---------------------------------------------------------------- aggregates


def color_depth_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Per color and depth text: stones with a clarity, sum of x - 2y, and mean y."""
    return typed(spark, folder).groupBy("color", "depth").agg(
        F.count("clarity").alias("count"),
        F.sum(F.col("x") - 2 * F.col("y")).alias("sum"),
        F.avg("y").alias("mean"),
    )


COLOR_DEPTH_AGG_SQL = TYPED_GEMS_CTE + """
SELECT color, depth, count(clarity) AS count, sum(x - 2 * y) AS sum, avg(y) AS mean FROM typed GROUP BY color, depth
"""


def sum_max_by_color_clarity(spark: SparkSession, folder: str) -> DataFrame:
    """Sum and maximum of x per color and clarity, written as SQL over the typed rows."""
    return spark.sql(
        "SELECT color, clarity, sum(x) AS sum_x, max(x) AS max_x FROM {gems} GROUP BY color, clarity",
        gems=typed(spark, folder),
    )


SUM_MAX_BY_COLOR_CLARITY_SQL = TYPED_GEMS_CTE + """
SELECT color, clarity, sum(x) AS sum_x, max(x) AS max_x FROM typed GROUP BY color, clarity
"""


def z_sum_by_color(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of z per color."""
    return typed(spark, folder).groupBy("color").agg(F.sum("z").alias("z_sum"))


Z_SUM_BY_COLOR_SQL = TYPED_GEMS_CTE + "SELECT color, sum(z) AS z_sum FROM typed GROUP BY color"


def count_by_color_clarity(spark: SparkSession, folder: str) -> DataFrame:
    """Number of stones per (color, clarity), nulls as their own groups."""
    return typed(spark, folder).groupBy("color", "clarity").agg(F.count(F.lit(1)).alias("count"))


COUNT_BY_COLOR_CLARITY_SQL = TYPED_GEMS_CTE + "SELECT color, clarity, count(*) AS count FROM typed GROUP BY color, clarity"


def group_rows(spark: SparkSession, folder: str, chunk: int = 1 << 16) -> DataFrame:
    """Per color and clarity, the list of (gem_id, y, z) ordered by gem_id.

    Built in two levels: sorted lists per chunk of ``chunk`` consecutive
    ids, then the chunk lists concatenated in chunk order, so no task sorts
    a whole hot group.
    """
    t = typed(spark, folder)
    member = F.struct("gem_id", "y", "z")
    part = t.groupBy("color", "clarity", F.floor(F.col("gem_id") / chunk).alias("_chunk")).agg(
        F.sort_array(F.collect_list(member)).alias("_m")
    )
    return part.groupBy("color", "clarity").agg(
        F.flatten(
            F.transform(F.sort_array(F.collect_list(F.struct("_chunk", "_m"))), lambda p: p["_m"])
        ).alias("members")
    )


GROUP_ROWS_SQL = TYPED_GEMS_CTE + """
SELECT color, clarity, list({'gem_id': gem_id, 'y': y, 'z': z} ORDER BY gem_id) AS members
FROM typed GROUP BY color, clarity
"""


def row_number_by_color(spark: SparkSession, folder: str) -> DataFrame:
    """Stones numbered within their color by x descending, ties by gem_id.

    A color with too many stones for one task is numbered in slices.
    """
    t = typed(spark, folder).select("gem_id", "color", "clarity", "x")
    ranked = ranks_within(t, ["color"], "x", ["gem_id"], names=("_r", "_d", "rank"))
    return ranked.select("gem_id", "color", "clarity", "x", "rank")


ROW_NUMBER_BY_COLOR_SQL = TYPED_GEMS_CTE + """
SELECT gem_id, color, clarity, x,
  CAST(row_number() OVER (PARTITION BY color ORDER BY x DESC NULLS LAST, gem_id) AS INT) AS rank
FROM typed
"""


def clarity_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Per color, the clarity values in gem_id order folded as ``c1_c2*_c3*...``."""
    t = typed(spark, folder).filter(F.col("color").isNotNull())
    return ordered_fold(t, ["color"], "clarity", "gem_id")


CLARITY_FOLD_SQL = TYPED_GEMS_CTE + """
SELECT color,
  string_agg(CASE WHEN rn = 1 THEN clarity ELSE '_' || clarity || '*' END, '' ORDER BY gem_id) AS folded
FROM (SELECT color, clarity, gem_id, row_number() OVER (PARTITION BY color ORDER BY gem_id) AS rn
      FROM typed WHERE color IS NOT NULL AND clarity IS NOT NULL)
GROUP BY color
"""


def clarity_reduce_as_combined(spark: SparkSession, folder: str) -> DataFrame:
    """The string reducer combined per input partition, then across partitions."""
    t = typed(spark, folder).filter(F.col("color").isNotNull())
    return fold_as_combined(t, ["color"], "clarity")



def sql_functions(spark: SparkSession, folder: str) -> DataFrame:
    """The typed stones queried in SQL through the library's registered functions.

    ``to_fahrenheit``, ``strlen``, ``arr_len`` and ``bag_intersect`` are SQL
    functions with SQL bodies, so Spark inlines them as native expressions.
    """
    register_sql_functions(spark)
    return spark.sql(
        """
        SELECT gem_id,
               to_fahrenheit(x) AS x_f,
               strlen(color) AS color_len,
               arr_len(arr2) AS arr2_len,
               bag_intersect(dims, arr2) AS inter
        FROM (SELECT *, transform(arr1, v -> CAST(v AS STRING)) AS dims FROM {gems})
        """,
        gems=typed(spark, folder),
    )


MEASURES = ("carat", "depth", "table_pct", "price", "x", "y", "z")


def with_measures(gems: DataFrame) -> DataFrame:
    """The list with all measures as numbers; what is no plain decimal number becomes null."""
    numbers = {c: number_text(F.col(c)).cast("double") for c in MEASURES}
    return gems.withColumns({"gem_id": F.col("gem_id").cast("bigint")} | numbers)


def headerless_load(spark: SparkSession, folder: str) -> DataFrame:
    """The whole price list, written as CSV without a header and read back by position."""
    path = fresh_folder(spark, "gems-headerless.csv")
    write_gem_csv(raw(spark, folder), path, header=False)
    return with_measures(read_gem_csv(spark, path, header=False))


HEADERLESS_LOAD_SQL = "SELECT gem_id, " + ", ".join(
    rf"CAST(NULLIF(regexp_extract({c}, '^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS {c}"
    if c in MEASURES
    else c
    for c in RAW_COLUMNS[1:]
) + " FROM gems"
