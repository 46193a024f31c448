"""Typed ingest of the gem price list.

The list arrives as a CSV with a header, every field text.  ``typed_gems``
keeps the rows whose carat and three dimensions are plain decimal numbers,
types them as doubles and adds two array columns: ``arr1 = [x, y, z]`` and
``arr2 = [color, clarity, depth]``.  The other rows go to a quarantine that
names the failing fields, so every input row lands in exactly one place.
``strict_typed_gems`` instead aborts on the first bad number, leaving no
output behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import path_exists, remove_own_folder

# optional sign, digits, optional fraction, optional exponent; surrounding white space allowed
NUMBER_PATTERN = r"^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$"

NUMERIC_FIELDS = ("carat", "x", "y", "z")

TYPED_COLUMNS = ("gem_id", "carat", "color", "clarity", "x", "y", "z", "depth", "arr1", "arr2")

RAW_COLUMNS = (
    "gem_id", "carat", "cut", "color", "clarity", "depth", "table_pct", "price", "x", "y", "z",
)


ROWS_PER_CSV_FILE = 1_000_000


def read_gem_csv(spark: SparkSession, path: str, line_breaks: bool = True, header: bool = True) -> DataFrame:
    """The gem list as written, every field read as text.

    An unquoted empty field reads as null and a quoted one (``""``) as empty
    text; the null marker is set to a NUL character, which text never holds,
    so that the two stay apart.  Quoted fields may hold line breaks, so each file
    is read by one task; with ``line_breaks=False`` every line is a row, and many
    tasks share a large file.  Without a ``header`` line the fields are named by
    their position in ``RAW_COLUMNS``.
    """
    reader = (
        spark.read.option("header", header)
        .option("inferSchema", "false")
        .option("multiLine", line_breaks)
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
    )
    if header:
        return reader.csv(path)
    by_position = ", ".join(f"_c{i} string" for i in range(len(RAW_COLUMNS)))
    return reader.schema(by_position).csv(path).toDF(*RAW_COLUMNS)


def write_gem_csv(raw: DataFrame, path: str, header: bool = True) -> None:
    """Write the raw gem list as CSV, with a header line unless ``header`` is false.

    Nulls are written as nothing and empty text as ``""``, so ``read_gem_csv``
    tells them apart; white space around fields is kept.  Files are limited in
    rows, since each is read by one task.
    """
    (
        raw.select(*RAW_COLUMNS)
        .write.mode("errorifexists")
        .option("header", header)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("maxRecordsPerFile", ROWS_PER_CSV_FILE)
        .csv(path)
    )


def number_text(field: Column) -> Column:
    """The trimmed literal if ``field`` is a plain decimal number, else null."""
    core = F.regexp_extract(field, NUMBER_PATTERN, 1)
    return F.when(core != "", core)


def _typed(df: DataFrame, number) -> DataFrame:
    x, y, z = (number(c) for c in ("x", "y", "z"))
    return df.select(
        F.col("gem_id").cast("bigint").alias("gem_id"),
        number("carat").alias("carat"),
        F.col("color"),
        F.col("clarity"),
        x.alias("x"),
        y.alias("y"),
        z.alias("z"),
        F.col("depth"),
        F.array(x, y, z).alias("arr1"),
        F.array(F.col("color"), F.col("clarity"), F.col("depth")).alias("arr2"),
    )


def typed_gems(raw: DataFrame) -> DataFrame:
    """Typed rows of the raw gem list; rows with a non-number in carat, x, y or z
    are left out (see ``gem_quarantine``)."""
    ok = F.lit(True)
    for c in NUMERIC_FIELDS:
        ok = ok & F.coalesce(F.col(c).rlike(NUMBER_PATTERN), F.lit(False))
    # Past the filter every field is a plain decimal literal, which the cast
    # reads directly; it ignores the surrounding white space as well.
    return _typed(raw.filter(ok), lambda c: F.col(c).cast("double"))


def gem_quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows with a non-number among carat, x, y, z, plus the failing field names."""
    failing = F.filter(
        F.array(*[F.when(number_text(F.col(c)).isNull(), F.lit(c)) for c in NUMERIC_FIELDS]),
        lambda n: n.isNotNull(),
    )
    return raw.withColumn("failing_fields", failing).filter(F.size("failing_fields") > 0)


def strict_typed_gems(raw: DataFrame) -> DataFrame:
    """Typed rows where any non-number aborts the job.

    The first bad value met raises an error that quotes it, whatever the
    session's ANSI setting.  Surrounding white space is still allowed, as
    in ``typed_gems``.
    """

    def strict(c: str) -> Column:
        core = number_text(F.col(c))
        bad = F.concat(
            F.lit(f"not a number in {c} of gem "),
            F.coalesce(F.col("gem_id").cast("string"), F.lit("?")),
            F.lit(": "),
            F.coalesce(F.concat(F.lit("'"), F.col(c), F.lit("'")), F.lit("null")),
        )
        return F.when(core.isNotNull(), core.cast("double")).otherwise(F.raise_error(bad).cast("double"))

    return _typed(raw, strict)


def write_typed_gems(
    spark: SparkSession, raw: DataFrame, out_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write the typed table and the quarantine as Parquet; return both read back."""
    typed_gems(raw).write.mode("overwrite").parquet(out_path)
    gem_quarantine(raw).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(out_path), spark.read.parquet(quarantine_path)


def write_strict_typed_gems(spark: SparkSession, raw: DataFrame, out_path: str) -> DataFrame:
    """Write the strictly typed table, or fail and leave nothing at ``out_path``.

    ``out_path`` must not exist yet; if the write fails, the folder that this
    call created is removed before the error propagates.
    """
    if path_exists(spark, out_path):
        raise FileExistsError(out_path)
    try:
        strict_typed_gems(raw).write.mode("errorifexists").parquet(out_path)
    except Exception:
        remove_own_folder(spark, out_path)
        raise
    return spark.read.parquet(out_path)


__all__ = [
    "NUMBER_PATTERN",
    "NUMERIC_FIELDS",
    "TYPED_COLUMNS",
    "RAW_COLUMNS",
    "read_gem_csv",
    "write_gem_csv",
    "number_text",
    "typed_gems",
    "gem_quarantine",
    "strict_typed_gems",
    "write_typed_gems",
    "write_strict_typed_gems",
]
