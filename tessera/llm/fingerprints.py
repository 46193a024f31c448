"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint is the ``k`` smallest hashes of a text's distinct shingles, as a
sorted array.  Fingerprints of parts merge into that of the whole, and two of them
estimate how much the texts have in common.  Everything here is made of Spark's
own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hashes kept; estimates of resemblance are off by about half its inverse root.
KEPT = 128

#: Words of a shingle.
SHINGLE = 5


def with_fingerprint(
    df: DataFrame, text: str = "text", target: str = "fingerprint", kept: int = KEPT, shingle: int = SHINGLE
) -> DataFrame:
    """Add the fingerprint of every whole text.

    Words end at white space, and case does not count.  A text with fewer words
    than a shingle has one shingle of all its words.  Null, empty and white texts
    have an empty fingerprint.  Other columns and repeated rows stay; a column
    already named ``target`` is replaced.
    """
    words = F.filter(F.split(F.lower(F.coalesce(F.col(f"`{text}`"), F.lit(""))), r"\s+"), lambda w: w != "")
    # A column of its own, so that the words are hashed once and not for each shingle.
    hashed = df.withColumn("__words", F.transform(words, lambda w: F.xxhash64(w)))
    code = F.col("__words")
    last = F.greatest(F.size(code) - shingle, F.lit(0))
    each = F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(code, i + n) for n in range(shingle)])
    )
    sketch = F.slice(F.sort_array(F.array_distinct(each)), 1, kept)
    empty = F.array().cast("array<bigint>")
    return hashed.withColumn(target, F.when(F.size(code) > 0, sketch).otherwise(empty)).drop("__words")


def merged(a: Column, b: Column, kept: int = KEPT) -> Column:
    """The fingerprint of two texts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, kept)


def resemblance(a: Column, b: Column, kept: int = KEPT) -> Column:
    """Estimated share of all shingles of two texts that both have, from 0 to 1.

    Exact while both texts together have at most ``kept`` shingles.  Two texts
    without words resemble each other fully.
    """
    both = merged(a, b, kept)
    shared = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def distinct_shingles(a: Column, kept: int = KEPT) -> Column:
    """Estimated number of distinct shingles; exact below ``kept``."""
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < kept, F.size(a).cast("double")).otherwise((kept - 1) / share)


def containment(a: Column, b: Column, kept: int = KEPT) -> Column:
    """Estimated share of the first text's shingles that the second has, from 0 to 1."""
    shared = resemblance(a, b, kept) * distinct_shingles(merged(a, b, kept), kept)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, kept)))


def merge_fingerprints(df: DataFrame, *keys: str, column: str = "fingerprint", kept: int = KEPT) -> DataFrame:
    """One fingerprint for all rows of each key, such as the parts of a text.

    Every task keeps the smallest hashes of a key first, so a key with very many
    rows does not meet in one task.  Keys without any shingle are left out.
    """
    hashes = df.select(*keys, F.explode(column).alias("__hash")).distinct()
    order = Window.partitionBy(*keys).orderBy("__hash")
    least = hashes.withColumn("__rank", F.row_number().over(order)).where(F.col("__rank") <= kept)
    return least.groupBy(*keys).agg(F.sort_array(F.collect_list("__hash")).alias(column))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as one string of hexadecimal numbers."""
    return F.array_join(F.transform(fingerprint, lambda h: F.hex(h)), ".")
