"""What a stone should cost, learned from the price list.

The logarithm of the price is fitted as a sum of effects of weight, size, color and
clarity.  Spark's linear regression adds up products of these within every task, so only
a matrix with a row for each effect reaches the driver, whatever the number of stones.
The model is then an ordinary column expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.gems import raw, with_measures

COLORS = ("D", "E", "F", "G", "H", "I", "J")
CLARITIES = ("I1", "SI2", "SI1", "VS2", "VS1", "VVS2", "VVS1", "IF")

#: One of so many stones is held back from learning.
HELD_BACK = 5

#: Logarithms stay within this bound, so that odd measures can't spoil the fit.
FARTHEST = 25.0


def _log(value: Column) -> Column:
    return F.when(value > 0, F.greatest(F.least(F.ln(value), F.lit(FARTHEST)), F.lit(-FARTHEST)))


def effects() -> dict[str, Column]:
    """What the price depends on; a missing measure has no effect."""
    carat, size = _log(F.col("carat")), _log(F.col("x") * F.col("y") * F.col("z"))
    found = {"carat": carat, "carat_squared": carat * carat, "size": size, "no_size": size.isNull().cast("double")}
    for column, values in (("color", COLORS), ("clarity", CLARITIES)):
        found |= {f"{column}_{v}": (F.col(column) == v).cast("double") for v in values}
    return {name: F.coalesce(value, F.lit(0.0)) for name, value in found.items()}


def priced(gems: DataFrame) -> DataFrame:
    """Stones with a weight, three dimensions and a price above 0, and whether each is held back.

    That depends on the texts of weight and dimensions, so repeated stones stay together.
    """
    digest = F.md5(F.concat_ws("|", "carat", "x", "y", "z").cast("binary"))
    number = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    stones = with_measures(gems.withColumn("held_back", number % HELD_BACK == 0))
    return stones.dropna(subset=["carat", "x", "y", "z", "price"]).filter("price > 0")


def fit(stones: DataFrame) -> Column:
    """A column expression for the price, learned from ``stones``."""
    columns = effects()
    rows = stones.select(_log(F.col("price")).alias("label"), *[c.alias(name) for name, c in columns.items()])
    if rows.isEmpty():
        return F.lit(1.0)
    ready = VectorAssembler(inputCols=list(columns), outputCol="features").transform(rows)
    model = LinearRegression(solver="normal", regParam=1e-6).fit(ready.select("label", "features"))
    terms = [F.lit(float(w)) * c for w, c in zip(model.coefficients, columns.values())]
    total = reduce(lambda a, b: a + b, terms, F.lit(float(model.intercept)))
    return F.exp(F.greatest(F.least(total, F.lit(FARTHEST)), F.lit(-FARTHEST)))


def appraise_held_back(spark: SparkSession, folder: str) -> DataFrame:
    """The price and the model's price of every stone held back from learning."""
    stones = priced(raw(spark, folder))
    price = fit(stones.filter("not held_back"))
    return stones.filter("held_back").select("gem_id", "price", price.alias("predicted"))
