"""Nearest vectors by cosine, as a join of blocks.

Queries and candidates are dealt into tiles.  Within a tile, products of vectors
rounded to 8-bit integers give each cosine up to a proven error.  Only pairs that
could still be among the nearest are computed again from the original vectors, in
double precision, and go into a heap per query.  So the result is exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: The most queries and candidates of a tile.
TILE_QUERIES, TILE_CANDIDATES = 1 << 16, 1 << 18

#: Rows of a product that is in memory at a time.
SLAB = 2048


class Quantised:
    """Vectors, their lengths, and 8-bit codes of their directions."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        # Scaling by the largest component first keeps squares from overflowing.
        largest = np.abs(vectors).max(axis=1, keepdims=True)
        scaled = vectors / largest
        self.scaled, self.norm = scaled, np.sqrt((scaled * scaled).sum(axis=1))
        unit = scaled / self.norm[:, None]
        self.step = np.abs(unit).max(axis=1) / 127
        self.codes = np.rint(unit / self.step[:, None]).astype(np.int8)
        rest = unit - self.codes * self.step[:, None]
        self.error = np.sqrt((rest * rest).sum(axis=1))

    def part(self, start: int, end: int) -> "Quantised":
        some = object.__new__(Quantised)
        some.__dict__ = {k: v[start:end] for k, v in self.__dict__.items()}
        return some


def cosine_bounds(a: Quantised, b: Quantised) -> tuple[np.ndarray, np.ndarray]:
    """Approximate cosines of all pairs, and by how much each may be off."""
    # Sums of 8-bit products are exact in single precision up to 1,000 dimensions;
    # the bound allows for rounding beyond.
    product = a.codes.astype(np.float32) @ b.codes.astype(np.float32).T
    about = product * a.step[:, None] * b.step[None, :]
    # |x.y - x'.y'| <= |x - x'| |y| + |x'| |y - y'|, with |x'| <= 1 + |x - x'|
    off = a.error[:, None] + (1 + a.error[:, None]) * b.error[None, :]
    return about, off + 1e-6 * math.sqrt(a.codes.shape[1])


class Tile:
    """The nearest candidates so far for each query of a tile."""

    def __init__(self, queries: Quantised, nearest: int):
        self.queries, self.nearest = queries, nearest
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
        self.least = np.full(len(queries.ids), -np.inf)

    def add(self, candidates: Quantised) -> None:
        for c in range(0, len(candidates.ids), SLAB):
            some = candidates.part(c, c + SLAB)
            for q in range(0, len(self.queries.ids), SLAB):
                self._compare(q, self.queries.part(q, q + SLAB), some)

    def _compare(self, first: int, queries: Quantised, some: Quantised) -> None:
        about, off = cosine_bounds(queries, some)
        other = queries.ids[:, None] != some.ids[None, :]
        least = self.least[first : first + len(queries.ids)]
        if len(some.ids) > self.nearest:
            sure = np.where(other, about - off, -np.inf)
            kth = np.partition(sure, -self.nearest, axis=1)[:, -self.nearest]
            least = np.maximum(least, kth)
        rows, columns = np.nonzero(other & (about + off >= least[:, None]))
        for at in range(0, len(rows), 1 << 16):
            r, c = rows[at : at + (1 << 16)], columns[at : at + (1 << 16)]
            exact = (queries.scaled[r] * some.scaled[c]).sum(axis=1) / (queries.norm[r] * some.norm[c])
            for row, score, name in zip((r + first).tolist(), exact.tolist(), some.ids[c].tolist()):
                heap = self.heaps[row]
                if len(heap) < self.nearest:
                    heapq.heappush(heap, (score, -name))
                elif (score, -name) > heap[0]:
                    heapq.heapreplace(heap, (score, -name))
                if len(heap) == self.nearest:
                    self.least[row] = heap[0][0]

    def found(self) -> pa.RecordBatch:
        rows = [(q, -n, s) for q, heap in zip(self.queries.ids.tolist(), self.heaps) for s, n in heap]
        columns = list(zip(*rows)) or [[], [], []]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["query_id", "vec_id", "score"]
        )


def nearest_vectors(
    vectors: DataFrame,
    queries: Column,
    nearest: int = 5,
    row_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """For each row that ``queries`` selects, the nearest other rows by cosine.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine
    in double precision; ties go to the smaller id, and with fewer candidates all
    are returned.  Rows without an id and vectors that are null, empty, zero or
    hold null or non-finite components take no part.  Of rows with the same id,
    one takes part: that with the smallest vector.  Only vectors of the same
    number of dimensions are compared.
    """
    spark = vectors.sparkSession
    value = F.col(f"`{vector}`").cast("array<double>")
    usable = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < math.inf)) & F.exists(value, lambda x: x != 0)
    rows = (
        vectors.where(F.col(f"`{row_id}`").isNotNull() & usable)
        .select(F.col(f"`{row_id}`").cast("long").alias("id"), value.alias("v"), F.coalesce(queries, F.lit(False)).alias("asks"))
        .groupBy("id").agg(F.min("v").alias("v"), F.max("asks").alias("asks"))
    )
    counts = rows.agg(F.count("*"), F.count_if("asks")).first()
    columns = max(1, -(-counts[1] // TILE_QUERIES))
    # At least one tile for each shuffle partition keeps all cores busy.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = max(1, -(-counts[0] // TILE_CANDIDATES), -(-partitions // columns))
    spread = lambda part, count: F.pmod(F.xxhash64("id", F.lit(part)), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asking = rows.where("asks").select(every(lines).alias("line"), spread("query", columns).alias("column"), F.lit(0).alias("role"), "id", "v")
    asked = rows.select(spread("candidate", lines).alias("line"), every(columns).alias("column"), F.lit(1).alias("role"), "id", "v")
    tiles = (
        asking.union(asked)
        .select((F.col("line").cast("long") * columns + F.col("column")).alias("tile"), F.size("v").alias("size"), "role", "id", "v")
        .repartition("tile").sortWithinPartitions("tile", "size", "role")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, waiting, tile = None, [], None
        for batch in batches:
            marks = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
            edges = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1).tolist(), len(marks)]
            for start, end in zip(edges, edges[1:]):
                if start == end:
                    continue
                place, role = tuple(marks[start, :2].tolist()), marks[start, 2]
                if place != now:
                    if tile:
                        yield tile.found()
                    now, waiting, tile = place, [], None
                part = batch.slice(start, end - start)
                values = part.column(4).flatten().to_numpy().reshape(end - start, -1)
                some = part.column(3).to_numpy(), values
                if role == 0:
                    waiting.append(some)
                    continue
                if waiting:
                    tile = Tile(Quantised(*(np.concatenate(x) for x in zip(*waiting))), nearest)
                    waiting = []
                if tile:
                    tile.add(Quantised(*some))
        if tile:
            yield tile.found()

    found = tiles.mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0)
