"""Packing of tokenized documents into training sequences of a fixed length.

Each task packs the documents it reads while it reads them: bounded-space online
best-fit.  A fixed number of sequences is open at a time.  A bitset over their
free space finds the one that a piece fills best; when too many are open, the
fullest closes.  No document moves to another task, so packing needs no shuffle
and a lost task is simply packed again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.bpe import shared_encoder

#: Sequences that one task keeps open.
OPEN_SEQUENCES = 512

#: One placed piece: row, piece, start, ids, sequence, offset.
Placed = tuple[object, int, int, bytes, int, int]


class BestFit:
    """Packs items of 1 to ``capacity`` units into bins, a few open at a time."""

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.free = 0  # bit f is set while an open bin has f units free
        self.bins: list[list[list]] = [[] for _ in range(capacity + 1)]
        self.open = 0

    def _take(self, free: int) -> list:
        found = self.bins[free].pop()
        if not self.bins[free]:
            self.free ^= 1 << free
        self.open -= 1
        return found

    def add(self, size: int, item: object) -> list | None:
        """Place an item; returns the items of the bin that closes, if one does."""
        fitting = self.free >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            found = self._take(free)
        else:
            free, found = self.capacity, []
        found.append((size, item))
        left = free - size
        if not left:
            return found
        self.bins[left].append(found)
        self.free |= 1 << left
        self.open += 1
        if self.open > self.most_open:
            return self._take((self.free & -self.free).bit_length() - 1)
        return None

    def rest(self) -> Iterator[list]:
        """Close all bins.  What they hold is packed once more, longest first."""
        items = [item for group in self.bins for found in group for item in found]
        before = self.open
        again = BestFit(self.capacity, len(items) + 1)
        closed = [
            done
            for size, item in sorted(items, key=lambda x: -x[0])
            if (done := again.add(size, item))
        ]
        closed += [found for group in again.bins for found in group]
        if len(closed) > before:  # the first packing was better
            closed = [found for group in self.bins for found in group]
        yield from closed


def pieces(ids: bytes, length: int) -> Iterator[tuple[int, int, bytes]]:
    """Cut ids into pieces of ``length``; only the first may be shorter."""
    total = len(ids) // 4
    first = (total - 1) % length + 1 if total else 0
    start, end, number = 0, first, 0
    while start < total:
        yield number, start, ids[4 * start : 4 * end]
        start, end, number = end, end + length, number + 1


def pack(
    docs: DataFrame,
    tokenizer: str,
    length: int = 1024,
    end_id: int = 2,
    text: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """Pack every whole text into sequences of at most ``length`` tokens.

    A document is its token ids and ``end_id``.  Returns a row per piece: the
    ``keep`` columns, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``ids`` (binary, little-endian unsigned 32-bit), ``sequence_id`` and
    ``offset``, its place in the sequence.  Sequences have no gaps.

    A null or empty text is a document of ``end_id`` alone.  Documents longer
    than a sequence are cut, the others never.  Repeated rows are packed each.
    An empty table gives no rows.
    """
    names = ["piece", "start", "ids", "sequence_id", "offset"]
    clash = {c.lower() for c in keep} & set(names)
    if clash:
        raise ValueError(f"rename these columns before packing: {sorted(clash)}")
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias("__text"))
    schema = T.StructType(
        [docs.schema[c] for c in keep]
        + [
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, bins = shared_encoder(tokenizer), BestFit(length, open_sequences)
        sequence = TaskContext.get().partitionId() << 40
        kinds: list[pa.DataType] = []

        def written(closed: list[list]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            made: list[tuple] = []
            for found in closed:
                offset = 0
                for size, (kept, number, start, ids) in found:
                    made.append((*kept, number, start, ids, sequence, offset))
                    offset += size
                sequence += 1
            if made:
                arrays = [pa.array(c, k) for c, k in zip(zip(*made), kinds)]
                yield pa.RecordBatch.from_arrays(arrays, [*keep, *names])

        for batch in batches:
            kinds = [*batch.schema.types[:-1], pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            for at in range(0, batch.num_rows, 1000):
                *kept, texts = (c.to_pylist() for c in batch.slice(at, 1000).columns)
                closed = []
                for row, ids in zip(zip(*kept) if kept else [()] * len(texts), encoder.encode(texts)):
                    for number, start, piece in pieces(ids + end, length):
                        if done := bins.add(len(piece) // 4, (row, number, start, piece)):
                            closed.append(done)
                yield from written(closed)
        yield from written(list(bins.rest()))

    return rows.mapInArrow(run, schema)


def packed_documents(spark, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack(docs, path).select(
        "doc_id",
        "piece",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )
