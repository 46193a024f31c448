"""Adding columns that Python functions make from Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of input that are worked on at once; a longer row comes alone.
SLICE_BYTES = 8 << 20


def slices(batch: pa.RecordBatch, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, in slices of about ``most_bytes`` each."""
    if batch.nbytes <= most_bytes:
        yield batch
        return
    if batch.num_rows == 1:
        yield batch
        return
    half = batch.num_rows // 2
    yield from slices(batch.slice(0, half), most_bytes)
    yield from slices(batch.slice(half), most_bytes)


def add_columns(df: DataFrame, sources: list[Column], fields: T.StructType, make: Callable) -> DataFrame:
    """Add the columns ``fields``, made from the columns ``sources``.

    ``make()`` runs once a task.  It returns a function from the Arrow arrays of
    the sources to a list of Arrow arrays, one for each field.  Columns that
    already have the name of a field are replaced; all others stay as they are.
    """
    new = {name.lower() for name in fields.names}
    kept = [c for c in df.columns if c.lower() not in new]
    inputs = [s.alias(f"__source_{i}") for i, s in enumerate(sources)]
    rows = df.select(*[F.col(f"`{c}`") for c in kept], *inputs)
    schema = T.StructType([df.schema[c] for c in kept] + list(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for part in slices(batch):
                columns = part.columns
                made = work(*columns[len(kept) :])
                yield pa.RecordBatch.from_arrays([*columns[: len(kept)], *made], schema.names)

    return rows.mapInArrow(run, schema)


def int_lists(data: list[bytes]) -> pa.Array:
    """Lists of 32-bit integers from their bytes, without a Python object for each."""
    ends = np.cumsum([0, *[len(d) // 4 for d in data]])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(data), "<i4")))
