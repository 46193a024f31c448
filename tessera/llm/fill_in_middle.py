"""Fill-in-the-middle training texts: a prefix and a suffix, then what lies between.

Texts are cut between units: a word with the white space before it, or white space
at the end.  A text is UTF-8 bytes in blocks of one size.  A Fenwick tree over the
blocks holds their numbers of units and of characters, so a cut's block is found by
descending the tree, and only that block is searched for the exact place.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.batches import add_columns

#: Bytes of a block.
BLOCK = 4096

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class Blocks:
    """Finds the place after any number of units of a text."""

    def __init__(self, data: bytes, block: int = BLOCK):
        raw = np.frombuffer(data, np.uint8)
        space = _SPACE[raw]
        self.block = block
        #: Bytes that end a unit: the last one, and those of a word before white space.
        self.ends = np.append(~space[:-1] & space[1:], True) if len(raw) else np.zeros(0, bool)
        self.starts = (raw & 0xC0) != 0x80  # first bytes of characters
        edges = np.arange(0, len(raw), block)
        marks = np.stack([self.ends, self.starts], axis=1).astype(np.int64)
        counts = np.add.reduceat(marks, edges) if len(raw) else np.zeros((0, 2), np.int64)
        sums = np.vstack([np.zeros((1, 2), np.int64), np.cumsum(counts, axis=0)])
        places = np.arange(len(sums))
        #: Row i sums up the blocks from i without its lowest set bit to i.
        self.tree = sums - sums[places & (places - 1)]
        self.tree[0] = 0
        self.units, self.characters = sums[-1].tolist()

    def after(self, units: int) -> tuple[int, int]:
        """Bytes and characters of the first ``units`` units."""
        if units == 0:
            return 0, 0
        at, characters, step = 0, 0, 1 << (len(self.tree) - 1).bit_length()
        while step:
            if at + step < len(self.tree) and self.tree[at + step, 0] < units:
                at += step
                units -= int(self.tree[at, 0])
                characters += int(self.tree[at, 1])
            step >>= 1
        start = at * self.block
        end = start + int(np.flatnonzero(self.ends[start : start + self.block])[units - 1]) + 1
        return end, characters + int(np.count_nonzero(self.starts[start:end]))


def transform(text: str, key: str, seed: int, plain: int, suffix_first: int, marks=MARKS, block: int = BLOCK):
    """Units, form, characters of the prefix and of the middle, and the new text."""
    blocks = Blocks(text.encode(), block)
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    one, two, three, four = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in marks) or three % 100 >= 100 - plain:
        return blocks.units, "plain", None, None, text
    cuts = sorted(x % (blocks.units + 1) for x in (one, two))
    (a, before), (b, until) = map(blocks.after, cuts)
    data = text.encode()
    prefix, middle, suffix = (part.decode() for part in (data[:a], data[a:b], data[b:]))
    p, s, m = marks
    if four % 100 < suffix_first:
        return blocks.units, "spm", before, until - before, s + suffix + p + prefix + m + middle
    return blocks.units, "psm", before, until - before, p + prefix + s + suffix + m + middle


def original(text: str | None, form: str | None, marks=MARKS) -> str | None:
    """The text that was cut, from the new text and its form."""
    if text is None or form == "plain":
        return text
    p, s, m = marks
    first, second = (p, s) if form == "psm" else (s, p)
    one, rest = text.removeprefix(first).split(second)
    two, middle = rest.split(m)
    return one + middle + two if form == "psm" else two + middle + one


RESULT = (
    T.StructType()
    .add("units", T.LongType())
    .add("form", T.StringType())
    .add("prefix_chars", T.LongType())
    .add("middle_chars", T.LongType())
    .add("output", T.StringType())
)


def fill_in_middle(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 42,
    plain: int = 50,
    suffix_first: int = 80,
    marks: tuple[str, str, str] = MARKS,
) -> DataFrame:
    """Add the columns of ``RESULT`` to every row.

    ``plain`` percent of the texts stay as they are, and ``suffix_first`` percent of
    the others begin with their suffix.  Cuts and forms depend on ``seed`` and the
    row's ``key`` alone, so a rerun gives the same texts and rows with equal key and
    text are treated alike.  Null texts count as empty; empty texts and those that
    hold a mark stay plain.  A null key counts as empty text.  Columns named like
    those of ``RESULT`` are replaced.
    """

    def work(keys: pa.Array, texts: pa.Array) -> list[pa.Array]:
        rows = [
            transform(t or "", k or "", seed, plain, suffix_first, marks)
            for k, t in zip(keys.to_pylist(), texts.to_pylist())
        ]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        return [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]

    return add_columns(df, [F.col(f"`{key}`").cast("string"), F.col(f"`{text}`")], RESULT, lambda: work)


def restore(
    df: DataFrame, text: str = "output", form: str = "form", target: str = "restored", marks=MARKS
) -> DataFrame:
    """Add the text that was cut; a null text gives null."""

    def work(texts: pa.Array, forms: pa.Array) -> list[pa.Array]:
        pairs = zip(texts.to_pylist(), forms.to_pylist())
        return [pa.array([original(t, f, marks) for t, f in pairs], pa.string())]

    return add_columns(df, [F.col(f"`{text}`"), F.col(f"`{form}`")], T.StructType().add(target, T.StringType()), lambda: work)


def cut_documents(spark, folder: str) -> DataFrame:
    """Per document: its units, form and cuts, and digests of the new and the restored text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return restore(fill_in_middle(docs).drop("text")).select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )
