"""Toxicity scores from character n-grams.

Every word is a bag of subwords: itself, its character n-grams and its beginnings,
hashed to rows of an embedding table.  The mean vector of a text's distinct subwords goes into a
linear softmax, and both are trained together in numpy.  A misspelled insult that
the labels never showed shares most n-grams with the insult, and so its vector.

The model is small and linear, so for scoring it folds into one number for each
subword; scoring is a pass over the documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.components import stored

#: Rows of the embedding table (as a power of two), and its width.
TABLE_BITS, WIDTH = 18, 8
BUCKETS = 1 << TABLE_BITS

#: Lengths of the character n-grams of a word between its boundary marks.
SHORTEST, LONGEST = 3, 5

#: Words also count by their beginnings of up to so many characters, since insults
#: are inflected and compounded.
LONGEST_STEM = 10

#: At most so many distinct labelled texts of each class are fitted.
ROWS_PER_CLASS = 1500

#: Every text counts as having so many more subwords, which say nothing.  This
#: keeps the few words of a short text from deciding alone.
SILENT_SUBWORDS = 30

#: Texts with at least this score count as toxic.
THRESHOLD = 0.3

_MIX = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(64, _MIX), dtype=np.uint64)
#: Letters, digits and all characters beyond ASCII (the last entry) make words.
_IN_WORD = np.array([chr(c).isalnum() for c in range(128)] + [True])


def subwords(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct table rows of a text's words, their n-grams and beginnings.

    With them comes the share of each in the text, from the logarithm of its count,
    so that a line repeated a thousand times does not drown the rest.
    """
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), "<u4")
    letter = _IN_WORD[np.minimum(codes, 128)]
    if not letter.any():
        return np.empty(0, np.int32), np.empty(0, np.float32)
    marks = np.where(letter, codes, 32).astype(np.uint64)
    inside = np.concatenate([[0], np.cumsum(letter)])
    hashes, found = marks, []
    for n in range(2, LONGEST + 1):
        hashes = (hashes[:-1] * _MIX) ^ marks[n - 1 :]
        if n >= SHORTEST:
            # All characters between the first and the last belong to one word.
            whole = inside[n - 1 : len(codes)] - inside[1 : len(codes) - n + 2] == n - 2
            found.append(hashes[whole] * np.uint64(2 * n + 1))
    starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    ends = np.flatnonzero(letter[:-1] & ~letter[1:])
    first = np.repeat(starts, ends - starts + 1)  # of the word, for each of its letters
    place = np.flatnonzero(letter) - first
    mixed = (marks[letter] + np.uint64(7)) * _POWERS[place % len(_POWERS)]
    summed = np.concatenate([[np.uint64(0)], np.cumsum(mixed, dtype=np.uint64)])
    stems = summed[1:] - summed[np.flatnonzero(place == 0)][np.cumsum(place == 0) - 1]
    found.append(stems[(place >= LONGEST - 1) & (place < LONGEST_STEM)])
    found.append(stems[np.append(place[1:] == 0, True)] * np.uint64(3))  # whole words
    rows = (np.concatenate(found) * _MIX) >> np.uint64(64 - TABLE_BITS)
    found, counts = np.unique(rows.astype(np.int32), return_counts=True)
    counts = 1 + np.log(counts.astype(np.float32))
    return found, counts / (counts.sum() + SILENT_SUBWORDS)


@dataclass
class Model:
    """The folded model: a log-odds share for each table row, and the intercept."""

    shares: np.ndarray
    intercept: float


def fit(
    bags: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    weights: np.ndarray,
    epochs: int = 4,
    rate: float = 2.0,
    batch: int = 64,
    seed: int = 7,
) -> Model:
    """Train embeddings and softmax together with Adagrad on weighted rows.

    Without rows of both classes the model gives every text the labels' mean
    (0 without labels).
    """
    labels, weights = np.asarray(labels, np.int64), np.asarray(weights, np.float32)
    if len(set(labels.tolist())) < 2:
        mean = min(max(float(labels.mean()) if len(labels) else 0.0, 1e-6), 1 - 1e-6)
        return Model(np.zeros(BUCKETS, np.float32), float(np.log(mean / (1 - mean))))
    random = np.random.default_rng(seed)
    table = random.normal(0, 0.05, (BUCKETS, WIDTH)).astype(np.float32)
    layer = random.normal(0, 0.05, (WIDTH, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    past = [np.full(BUCKETS, 1e-6, np.float32), np.full_like(layer, 1e-8), np.full_like(bias, 1e-8)]
    target = np.eye(2, dtype=np.float32)[labels]
    scale = weights / weights.mean()
    for _ in range(epochs):
        order = random.permutation(len(bags))
        for at in range(0, len(order), batch):
            some = order[at : at + batch]
            rows = np.concatenate([bags[i][0] for i in some])
            share = np.concatenate([bags[i][1] for i in some])
            sizes = np.array([len(bags[i][0]) for i in some])
            touched, place = np.unique(rows, return_inverse=True)
            # Sums over each document's own subwords; a text without any stays at 0.
            filled, starts = sizes > 0, np.cumsum(sizes) - sizes
            hidden = np.zeros((len(some), WIDTH), np.float32)
            if len(rows):
                hidden[filled] = np.add.reduceat(table[rows] * share[:, None], starts[filled])
            logits = hidden @ layer + bias
            logits -= logits.max(axis=1, keepdims=True)
            odds = np.exp(logits)
            error = (odds / odds.sum(axis=1, keepdims=True) - target[some]) * scale[some, None] / len(some)
            pull = error @ layer.T
            moves = np.empty((len(touched), WIDTH), np.float32)
            for column in range(WIDTH):
                moves[:, column] = np.bincount(place, np.repeat(pull[:, column], sizes) * share, len(touched))
            steps = [moves, hidden.T @ error, error.sum(axis=0)]
            past[0][touched] += (steps[0] ** 2).mean(axis=1)
            past[1] += steps[1] ** 2
            past[2] += steps[2] ** 2
            table[touched] -= rate * steps[0] / np.sqrt(past[0][touched])[:, None]
            layer -= rate * 0.2 * steps[1] / np.sqrt(past[1])
            bias -= rate * 0.2 * steps[2] / np.sqrt(past[2])
    return Model(table @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def score(model: Model, text: str | None) -> float:
    """The probability that a text is toxic."""
    rows, shares = subwords(text)
    odds = model.intercept + float(model.shares[rows] @ shares)
    return float(1 / (1 + np.exp(-odds)))


def train(labelled: DataFrame, text: str = "text", label: str = "toxic", rows_per_class: int = ROWS_PER_CLASS) -> Model:
    """Fit the model on a table that holds the texts with their labels (see ``fit_texts``)."""
    hashes = labelled.select(F.col(f"`{label}`").alias("label"), _hash(text).alias("hash"))
    return fit_texts(hashes, labelled, text, rows_per_class)


def train_by_key(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    rows_per_class: int = ROWS_PER_CLASS,
) -> Model:
    """Fit the model on the texts of ``docs`` whose ``key`` has a label in ``labels``.

    The labels meet hashes of the texts, so no text is shuffled for them.
    """
    hashes = docs.select(F.col(f"`{key}`").alias("key"), _hash(text).alias("hash"))
    marks = labels.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").alias("label"))
    return fit_texts(hashes.join(marks, "key").select("label", "hash"), docs, text, rows_per_class)


def _hash(text: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(f"`{text}`"), F.lit("")))


def fit_texts(hashes: DataFrame, texts: DataFrame, text: str = "text", rows_per_class: int = ROWS_PER_CLASS) -> Model:
    """Fit the model on at most ``rows_per_class`` distinct texts of each class.

    ``hashes`` has a row with ``label`` and text ``hash`` for every labelled document;
    ``texts`` holds the texts.  Texts are picked by their hash, so the choice does not
    depend on how the table is laid out, and only picked texts leave their task.  They
    weigh as much as they have copies, and together as much as all rows of their class.
    A short excerpt of every clean row is fitted too, and some empty texts, as
    short texts are clean unless they hold an insult.  Rows with a null label are left out.
    """
    hashes = hashes.select((F.col("label") > 0).cast("int").alias("label"), "hash").where("label is not null")
    copies = stored(hashes.groupBy("label", "hash").count(), "copies")
    total = lambda counted: {r["label"]: r["total"] for r in counted.groupBy("label").agg(F.sum("count").alias("total")).collect()}
    some = [copies.where(F.col("label") == value).orderBy("hash").limit(rows_per_class) for value in (0, 1)]
    chosen = stored(some[0].union(some[1]), "chosen")
    totals, fitted = total(copies), total(chosen)
    if not totals:
        return fit([], np.empty(0), np.empty(0))
    own = texts.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"), _hash(text).alias("hash"))
    picked = own.join(F.broadcast(chosen), "hash").groupBy("hash", "label", "count").agg(F.any_value("text").alias("text"))
    picked = picked.select("text", "label", "hash", "count")

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for whole, value, hash_, count in zip(*(c.to_pylist() for c in batch.columns)):
                size = len(whole)
                start, length = size * 7919 % max(1, size - 5), 5 + size * 31 % 300
                parts = [whole] if value else [whole, whole[start : start + length]]
                parts += [""] if not value and size % 4 == 0 else []
                found = [subwords(part) for part in parts]
                yield pa.RecordBatch.from_pydict(
                    {
                        "rows": [rows.tobytes() for rows, _ in found],
                        "shares": [shares.tobytes() for _, shares in found],
                        "label": pa.array([value] * len(parts), pa.int32()),
                        "hash": pa.array([hash_] * len(parts), pa.int64()),
                        "copies": pa.array([count] * len(parts), pa.int64()),
                    }
                )

    bagged = picked.mapInArrow(bags, "rows binary, shares binary, label int, hash long, copies long")
    found = list(bagged.toLocalIterator())  # one task's rows at a time pass through the driver's JVM
    found.sort(key=lambda r: (r["label"], r["hash"]))
    labels = np.array([r["label"] for r in found])
    weights = np.array([r["copies"] * totals[r["label"]] / fitted[r["label"]] for r in found])
    return fit(
        [(np.frombuffer(r["rows"], np.int32), np.frombuffer(r["shares"], np.float32)) for r in found],
        labels,
        weights,
    )


def with_toxicity(docs: DataFrame, model: Model, text: str = "text", score_column: str = "score") -> DataFrame:
    """Add a score from 0 to 1 for every whole text.

    Null and empty texts get the score of a text without words.  Other columns
    and repeated rows stay; a column already named as the score is replaced.
    """
    kept = [c for c in docs.columns if c.lower() != score_column.lower()]
    place = next((i for i, c in enumerate(kept) if c.lower() == text.lower()), len(kept))
    # The text goes to Python once, also where it stays in the table.
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], *([F.col(f"`{text}`")] if place == len(kept) else []))
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(score_column, T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast((model.shares, model.intercept))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*shared.value)
        for batch in batches:
            scores = [score(own, value.as_py()) for value in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(scores, pa.float64())], [*kept, score_column])

    return rows.mapInArrow(run, schema)


def held_out(key: str = "doc_id"):
    """Whether a row's label is kept from training, to measure the model."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def document_model(spark: SparkSession, folder: str) -> Model:
    """A model of the labelled documents, without the held-out rows."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    return train_by_key(spark.read.parquet(f"{folder}/documents.parquet"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model fitted on the labels that are not held out."""
    model = document_model(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return with_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
