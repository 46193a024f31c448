"""Prepares a corpus for training: drops toxic documents, keeps one document of each
near-duplicate group, replaces personal data and packs what is left.

Every stage is written as Parquet before the next one reads it, so a failed run
loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import jaccard_join, packing, privacy, toxicity
from tessera.llm.components import stored, temporary_tables
from tessera.session import fresh_folder, join_small


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = toxicity.document_model(spark, sf_dir)
    scored = toxicity.with_toxicity(docs, model, score_column="__toxicity")
    return scored.where(F.col("__toxicity") < toxicity.THRESHOLD).drop("__toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that share 80 % of their five-word shingles.

    Rows are told apart by a number of their own, since ids may repeat.  Texts
    without words are copies of nothing and stay.  Only the numbers of rows to drop
    meet the documents, so texts are not shuffled while these are few.
    """
    numbered = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    groups = jaccard_join.similar_texts(numbered, percent=80, shingle=5, row_id="__row")
    others = stored(groups.where("__row <> component_id").select("__row"), "others")
    return join_small(numbered, others, "__row", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates in place of personal data.

    The secret key comes from the setting ``spark.tessera.privacyKey``; without it, each
    run has surrogates of its own.
    """
    key = spark.conf.get("spark.tessera.privacyKey", None)
    return privacy.replace_personal_data(docs, key)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, with their token ids and place in the sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to ``documents``; what a stage writes on its way is deleted."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_folder(spark, name.replace(" ", "-"))
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
