"""The stages of the corpus pipeline, on small tables with odd rows.

All texts, names and addresses here are made up for the tests.
"""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from tessera.session import fresh_folder

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in rows], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def texts():
    random_ = random.Random(2)
    word = lambda: "".join(random_.choices("ba de fi go lu ma ne pi ro su ta ve".split(), k=3))
    return [" ".join(word() for _ in range(80)) for _ in range(300)]


@pytest.fixture(scope="module")
def folder(spark, texts):
    insults = " idiot stupid moron idiot stupid"
    rows = [(i, t + insults * (i % 3 == 0)) for i, t in enumerate(texts)] + [(900, None), (901, ""), (902, texts[1]), (902, texts[1])]
    path = fresh_folder(spark, "corpus")
    table(spark, rows).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i % 3 == 0)) for i in range(300)] + [(901, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_toxic_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    ids = sorted(r.doc_id for r in kept.collect())
    toxic = [i for i in ids if i < 300 and i % 3 == 0]
    assert len(toxic) < 10 and len(ids) - len(toxic) > 195 and {900, 901, 902} <= set(ids)


def test_one_near_duplicate_stays(spark, texts):
    changed = texts[0].replace(texts[0].split()[40], "changed")
    rows = [(5, texts[0]), (3, changed), (3, texts[0]), (7, texts[1]), (7, texts[1]), (8, texts[2]), (9, None), (10, None), (11, " ")]
    docs = table(spark, rows)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted((r.doc_id, r.text) for r in kept.collect() if r.text and r.text.strip())
    assert len(found) == 3 and found[1:] == [(7, texts[1]), (8, texts[2])] and found[0][0] in (3, 5)
    assert kept.count() == 6
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_personal_data_is_hidden(spark):
    docs = table(spark, [(1, "write to ann.lee@mail.example.com now"), (2, None), (3, "nothing here")])
    hidden = corpus_pipeline.hide_personal_data(spark, docs, "")
    got = {r.doc_id: r.text for r in hidden.collect()}
    assert hidden.columns == docs.columns and "ann.lee" not in got[1] and got[1].startswith("write to ")
    assert got[2] is None and got[3] == "nothing here"


def test_whole_run_leaves_only_its_stages(spark, folder):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    root = fresh_folder(spark, "x").rsplit("/", 1)[0].removeprefix("file:")
    before = set(os.listdir(root))
    packed = corpus_pipeline.run(spark, folder)
    made = {name.rsplit("-", 1)[0] for name in set(os.listdir(root)) - before}
    assert made <= {name.replace(" ", "-") for name, _ in corpus_pipeline.STAGES}
    fill = {}
    for r in packed.collect():
        fill.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
    for placed in fill.values():
        assert [at for at, _ in sorted(placed)] == [sum(n for _, n in sorted(placed)[:i]) for i in range(len(placed))]
