"""Speculative BPE, fill-in-the-middle texts and spelling variants against plain versions.

All texts and words here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import batches, fill_in_middle, speculative_bpe, spelling

ROWS = [(1, "The cat sat.  The cat ran."), (1, "The cat sat.  The cat ran."), (2, None), (3, ""), (None, "x"), (4, " \n\t "), (5, "añ 日本 🙂 " * 3000), (6, "a <P> b")]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "mine", 7) for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, IDS string, form int")


@pytest.fixture(scope="module")
def tokenizer() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def random_texts(count: int) -> list[str]:
    random_ = random.Random(1)
    return ["".join(random_.choices("aeinst hmlo\n  .,'0123é日🙂-_=", k=random_.randint(0, 60))) for _ in range(count)]


def test_guessed_tokens_equal_the_library(tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    texts = random_texts(5000) + ["a" * 3000, " " * 900, "ab" * 999, "-" * 5001, "a b<|endoftext|>  <|endoftext|>c  ", "<|endoftext", "\n\n b\x85c　d"]
    found = speculative_bpe.Encoder(tokenizer).encode(texts)
    for text, ids, want in zip(texts, found, library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(ids, "<i4").tolist() == want.ids, text


def test_a_word_is_guessed_once_whatever_sign_follows(tokenizer):
    from tokenizers import Tokenizer

    encoder, text = speculative_bpe.Encoder(tokenizer), "The cat, the cat. A cat<|endoftext|>. cat;<|endoftext|>"
    (ids,) = encoder.encode([text])
    assert np.frombuffer(ids, "<i4").tolist() == Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids
    assert [s for s in encoder.known if "cat" in s] == [" cat"]


def test_seams_fail_exactly_where_merging_differs(tokenizer):
    merges, splitter, _ = speculative_bpe.load(tokenizer)
    words = list({w for text in random_texts(3000) for w, _ in splitter.pre_tokenize_str(text)})
    merged = [merges.merge(w) for w in words]
    assert merges.encode(words) == merged
    assert 0.1 < np.mean([merges.guess(w) == ids for w, ids in zip(words, merged)]) < 1
    for word, ids in zip(words, merged):
        assert merges.merge_long([merges.vocabulary[c] for c in word]) == ids


def test_vocabularies_with_several_ways_to_a_token_are_refused():
    with pytest.raises(ValueError, match="one merge"):
        speculative_bpe.Merges({"a": 0, "b": 1, "ab": 2, "aba": 3, "ba": 4}, [("a", "b"), ("b", "a"), ("ab", "a"), ("a", "ba")])


def test_ids_decode_to_the_text(odd, tokenizer):
    rows = speculative_bpe.decode(speculative_bpe.encode(odd, tokenizer), tokenizer).collect()
    assert sorted((r.doc_id or 0, r.decoded) for r in rows) == sorted((i or 0, t or "") for i, t in ROWS)
    assert {r.form for r in rows} == {7}  # the text column IDS gave way to the token ids
    cut = odd.sparkSession.createDataFrame([([8582],), (None,), ([],)], "ids array<int>")
    assert [r.decoded for r in speculative_bpe.decode(cut, tokenizer).collect()] == ["�", None, ""]
    assert speculative_bpe.encode(odd.limit(0), tokenizer).count() == 0


def test_cuts_equal_a_plain_search():
    for text in random_texts(300) + ["é🙂 " * 500, "   ", "x" * 300]:
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        blocks = fill_in_middle.Blocks(text.encode(), block=7)
        assert (blocks.units, blocks.characters) == (len(units), len(text))
        for count in range(len(units) + 1):
            before = "".join(units[:count])
            assert blocks.after(count) == (len(before.encode()), len(before))


def test_middles_move_and_come_back(spark, odd):
    rows = fill_in_middle.restore(fill_in_middle.fill_in_middle(odd, plain=0)).collect()
    assert len(rows) == len(ROWS) and {r.IDS for r in rows} == {"mine"}
    for r in rows:
        assert r.restored == (r.text or "")
        if not r.text or "<P>" in r.text:
            assert (r.form, r.prefix_chars, r.middle_chars, r.output) == ("plain", None, None, r.text or "")
        else:
            middle = r.text[r.prefix_chars : r.prefix_chars + r.middle_chars]
            assert r.form in ("spm", "psm") and r.output.endswith("<M>" + middle)
            assert ("<P>" + r.text[: r.prefix_chars]) in r.output
    many = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("one two three four").alias("text"))
    shares = dict(map(tuple, fill_in_middle.fill_in_middle(many).groupBy("form").count().collect()))
    assert shares["plain"] == pytest.approx(1000, abs=120) and shares["spm"] == pytest.approx(800, abs=120)
    assert fill_in_middle.fill_in_middle(odd.limit(0)).count() == 0


def test_long_batches_are_worked_on_in_slices():
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"a": ["x" * 1000, "y", "z" * 5000, "w"]})
    parts = list(batches.slices(batch, 2000))
    assert len(parts) > 1 and [v for p in parts for v in p.column(0).to_pylist()] == batch.column(0).to_pylist()


def near(a: str, b: str) -> bool:
    """One character inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at:] == b[at + 1 :] or (len(a) == len(b) and a[at + 1 :] == b[at + 1 :]))


@pytest.mark.parametrize("few", [150, 3])
def test_variants_equal_comparing_all_words(spark, monkeypatch, few):
    monkeypatch.setattr(spelling, "FEW_WORDS", few)  # with 3, nearly all grams grow to the longest
    random_ = random.Random(few)
    counts = {}
    while len(counts) < 700:
        word = random_.choice(list(counts)) if counts and random_.random() < 0.7 else "".join(random_.choices("abcé", k=random_.randint(5, 12)))
        at, letter = random_.randrange(len(word) + 1), random_.choice("abcé")
        word = random_.choice([word, word[:at] + letter + word[at:], word[:at] + word[at + 1 :], word[:at] + letter + word[at + 1 :]])
        if len(word) >= 5:
            counts[word] = random_.choice([3, 4, 8, 20, 100, 1000])
    form, want = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if abs(len(w) - len(word)) < 2 and near(w, word)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None
        want[word] = n, len(others)
    df = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    got = spelling.variant_groups(df).collect()
    assert len(got) == len(counts)
    for r in got:
        root = r.word
        while form[root]:
            root = form[root]
        assert (r.n, r.n_near, r.form, r.form_n, r.root) == (*want[r.word], form[r.word], counts.get(form[r.word]), root)


def test_words_are_counted_in_lower_case(spark):
    rows = [("Straße STRASSE straße, Éa-É1 hello Hello HELLO",), (None,), ("",), ("abcd " * 5 + "hello" * 1000,)]
    words = spark.createDataFrame(rows, "text string").select(F.explode(spelling.words_of(F.col("text"))).alias("w"))
    words = words.select(spelling.ascii_lower(F.col("w")).alias("word"))
    found = dict(map(tuple, spelling.word_counts(words, least=1).collect()))
    assert found == {"straße": 2, "strasse": 1, "hello": 3, "hello" * 1000: 1}
    long = spelling.word_counts(words, least=1).where("char_length(word) > 99").union(spark.createDataFrame([("hello" * 999 + "hell", 9)], "w string, n long"))
    assert {r.form for r in spelling.variant_groups(long).collect()} == {None, "hello" * 999 + "hell"}
    assert words.where("word in ('Éa', 'É')").count() == 2
    assert spelling.variant_groups(spelling.word_counts(words.limit(0))).count() == 0


def test_words_merged_side_by_side_equal_single_ones(tokenizer):
    merges, splitter, _ = speculative_bpe.load(tokenizer)
    words = [w for text in random_texts(500) for w, _ in splitter.pre_tokenize_str(text)] + ["a", "", "ab" * 60]
    assert merges.merge_all(words) == [merges.merge_long([merges.vocabulary[c] for c in w]) for w in words]
    assert merges.merge_all([]) == []
