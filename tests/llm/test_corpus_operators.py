"""Corpus operators against brute force, round trips and small odd tables.

All texts, names, numbers and secrets here are made up for the tests.
"""

from __future__ import annotations

import io
import os
import random
import zipfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import archives, bpe, fingerprints, html_text, jaccard_join, licences, neighbours, packing, privacy, toxicity
from tessera.session import fresh_folder

ODD = [(1, "The cat sat. The cat ran."), (1, "The cat sat. The cat ran."), (2, None), (3, ""), (None, "x"), (4, " \n\t "), (5, "añ 日本 🙂 " * 3000)]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "mine") for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_bpe_equals_tiktoken_and_round_trips(odd):
    import tiktoken

    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    texts = ["a  b   c \n d\n", "x\x1cy\xa0 a　b  ", "'s don't  it's", "-" * 77 + " " * 33 + "ababab", "\n\n \n b", "é ½ Ⅷ <|endoftext|>"]
    for text, ids in zip(texts, bpe.Encoder(path).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == own.encode_ordinary(text)
    for row in bpe.decode(bpe.encode(odd, path), path).collect():
        assert bytes(row.decoded) == (row.text or "").encode()
        assert row.score == "mine"
    table = bpe.token_table(path)
    ids = next(bpe.Encoder(path).encode(["a 🙂!"]))
    spans = bpe.character_offsets("a 🙂!", ids, table)
    assert spans[0].tolist() == [0, 1] and spans[-1].tolist() == [3, 4]


def test_a_word_is_encoded_once_whatever_sign_follows(monkeypatch):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    encoder = bpe.Encoder(path)
    list(encoder.encode(["The cat, the cat. A cat;", None, "", " cat! cat's"]))
    assert [s for s in encoder.known if "cat" in s] == [" cat", " cat's"]
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    random_ = random.Random(3)
    texts = ["".join(random_.choices("aest'.,-(<|>_ \n\t\xa0\u3000\u2003\x85é”日1²\u0301", k=random_.randint(0, 40))) for _ in range(4000)]
    texts += ["it's.don't", "<|endoftext|>a<|endoftext|>", "x" * 200 + "." * 200]
    wanted = [found.ids for found in library.encode_batch(texts, add_special_tokens=False)]
    monkeypatch.setattr(bpe, "CUT_BYTES", 5000)
    for remembered in (600_000, 300):  # the second forgets words again and again
        found = bpe.Encoder(path, remembered=remembered).encode(texts)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == wanted


def test_packing_is_gapless_and_whole(odd):
    path = tokenizer("byte_bpe_50k.json")
    rows = packing.pack(odd, path, length=64, keep=("doc_id", "text")).collect()
    sequences, whole = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
        whole.setdefault((r.doc_id, r.text), []).append((r.piece, r.start, bytes(r.ids)))
    for placed in sequences.values():
        at = 0
        for offset, size in sorted(placed):
            assert offset == at
            at += size
        assert at <= 64
    encoder = bpe.Encoder(path)
    for (_, text), found in whole.items():
        ids = next(encoder.encode([text])) + (2).to_bytes(4, "little")
        assert {start: piece for _, start, piece in found} == {start: piece for _, start, piece in packing.pieces(ids, 64)}


def test_archives_round_trip_with_revisits(spark):
    pages = [(1, "http://a/ b", "<p>é</p>"), (2, "http://b", "<p>é</p>"), (3, None, None), (4, "u", ""), (5, "u", "z" * 100_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    packages = archives.write_archives(df, fresh_folder(spark, "archives"), "page_id", "url", "html")
    found = {r.record_id: r for r in archives.read_archives(packages).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in found.items()} == {
        "1": ("response", None, 9), "2": ("revisit", "1", 9), "3": ("response", None, 0), "4": ("revisit", "3", 0),
        "5": ("response", None, 100_000),
    }
    assert bytes(found["1"].payload).decode() == "<p>é</p>" and found["1"].payload_digest == found["2"].payload_digest
    assert archives.read_archives(packages).rdd.getNumPartitions() > 1
    none = archives.write_archives(df.limit(0), fresh_folder(spark, "archives"), "page_id", "url", "html")
    assert archives.read_archives(none).count() == 0


def test_zip64_directory(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)  # small members then use 64-bit fields
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as package:
        package.writestr("first", b"a" * 200)
        package.writestr("second", b"b" * 300)
    members = archives.zip_members(pa.BufferReader(data.getvalue()))
    method, start, size = members["second"]
    assert (method, data.getvalue()[start : start + size]) == (0, b"b" * 300)


def test_neighbours_equal_brute_force(spark):
    random_ = np.random.default_rng(1)
    vectors = random_.normal(size=(400, 16))
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (None, [1.0] * 16), (903, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in sorted(neighbours.nearest_vectors(df, F.col("vec_id") % 50 == 0).collect(), key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    for q in range(0, 400, 50):
        cosines = unit @ unit[q]
        cosines[q] = -2
        assert got.pop(q) == np.lexsort((np.arange(400), -np.round(cosines, 12)))[:5].tolist()
    assert not got


def test_fingerprints_estimate_resemblance(spark, odd):
    words = [f"w{i}" for i in range(1000)]
    df = spark.createDataFrame([(" ".join(words[:800]), " ".join(words[200:])), ("a b", None), (None, " ")], "x string, y string")
    df = fingerprints.with_fingerprint(fingerprints.with_fingerprint(df, "x", "a"), "y", "b")
    a, b = F.col("a"), F.col("b")
    got = df.select(fingerprints.resemblance(a, b), fingerprints.containment(a, b), fingerprints.distinct_shingles(a)).collect()
    assert tuple(got[0]) == pytest.approx((0.6, 0.75, 796), rel=0.3)
    assert got[1][0] == 0 and got[2][0] == 1
    assert fingerprints.with_fingerprint(odd).count() == len(ODD)
    parts = spark.createDataFrame([(1, "a b c d e f"), (1, "b c d e f g")], "k int, text string")
    merged = fingerprints.merge_fingerprints(fingerprints.with_fingerprint(parts), "k").first()
    assert len(merged.fingerprint) == 3


def test_licence_phrases_equal_brute_force():
    scanner = licences.Scanner(licences.PHRASES, licences.NOTICES)
    random_ = random.Random(3)
    vocabulary = "the of mit license apache general public under version gnu licensed free".split()
    for _ in range(50):
        words = random_.choices(vocabulary, k=300)
        count, found = scanner.scan(" ".join(words).upper())
        want = sorted(
            (label, i) for phrase, label in licences.PHRASES.items() for i in range(300) if words[i : i + len(phrase.split())] == phrase.split()
        )
        assert count == 300 and sorted((scanner.labels[t], a) for t, a, _, _ in found if t < scanner.phrases) == want
    changed = licences.NOTICES["mit"][2].replace("free of charge", "free of cost").replace("associated", "related")
    assert any(scanner.labels[t] == "mit" and c > 0.8 for t, _, _, c in scanner.scan("x " * 50 + changed)[1])


def test_licence_notices_that_repeat_a_phrase_often():
    # The phrase opens a chain at each of its 40 places; any of them may be the one that goes on.
    notice = " ".join(f"all rights reserved by{i} owner{i} alone{i}" for i in range(40))
    scanner = licences.Scanner({}, {"own": [notice]})
    for i in range(40):
        _, found = scanner.scan(f"all rights reserved only by{i} owner{i} alone{i}")
        assert max(covered for *_, covered in found) == 6 / 240


def test_toxicity_finds_unseen_misspellings():
    random_ = random.Random(5)
    syllables = "ba de fi go lu ma ne pi ro su ta ve".split()
    word = lambda: "".join(random_.choices(syllables, k=3))
    clean = [" ".join(word() for _ in range(60)) for _ in range(400)]
    toxic = [t + " " + " ".join(random_.choices(["idiot", "stupid", "moron"], k=4)) for t in clean[:150]]
    bags = [toxicity.subwords(t) for t in toxic + clean[150:] + [""] * 30]
    model = toxicity.fit(bags, np.array([1] * 150 + [0] * 280), np.ones(430))
    assert toxicity.score(model, " ".join(word() for _ in range(60)) + " stupidd idiott moronn") > 0.3
    assert np.mean([toxicity.score(model, " ".join(word() for _ in range(60))) < 0.3 for _ in range(50)]) > 0.9
    assert toxicity.score(model, None) < 0.3


def test_copies_of_a_text_are_fitted_once(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda bags, labels, weights: sorted(weights[labels == 1].tolist()))
    rows = [("copy", 1)] * 40 + [(f"text {i}", 1) for i in range(20)] + [("clean", 0)]
    df = spark.createDataFrame(rows, "text string, toxic int")
    assert toxicity.train(df, rows_per_class=21) == [1.0] * 20 + [40.0]


def test_surrogates_keep_format_and_coreference(spark, odd):
    texts = [
        "Mail Ann.B@mail7.example.com or ann.b@mail7.example.com, +1 (988) 555-2485 or +1 988-555-2485.",
        "1234567812345678 and 1234 5678 1234 5678; Mr. John Smith met Frau Smith at 10.20.30.40",
        "nothing private in 12 words",
    ]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, new string")
    got = [r.text for r in privacy.replace_personal_data(df, "key").orderBy("doc_id").collect()]
    words = got[0].split()
    assert words[1] == words[3].rstrip(",") and words[1].endswith(".example")
    assert "".join(filter(str.isdigit, " ".join(words[4:7]))) == "".join(filter(str.isdigit, " ".join(words[8:])))
    card = [int(d) for d in got[1][:16]]
    assert (sum(card[1::2]) + sum(sum(divmod(2 * d, 10)) for d in card[::2])) % 10 == 0
    assert "Smith" not in got[1] and "10.20.30.40" not in got[1] and got[2] == texts[2]
    rows = privacy.replace_personal_data(odd, "key").collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, odd.collect()))


def test_less_common_forms_are_found(spark):
    texts = [  # made up
        "иван@пример.рф and ivan@example.xn--p1ai", "3782 822463 10005", "2001:db8:0:0:0:0:0:7 or fe80::1:7, at 12:30:45 std::move",
        "Dr. Jane Roe and Sr. Juan Paz", "DE89 3704 0044 0532 0130 00",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    mail, card, network, names, account = [r.text for r in privacy.replace_personal_data(df, "key").orderBy("doc_id").collect()]
    assert "иван" not in mail and "пример" not in mail and "p1ai" not in mail and mail.count("@") == 2 and mail.endswith(".example")
    digits = [int(d) for d in card if d.isdigit()]
    assert card != texts[1] and [len(p) for p in card.split()] == [4, 6, 5]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert "db8" not in network and "fe80" not in network and network.endswith(", at 12:30:45 std::move")
    assert not {"Jane", "Roe", "Juan", "Paz"} & set(names.split()) and names.startswith("Dr. ") and " Sr. " in names
    plain = account.replace(" ", "")
    assert plain != texts[4].replace(" ", "") and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_without_a_key_surrogates_cannot_be_guessed(spark):
    df = spark.createDataFrame([("ann.lee@mail.example.com",)], "text string")
    assert privacy.replace_personal_data(df).first().text != privacy.replace_personal_data(df).first().text


def test_every_value_gets_a_surrogate(spark, monkeypatch):
    monkeypatch.setattr(privacy, "_LATIN", ["ba", "be"])  # eight first names of three syllables
    secrets = ["********", "пароль", "p@ssw0rd"]  # made up
    texts = [f"password: {s}" for s in secrets] + [f"Mr. {a}{b}o Smith" for a in "BCDFG" for b in "aeiu"] + ["_@-.com", "_@-.org"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [r.text for r in privacy.replace_personal_data(df, "key").orderBy("doc_id").collect()]
    assert len(set(got)) == len(texts) and not set(got) & set(texts)
    for new, secret in zip(got, secrets):
        assert new.startswith("password: ") and new[10:].isascii() and new[10:].isalnum() and len(new) >= 10 + len(secret)


def test_long_secrets_are_replaced_to_their_end(spark):
    secret = "eyJhbGci.Zm9v_" * 90  # made up
    df = spark.createDataFrame([(f"token={secret} end",)], "text string")
    new = privacy.replace_personal_data(df, "key").first().text
    assert len(new) == len(secret) + 10 and new.endswith(" end") and "Zm9v" not in new


def test_names_are_also_replaced_without_their_title(spark):
    text = "Smith's car: Mr. John Smith called. Smith said SMITH, Smithson and smith; John-Paul met Mr. Smith's aunt, Mrs. O'Neil-Smith. O'Neil-Smith left"
    new = privacy.replace_personal_data(spark.createDataFrame([(text,)], "text string"), "key").first().text
    john, smith, aunt = new.split()[3], new.split()[0][:-2], new.split()[-2]
    for old, surrogate in [("O'Neil-Smith", aunt), ("Smithson", "_"), ("Smith", smith), ("SMITH", smith.upper()), ("John", john), ("_", "Smithson")]:
        text = text.replace(old, surrogate)
    assert new == text and "Smith" not in (john, smith, aunt)


def test_page_text_layout():
    page = "<title>no</title><p>one <b>two</b><p>a &amp; b<ul><li>x<li>y</ul><table><tr><td>Ann<td>1<tr><td>Bo<td>22</table><div hidden>no</div><script>'</p>'</script>end"
    assert html_text.visible_text(page) == "one two\n\na & b\n\n- x\n- y\n\nAnn  1\nBo   22\n\nend"
    assert html_text.visible_text(None) is None and html_text.visible_text("<" * 50) == "<" * 50
    assert html_text.visible_text("<div>" * 5000 + "deep") == "deep"


def test_tables_show_all_their_text():
    shown = html_text.visible_text
    rows = "<tr><td>Ann<td>1<tr><td>Bo<td>22"
    assert shown(f"<table><colgroup><col><col>{rows}</table>") == "Ann  1\nBo   22"
    assert shown(f"<table><colgroup><col><tbody>{rows}</table>") == "Ann  1\nBo   22"
    assert shown(f"<table><tbody><form>{rows}</form></tbody></table>") == "Ann  1\nBo   22"
    assert shown("<table><tbody>loose<td>Ann<td>1</tbody><tbody><td>Bo<td>22<tr><td>C<b>d</b></table>end") == "loose\nAnn  1\nBo   22\nCd\n\nend"
    assert shown(f"<table><tr><td><table>{rows}</table><td>x</table>") == "Ann  1   x\nBo   22"


def test_pages_show_what_browsers_show():
    shown = html_text.visible_text
    assert shown("<head><title>T</title><meta name=a><p>text") == "text" == shown("<html><head> <style>a</style>\ntext")
    assert shown("<p>so <math><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mrow><mi>a</mi><mo>+</mo><mn>2</mn></mrow></mfrac></math>") == "so x=1/(a+2)"
    assert shown("<svg><title/><defs><text>no</text></defs><path d='M0'/><g><text>Sales</text></g>no</svg> up") == "Sales up"
    assert shown("<svg><path><p>after") == "after"
    assert shown("Size <select><option>S<option selected>M<option>L</select> now") == "Size M now"
    assert shown("<select><option disabled>-<option>S<option>M</select>") == "S"


def test_any_page_is_read_in_time():
    import time

    shown, began = html_text.visible_text, time.monotonic()
    assert shown(f"<ol start={'9' * 5000}><li>a</ol><table><tr><td colspan={'9' * 5000}>b</table>").endswith("b")
    assert len(shown("<a " * 1_500_000)) > 4_000_000 and shown("<a " * 1_500_000 + "x>end") == "end"
    assert time.monotonic() - began < 20
    assert shown("<p>a<!-- b > c") == "a" == shown("<p>a<!-- b")
    nested = "<div>" * 200 + "<ul><li>x</ul><p hidden>no</p>"
    assert shown(nested) == "- x" and shown("<div>" * 700 + "<p hidden>no</p>yes") == "yes"
    assert shown("<table><tr><td><table><tr><td>" * 300 + "in").strip() == "in"


def test_spans_values_and_closed_details():
    shown = html_text.visible_text
    assert shown("<table><tr><td rowspan=2>A<td>1<tr><td>2<tr><td>B<td>3</table>") == "A  1\n   2\nB  3"
    wide = shown("<table><tr><td colspan=100>a<td>z<tr>" + "<td>b" * 100 + "<td>c</table>").split("\n")
    assert wide[0].index("z") == wide[1].index("c")
    assert shown("<details><summary>More</summary>secret<p>x</details>") == "More"
    assert shown("<details open><summary>More</summary>told</details>") == "More\ntold"
    assert shown("<ol><li>a<li value=5>b<li>c</ol>") == "1. a\n5. b\n6. c"


@pytest.mark.parametrize("percent,size,tile", [(90, 3, None), (80, 5, None), (80, 3, 150)])
def test_similar_texts_equal_brute_force(spark, monkeypatch, percent, size, tile):
    if tile:  # groups are cut into many tiles
        monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", tile)
    random_ = random.Random(percent)
    vocabulary, rows = [f"w{i}" for i in range(40)], [(0, None), (1, " ")]
    for i in range(2, 400):
        words = (random_.choice(rows[-100:])[1] or "a").split() if random_.random() < 0.7 else random_.choices(vocabulary, k=random_.choice([1, 2, 5, 20, 90]))
        for _ in range(random_.randint(0, 2)):
            if words:
                words[random_.randrange(len(words))] = random_.choice(vocabulary)
        rows.append((i, " ".join(words)))
    sets = [(t or "").split() for _, t in rows]
    sets = [{tuple(w[a : a + size]) for a in range(max(1, len(w) - size + 1))} if w else set() for w in sets]
    forest = jaccard_join.Forest(len(rows))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and b:
                forest.join(i, j)
    least = {}
    for i in range(len(rows)):
        least.setdefault(forest.root(i), i)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted(tuple(r) for r in jaccard_join.similar_texts(df, percent, size).collect())
    assert got == [(i, len(sets[i]), least[forest.root(i)]) for i in range(len(rows))]


def test_fitting_takes_texts_from_one_task_at_a_time(spark, monkeypatch):
    """The subwords of all fitted texts never pass through the driver's JVM at once."""
    rows = [(f"made up text {i}", i % 2) for i in range(20)]
    df = spark.createDataFrame(rows, "text string, toxic int")
    gathered, collect = [], type(df).collect
    monkeypatch.setattr(type(df), "collect", lambda self: gathered.extend(self.columns) or collect(self))
    assert toxicity.train(df).shares.any()
    assert "total" in gathered and "shares" not in gathered


def test_similarity_join_stores_no_index(spark, monkeypatch):
    """What the join writes for texts that resemble no other is far smaller than they are."""
    written, stored = {}, jaccard_join.stored

    def noted(df, name):
        made = stored(df, name)
        written[name] = sum(os.path.getsize(f.removeprefix("file:")) for f in made.inputFiles())
        return made

    monkeypatch.setattr(jaccard_join, "stored", noted)
    random_ = random.Random(4)
    rows = [(i, " ".join(f"w{random_.randrange(90000)}" for _ in range(300))) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert jaccard_join.similar_texts(df).where("doc_id <> component_id").count() == 0
    assert written["sets"] < sum(len(text) for _, text in rows) / 20


def test_frequent_shingles_are_indexed_in_pairs():
    """Similar sets have an entry in common, also when all their shingles are frequent."""
    random_ = random.Random(3)
    frequent = (jaccard_join.RARE + 1) << 59
    for _ in range(2000):
        size = random_.choice([1, 2, 3, 5, 9, 30, 100])
        a = set(random_.sample(range(4 * size), size))
        b = set(a)
        for _ in range(random_.randint(0, 1 + size // 6)):
            (b.discard if random_.random() < 0.5 else b.add)(random_.randrange(4 * size))
        if b and 100 * len(a & b) >= 80 * len(a | b):
            one, two = (jaccard_join.index_keys(np.array(sorted(frequent + t for t in x), np.uint64), 80) for x in (a, b))
            assert set(one.tolist()) & set(two.tolist())


def test_common_sentences_do_not_bring_texts_together(spark, monkeypatch):
    """Texts chained by a sentence that two of them share each are not compared as one crowd."""
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 2000)
    rows_of, stored = {}, jaccard_join.stored

    def noted(df, name):
        made = stored(df, name)
        rows_of[name] = made.count()
        return made

    monkeypatch.setattr(jaccard_join, "stored", noted)
    random_ = random.Random(5)
    words = lambda count: " ".join(f"w{random_.randrange(10**6)}" for _ in range(count))
    sentences = [words(12) for _ in range(61)]
    texts = [f"{sentences[i]} {words(250)} {sentences[i + 1]}" for i in range(60)]
    rows = [*enumerate(texts), (60, texts[7] + " more")]
    found = jaccard_join.similar_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [tuple(r) for r in found.where("doc_id <> component_id").select("doc_id", "component_id").collect()] == [(60, 7)]
    assert rows_of["wanted"] == 2


def test_runs_of_tokens_are_shared_by_similar_sets():
    random_ = np.random.default_rng(6)
    for _ in range(3000):
        percent, size = int(random_.choice([50, 67, 70, 80, 90])), int(random_.integers(1, 120))
        tokens = np.unique(random_.integers(0, 1 << 63, size).astype(np.uint64) * np.uint64(2))
        apart = random_.permutation(size)[: size * (100 - percent) // 100]
        cut = random_.integers(0, len(apart) + 1)
        one, two = np.delete(tokens, apart[:cut]), np.delete(tokens, apart[cut:])
        for keys in (jaccard_join.index_keys, jaccard_join.dividing_keys):
            assert np.intersect1d(keys(one, percent), keys(two, percent)).size


def test_scoring_sends_each_text_to_python_once(spark, odd, monkeypatch):
    sent, send = [], type(odd).mapInArrow
    monkeypatch.setattr(type(odd), "mapInArrow", lambda self, *given: sent.append(self.columns) or send(self, *given))
    model = toxicity.Model(np.zeros(toxicity.BUCKETS, np.float32), 0.0)
    assert {r.score for r in toxicity.with_toxicity(odd, model).collect()} == {0.5}
    assert toxicity.with_toxicity(odd, model, score_column="text").columns == ["doc_id", "score", "text"]
    assert toxicity.with_toxicity(odd, model, score_column="text").count() == len(ODD)
    assert sent[0] == ["doc_id", "text"]
