"""Groups of words that differ by one character, such as a word and its misspellings.

Comparing all words is out of the question, so words meet through parts of them.
A dictionary of frequent grams decides how long each part is: a gram grows until few
words hold it.  How many of some grams one edit can touch is bounded by their overlap, so
for every word two rare grams are chosen of which an edit touches one at most.  The lists
of words with these two grams are merged, and the pairs found that way are verified.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import stored

#: Words are runs of letters of Latin-1.
WORD = "[A-Za-zÀ-ÿ]+"

#: Characters that mark the start and the end of a word within its grams.
START, END = "\x01", "\x02"

#: The shortest gram; the longest one of words of up to ``SHORT`` and from ``SHORT`` characters.
#: With these lengths the first and the last gram of a word never overlap, so no edit
#: touches all of a word's grams.
LEAST, SHORT, MOST_SHORT, MOST_LONG = 3, 7, 4, 6
SHORTEST_WORD = 5

#: Only so many grams from the start and from the end of a word are used, so that very
#: long words cost little more than others.
PLACES = 6

#: A gram is frequent if more words hold it, and frequent grams of one length are at most
#: ``FREQUENT_GRAMS``: the limit grows with the words where needed.
FEW_WORDS, FREQUENT_GRAMS = 150, 250_000


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z in lower case and all other characters as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words_of(text: Column) -> Column:
    """All words of a text, in order; a null text has none."""
    found = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def word_counts(words: DataFrame, column: str = "word", least: int = 3) -> DataFrame:
    """``word`` and ``n`` of all words of at least five characters that occur ``least`` times."""
    word = F.col(f"`{column}`")
    long_enough = words.where(F.char_length(word) >= SHORTEST_WORD)
    return long_enough.groupBy(word.alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= least)


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """Grams that more than a few words hold, and how many places they have.

    Only grams shorter than the longest are needed.  The limit keeps their number,
    and so what goes through Spark's driver, below ``FREQUENT_GRAMS`` for each length.
    """
    places = words.agg(F.sum(F.char_length("word") + 2)).first()[0] or 0
    few = max(FEW_WORDS, places // FREQUENT_GRAMS)
    padded = F.concat(F.lit(START), F.col("word"), F.lit(END))

    def all_of(size: int) -> Column:
        last = F.char_length(padded) - size + 1
        starts = F.filter(F.sequence(F.lit(1), last), lambda at: (at <= PLACES) | (at > last - PLACES))
        return F.transform(starts, lambda at: F.substring(padded, at, F.lit(size)))

    grams = [all_of(size) for size in range(LEAST, MOST_LONG)]
    counted = words.select(F.explode(F.concat(*grams)).alias("gram")).groupBy("gram").count().where(F.col("count") > few)
    return dict(map(tuple, counted.collect()))


def grams_of(word: str, frequent: dict[str, int], most: int) -> list[tuple[int, int, str]]:
    """Start, end and text of the gram at each used place: it grows while it is frequent."""
    word = START + word + END
    count = len(word) - LEAST + 1
    found = []
    for at in [*range(min(PLACES, count)), *range(max(PLACES, count - PLACES), count)]:
        end = at + LEAST
        while end < len(word) and end - at < most and word[at:end] in frequent:
            end += 1
        found.append((at, end, word[at:end]))
    return found


def lists_to_merge(grams: list[tuple[int, int, str]], frequent: dict[str, int]) -> tuple[int, int]:
    """The places of two grams of a word whose lists together hold all its near words.

    One edit can touch all grams around a place, so the bound on touched grams is that
    of the deepest overlap.  It is one for two grams that do not overlap: the left one
    stands unchanged before the edit or the right one after it.  Of all such pairs the
    one with the shortest lists is taken.
    """
    sized = [(start, end, frequent.get(gram, 1)) for start, end, gram in grams]
    pairs = [
        (left_size + right_size, left, right)
        for left, end, left_size in sized[:PLACES]
        for right, _, right_size in sized[-PLACES:]
        if end <= right
    ]
    return min(pairs)[1:]


def letters(word: str) -> int:
    """A bit for each letter of a word; one edit changes two bits at most."""
    return reduce(lambda bits, c: bits | 1 << ord(c) % 63, set(word), 0)


def gram_lists(word: str, frequent: dict[str, int], most: int, kind: str) -> Iterator[tuple[str, bool]]:
    """The lists that a word is in, and whether they are merged to find its near words.

    A list has the words with one gram at one place, counted from the start or from the
    end, since an edit after the gram moves the end and one before it the start.
    """
    grams = grams_of(word, frequent, most)
    left, right = lists_to_merge(grams, frequent)
    for start, _, gram in grams[:PLACES]:
        yield f"{kind}{start} {gram}", start == left
    for start, end, gram in grams[-PLACES:]:
        yield f"{kind}{end - len(word) - 3} {gram}", start == right


def gram_index(words: DataFrame, frequent: dict[str, int]) -> DataFrame:
    """Each word in all its gram lists.

    Words of up to ``SHORT`` characters and words from ``SHORT`` characters on have
    lists of their own, so two near words always meet in one of the two kinds.
    """
    shared = words.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 5000):
                rows = []
                for word, n in zip(*(c.to_pylist() for c in batch.slice(at, 5000).columns)):
                    bits = letters(word)
                    if len(word) <= SHORT:
                        rows += [(*found, word, n, bits) for found in gram_lists(word, shared.value, MOST_SHORT, "s")]
                    if len(word) >= SHORT:
                        rows += [(*found, word, n, bits) for found in gram_lists(word, shared.value, MOST_LONG, "l")]
                kinds = pa.string(), pa.bool_(), pa.string(), pa.int64(), pa.int64()
                columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["gram", "merged", "word", "n", "bits"])

    schema = "gram string, merged boolean, word string, n long, bits long"
    return words.select("word", "n").mapInArrow(run, schema)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words that are one edit apart.

    An edit inserts, deletes or replaces one character.  Each pair comes in both
    directions.  ``words`` has distinct words of at least five characters and their
    counts.
    """
    index = stored(gram_index(words, frequent_grams(words)), "gram-index")
    a, b = index.where("merged").alias("a"), index.alias("b")
    maybe = F.expr("a.gram = b.gram AND a.word <> b.word AND bit_count(a.bits ^ b.bits) <= 2")
    near = F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1
    return a.join(b, maybe & near).select("a.word", F.col("b.word").alias("near"), F.col("b.n").alias("near_n")).distinct()


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that following ``form`` leads to.

    Each pass doubles the steps taken.  Forms at least double in frequency, so a few
    passes reach the end of every chain.
    """
    now = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now = stored(now.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if now.where("moved").isEmpty():
            return now.drop("moved")


def variant_groups(words: DataFrame, ratio: int = 2) -> DataFrame:
    """``word``, ``n``, ``form``, ``form_n``, ``root`` and ``n_near`` of every word.

    ``form`` is the most frequent near word (ties: the smallest), if it occurs at least
    ``ratio`` times as often as the word, else null.  ``root`` is where following forms
    ends, the word itself without a form.  ``n_near`` counts the near words.  An empty
    table gives an empty result.
    """
    words = stored(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.order") >= ratio * F.col("n"), F.struct("best.form", (-F.col("best.order")).alias("form_n"))).alias("best"),
    )
    found = stored(found.select("word", "n", "n_near", "best.form", "best.form_n"), "forms")
    ends = roots(found.where("form is not null"))
    return found.join(ends, "word", "left").withColumn("root", F.coalesce("root", "word"))
