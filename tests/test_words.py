"""Word counts against plain Python tokenizers over the whole text table."""

from __future__ import annotations

from collections import Counter

import pytest
import regex

from tessera.plans import words as W

from compare import duck


def _lines(folder):
    return [r[0] for r in duck(folder).execute("SELECT line FROM text_lines").fetchall()]


def _jvm_split(s):
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_word_count(spark, folder, odd_folder, which):
    path = folder if which == "sf0.01" else odd_folder
    want = Counter(w for line in _lines(path) if line is not None for w in _jvm_split(line))
    got = [(r.words, r.counts) for r in W.word_count(spark, path).collect()]
    assert got == sorted(want.items(), key=lambda kv: [ord(c) for c in kv[0]])


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_word_count_whitespace(spark, folder, odd_folder, which):
    path = folder if which == "sf0.01" else odd_folder
    ws = regex.compile(r"\p{White_Space}+")
    want = Counter(w for line in _lines(path) if line is not None for w in ws.split(line) if w)
    got = [(r.words, r.counts) for r in W.word_count_whitespace(spark, path).collect()]
    assert got == sorted(want.items(), key=lambda kv: [ord(c) for c in kv[0]])


def test_read_lines_counts_words_like_the_table(spark, folder, tmp_path):
    from tessera.operators.text import word_count as count_words
    from tessera.sources.text import read_lines

    # Lines without newlines inside, so that a text file keeps them one per line.
    lines = [x for x in _lines(folder) if x is not None and "\n" not in x and "\r" not in x]
    path = tmp_path / "lines.txt"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    got = [(r.words, r.counts) for r in count_words(read_lines(spark, str(path)), "line", "whitespace").collect()]
    ws = regex.compile(r"\p{White_Space}+")
    want = Counter(w for line in lines for w in ws.split(line) if w)
    assert got == sorted(want.items(), key=lambda kv: [ord(c) for c in kv[0]])
