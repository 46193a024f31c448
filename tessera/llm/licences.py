"""Scans for licence texts.

All licence phrases and notices go into one generalised suffix automaton over
words.  Streaming a document through it gives matching statistics: at each word,
how long a stretch ending there occurs in some template.  Long stretches that
follow each other in a document as they do in a template are chained, so a notice
is found also when some of its words were changed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.licence_templates import NOTICES, PHRASES

#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b > 0x7F else 0x20
    for b in range(256)
)

#: Shorter stretches of a notice are everyday words.
SHORTEST_STRETCH = 3

#: A chain may skip so many words between two stretches, in text and template.
LONGEST_GAP = 6

#: The share of a notice's words that its chain must cover.
LEAST_COVERED = 0.8


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


class Automaton:
    """Generalised suffix automaton of word sequences."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]  # (sequence, word after the end)
        for number, sequence in enumerate(sequences):
            last = 0
            for at, word in enumerate(sequence):
                last = self._extend(last, word)
                self.ends[last].add((number, at + 1))
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            self.ends[self.link[state]] |= self.ends[state]

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, source: int, word: int, target: int) -> int:
        """The state of the stretch that ends with ``word`` after ``source``."""
        if self.length[target] == self.length[source] + 1:
            return target
        copy = self._state(self.length[source] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while source >= 0 and self.next[source].get(word) == target:
            self.next[source][word] = copy
            source = self.link[source]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.next[last][word])
        return new

    def stream(self, sequence: list[int]) -> Iterator[tuple[int, int]]:
        """Matching statistics: per word, its state and the length matched."""
        state = length = 0
        for word in sequence:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


class Scanner:
    """Finds phrases and notices in texts."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, list[str]]):
        listed = [(label, words(phrase), True) for phrase, label in phrases.items()]
        listed += [(label, words(notice), False) for label, all_ in notices.items() for notice in all_]
        if any(len(sequence) < 2 for _, sequence, _ in listed):
            raise ValueError("phrases and notices need at least two words")
        self.labels = [label for label, _, _ in listed]
        self.sizes = [len(sequence) for _, sequence, _ in listed]
        self.phrases = len(phrases)
        self.vocabulary: dict[bytes, int] = {}
        coded = [[self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in s] for _, s, _ in listed]
        self.automaton = Automaton(coded)
        #: Per state, the phrases that its stretches end with.
        self.ending: list[list[int]] = [[] for _ in self.automaton.ends]
        for state in sorted(range(1, len(self.ending)), key=self.automaton.length.__getitem__):
            whole = self.automaton.length[state]
            self.ending[state] = self.ending[self.automaton.link[state]] + [
                t for t, end in self.automaton.ends[state] if t < self.phrases and end == self.sizes[t] == whole
            ]
        size = len(self.vocabulary) + 1
        #: Pairs of words that follow each other in a template.  Stretches of two
        #: words or more consist of them, so only runs of such pairs are streamed.
        self.pairs = np.zeros((size, size), bool)
        for sequence in coded:
            self.pairs[sequence[:-1], sequence[1:]] = True

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int, int, float]]]:
        """The number of words, and found (template, first word, end, covered share).

        Phrases are found at every place; their share is 1.
        """
        tokens = words(text)
        codes = np.fromiter(map(self.vocabulary.get, tokens, repeat(0)), np.int32, len(tokens))
        follows = self.pairs[codes[:-1], codes[1:]]
        found: list[tuple[int, int, int, float]] = []
        stretches: list[tuple[int, int, int]] = []  # end, length, state
        if follows.any():
            edges = np.flatnonzero(np.diff(np.concatenate([[False], follows, [False]])))
            for start, end in zip(edges[::2].tolist(), (edges[1::2] + 1).tolist()):
                before = (0, 0)
                for at, now in enumerate(self.automaton.stream(codes[start:end].tolist()), start):
                    state, length = now
                    for template in self.ending[state]:
                        if self.sizes[template] <= length:
                            found.append((template, at + 1 - self.sizes[template], at + 1, 1.0))
                    if length <= before[1]:
                        stretches.append((at, before[1], before[0]))
                    before = now
                stretches.append((end, before[1], before[0]))
        found += self._chains(stretches)
        return len(tokens), found

    def _chains(self, stretches: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, float]]:
        """Chain stretches that lie in text and template in the same order."""
        # Per template: first word and end in the text, end in the template, words covered.
        # Stretches begin ever later, so a chain that lies too far back stays closed.
        open_: dict[int, list[list[int]]] = {}
        closed: list[tuple[int, list[int]]] = []
        for end, length, state in stretches:
            if length < SHORTEST_STRETCH:
                continue
            for template, template_end in self.automaton.ends[state]:
                if template < self.phrases:
                    continue
                chains = open_.setdefault(template, [])
                if any(end - length - chain[1] > LONGEST_GAP for chain in chains):
                    closed += [(template, chain) for chain in chains if end - length - chain[1] > LONGEST_GAP]
                    chains[:] = [chain for chain in chains if end - length - chain[1] <= LONGEST_GAP]
                best = None
                for chain in chains:
                    gap, template_gap = end - length - chain[1], template_end - length - chain[2]
                    # Stretches may overlap by words that both could end or begin with.
                    overlap = max(0, -gap, -template_gap)
                    if overlap < length and max(gap, template_gap) <= LONGEST_GAP and (best is None or chain[3] > best[0][3]):
                        best = chain, length - overlap
                if best:
                    chain, more = best
                    chain[1], chain[2], chain[3] = end, template_end, chain[3] + more
                else:
                    chains.append([end - length, end, template_end, length])
        closed += [(template, chain) for template, chains in open_.items() for chain in chains]
        for template, (start, end, _, covered) in closed:
            yield template, start, end, min(1.0, covered / self.sizes[template])


def scan_licences(
    docs: DataFrame,
    text: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, list[str]] = NOTICES,
    least_covered: float = LEAST_COVERED,
) -> DataFrame:
    """Find licence phrases and notices in every whole text.

    Returns the ``keep`` columns, ``n_words``, ``score`` (the largest covered share
    of any template; 0 where nothing matches) and ``spans``: label, ``phrase``
    (whether a phrase, not a notice), first and end word and covered share of each
    finding, in text order.  Null and empty texts have no words and no spans;
    repeated rows stay.
    """
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias("__text"))
    span = "array<struct<label:string,phrase:boolean,first:long,end:long,covered:double>>"
    extra = T.StructType.fromDDL(f"n_words long, score double, spans {span}")
    clash = {c.lower() for c in keep} & set(extra.names)
    if clash:
        raise ValueError(f"rename these columns before the scan: {sorted(clash)}")
    kinds = [
        pa.int64(),
        pa.float64(),
        pa.list_(
            pa.struct(
                {"label": pa.string(), "phrase": pa.bool_(), "first": pa.int64(), "end": pa.int64(), "covered": pa.float64()}
            )
        ),
    ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases, notices)
        for batch in batches:
            counts, scores, spans = [], [], []
            for value in batch.column(batch.num_columns - 1):
                count, found = scanner.scan(value.as_py())
                counts.append(count)
                scores.append(max((x[3] for x in found), default=0.0))
                spans.append(
                    [
                        {"label": scanner.labels[t], "phrase": t < scanner.phrases, "first": a, "end": b, "covered": c}
                        for t, a, b, c in sorted(found, key=lambda x: (x[1], x[2], x[0]))
                        if c >= least_covered
                    ]
                )
            made = [pa.array(v, k) for v, k in zip((counts, scores, spans), kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], [*keep, *extra.names])

    return rows.mapInArrow(run, T.StructType([docs.schema[c] for c in keep] + extra.fields))


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: where licences are named, and which licences it carries."""
    found = scan_licences(spark.read.parquet(f"{folder}/documents.parquet"))
    base = F.filter("spans", lambda s: s["phrase"])
    label = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(base, lambda s: s["first"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        label(base).alias("base_labels"),
        label(F.col("spans")).alias("labels"),
        "score",
    )
