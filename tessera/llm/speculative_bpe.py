"""BPE encoding by guessing and checking, and decoding.

Merging a word step by step is slow, and most words end up as the tokens that a
greedy reader would take anyway.  So every new word is first read greedily, the
longest token at each place.  Such a guess is right exactly if merging would
leave every two neighbours of it apart, which numpy checks for all pairs of all
new words at once by undoing the merges beside each seam.  Only words with a
failing pair are merged step by step, all of them side by side.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.batches import add_columns, int_lists
from tessera.llm.bpe import REMEMBERED, WHITE_SPACE, StretchEncoder, byte_characters

NEVER = np.iinfo(np.int64).max

#: Words of at most so many characters are merged side by side, longer ones with a queue.
SHORT = 40


class Merges:
    """A vocabulary whose tokens each come from one merge of two earlier ones.

    ``vocabulary`` maps tokens to ids; ``merges`` lists pairs of tokens, the first
    to be joined first.  ``born`` is the place of a token's merge in that list, -1
    for single characters.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.vocabulary = vocabulary
        self.size = max(vocabulary.values()) + 1
        self.left, self.right = np.zeros((2, self.size), np.int64)
        self.born = np.full(self.size, -1, np.int64)
        #: The rank of each pair's merge, and the token that each merge makes.
        self.joins: dict[tuple[int, int], int] = {}
        self.made: list[int] = []
        for rank, (a, b) in enumerate(merges):
            one, two, whole = vocabulary[a], vocabulary[b], vocabulary[a + b]
            if self.born[whole] >= 0 or max(self.born[one], self.born[two]) >= rank:
                raise ValueError(f"token {a + b!r} does not come from one merge of earlier tokens")
            self.left[whole], self.right[whole], self.born[whole] = one, two, rank
            self.joins[one, two] = rank
            self.made.append(whole)
        pairs = np.array([a * self.size + b for a, b in self.joins], np.int64)
        ranks = np.array(list(self.joins.values()), np.int64)
        order = np.argsort(pairs)
        # One pair that never occurs keeps the tables from being empty.
        self.pairs, self.ranks = np.append(pairs[order], NEVER), np.append(ranks[order], NEVER)
        self.readable = self._readable(merges)
        #: The length of the longest readable token that begins with two given characters.
        self.longest: dict[str, int] = {}
        for token in self.readable:
            self.longest[token[:2]] = max(len(token), self.longest.get(token[:2], 0))

    def _readable(self, merges: list[tuple[str, str]]) -> dict[str, int]:
        """Tokens that merging makes of their own text; only these may be guessed."""
        whole = np.flatnonzero(self.born >= 0)
        sound = np.ones(self.size, bool)
        sound[whole] = self.stay_apart(self.left[whole], self.right[whole], self.born[whole])
        for a, b in merges:
            i = self.vocabulary[a + b]
            sound[i] &= sound[self.vocabulary[a]] and sound[self.vocabulary[b]]
        made = {a + b for a, b in merges}
        return {t: i for t, i in self.vocabulary.items() if sound[i] and (len(t) == 1 or t in made)}

    def stay_apart(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether merging the text of two tokens keeps the seam between them.

        With ``until``, only merges before that rank count.  The tokens beside the
        seam are taken apart again, the last merge first.  The seam would have been
        joined if its two neighbours of some moment have a merge that comes before
        the one that took either of them away; of equal merges the left one is first.
        """
        apart = np.ones(len(left), bool)
        rows = np.arange(len(left))
        until = np.full(len(left), NEVER) if until is None else until
        while len(rows):
            pairs = left * self.size + right
            found = np.searchsorted(self.pairs, pairs)
            joined = (self.pairs[found] == pairs) & (self.ranks[found] < until)
            apart[rows[joined]] = False
            a, b = self.born[left], self.born[right]
            more = ~joined & (np.maximum(a, b) >= 0)
            rows, left, right, a, b = (x[more] for x in (rows, left, right, a, b))
            undo_left = a > b
            left, right = np.where(undo_left, self.right[left], left), np.where(undo_left, right, self.left[right])
            until = np.where(undo_left, a, b + 1)
        return apart

    def guess(self, word: str) -> list[int]:
        """The longest token at each place, from the left."""
        ids, at, end = [], 0, len(word)
        while at < end:
            to = min(end, at + self.longest.get(word[at : at + 2], 1))
            while to > at + 1 and word[at:to] not in self.readable:
                to -= 1
            ids.append(self.readable[word[at:to]])
            at = to
        return ids

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, ``NEVER`` where there is none."""
        pairs = left * self.size + right
        found = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[found] == pairs, self.ranks[found], NEVER)

    def merge(self, word: str) -> list[int]:
        """The tokens of a word, merged step by step: lowest rank first, then leftmost."""
        return self.merge_all([word])[0]

    def merge_all(self, words: list[str]) -> list[list[int]]:
        """The same for many words, of which short ones make their steps together."""
        coded = [list(map(self.vocabulary.__getitem__, word)) for word in words]
        short = [i for i, ids in enumerate(coded) if 1 < len(ids) <= SHORT]
        for i, ids in enumerate(coded):
            if len(ids) > SHORT:
                coded[i] = self.merge_long(ids)
        if not short:
            return coded
        ids = np.array([token for i in short for token in coded[i]], np.int64)
        sizes, rows, made = np.array([len(coded[i]) for i in short]), np.array(short), np.array(self.made, np.int64)
        ranks = np.append(self.ranks_of(ids[:-1], ids[1:]), NEVER)
        ranks[np.cumsum(sizes) - 1] = NEVER  # the last token of a word has no neighbour
        while len(rows):
            starts = np.cumsum(sizes) - sizes
            least = np.minimum.reduceat(ranks, starts)
            ended = least == NEVER
            if ended.any():
                for row, start, size in zip(rows[ended].tolist(), starts[ended].tolist(), sizes[ended].tolist()):
                    coded[row] = ids[start : start + size].tolist()
                more = np.repeat(~ended, sizes)
                ids, ranks, rows, sizes, least = ids[more], ranks[more], rows[~ended], sizes[~ended], least[~ended]
                if not len(rows):
                    break
            word = np.repeat(np.arange(len(rows)), sizes)
            places = np.flatnonzero(ranks == least[word])
            at = places[np.append(True, word[places[1:]] != word[places[:-1]])]  # the leftmost of each word
            ids[at] = made[least]
            stays = np.ones(len(ids), bool)
            stays[at + 1] = False
            ranks[at] = ranks[at + 1]
            ids, ranks, sizes = ids[stays], ranks[stays], sizes - 1
            at -= np.arange(len(at))  # one token has gone from each word before
            ends = np.cumsum(sizes)
            right = at[at + 1 < ends]
            ranks[right] = self.ranks_of(ids[right], ids[right + 1])
            left = at[at > ends - sizes] - 1
            ranks[left] = self.ranks_of(ids[left], ids[left + 1])
        return coded

    def merge_long(self, ids: list[int]) -> list[int]:
        """The same with a queue of possible merges, for which long words don't take longer a character."""
        ids, end = list(ids), len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue = [(self.joins[pair], at, pair) for at, pair in enumerate(zip(ids, ids[1:])) if pair in self.joins]
        heapq.heapify(queue)
        while queue:
            rank, at, pair = heapq.heappop(queue)
            other = after[at]
            if other >= end or (ids[at], ids[other]) != pair:
                continue
            ids[at], ids[other], after[at] = self.made[rank], None, after[other]
            if after[at] < end:
                before[after[at]] = at
            for one, two in ((before[at], at), (at, after[at])):
                if one >= 0 and two < end and (ids[one], ids[two]) in self.joins:
                    heapq.heappush(queue, (self.joins[ids[one], ids[two]], one, (ids[one], ids[two])))
        return [i for i in ids if i is not None]

    def encode(self, words: list[str]) -> list[np.ndarray]:
        """The ids of each word: guessed, checked, and merged only where the check fails."""
        if not words:
            return []
        guesses = [self.guess(word) for word in words]
        ids = np.array([i for guess in guesses for i in guess], np.int64)
        ends = np.cumsum([len(guess) for guess in guesses])
        inside = np.ones(len(ids), bool)
        inside[ends - 1] = False  # the last token of a word has no neighbour
        seams = np.flatnonzero(inside)
        failing = seams[~self.stay_apart(ids[seams], ids[seams + 1])]
        wrong = np.unique(np.searchsorted(ends, failing, side="right")).tolist()
        for word, ids in zip(wrong, self.merge_all([words[i] for i in wrong])):
            guesses[word] = ids
        return guesses


@lru_cache(maxsize=2)
def load(path: str):
    """The merges, the library's own splitter, and the added tokens of a tokenizer file.

    Only byte-level BPE is read: no normaliser, and added tokens that match as they stand.
    """
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    model, added = parts["model"], parts["added_tokens"]
    odd = any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)
    if model["type"] != "BPE" or parts["pre_tokenizer"]["type"] != "ByteLevel" or parts["normalizer"] or odd:
        raise ValueError(f"not a plain byte-level BPE tokenizer: {path}")
    pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    special = {t["content"]: t["id"] for t in added}
    return Merges(model["vocab"], pairs), Tokenizer.from_file(path).pre_tokenizer, special


class Encoder(StretchEncoder):
    """Encodes texts as the ``tokenizers`` library does with the same file."""

    def __init__(self, path: str):
        self.merges, self.splitter, self.special = load(path)
        names = sorted(self.special, key=len, reverse=True)
        alone = re.compile(b"|".join(re.escape(name.encode()) for name in names)) if names else None
        super().__init__(REMEMBERED, signs=True, alone=alone)

    def words(self, stretches: list[str]) -> list[str]:
        """The words of all stretches in order, as the library splits them."""
        return [word for s in stretches for word, _ in self.splitter.pre_tokenize_str(s)]

    def learn(self, stretches: list[str]) -> None:
        for name in self.special.keys() & set(stretches):
            self.known[name] = np.array([self.special[name]], "<i4").tobytes()
        # Stretches that begin with white space and end without it stay apart when they
        # are joined, so the library gets a thousand of them at a time.
        joined, single = [], []
        for s in stretches:
            if s not in self.special:
                (joined if s[0] in WHITE_SPACE and s[-1] not in WHITE_SPACE else single).append(s)
        words = self.words(["".join(joined[at : at + 1000]) for at in range(0, len(joined), 1000)] + single)
        different = list(dict.fromkeys(words))
        coded = dict(zip(different, (array("i", ids).tobytes() for ids in self.merges.encode(different))))
        # One character of a word is one byte of its stretch.
        ends = np.cumsum([len(s.encode()) for s in joined + single])
        ends = np.searchsorted(np.cumsum([len(word) for word in words]), ends, side="right").tolist()
        start = 0
        for stretch, end in zip(joined + single, ends):
            one = end == start + 1
            self.known[stretch] = coded[words[start]] if one else b"".join(map(coded.__getitem__, words[start:end]))
            start = end


def encode(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of every whole text as an array of integers.

    ``tokenizer`` is a JSON file of the ``tokenizers`` library that every executor
    can open.  Its added tokens get their own ids where a text holds them.  Null
    and empty texts get an empty array.  Other columns and repeated rows stay as
    they are; a column already named ``ids`` is replaced.
    """

    def make():
        encoder = Encoder(tokenizer)

        return lambda texts: [int_lists(list(encoder.encode(texts.to_pylist())))]

    return add_columns(df, [F.col(f"`{text}`")], T.StructType().add(ids, T.ArrayType(T.IntegerType())), make)


def token_bytes(path: str) -> list[bytes]:
    """The bytes that each id stands for."""
    merges, _, special = load(path)
    back = {c: b for b, c in enumerate(byte_characters())}
    tokens = {i: bytes(back[c] for c in token) for token, i in merges.vocabulary.items()}
    tokens |= {i: name.encode() for name, i in special.items()}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


def decode(df: DataFrame, tokenizer: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for, added tokens included.

    Bytes that are no UTF-8, as when a character is cut, become U+FFFD.  Null ids
    give null, and no ids empty text.
    """

    def make():
        table = token_bytes(tokenizer)

        def text(row) -> str | None:
            if not row.is_valid:
                return None
            numbers = row.values.to_numpy(zero_copy_only=False).tolist()
            return b"".join(map(table.__getitem__, numbers)).decode("utf-8", "replace")

        return lambda rows: [pa.array([text(row) for row in rows], pa.string())]

    return add_columns(df, [F.col(f"`{ids}`")], T.StructType().add(decoded, T.StringType()), make)


def encoded_documents(spark, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of their text."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return decode(encode(docs, path).drop("text"), path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
