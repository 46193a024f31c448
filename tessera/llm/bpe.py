"""Byte-level BPE: texts to token ids and back.

Ids travel as a binary column of little-endian unsigned 32-bit integers
(``numpy.frombuffer(ids, "<u4")``), the form in which training sets store them.

Encoding runs the ``tokenizers`` library over Arrow batches.  Natural text
repeats its words, so each task remembers the ids of the stretches it has seen:
a text is cut before runs of white space and between letters and signs, where no
token can reach across, and only new stretches go through the tokenizer.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.batches import slices

#: How rank files without a pattern of their own split a text into words.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

#: Characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

#: The same, those of one byte by that byte and the longer ones as one number.
_NARROW = np.isin(np.arange(256), [ord(c) for c in WHITE_SPACE if c.isascii()])
_WIDE = [int.from_bytes(c.encode(), "big") for c in WHITE_SPACE if not c.isascii()]

#: ASCII letters, and the ASCII signs that never belong to the word before them (an apostrophe may).
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_SIGN = np.isin(np.arange(256), list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"))

#: Stretches a task remembers before it drops those not in use, and how many characters
#: they may have; bounds its memory.
REMEMBERED, REMEMBERED_LENGTH = 400_000, 64

#: Bytes of text that are cut at once; a longer text comes alone.
CUT_BYTES = 1 << 20


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids, from lines of base64 text and a number."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in lines if line.strip())
        }


def load_tokenizer(path: str, pattern: str = SPLIT_PATTERN):
    """A ``tokenizers.Tokenizer`` from its JSON file or from a rank file.

    A rank file joins any two neighbours whose bytes together are a token, the
    lowest rank first.  The same merges are listed for the library, for every
    way to cut a token in two tokens.  Names of special tokens in a text are
    ordinary text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    if path.endswith(".json"):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        return tokenizer
    ranks, table = read_ranks(path), byte_characters()
    shown = {token: "".join(table[b] for b in token) for token in ranks}
    merges = [
        (shown[token[:cut]], shown[token[cut:]])
        for token in sorted(ranks, key=ranks.__getitem__)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    vocabulary = {shown[token]: rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(pattern), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


def stretches(texts: pa.Array, signs: bool = False, alone: re.Pattern[bytes] | None = None) -> tuple[pa.Array, np.ndarray]:
    """Cut texts before every run of white space that starts with an ASCII one.

    With ``signs``, also between an ASCII letter and a sign after it.  Returns the
    stretches of all texts in order, and for each text the number of stretches
    before it, with their total at the end.  What ``alone`` matches in a text is
    a stretch of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or ends[0] == ends[-1]:
        return pa.array([], pa.large_string()), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    white = _NARROW[data]
    at = np.flatnonzero(white[1:] & ~white[:-1]) + 1
    odd = at[data[at - 1] >= 0x80]  # here the character before may be white space as well
    last = (data[odd - 3].astype(np.int64) << 16) + (data[odd - 2].astype(np.int64) << 8) + data[odd - 1]
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    cut[odd[np.isin(last, _WIDE) | np.isin(last & 0xFFFF, _WIDE)]] = False
    if signs:
        cut[1:-1] |= _LETTER[data[:-1]] & _SIGN[data[1:]]
    cut[ends] = True
    if alone and alone.search(data):
        for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
            for found in alone.finditer(data, start, end):
                cut[found.start() + 1 : found.end()] = False
                cut[[found.start(), found.end()]] = True
    places = np.flatnonzero(cut)
    parts = pa.Array.from_buffers(pa.large_string(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)])
    return parts, np.searchsorted(places, ends)


class StretchEncoder:
    """Encodes texts by their stretches and remembers the ids of those it has seen.

    Arrow finds the different stretches of many texts, so that Python handles each
    of them once and not at every place.
    """

    def __init__(self, remembered: int, signs: bool, alone: re.Pattern[bytes] | None = None):
        self.known: dict[str, bytes] = {}
        self.remembered, self.signs, self.alone = remembered, signs, alone

    def learn(self, stretches: list[str]) -> None:
        """Put the ids of new stretches into ``known``."""
        raise NotImplementedError

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as 32-bit integers; a null counts as empty."""
        rows = pa.record_batch([pa.array(texts, pa.large_string())], ["text"])
        for part in slices(rows, CUT_BYTES):
            parts, before = stretches(part.column(0), self.signs, self.alone)
            coded = parts.dictionary_encode()
            seen = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
            found = list(map(self.known.get, seen))
            new = [s for s, ids in zip(seen, found) if ids is None]
            if len(self.known) + len(new) > self.remembered:
                self.known = {s: ids for s, ids in zip(seen, found) if ids is not None}
            if new:
                self.learn(new)
                found = list(map(self.known.__getitem__, seen))
            ids = pa.array(found, pa.large_binary()).take(coded.indices)
            for stretch in new:
                if len(stretch) > REMEMBERED_LENGTH:
                    del self.known[stretch]
            ends = np.frombuffer(ids.buffers()[1], np.int64)[before]
            yield from pa.Array.from_buffers(ids.type, len(part), [None, pa.py_buffer(ends), ids.buffers()[2]]).to_pylist()


def parts_signs(tokenizer, path: str) -> bool:
    """Whether no token reaches from a letter into a sign, as far as the tokenizer's file decides it."""
    if not path.endswith(".json"):
        return True
    from tokenizers import pre_tokenizers

    splitter, added = tokenizer.pre_tokenizer, tokenizer.get_added_tokens_decoder().values()
    return isinstance(splitter, pre_tokenizers.ByteLevel) and splitter.use_regex and all(t.special for t in added)


class Encoder(StretchEncoder):
    """Encodes texts with one tokenizer of the ``tokenizers`` library."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN, remembered: int = REMEMBERED):
        self.tokenizer = load_tokenizer(path, pattern)
        super().__init__(remembered, pattern == SPLIT_PATTERN and parts_signs(self.tokenizer, path))
        self.sizes = np.array([len(token) for token in token_table(path)], np.int64)

    def learn(self, stretches: list[str]) -> None:
        """Encode new stretches, a hundred to a call, and cut the ids apart again."""
        # Only these stay apart when they are joined.
        joined = [s for s in stretches if s[0] in WHITE_SPACE and s[-1] not in WHITE_SPACE]
        alone = [s for s in stretches if s[0] not in WHITE_SPACE or s[-1] in WHITE_SPACE]
        texts = ["".join(joined[i : i + 100]) for i in range(0, len(joined), 100)]
        coded = self.tokenizer.encode_batch_fast(texts + alone, add_special_tokens=False)
        for stretch, found in zip(alone, coded[len(texts) :]):
            self.known[stretch] = np.array(found.ids, "<u4").tobytes()
        if not joined:
            return
        ids = np.concatenate([np.array(found.ids, "<u4") for found in coded[: len(texts)]])
        ends = np.cumsum([len(s.encode()) for s in joined])
        cuts = (4 * (np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1)).tolist()
        data, start = ids.tobytes(), 0
        for stretch, end in zip(joined, cuts):
            self.known[stretch] = data[start:end]
            start = end


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> Encoder:
    """One encoder a Python worker: what it remembers also serves the worker's next tasks."""
    return Encoder(path)


def token_table(path: str) -> list[bytes]:
    """The bytes of each token id; ids without a token are empty."""
    if path.endswith(".json"):
        back = {c: b for b, c in enumerate(byte_characters())}
        tokenizer = load_tokenizer(path)
        special = {i for i, t in tokenizer.get_added_tokens_decoder().items()}
        tokens = {
            i: text.encode() if i in special else bytes(back[c] for c in text)
            for text, i in tokenizer.get_vocab().items()
        }
    else:
        tokens = {i: token for token, i in read_ranks(path).items()}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


def character_offsets(text: str, ids: bytes, table: list[bytes]) -> np.ndarray:
    """For each token, the first character it touches and the one after its last.

    A character whose bytes are split over several tokens belongs to each.
    """
    sizes = np.array([len(table[i]) for i in np.frombuffer(ids, "<u4")], np.int64)
    ends = np.cumsum(sizes)
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    character = np.cumsum((raw & 0xC0) != 0x80) - 1
    if not len(ends):
        return np.empty((0, 2), np.int64)
    return np.stack([character[ends - sizes], character[ends - 1] + 1], axis=1)


def with_column(df: DataFrame, source: str, target: str, kind: T.DataType, make: Callable) -> DataFrame:
    """Add ``target``, made from ``source`` in Arrow batches.

    ``make()`` runs once a task and returns a function from a list of values
    to an iterable of results.  A column already named ``target`` is replaced.
    """
    kept = [c for c in df.columns if c.lower() != target.lower()]
    rows = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{source}`").alias("__source"))
    schema = T.StructType([df.schema[c] for c in kept] + [T.StructField(target, kind)])
    arrow = {T.BinaryType(): pa.binary(), T.ArrayType(T.IntegerType()): pa.list_(pa.int32())}[kind]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            # Small slices keep what is in memory small when texts are long.
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                made = pa.array(work(part.column(part.num_columns - 1).to_pylist()), arrow)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], made], [*kept, target])

    return rows.mapInArrow(run, schema)


def encode(
    df: DataFrame,
    tokenizer: str,
    text: str = "text",
    ids: str = "ids",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add the token ids of every whole text as a binary column.

    ``tokenizer`` is a file that every executor can open.  Null and empty texts
    get no ids (an empty value).  Other columns and repeated rows stay as they
    are.  A ``pattern`` must not match across the start of a run of white space.
    """
    return with_column(df, text, ids, T.BinaryType(), lambda: Encoder(tokenizer, pattern).encode)


def decode(df: DataFrame, tokenizer: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that the ids stand for.

    Characters split over tokens become whole when the bytes are joined, so cast
    the result to a string only after joining all ids of a text.  Null ids give
    null.
    """

    def make():
        table = token_table(tokenizer)
        return lambda values: [
            None if v is None else b"".join(map(table.__getitem__, np.frombuffer(v, "<u4").tolist()))
            for v in values
        ]

    return with_column(df, ids, decoded, T.BinaryType(), make)


def offsets(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``starts`` and ``ends``: the characters that each token covers."""

    def make(side: int):
        def start():
            table = token_table(tokenizer)
            return lambda pairs: [
                character_offsets(p["t"], p["i"], table)[:, side].tolist() if p["t"] else []
                for p in pairs
            ]

        return start

    kind = T.ArrayType(T.IntegerType())
    for side, name in enumerate(("starts", "ends")):
        df = df.withColumn("__pair", F.struct(F.col(text).alias("t"), F.col(ids).alias("i")))
        df = with_column(df, "__pair", name, kind, make(side)).drop("__pair")
    return df


def token_digests(spark, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Per document: its number of tokens and digests of its ids and their bytes.

    The digest of the decoded bytes equals that of the text, which shows that
    encoding loses nothing.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    coded = encode(docs, path).drop("text")
    return decode(coded, path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
