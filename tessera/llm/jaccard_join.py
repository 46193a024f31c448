"""Similarity join: texts whose sets of word shingles have a large Jaccard similarity.

Two sets that overlap enough must share tokens among the rarest of each (their
prefixes).  Rare tokens are indexed singly.  Frequent ones would put whole crowds
in one list, so for them the prefix is extended and pairs of neighbouring tokens
are indexed instead.  Sets that share an entry are candidates; they are gathered
in groups.  One common sentence is enough for an entry, so in many texts chance
entries chain most long texts together; such large groups are divided again by
longer runs of tokens, which only similar sets share.  What is still large is
compared tile by tile, so that no task holds a whole crowd.  Only links that
connect what was not yet connected are written.

All steps are exact: no link between different sets is missed, except those whose
ends are connected by other links already.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import components, stored
from tessera.session import join_small

#: Counters of the sketch of word frequencies.  A shingle is at most as frequent as
#: its rarest word, and that fixes the common order of all shingles.  More counters
#: make fewer candidates; the result is the same with any number.
COUNTERS = 1 << 23
_CHUNK = 1 << 16

#: Shingles whose rarest word has a higher level are frequent.  Levels up to 15 are
#: counts; each further one is twice as many, so this is a word in 1,024 texts.  A
#: shingle is far rarer than its rarest word.
RARE = 22

#: Shingles of one side of a tile.
TILE_SHINGLES = 3_000_000

#: Neighbouring tokens in an index entry of a large group.
RUN = 3

#: Index entries are dealt by so many of their first bits, and are gathered in tasks by
#: so many at a time.
ENTRY_BITS, ENTRIES_AT_ONCE = 10, 1 << 20

#: Bits of a set's name in the index.  Sets with the same short name are candidates too.
_SHORT = (1 << 40) - 1

#: Word hashes a task remembers before it starts afresh.
REMEMBERED = 300_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _scatter(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


class _Words(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def word_codes(text: str | None, words: dict[bytes, int]) -> np.ndarray:
    """Hashes of a text's words, which end at ASCII white space; A-Z are lowered."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    return np.fromiter(map(words.__getitem__, found), np.uint64, len(found))


def shingles(codes: np.ndarray, size: int, levels: np.ndarray) -> np.ndarray:
    """The distinct tokens of a text's word shingles, rarest first.

    A token is the level of its rarest word and 59 bits of hash, so the order of
    the numbers is the common order.  A text with fewer words than a shingle has
    one shingle of all its words, one without words has none.
    """
    if not len(codes):
        return codes
    width = min(size, len(codes))
    count = len(codes) - width + 1
    level = levels[(codes % np.uint64(len(levels))).astype(np.int64)]
    mixed, rarest = np.full(count, width, np.uint64), level[:count]
    for i in range(width):
        mixed = _scatter(mixed + codes[i : count + i])
        rarest = np.minimum(rarest, level[i : count + i])
    return np.unique((rarest.astype(np.uint64) << np.uint64(59)) | (mixed >> np.uint64(5)))


def least_overlap(size: int, percent: int) -> int:
    """The fewest tokens that a set of this size shares with any similar set."""
    return -(-percent * size // 100)


def run_keys(tokens: np.ndarray, percent: int, width: int) -> np.ndarray:
    """Runs of ``width`` neighbouring tokens; any two similar sets have one in common.

    Each token that only one of two sets has parts at most ``width - 1`` runs of shared
    neighbours.  Similar sets have at most ``apart`` such tokens together and ``spare`` in
    one of them, so one run is whole in both within the prefix taken here.  Only in sets
    of a few tokens can all runs be parted; those index single tokens too.
    """
    size = len(tokens)
    spare, apart = size - least_overlap(size, percent), size * (100 - percent) // percent
    prefix = tokens[: (width - 1) * apart + width + spare]
    count = max(0, len(prefix) - width + 1)
    keys = _scatter(prefix[:count])
    for i in range(1, width):
        keys = _scatter(keys + prefix[i : count + i])
    if (width * percent - 100 * (width - 1)) * size < 100 * width:
        keys = np.concatenate([keys, _scatter(tokens[: spare + 1])])
    return keys


def index_keys(tokens: np.ndarray, percent: int) -> np.ndarray:
    """The index entries of a set; any two similar sets have one in common.

    ``spare`` tokens of a set may be missing from the other, so the first token
    that both have is among the first ``spare + 1`` of each.  If it is rare, both
    index it.  If not, both index pairs of neighbours.
    """
    size = len(tokens)
    if not size:
        return tokens
    first = tokens[: size - least_overlap(size, percent) + 1]
    frequent = (first >> np.uint64(59)) > RARE
    keys = [_scatter(first[~frequent])]
    if frequent.any():
        keys.append(run_keys(tokens, percent, 2))
    return np.unique(np.concatenate(keys))


def dividing_keys(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Index entries that sets with a few common passages hardly ever share.

    Tokens of one passage have similar levels and would be neighbours, so only the first
    two bits of the level count for the order here, and the hash scatters the rest.
    """
    mixed = np.sort((tokens >> np.uint64(62) << np.uint64(62)) | (tokens << np.uint64(5) >> np.uint64(2)))
    return np.unique(run_keys(mixed, percent, RUN))


def packed_entries(keys: np.ndarray, owners: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """Index entries by the first bits of their keys, in 12 bytes each.

    Seven bytes hold 40 more bits of the key and the set's size, where all sizes from
    65,535 count as equal; five hold the short name.  Keys cut short can only bring more
    candidates.
    """
    order = np.argsort(keys)
    part = keys[order] >> np.uint64(64 - ENTRY_BITS)
    rest = (keys[order] << np.uint64(ENTRY_BITS)) >> np.uint64(24)
    places = (rest << np.uint64(16)) | np.minimum(sizes[order], 65535).astype(np.uint64)
    places = places.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7]
    names = owners[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]
    parts, starts = np.unique(part, return_index=True)
    for which, start, end in zip(parts.tolist(), starts, [*starts[1:], len(keys)]):
        yield which, places[start:end].tobytes(), names[start:end].tobytes()


def unpacked(data: list[bytes], width: int) -> np.ndarray:
    """Numbers from ``width`` bytes each."""
    found = np.frombuffer(b"".join(data), np.uint8).reshape(-1, width)
    whole = np.zeros((len(found), 8), np.uint8)
    whole[:, :width] = found
    return whole.view("<u8").ravel()


class Forest:
    """Union-find over the numbers below ``size``."""

    def __init__(self, size: int):
        self.above = list(range(size))

    def root(self, x: int) -> int:
        above = self.above
        while above[x] != x:
            above[x] = x = above[above[x]]
        return x

    def join(self, a: int, b: int) -> None:
        self.above[self.root(a)] = self.root(b)


def linking_pairs(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of similar sets that connect all that similarity connects.

    Sets are visited by size.  Each looks up its prefix among the smaller ones and
    is compared with those that it is not connected with yet.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    tokens, inverse = np.unique(np.concatenate(sets), return_inverse=True)
    count = np.bincount(inverse)
    rank = np.empty(len(tokens), np.int64)
    order_of = np.lexsort((tokens, count))
    rank[order_of] = np.arange(len(tokens))
    edges = np.cumsum([0, *map(len, sets)])
    ranked = [np.sort(rank[inverse[edges[i] : edges[i + 1]]]) for i in range(len(sets))]
    forest = Forest(len(sets))
    # Per token the sets seen with it, by what they were connected to then, so that
    # a crowd that is connected already is passed over at once.
    index: dict[int, dict[int, list[int]]] = {}
    for i in order:
        own = ranked[i]
        size = len(own)
        prefix = own[: size - least_overlap(size, percent) + 1].tolist()
        compared: set[int] = set()
        for token in prefix:
            for root, crowd in index.get(token, {}).items():
                if forest.root(root) == forest.root(i):
                    continue
                for j in crowd:
                    if j in compared or len(ranked[j]) * 100 < percent * size:
                        continue
                    compared.add(j)
                    other = ranked[j]
                    at = np.searchsorted(own, other)
                    at[at == size] = 0
                    shared = int(np.count_nonzero(own[at] == other))
                    if 100 * shared >= percent * (size + len(other) - shared):
                        forest.join(i, j)
                        yield i, j
                        break
        for token in prefix:
            if count[order_of[token]] > 1:
                index.setdefault(token, {}).setdefault(forest.root(i), []).append(i)


def similar_texts(
    docs: DataFrame,
    percent: int = 80,
    shingle: int = 5,
    row_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Per row: ``row_id``, ``n_shingles`` and ``component_id``.

    Rows are linked when their shingle sets have at least ``percent`` % of their
    union in common; ``component_id`` is the smallest id that links lead to, the
    own one included.  Null, empty and white texts have no shingles and no links.
    Repeated rows stay and are linked; null ids stay, and are the component only
    of rows that no other id leads to.  Other columns are left out.
    """
    if not 50 <= percent <= 100 or shingle < 1:
        raise ValueError("the similarity must be 50 to 100 percent, shingles at least one word")
    spark = docs.sparkSession

    kind = docs.schema[row_id].dataType.simpleString()
    rows = docs.select(F.col(f"`{row_id}`").alias("id"), F.col(f"`{text}`").alias("text"))

    # 1. How frequent is each word?  A sketch of fixed size, summed in chunks.
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, total = _Words(), np.zeros(COUNTERS, np.uint16)
        for batch in batches:
            for value in batch.column(0):
                place = np.unique(word_codes(value.as_py(), words) % np.uint64(COUNTERS)).astype(np.int64)
                total[place] = np.minimum(total[place], 65534) + 1
        for chunk in range(0, COUNTERS, _CHUNK):
            part = total[chunk : chunk + _CHUNK]
            if part.any():
                yield pa.RecordBatch.from_pydict({"chunk": [chunk], "counts": [part.tobytes()]})

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_CHUNK, np.int64)
        for batch in batches:
            for value in batch.column("counts"):
                total += np.frombuffer(value.as_buffer(), np.uint16)
        level = np.where(total < 16, total, np.minimum(31, 12 + np.log2(total.clip(1)))).astype(np.uint8)
        yield pa.RecordBatch.from_pydict({"chunk": [key[0].as_py()], "counts": [level.tobytes()]})

    chunks = (
        rows.select("text").mapInArrow(count, "chunk long, counts binary")
        .groupBy("chunk").applyInArrow(add, "chunk long, counts binary").collect()
    )  # a byte per counter at most
    levels = np.zeros(COUNTERS, np.uint8)
    for row in chunks:
        levels[row["chunk"] : row["chunk"] + _CHUNK] = np.frombuffer(row["counts"], np.uint8)
    shared = spark.sparkContext.broadcast(levels)

    def make_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the text in the last column by its set: size, name and tokens.

        Rows with a ``text_id`` get no tokens.  Of others, a task gives equal ones once.
        """
        words, seen = _Words(), set()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                *kept, texts = batch.slice(at, 1000).columns
                data = [shingles(word_codes(v.as_py(), words), shingle, shared.value).tobytes() for v in texts]
                sizes = pa.array([len(d) // 8 for d in data], pa.int64())
                names = pa.array([xxhash.xxh3_64_intdigest(d) - (1 << 63) for d in data], pa.int64())
                columns = [*kept, sizes, names]
                if "text_id" in batch.schema.names:
                    yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "n", "set"])
                    continue
                made = pa.RecordBatch.from_arrays(
                    [*columns, pa.array(data, pa.binary())], [*batch.schema.names[:-1], "n", "set", "tokens"]
                )
                rows = list(zip(names.to_pylist(), *(column.to_pylist() for column in kept)))
                yield made.filter(pa.array([r not in seen and not seen.add(r) for r in rows], pa.bool_()))

    # Neither tokens nor index entries are stored: both are larger than the texts, and
    # are made again where they are needed.
    texts = rows.withColumn("text_id", F.xxhash64("id", "text"))
    sets = stored(
        texts.select("id", "text_id", "text").mapInArrow(make_sets, f"id {kind}, text_id long, n long, set long"),
        "sets",
    )

    # 2. Index entries; each task lists a set once, however often it is repeated.
    def enter(batches: Iterator[pa.RecordBatch], keys_of: Callable = index_keys) -> Iterator[pa.RecordBatch]:
        words, seen = _Words(), set()
        waiting: list[tuple[np.ndarray, int, int]] = []

        def packed() -> pa.RecordBatch:
            lengths = [len(keys) for keys, _, _ in waiting]
            keys = np.concatenate([keys for keys, _, _ in waiting])
            owners = np.repeat(np.array([name for _, name, _ in waiting], np.uint64), lengths)
            sizes = np.repeat(np.array([size for _, _, size in waiting], np.int64), lengths)
            waiting.clear()
            columns = zip(*packed_entries(keys, owners, sizes))
            return pa.RecordBatch.from_pydict(dict(zip(("part", "places", "names"), map(list, columns))))

        count = 0
        for batch in batches:
            for value in batch.column(0):
                tokens = shingles(word_codes(value.as_py(), words), shingle, shared.value)
                name = xxhash.xxh3_64_intdigest(tokens.tobytes())
                if not len(tokens) or name in seen:
                    continue
                seen.add(name)
                waiting.append((keys_of(tokens, percent), name, len(tokens)))
                count += len(waiting[-1][0])
                if count >= ENTRIES_AT_ONCE:
                    yield packed()
                    count = 0
        if waiting:
            yield packed()

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Along the sets of an entry, ordered by size, each is tied to the one before it
        unless their sizes rule out any similarity across that step."""
        columns = [(b.column("places").to_pylist(), b.column("names").to_pylist()) for b in batches]
        places = unpacked([p for some, _ in columns for p in some], 7)
        names = unpacked([n for _, some in columns for n in some], 5).astype(np.int64)
        order = np.argsort(places)
        places, names = places[order], names[order]
        size = (places & np.uint64(65535)).astype(np.int64)
        same = (places[1:] ^ places[:-1]) < 65536
        near = same & (names[1:] != names[:-1]) & (100 * size[:-1] >= percent * size[1:])
        yield pa.RecordBatch.from_pydict({"a": names[1:][near], "b": names[:-1][near]})

    def groups_by(texts: DataFrame, keys_of: Callable) -> DataFrame:
        """``node`` and ``component`` of the sets that entries connect."""
        entries = texts.mapInArrow(partial(enter, keys_of=keys_of), "part long, places binary, names binary")
        return stored(components(entries.groupBy("part").applyInArrow(tie, "a long, b long")), "groups")

    # 3. Groups of sets that entries connect, cut into blocks of bounded size.
    groups = groups_by(rows.select("text"), index_keys)
    one = sets.groupBy("set").agg(F.min("text_id").alias("text_id"), F.max("n").alias("n"))
    one = one.withColumn("node", F.col("set").bitwiseAND(F.lit(_SHORT)))
    members = stored(one.join(groups, "node").drop("node"), "members")
    totals = members.groupBy("component").agg(F.sum("n").alias("total"))
    large = stored(totals.where(F.col("total") > TILE_SHINGLES).select("component"), "large")
    if not large.isEmpty():
        crowd = stored(join_small(members, large, "component", "left_semi").drop("component"), "crowd")
        again = join_small(texts, crowd.select("text_id"), "text_id", "left_semi").select("text")
        node = F.col("set").bitwiseAND(F.lit(_SHORT))
        divided = crowd.withColumn("node", node).join(groups_by(again, dividing_keys), "node").drop("node")
        others = join_small(members, large, "component", "left_anti")
        members = stored(others.unionByName(divided), "members")
        totals = members.groupBy("component").agg(F.sum("n").alias("total"))
    # In groups beyond one tile, only sets of similar size meet: those lie in the same
    # class of sizes or in neighbouring ones.
    step = max(math.log(100 / percent), 0.01) * (1 + 1e-9)
    level = F.floor(F.log("n") / step).cast("int")
    classes = F.when(F.col("total") > TILE_SHINGLES, F.array(level, level - 1)).otherwise(F.array(F.lit(0)))
    place = ["component", "sizes"]
    members = join_small(members, totals, "component").withColumn("sizes", F.explode(classes))
    blocks = members.groupBy(place).agg(F.ceil(F.sum("n") / TILE_SHINGLES).cast("int").alias("blocks"))
    # Most texts are in no group; the short list of those that are keeps the others
    # out of the shuffle.
    wanted = stored(join_small(members, blocks, place).select("text_id", *place, "blocks"), "wanted")
    own = join_small(texts, wanted, "text_id").select(*place, "blocks", "text").mapInArrow(
        make_sets, "component long, sizes int, blocks int, n long, set long, tokens binary"
    )
    tiles = (
        own.withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(*place, F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column"), "set", "tokens")
    )

    def compare(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members: dict[int, np.ndarray] = {}  # a repeated row may come from several tasks
        for batch in batches:
            for name, value in zip(batch.column("set").to_pylist(), batch.column("tokens")):
                if name not in members:
                    members[name] = np.frombuffer(value.as_py(), np.uint64)
        names, found = list(members), list(members.values())
        pairs = [(names[i], names[j]) for i, j in linking_pairs(found, percent)]
        yield pa.RecordBatch.from_pydict(
            {"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())}
        )

    links = tiles.groupBy(*place, "row", "column").applyInArrow(compare, "a long, b long")

    # 4. What the links connect, named by the smallest id.
    linked = components(links).withColumnRenamed("node", "set").withColumnRenamed("component", "class")
    small = sets.select("id", "n", "set")
    smallest = small.where("n > 0").groupBy("set").agg(F.min("id").alias("least"))
    named = smallest.join(linked, "set", "left").withColumn("class", F.coalesce("class", "set"))
    named = stored(named, "classes")
    names = named.groupBy("class").agg(F.min("least").alias("component_id"))
    classes = named.join(names, "class").select("set", "component_id")
    return small.join(classes, "set", "left").select(
        F.col("id").alias(row_id),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return similar_texts(docs, percent=90, shingle=3)
