"""Best-fit packing of tokenized documents into sequences of fixed length by a grouping genetic algorithm.

Documents are tokenized once and cut into pieces only where they are longer than a sequence.  The pieces are dealt into
blocks of bounded size.  Several islands work on each block, each with a population of packings of its own: a crossover
injects whole well-filled sequences of one packing into another, removes the sequences that hold the same documents,
and puts displaced documents where they fit best.  Between epochs each island's best packing migrates to its neighbour.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from geotally.llm.common import WHITE_SPACE, BoundedCache, slices, stored

BETWEEN_SPACES = re.compile(f"[^{WHITE_SPACE}]+")


@lru_cache(maxsize=1)
def word_ids(vocabulary: str, known_words: int) -> BoundedCache:
    """The ids of words as 32-bit numbers; a worker keeps them from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return BoundedCache(lambda words: [array("I", found.ids).tobytes() for found in tokenizer.encode_batch_fast(words, add_special_tokens=False)], known_words)


def token_pieces(docs: DataFrame, vocabulary: str, length: int, end_id: int, id_col: str, text_col: str, known_words: int = 1_200_000) -> DataFrame:
    """Tokenize every whole text, close it with ``end_id`` and cut what is longer than ``length`` tokens.

    The vocabulary must drop white space, so that words between white space are encoded independently.  Returns per
    piece: ``id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and ``row``, a number that no other piece has.
    """
    with open(vocabulary, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema[id_col].dataType
    out = T.StructType(
        [T.StructField("id", kind), T.StructField("piece", T.IntegerType())]
        + [T.StructField(name, T.LongType()) for name in ("start", "length", "ids_crc32")]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, end, step = word_ids(content.value, known_words), array("I", [end_id]).tobytes(), 4 * length
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            rows, piece, start, size, crc = [], [], [], [], []
            for part in slices(texts):
                words = [BETWEEN_SPACES.findall(t) for t in texts[part]]
                known = cache.of(set().union(*words)).__getitem__
                for row, own in enumerate(words, part.start):
                    ids = b"".join(map(known, own)) + end
                    for n, at in enumerate(range(0, len(ids), step)):
                        own_ids = ids[at : at + step]
                        rows.append(row)
                        piece.append(n)
                        start.append(at // 4)
                        size.append(len(own_ids) // 4)
                        crc.append(zlib.crc32(own_ids))
            ids = batch.column(0).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, size, crc))], out.names)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(cut, out).withColumn("row", F.monotonically_increasing_id())


class Packing:
    """Sequences of pieces (``bins``), with the free space of each."""

    def __init__(self, sizes: list[int], length: int):
        self.sizes, self.length = sizes, length
        self.bins: list[list[int]] = []
        self.free: list[int] = []
        self.by_free: dict[int, list[int]] = {}
        self.some_free = 0  # bit f is set if a sequence has f tokens free

    def open(self, items: list[int]) -> None:
        """Add a sequence that holds ``items``."""
        self.bins.append(items)
        self.free.append(self.length - sum(map(self.sizes.__getitem__, items)))
        self._offer(len(self.bins) - 1)

    def _offer(self, k: int) -> None:
        free = self.free[k]
        if free:
            self.by_free.setdefault(free, []).append(k)
            self.some_free |= 1 << free

    def best_fit(self, items: list[int]) -> None:
        """Put each item, largest first, where it leaves the least space; open a sequence where none has room."""
        for item in sorted(items, key=lambda i: -self.sizes[i]):
            size = self.sizes[item]
            room = self.some_free >> size
            if not room:
                self.open([item])
                continue
            free = size + (room & -room).bit_length() - 1
            same = self.by_free[free]
            k = same.pop()
            if not same:
                self.some_free ^= 1 << free
            self.bins[k].append(item)
            self.free[k] = free - size
            self._offer(k)

    def worth(self) -> tuple[int, int]:
        """Fewer sequences are better; of equally many, those with the space in fewer places."""
        return len(self.bins), -sum(f * f for f in self.free)


def crossover(one: Packing, other: Packing, rng: random.Random) -> Packing:
    """A packing with well-filled whole sequences of ``other``, and what fits of ``one``."""
    full = sorted(range(len(other.bins)), key=lambda k: (other.free[k], rng.random()))
    taken = [other.bins[k] for k in full[: rng.randint(1, max(1, len(full) * 3 // 4))]]
    inside = set().union(*taken)
    child, displaced = Packing(one.sizes, one.length), []
    for items in taken:
        child.open(list(items))
    loosest = max(one.free)
    for items, free in zip(one.bins, one.free, strict=True):
        if not inside.isdisjoint(items):
            displaced += [i for i in items if i not in inside]
        elif free and free >= loosest * rng.random():  # loose sequences are dealt anew, which closes their gaps
            displaced += items
        else:
            child.open(list(items))
    child.best_fit(displaced)
    return child


def evolve(sizes: list[int], length: int, elites: list[list[list[int]]], seed: int, population: int, generations: int) -> list[list[int]]:
    """The best packing that one island finds in an epoch, starting from ``elites`` and best-fit packings."""
    rng, fewest = random.Random(seed), -(-sum(sizes) // length)
    people = []
    for bins in elites:
        people.append(Packing(sizes, length))
        for items in bins:
            people[-1].open(list(items))
    while len(people) < population:
        people.append(Packing(sizes, length))
        items = list(range(len(sizes)))
        if len(people) > 1:  # the first is plain best fit; the others start from some items in random order
            rng.shuffle(items)
            first = items[: len(items) // 8]
            for item in first:
                people[-1].best_fit([item])
            items = items[len(first) :]
        people[-1].best_fit(items)
        if len(people[-1].bins) <= fewest:
            break
    for _ in range(generations):
        people.sort(key=Packing.worth)
        if len(people[0].bins) <= fewest:
            break
        children = [crossover(*rng.sample(people, 2), rng) for _ in range(max(1, population // 2))]
        people = sorted(people + children, key=Packing.worth)[:population]
    return min(people, key=Packing.worth).bins


def pack_sequences(
    docs: DataFrame,
    vocabulary: str,
    spark: SparkSession,
    length: int = 4096,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    block: int = 4096,
    islands: int = 2,
    epochs: int = 2,
    population: int = 4,
    generations: int = 6,
    known_words: int = 1_200_000,
) -> DataFrame:
    """Pack all documents into as few sequences of at most ``length`` tokens as the search finds.

    Returns one row per piece: the id, ``piece`` (from 0), ``start`` (tokens of its document before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset`` (its place there, without
    gaps from 0).  A null text counts as an empty one, which is its end token alone.  Repeated rows are packed like any
    other; an empty table gives no rows.  Each worker keeps the ids of up to ``known_words`` words, about 200 bytes each.
    """
    pieces = stored(token_pieces(docs, vocabulary, length, end_id, id_col, text_col, known_words), spark, "pieces")
    rest = pieces.where(F.col("length") < length)
    blocks = max(1, -(-rest.count() // block))
    state = (
        rest.groupBy(F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("row", "length"))).alias("members"))
        .select("block", F.col("members.row").alias("rows"), F.col("members.length").alias("sizes"))
    )
    state = stored(state, spark, "blocks")
    living = state.select("block", "sizes", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"))
    for n in range(epochs):
        if n:
            guests = best.select("block", F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"), F.col("bins").alias("guest"))
            start = living.join(best, ["block", "island"]).join(guests, ["block", "island"])
            start = start.select("block", "island", "sizes", F.array("bins", "guest").alias("elites"))
        else:
            start = living.select("block", "island", "sizes", F.array().cast("array<array<array<int>>>").alias("elites"))
        search = _epoch(length, n, population, generations)
        best = stored(start.mapInArrow(search, "block long, island int, bins array<array<int>>"), spark, "islands")
    chosen = best.groupBy("block").agg(F.min_by("bins", F.struct(F.size("bins"), "island")).alias("bins"))
    placed = state.join(chosen, "block").mapInArrow(_places, "row long, sequence_id long, offset long")
    out = pieces.join(placed, "row", "left").select(
        F.col("id").alias(id_col),
        "piece",
        "start",
        "length",
        "ids_crc32",
        F.coalesce("sequence_id", -1 - F.col("row")).alias("sequence_id"),  # a full piece is a sequence of its own
        F.coalesce("offset", F.lit(0)).cast("long").alias("offset"),
    )
    return out


def _epoch(length: int, epoch: int, population: int, generations: int):
    """A task that lets each island search from its elites."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.list_(pa.int32()))
        for batch in batches:
            for k in range(batch.num_rows):
                block, island, sizes, elites = (batch.column(c)[k].as_py() for c in range(4))
                bins = evolve(sizes, length, elites, block * 1009 + island * 31 + epoch, population, generations)
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([island], pa.int32()), pa.array([bins], kind)], ["block", "island", "bins"])

    return run


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sequence and offset of each piece of a block: columns ``block``, ``rows``, ``sizes`` and ``bins`` in."""
    for batch in batches:
        for k in range(batch.num_rows):
            block, rows, sizes, bins = (batch.column(c)[k].as_py() for c in range(4))
            out = []
            for n, items in enumerate(bins):
                offset = 0
                for item in items:
                    out.append((rows[item], (block << 32) + n, offset))
                    offset += sizes[item]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out, strict=True)], ["row", "sequence_id", "offset"])
