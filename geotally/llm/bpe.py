"""Byte-level BPE encoding and decoding by replaying the merges over a whole block of words.

A text is cut into words by the vocabulary's split pattern, and words are encoded independently of each other.
Each task therefore gathers the distinct words of its share of the corpus, lays their bytes end to end, and keeps an
inverted index from mergeable token pairs to the places where they stand.  The merges are then applied once for all
words, in rank order; a merge only touches the neighbours of the places it changes.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.common import BoundedCache, slices

#: How the rank files expect a text to be cut before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the text of a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


def replay_merges(words: list[bytes], ranks: dict[bytes, int]) -> list[list[int]]:
    """Token ids of each word, by applying every merge to all words at once in rank order.

    A word that is a token itself is that token.  Of equal merges the leftmost in a word comes first, so overlapping
    pairs resolve as they do when one word is encoded alone.  An empty word has no tokens.
    """
    tokens: list[bytes | None] = []
    after: list[int] = []
    before: list[int] = []
    starts = []
    for word in words:
        at, n = len(tokens), len(word)
        starts.append(at)
        if word in ranks:
            tokens.append(word)
            n = 1
        else:
            tokens += [word[k : k + 1] for k in range(n)]
        after += range(at + 1, at + n + 1)
        before += range(at - 1, at + n - 1)
        if n:
            after[-1] = before[at] = -1
    index: dict[int, list[int]] = {}
    for at, right in enumerate(after):
        if right >= 0 and (rank := ranks.get(tokens[at] + tokens[right])) is not None:
            index.setdefault(rank, []).append(at)
    order = list(index)
    heapify(order)
    names = {rank: token for token, rank in ranks.items()} if order else {}
    while order:
        rank = heappop(order)
        places = index.pop(rank, None)
        if places is None:
            continue
        places.sort()
        merged = names[rank]
        for n, at in enumerate(places):
            left, right = tokens[at], after[at]
            if left is None or right < 0 or left + tokens[right] != merged:
                continue
            tokens[at], tokens[right] = merged, None
            after[at] = following = after[right]
            lowest = rank
            if following >= 0:
                before[following] = at
                if (new := ranks.get(merged + tokens[following])) is not None:
                    lowest = min(lowest, new)
                    if new in index:
                        index[new].append(at)
                    else:
                        index[new] = [at]
                        heappush(order, new)
            if (previous := before[at]) >= 0 and (new := ranks.get(tokens[previous] + merged)) is not None:
                lowest = min(lowest, new)
                if new in index:
                    index[new].append(previous)
                else:
                    index[new] = [previous]
                    heappush(order, new)
            if lowest < rank:  # an earlier merge has become possible; it goes first
                index[rank] = places[n + 1 :] + index.get(rank, [])
                heappush(order, rank)
                break
    found = []
    for at, end in zip(starts, [*starts[1:], len(tokens)], strict=True):
        found.append([ranks[t] for t in tokens[at:end] if t is not None])
    return found


@lru_cache(maxsize=1)
def word_codes(lines: bytes, known_words: int) -> BoundedCache:
    """By word: its decimal ids, their number, and the bytes they decode to; a worker keeps them from task to task."""
    ranks = read_ranks(lines)
    bytes_of = {rank: token for token, rank in ranks.items()}

    def work(words: list[str]) -> Iterator[tuple[str, int, bytes]]:
        for ids in replay_merges([w.encode() for w in words], ranks):
            yield ",".join(map(str, ids)), len(ids), b"".join([bytes_of[i] for i in ids])

    return BoundedCache(work, known_words)


def bpe_round_trip(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", known_words: int = 300_000) -> DataFrame:
    """Encode every whole text and decode its ids again.

    Returns one row per row of ``docs``: the id, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded bytes), both in lower-case hex.  A null text counts as an empty one, with no
    tokens.  Strings that name special tokens are ordinary text.  ``known_words`` bounds each worker's memory of words.
    """
    with open(ranks_path, "rb") as lines:
        file = docs.sparkSession.sparkContext.broadcast(lines.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, cache = regex.compile(SPLIT_PATTERN).findall, word_codes(file.value, known_words)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            rows = []
            for part in slices(texts):
                cut = [split(t) for t in texts[part]]
                known = cache.of(set().union(*cut)).__getitem__
                for words in cut:
                    ids, counts, decoded = zip(*map(known, words), strict=True) if words else ((), (), ())
                    rows.append((sum(counts), hashlib.sha256(",".join(ids).encode()).hexdigest(), hashlib.sha256(b"".join(decoded)).hexdigest()))
            n, ids, decoded = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        encode, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    return out.withColumnRenamed("id", id_col)
