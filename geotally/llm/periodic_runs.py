"""Periodic runs in texts: stretches of words that repeat with a fixed period, such as looping menus or stuck generators.

The words of many texts are sorted as one suffix array, whose ranks tell how long any two places agree.  Each interval
of suffixes that share a prefix splits in two, and the suffixes of its smaller part look up whether the place one prefix
length before or behind them lies in the other part.  Where it does, a square ends: two equal halves that the next word
breaks.  Rotated to the left as far as it goes, a square becomes a whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.common import WORD, slices

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class SuffixRanks:
    """Suffixes of many word lists, sorted list by list.

    ``order`` holds the places of the suffixes in sorted order, ``ranks`` the reverse.  Each list ends in a mark of its
    own, so that no two suffixes are equal.  ``levels`` holds a rank by the first 1, 2, 4, ... words of every place.
    """

    def __init__(self, codes: np.ndarray):
        """``codes`` are numbers of words, ordered so that a list's numbers and end mark precede those of the next."""
        self.order = np.argsort(codes, kind="stable")
        ranks = np.empty(len(codes), np.int64)
        ranks[self.order] = self._firsts(codes[self.order], np.arange(len(codes)))
        self.levels = [ranks.astype(np.int32)]
        width = 1
        while len(open_slots := self._shared(ranks)):
            places = self.order[open_slots]
            keys = ranks[places] * len(codes) + ranks[places + width]
            sort = np.argsort(keys, kind="stable")
            self.order[open_slots] = places = places[sort]
            ranks[places] = self._firsts(keys[sort], open_slots)
            self.levels.append(ranks.astype(np.int32))
            width *= 2
        self.ranks = ranks

    @staticmethod
    def _firsts(keys: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """For sorted keys, the slot of the first equal one."""
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        return slots[np.flatnonzero(new)[np.cumsum(new) - 1]]

    def _shared(self, ranks: np.ndarray) -> np.ndarray:
        """Slots whose rank another slot has too."""
        own = ranks[self.order]
        same = own[1:] == own[:-1]
        shared = np.zeros(len(own), bool)
        shared[1:] |= same
        shared[:-1] |= same
        return np.flatnonzero(shared)

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words the suffixes at ``a`` and at other places ``b`` have in common."""
        start, a, b = a, a.copy(), b.copy()
        for level in range(len(self.levels) - 1, -1, -1):
            step = (self.levels[level][a] == self.levels[level][b]).astype(np.int64) << level
            a += step
            b += step
        return a - start


def split_intervals(depths: list[int], first: int) -> Iterator[tuple[int, int, int, int, int]]:
    """``depth, low, middle, high`` of each interval of suffixes, from the agreement of each suffix with the one before.

    Slots ``low`` to ``middle - 1`` are one part and ``middle`` to ``high - 1`` the other; a suffix of one part agrees
    with one of the other in exactly ``depth`` words.  Slots count from ``first``.
    """
    waiting: list[tuple[int, int, int]] = []
    for slot, depth in enumerate([*depths[1:], 0], first + 1):
        while waiting and waiting[-1][0] > depth:
            yield *waiting.pop(), slot
        if depth:
            waiting.append((depth, waiting[-1][2] if waiting else first, slot))
        first = first if depth else slot


def squares(suffixes: SuffixRanks, intervals: np.ndarray, most: int = 1_000_000) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every square that the next word breaks; about ``most`` suffixes are looked up at once."""
    depth, low, middle, high = intervals.T
    left = middle - low <= high - middle
    begin, size = np.where(left, low, middle), np.where(left, middle - low, high - middle)
    other, end = np.where(left, middle, low), np.where(left, high, middle)
    starts, halves = [], []
    ends = np.cumsum(size)
    cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] + most, most), "right")) if len(ends) else np.empty(0, int)
    for a, b in zip([0, *cuts], [*cuts, len(size)], strict=True):
        n = size[a:b]
        k = np.repeat(np.arange(a, b), n)
        places = suffixes.order[begin[k] + np.arange(len(k)) - np.repeat(np.cumsum(n) - n, n)]
        for first, partner in ((places, places + depth[k]), (places - depth[k], places - depth[k])):
            inside = (partner >= 0) & (partner < len(suffixes.ranks))
            rank = suffixes.ranks[np.where(inside, partner, 0)]
            found = inside & (rank >= other[k]) & (rank < end[k])
            starts.append(first[found])
            halves.append(depth[k][found])
    return np.concatenate(starts), np.concatenate(halves)


def rotated(suffixes: SuffixRanks, starts: np.ndarray, periods: np.ndarray, floors: np.ndarray) -> np.ndarray:
    """The first place, not before ``floors``, from which the words up to each square keep its period."""
    low, high = floors.copy(), starts.copy()
    while (low < high).any():
        middle = (low + high) // 2
        keeps = suffixes.agreement(middle, middle + periods) >= starts - middle
        high = np.where(keeps, middle, high)
        low = np.where(keeps, low, np.minimum(middle + 1, high))
    return high


def runs_of(texts: list[list[str]], least: int) -> list[np.ndarray]:
    """For each list of words, its runs of ``least`` words or more as rows of start, length and period, in order."""
    sizes = np.array([len(words) + 1 for words in texts], np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    number = {word: k for k, word in enumerate(set().union(*texts))}
    owner = np.repeat(np.arange(len(texts)), sizes)
    codes = np.full(bounds[-1], len(number), np.int64)
    codes[np.delete(np.arange(bounds[-1]), bounds[1:] - 1)] = np.fromiter((number[w] for words in texts for w in words), np.int64, bounds[-1] - len(texts))
    suffixes = SuffixRanks(codes + owner * (len(number) + 1))
    depths = np.zeros(bounds[-1], np.int64)
    depths[1:] = suffixes.agreement(suffixes.order[:-1], suffixes.order[1:])
    none = np.empty((0, 3), np.int64)
    # A run's first word and the one a period later agree in half the run or more: other texts have no run.
    able = np.flatnonzero(np.maximum.reduceat(depths, bounds[:-1]) >= -(-least // 2))
    found = [split for k in able for split in split_intervals(depths[bounds[k] : bounds[k + 1]].tolist(), int(bounds[k]))]
    if not found:
        return [none] * len(texts)
    starts, periods = squares(suffixes, np.array(found, np.int64))
    ends = starts + 2 * periods
    owners = owner[starts]
    starts = rotated(suffixes, starts, periods, bounds[owners])
    sort = np.lexsort((periods, ends, starts))
    sort = sort[(ends - starts)[sort] >= least]
    starts, ends, periods, owners = starts[sort], ends[sort], periods[sort], owners[sort]
    new = np.ones(len(starts), bool)
    new[1:] = (starts[1:] != starts[:-1]) | (ends[1:] != ends[:-1])  # of equal stretches the smallest period counts
    rows = np.stack([starts - bounds[owners], ends - starts, periods], 1)[new]
    rows = rows[np.lexsort((rows[:, 2], rows[:, 0], owners[new]))]
    return np.split(rows, np.searchsorted(np.sort(owners[new]), np.arange(1, len(texts))))


def collapsed(words: list[str], runs: np.ndarray) -> list[str]:
    """The words without those that a run only repeats: all of a run behind its first period."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def find_runs(docs: DataFrame, least: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the periodic runs of every whole text, and the text without their repetitions.

    Words are separated by ASCII white space.  A run is a stretch of at least ``least`` words and two periods in which
    words one period apart are equal, and which no neighbouring word prolongs; its period is the smallest one possible.
    Returns one row per row of ``docs``: the id, ``n_words``, ``runs`` (start from 0, length, period; by start, then
    period) and ``collapsed`` (the words that no run repeats, joined by spaces).  A null or empty text has no words and
    no runs.  Repeated ids and texts are worked out row by row.  Texts are taken in groups of a few million characters;
    a longer one is a group of its own and needs some 200 bytes a word.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for part in slices(texts, 2_000_000):
                words = [WORD.findall(t) for t in texts[part]]
                runs = runs_of(words, least)
                flat = np.concatenate(runs)
                offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
                spans = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], fields=list(RUNS.value_type))
                kept = [" ".join(collapsed(w, r)) for w, r in zip(words, runs, strict=True)]
                columns = [batch.column(0)[part], pa.array(map(len, words), pa.int64()), pa.ListArray.from_arrays(offsets, spans), pa.array(kept, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    out = rows.mapInArrow(search, f"id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return out.withColumnRenamed("id", id_col)
