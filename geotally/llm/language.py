"""Language identification with hyperdimensional profiles.

Every letter of any script has its own random vector of +1 and -1.  A run of three letters is bound into one vector: the letters' vectors,
permuted by their place, are multiplied.  A text is the bundle (sum) of the vectors of its letter runs, a language's
prototype is the bundle of its texts, and a text gets the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Bits of a code point, so that a run of three letters fits one integer.
BITS = 21


@cache
def small_letters() -> np.ndarray:
    """The small form of each code point that is a letter, and 0 for all others, which are gaps."""
    table = np.zeros(0x110000, np.int64)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            table[code] = ord(letter.lower()[0])
    return table


def letter_runs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of three letters of a text, a row each, and how often each occurs; gaps count as one letter."""
    letters = small_letters()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    letters = letters[(letters > 0) | (np.concatenate([[0], letters[:-1]]) > 0)]
    if not letters.any():
        return np.empty((0, 3), np.int64), np.empty(0, np.int64)
    letters = np.concatenate([[0], letters, [0]])
    runs, counts = np.unique((letters[:-2] << 2 * BITS) | (letters[1:-1] << BITS) | letters[2:], return_counts=True)
    return np.stack([runs >> 2 * BITS, runs >> BITS & (1 << BITS) - 1, runs & (1 << BITS) - 1], axis=1), counts


class LetterVectors:
    """Random vectors of +1 and -1, one for each letter, that follow from its code point alone."""

    def __init__(self, size: int):
        self.known, self.place = 0, np.full(0x110000, -1, np.int32)
        self.vectors = np.empty((3, 64, size), np.int8)  # as the first, second and third letter of a run

    def bundle(self, runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The sum of the bound vectors of runs of letters, each as often as it occurs."""
        new = np.unique(runs[self.place[runs] < 0])
        if len(new):
            while self.known + len(new) > self.vectors.shape[1]:
                self.vectors = np.concatenate([self.vectors, np.empty_like(self.vectors)], axis=1)
            for code in new:
                vector = np.random.default_rng(int(code)).choice(np.array([-1, 1], np.int8), self.vectors.shape[2])
                self.vectors[:, self.known] = np.roll(vector, 2), np.roll(vector, 1), vector
                self.place[code] = self.known
                self.known += 1
        total = np.zeros(self.vectors.shape[2], np.float64)
        for k in range(0, len(runs), 4_096):  # bounds the memory that a text with many different runs takes
            a, b, c = self.place[runs[k : k + 4_096]].T
            bound = self.vectors[0, a] * self.vectors[1, b] * self.vectors[2, c]
            total += counts[k : k + 4_096].astype(np.float32) @ bound.astype(np.float32)
        return total


def language_profiles(texts: DataFrame, size: int, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The bundle of all texts of each language, one row for each of its ``size`` places: ``lang``, ``place``, ``n``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, sums = LetterVectors(size), {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums.setdefault(lang, np.zeros(size, np.int64))
                sums[lang] += np.rint(letters.bundle(*letter_runs(text))).astype(np.int64)
        for lang, n in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * size, pa.string()), pa.array(np.arange(size)), pa.array(n)], ["lang", "place", "n"])

    known = texts.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    return known.mapInArrow(add, "lang string, place long, n long").groupBy("lang", "place").agg(F.sum("n").alias("n"))


def identify_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", size: int = 512) -> DataFrame:
    """Predict the language of every whole text from the texts and languages of ``labelled``.

    Returns one row per row of ``docs``: the id, ``lang_pred`` (a language of ``labelled``; ``und`` for a text that is
    null or has no letter, and where nothing was learned) and ``score`` (the cosine, at least 0).  Of equally near
    languages the first by name is taken.  Profiles are summed on the executors over all labelled texts; what reaches
    the driver is one vector for each language.
    """
    profiles = language_profiles(labelled, size, lang_col, text_col).toPandas()
    names = sorted(profiles["lang"].unique())
    prototypes = np.zeros((len(names), size), np.float64)
    prototypes[profiles["lang"].map({name: k for k, name in enumerate(names)}).to_numpy(int), profiles["place"].to_numpy(int)] = profiles["n"].to_numpy(float)
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)
    model = docs.sparkSession.sparkContext.broadcast((names, prototypes))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (langs, languages), letters = model.value, LetterVectors(size)
        for batch in batches:
            found, scores = [], []
            for text in batch.column(1).to_pylist():
                runs, n = letter_runs(text or "")
                if not len(runs) or not langs:
                    found.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                bundle = letters.bundle(runs, n)
                near = languages @ bundle / max(float(np.linalg.norm(bundle)), 1e-9)
                best = int(near.argmax())
                found.append(langs[best])
                scores.append(min(1.0, max(0.0, float(near[best]))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(predict, f"id {kind}, lang_pred string, score double")
    return out.withColumnRenamed("id", id_col)
