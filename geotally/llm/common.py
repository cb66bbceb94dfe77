"""Helpers shared by the training-data operators: word splitting, vocabulary files, bounded caches."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from geotally.session import run_dir

#: ASCII white space; a word is a run of anything else.
WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: The code points with the Unicode White_Space property, which is what ``\s`` means to the tokenizers.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def stored(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back, which cuts its lineage."""
    path = run_dir(spark, name) + "/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class BoundedCache:
    """Results by word: up to ``limit`` words are kept, later ones are worked out again in each batch.

    Words come by frequency, so the first ones seen cover most of a corpus, and memory stays bounded.
    """

    def __init__(self, work: Callable[[list[str]], Iterable], limit: int):
        self.work, self.limit, self.known = work, limit, {}

    def of(self, words: set[str]) -> dict:
        """A mapping that holds a result for every one of ``words``."""
        new = list(words - self.known.keys())
        if not new:
            return self.known
        found = dict(zip(new, self.work(new), strict=True))
        if len(self.known) + len(found) <= self.limit:
            self.known.update(found)
            return self.known
        return {w: found[w] if w in found else self.known[w] for w in words}


def slices(texts: list[str], chars: int = 4_000_000) -> Iterable[slice]:
    """Cut a list of texts into runs of about ``chars`` characters; a longer text is a run of its own."""
    start = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text) > chars:
            yield slice(start, k)
            start, size = k, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))
