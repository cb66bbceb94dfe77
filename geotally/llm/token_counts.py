"""Token counts of whole texts, with huge documents encoded in overlapping chunks.

The byte-level vocabulary cuts a text into pieces before merging, and no piece goes on from a character that isn't
white space into white space.  A place between the two is therefore a token boundary in every encoding that starts
before it: a stable boundary.  Huge documents are encoded in overlapping chunks with offsets, and two neighbouring
encodings are spliced at a stable boundary that both have in their overlap; without one, the overlap is widened.
Other documents are one chunk each; what lies between their stable boundaries repeats a lot, and each worker encodes
it once.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geotally.llm.common import WHITE_SPACE, BoundedCache, slices

#: White space and the word after it; white space at the end of a text stands alone.
BETWEEN_STABLE = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
STABLE = re.compile(f"(?<=[^{WHITE_SPACE}])(?=[{WHITE_SPACE}])")


@lru_cache(maxsize=1)
def word_counts(vocabulary: str, known_words: int) -> tuple[Tokenizer, BoundedCache]:
    """The tokenizer, and the token counts of words; a worker keeps both from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, BoundedCache(lambda words: map(len, tokenizer.encode_batch_fast(words, add_special_tokens=False)), known_words)


def spliced_count(text: str, tokenizer: Tokenizer, chunk: int, overlap: int) -> int:
    """Tokens of ``text``, encoded in chunks of about ``chunk`` characters that overlap by ``overlap`` or more.

    The result equals the count of one encoding of the whole text.  Where an overlap holds no stable boundary that
    both encodings have, it is doubled; once it covers the whole chunk, the longer encoding takes the chunk's place.
    """

    def starts(a: int, b: int) -> list[int]:
        return [a + start for start, _ in tokenizer.encode(text[a:b], add_special_tokens=False).offsets]

    total = counted = left = 0  # tokens that start before counted are in total
    end = min(len(text), chunk + overlap)
    tokens = starts(left, end)
    while end < len(text):
        wider, cut = overlap, None
        while cut is None:
            following = max(left, end - wider)
            next_end = min(len(text), end + max(chunk, wider))
            others = starts(following, next_end)
            both = set(tokens).intersection(others)
            cut = next((m.start() for m in STABLE.finditer(text, following + 1, end) if m.start() in both and m.start() >= counted), None)
            if following == left:
                break
            wider *= 2
        if following > left:
            total += bisect_left(tokens, cut) - bisect_left(tokens, counted)
            counted, left = cut, following
        tokens, end = others, next_end
    return total + len(tokens) - bisect_left(tokens, counted)


def count_tokens(
    docs: DataFrame,
    vocabulary: str,
    limit: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk: int = 32_768,
    overlap: int = 1_024,
    known_words: int = 1_000_000,
) -> DataFrame:
    """Count the tokens of every whole text as the tokenizers library gives them for the file ``vocabulary``.

    The file must hold a byte-level vocabulary.  No begin, end or other special token is added; strings in a text that
    name special tokens are those tokens.  Returns one row per row of ``docs``: the id, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).  A null text counts as an empty one.
    Texts of more than ``chunk`` characters are encoded in overlapping chunks.  ``known_words`` bounds each worker's
    memory of words.
    """
    with open(vocabulary, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, cache = word_counts(content.value, known_words)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            counts = []
            for part in slices(texts):
                cut = [BETWEEN_STABLE.findall(t) if len(t) <= chunk else None for t in texts[part]]
                known = cache.of(set().union(*filter(None, cut))).__getitem__
                counts += [spliced_count(t, tokenizer, chunk, overlap) if words is None else sum(map(known, words)) for t, words in zip(texts[part], cut, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    out = rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    return out.withColumn("over_limit", F.col("n_tokens") > limit).withColumnRenamed("id", id_col)
