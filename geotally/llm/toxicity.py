"""Toxicity classifier with counterfactual regularisation.

A logistic model over the distinct words of a text and their beginnings.  In labelled texts that mention a group of
people, the identity term is swapped for others, and training penalises every change of the score that this causes, so
that a neutral mention of a group doesn't count as toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from geotally.llm.common import BoundedCache, slices

WORDS = re.compile(r"[^\W\d_]+")
#: Words that name groups of people; swapping one for another must not change a score.
IDENTITY_TERMS = (
    "women men girls boys gay lesbian bisexual transgender straight muslim muslims christian christians jewish jews hindu buddhist atheist "
    "black white asian african latino arab european immigrants refugees disabled deaf blind elderly teenagers "
    "frauen juden muslime christen schwule ausländer femmes hommes musulmans juifs mujeres hombres musulmanes judíos inmigrantes"
).split()
BUCKETS = 1 << 20


def features(word: str) -> list[int]:
    """Hashed features of a lower-case word: itself, and its first four to six letters."""
    return [xxhash.xxh3_64_intdigest(f.encode()) % BUCKETS for f in {f"={word}", *(word[:n] for n in (4, 5, 6) if len(word) >= n)}]


TERM_FEATURES = [features(term) for term in IDENTITY_TERMS]


class Examples(NamedTuple):
    """Labelled texts: their labels, each text's number of features, all features in a row, and its identity terms."""

    labels: np.ndarray
    sizes: np.ndarray
    features: np.ndarray
    mentions: np.ndarray


def fit(texts: Examples, least_docs: int = 4, strength: float = 2.0, fairness: float = 10.0, steps: int = 300) -> dict[int, float]:
    """Weights by feature, with the intercept at -1.

    ``fairness`` weighs the squared change of the score when an identity term is swapped, ``strength`` the size of the
    weights.  Features in fewer than ``least_docs`` texts are left out.  Without both labels only the intercept is set.
    """
    labels, n = texts.labels.astype(np.float64), len(texts.labels)
    if not n or labels.min() == labels.max():
        return {-1: 4.0 if n and labels[0] else -4.0}
    row, base = np.repeat(np.arange(n, dtype=np.int32), texts.sizes), labels.mean()
    total, toxic = np.bincount(texts.features, minlength=BUCKETS), np.bincount(texts.features, labels[row], BUCKETS)
    telling = np.flatnonzero((total >= least_docs) & (np.abs(toxic - total * base) > 3 * np.sqrt(total * base * (1 - base))))
    place = np.full(BUCKETS, -1, np.int32)
    place[telling] = np.arange(len(telling))

    def known(rows: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and weight numbers of the telling ones among the features ``found``."""
        own = place[found]
        return rows[own >= 0], own[own >= 0]

    def swapped(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = [TERM_FEATURES[term] for term in terms]
        return known(np.repeat(np.arange(len(own)), [len(x) for x in own]), np.array([f for x in own for f in x], np.int64))

    row, col = known(row, texts.features)
    n_swaps = len(texts.mentions)
    (row_a, col_a), (row_b, col_b) = swapped(texts.mentions), swapped(np.random.default_rng(3).integers(len(IDENTITY_TERMS), size=n_swaps))
    weights, bias = np.zeros(len(telling)), float(np.log(base / (1 - base)))
    momentum, speed, bias_momentum, bias_speed = np.zeros(len(telling)), np.zeros(len(telling)), 0.0, 0.0
    share = np.where(labels == 1, 0.5 / base, 0.5 / (1 - base)) / n  # both labels weigh the same
    for step in range(1, steps + 1):
        score = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights[col], n) + bias, -30, 30)))
        off = (score - labels) * share
        slope = np.bincount(col, off[row], len(telling)) + strength * 1e-4 * weights
        if n_swaps:
            change = (np.bincount(row_a, weights[col_a], n_swaps) - np.bincount(row_b, weights[col_b], n_swaps)) * fairness / n_swaps
            slope += np.bincount(col_a, change[row_a], len(telling)) - np.bincount(col_b, change[row_b], len(telling))
        momentum, speed = 0.9 * momentum + 0.1 * slope, 0.99 * speed + 0.01 * slope**2
        bias_momentum, bias_speed = 0.9 * bias_momentum + 0.1 * off.sum(), 0.99 * bias_speed + 0.01 * off.sum() ** 2
        rate = 0.05 / (1 - 0.9**step) * np.sqrt(1 - 0.99**step)
        weights -= rate * momentum / (np.sqrt(speed) + 1e-8)
        bias -= rate * bias_momentum / (np.sqrt(bias_speed) + 1e-8)
    return {-1: float(bias)} | dict(zip(telling.tolist(), weights.tolist(), strict=True))


def examples(docs: DataFrame, labels: DataFrame, most: int, id_col: str, text_col: str, label_col: str) -> Examples:
    """Up to ``most`` labelled texts, up to half of them toxic, chosen by a hash of the id; only hashes leave the tasks."""
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    chosen = None
    for value in (0, 1):
        part = usable.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(most // 2)
        chosen = part if chosen is None else chosen.unionByName(part)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {term: k for k, term in enumerate(IDENTITY_TERMS)}
        for batch in batches:
            words = [set(WORDS.findall(t.lower())) for t in batch.column(0).to_pylist()]
            found = pa.array([sorted({f for w in own for f in features(w)}) for own in words], pa.list_(pa.int32()))
            terms = pa.array([sorted(number[w] for w in own & number.keys()) for own in words], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(1), found, terms], ["label", "features", "terms"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    rows = texts.join(F.broadcast(chosen), "id").select("text", F.col("label").cast("int").alias("label"))
    table = rows.mapInArrow(cut, "label int, features array<int>, terms array<int>").toArrow().combine_chunks()
    sizes = pc.list_value_length(table["features"]).to_numpy()
    return Examples(table["label"].to_numpy(), sizes, pc.list_flatten(table["features"]).to_numpy(), pc.list_flatten(table["terms"]).to_numpy())


def score_toxicity(
    docs: DataFrame,
    labelled: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    most: int = 4_000,
    threshold: float = 0.7,
    whole: bool = False,
) -> DataFrame:
    """Score every whole text for toxicity, after learning from the texts of ``labelled`` that ``labels`` marks 0 or 1.

    Returns one row per row of ``docs``: the id, ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 from
    ``threshold`` on).  With ``whole`` all columns of ``docs`` come instead of the id, as one struct ``row``.  A null or empty text gets the score of a text without any telling word.  The model is fitted on
    up to ``most`` labelled texts; rows with other labels are left out.
    """
    weights = docs.sparkSession.sparkContext.broadcast(fit(examples(labelled, labels, most, id_col, text_col, label_col)))
    text_at = docs.columns.index(text_col) if whole else 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_weights = weights.value
        cache = BoundedCache(lambda words: [tuple(f for f in features(w) if f in known_weights) for w in words], 300_000)
        for batch in batches:
            texts, scores = [t or "" for t in batch.column(text_at).to_pylist()], []
            for part in slices(texts):
                words = [set(WORDS.findall(t.lower())) for t in texts[part]]
                known = cache.of(set().union(*words)).__getitem__
                for own in words:
                    found = set().union(*map(known, own))
                    scores.append(known_weights[-1] + sum(map(known_weights.__getitem__, sorted(found))))
            values = pa.array(1 / (1 + np.exp(-np.clip(np.array(scores, np.float64), -30, 30))))
            kept = batch.columns if whole else [batch.column(0)]
            yield pa.RecordBatch.from_arrays([*kept, values], [*(f"c{k}" for k in range(len(kept))), "score"])

    rows = docs if whole else docs.select(id_col, text_col)
    names = docs.columns if whole else [id_col]
    kinds = [StructField(f"c{k}", docs.schema[name].dataType) for k, name in enumerate(names)]
    out = rows.mapInArrow(score, StructType([*kinds, StructField("score", DoubleType())]))
    own = [F.col(f"c{k}").alias(name) for k, name in enumerate(names)]
    return out.select(F.struct(*own).alias("row") if whole else own[0], "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
