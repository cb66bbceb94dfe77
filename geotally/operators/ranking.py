"""Counting and ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(matches: DataFrame, keys: list[str], distinct: str | None = None) -> DataFrame:
    """Matches per key (``count``); with ``distinct`` the distinct values of that column are counted."""
    if distinct is None:
        return matches.groupBy(*keys).agg(F.count("*").alias("count"))
    return matches.select(*keys, distinct).distinct().groupBy(*keys).agg(F.count("*").alias("count"))


def order_by_count(counts: DataFrame, key: str, count: str = "count") -> DataFrame:
    """All rows by count descending, ties by ascending key."""
    return counts.orderBy(F.col(count).desc(), F.col(key).asc())


def top_k(counts: DataFrame, key: str, k: int = 25, count: str = "count") -> DataFrame:
    """The ``k`` largest counts, ties by ascending key; planned as a top-k without a full sort."""
    return order_by_count(counts, key, count).limit(k)
