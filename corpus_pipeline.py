"""Clean a corpus of documents and pack what remains into training sequences.

Every stage takes the documents that the one before it kept.  Stages that filter return whole rows of documents; the
last returns where each piece of each document lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotally.llm.common import stored, vocabulary_path
from geotally.llm.near_dedup import near_duplicates
from geotally.llm.packing import pack_sequences
from geotally.llm.quality import quality_rules
from geotally.llm.toxicity import score_toxicity
from geotally.session import table_path


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, by a classifier trained on the labelled ones among them."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return score_toxicity(docs, docs, labels, whole=True).where("predicted = 0").select("row.*")


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules.

    Documents and verdicts are stored before they are filtered: Spark would otherwise move the filter below the rules and
    work out each of their nested expressions many times.
    """
    trusted = spark.read.parquet(table_path(sf_dir, "labels")).where("quality = 1")
    return stored(quality_rules(docs, trusted, whole=True).select("row", "kept"), spark, "verdicts").where("kept").select("row.*")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; documents without an id stay."""
    others = near_duplicates(docs, spark).where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every remaining document in a sequence of 4096 tokens.

    Workers keep fewer words than by default, since the stages before this one leave the executors less memory.
    """
    return pack_sequences(docs, vocabulary_path("word_bpe_49k.json"), spark, known_words=300_000)


STAGES = [("toxicity", toxicity), ("quality rules", quality), ("near-duplicates", near_dedup), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; each result is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return docs
