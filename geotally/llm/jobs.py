"""Training-data jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm.bpe import bpe_round_trip
from geotally.llm.common import vocabulary_path
from geotally.llm.html_extract import extract_main_text
from geotally.llm.language import identify_languages
from geotally.llm.merkle import folded, merkle_paths, path_digest, record_digest
from geotally.llm.near_dedup import near_duplicates
from geotally.llm.packing import pack_sequences
from geotally.llm.periodic_runs import find_runs
from geotally.llm.quality import quality_rules
from geotally.llm.token_counts import count_tokens
from geotally.llm.toxicity import score_toxicity
from geotally.llm.url_filter import judge_urls
from geotally.llm.vector_search import top_k_products
from geotally.llm.warc import archive_round_trip
from geotally.session import table_path


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def _fold(folds: int) -> Column:
    """A fixed split of the documents, by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document with the multilingual byte-level vocabulary and decode it again, with digests of both."""
    return bpe_round_trip(_table(spark, tables, "documents"), vocabulary_path("byte_bpe_multi_50k.tiktoken"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """For every fiftieth vector, the five others with the largest inner product, in steps of 1/256."""
    rows = _table(spark, tables, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    rows = rows.where(finite).select("vec_id", whole.alias("vector"))
    return top_k_products(rows, rows.where(F.col("vec_id") % 50 == 0))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into training sequences of 4096 tokens."""
    return pack_sequences(_table(spark, tables, "documents"), vocabulary_path("word_bpe_49k.json"), spark)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every document by simple rules and by its likeness to those labelled as good."""
    trusted = _table(spark, tables, "labels").where("quality = 1")
    return quality_rules(_table(spark, tables, "documents"), trusted)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page and list what the archives hold."""
    return archive_round_trip(_table(spark, tables, "pages"), spark)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document for toxicity; a third of the documents is held out from training."""
    docs, labels = _table(spark, tables, "documents"), _table(spark, tables, "labels")
    out = score_toxicity(docs, docs, labels.where(_fold(3) != 1))
    return out.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, tables, "pages"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the language of every document; a quarter of the documents is held out from training."""
    docs = _table(spark, tables, "documents")
    out = identify_languages(docs, docs.where(_fold(4) != 2))
    return out.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Count every document's tokens and mark those over 1024."""
    return count_tokens(_table(spark, tables, "documents"), vocabulary_path("byte_bpe_50k.json"))


def duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents that share 85% of their three-word shingles."""
    return near_duplicates(_table(spark, tables, "documents"), spark, shingle=3, threshold=0.85)


def looping_texts(docs: DataFrame) -> DataFrame:
    """Per document its longest periodic run of words, with digests of all runs and of the text without repetitions."""
    out = find_runs(docs)
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("often"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    out = out.withColumn("best", best)
    return out.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.before")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.often")).alias("period"),
        F.floor(-1000 * F.col("best.length") / F.col("best.often")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def record_audit(docs: DataFrame, received: str = "received") -> DataFrame:
    """Build the manifest of all documents, and check by it whether the text in column ``received`` is still the same."""
    record = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "lang", record_digest(*record, F.col("text")).alias("leaf"), record_digest(*record, F.col(received)).alias("found"))
    out = merkle_paths(leaves, docs.sparkSession).withColumn("folded_root", folded(F.col("found"), F.col("path")))
    same = F.col("folded_root") == F.col("root")
    return out.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), "folded_root", same.alias("verified"))


#: Which parts of the web to take or leave, whatever the addresses look like.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by the rules for its address, or else by a classifier that learns from their verdicts."""
    return judge_urls(_table(spark, tables, "pages"), URL_RULES)
