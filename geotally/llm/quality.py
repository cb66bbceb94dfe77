"""Quality rules: simple text statistics, then a comparison of hashed n-grams with a trusted target.

Everything here is DataFrame expressions.  The n-grams of all texts are hashed into a fixed number of buckets.  Their
shares in the raw corpus and in a trusted target are two multinomials, and a text's score is the mean log ratio of the
two over its n-grams: at or above the threshold, the text looks like the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that make up markup, tables and decoration rather than prose.
SYMBOLS = "#*$%&|<>"
PRIOR = 3.0
#: Buckets that n-grams are hashed into: as many as two bytes can tell apart.
BUCKETS = 65_536


def words_of(text: Column) -> Column:
    """The words of a text (runs of anything but ASCII white space), in order; none for a null text."""
    return F.array_remove(F.split(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " "), " "), "")


def n_gram_hashes(hashes: Column, n: int) -> Column:
    """A hash of each run of ``n`` words, from the hashes of the words."""
    runs = hashes
    for k in range(1, n):
        tail = F.slice(hashes, k + 1, F.greatest(F.size(hashes) - k, F.lit(0)))
        runs = F.zip_with(F.slice(runs, 1, F.greatest(F.size(hashes) - k, F.lit(0))), tail, lambda a, b: F.xxhash64(a, b))
    return runs


def gram_buckets(hashes: Column, n: int) -> Column:
    """The bucket of each run of one to ``n`` words, from the hashes of the words: two bytes each, counted from -32768.

    Runs of each length have buckets of their own.
    """
    size = BUCKETS // n

    def placed(k: int) -> Column:
        return F.transform(n_gram_hashes(hashes, k + 1), lambda h: (F.pmod(h, F.lit(size)) + (k * size - BUCKETS // 2)).cast("smallint"))

    return F.concat(*map(placed, range(n)))


def n_gram_ratios(docs: DataFrame, trusted: DataFrame, n: int, id_col: str, text_col: str) -> DataFrame:
    """One row with ``ratios``: the log ratio of target and corpus of each bucket.

    The corpus is every row of ``docs``, the target every one whose id is in ``trusted``.  Only ids and buckets are
    shuffled to tell which they are, not texts.  ``PRIOR`` n-grams as the corpus predicts them are added to each bucket,
    so that a rare word that a small target happens to lack says little.
    """
    chosen = trusted.select(F.col(id_col).alias("id")).where("id is not null").distinct().withColumn("trusted", F.lit(1))
    rows = docs.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("words"))
    rows = rows.select("id", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    rows = rows.select("id", gram_buckets(F.col("hashes"), n).alias("grams")).join(chosen.hint("merge"), "id", "left")
    # The outer form, since Spark would otherwise look for texts without n-grams first and work out all buckets twice.
    rows = rows.select("trusted", F.explode_outer("grams").alias("bucket"))
    counts = rows.groupBy("bucket").agg(F.count("*").alias("raw"), F.count("trusted").alias("target")).where("bucket is not null")
    sums = counts.agg(F.sum("raw").alias("n_raw"), F.sum("target").alias("n_target")).select(F.struct("n_raw", "n_target")).scalar()
    counts = counts.withColumn("sums", sums)
    share = F.col("raw") / F.col("sums.n_raw")
    expected = share * F.col("sums.n_target")
    pairs = counts.select("bucket", F.ln((F.col("target") + PRIOR) / (expected + PRIOR)).alias("ratio"))
    every = counts.sparkSession.range(-BUCKETS // 2, BUCKETS // 2).select(F.col("id").cast("smallint").alias("bucket"))
    dense = every.join(pairs, "bucket", "left").select("bucket", F.coalesce("ratio", F.lit(0.0)).alias("ratio"))
    return dense.agg(F.sort_array(F.collect_list(F.struct("bucket", "ratio"))).alias("all")).select(F.col("all.ratio").alias("ratios"))


def _shifted(items: Column, by: int, kind: str) -> Column:
    """``items`` with each element replaced by the one before (-1) or after it (1), null at the end."""
    nothing = F.array(F.lit(None).cast(kind))
    if by < 0:
        return F.slice(F.concat(nothing, items), 1, F.size(items))
    return F.slice(F.concat(items, nothing), 2, F.size(items))


def with_repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in a window of three that occurs twice or more, from the word ``hashes``.

    Each step is a column of its own, so that it is worked out once per row.  Texts without a repeat skip the sort.
    """
    place = F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    none = F.array().cast("array<struct<h:bigint,i:int>>")
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("windows", n_gram_hashes(F.col("hashes"), 3))
    rows = rows.withColumn("placed", F.when(repeats, F.sort_array(place)).otherwise(none)).drop("windows")
    rows = rows.withColumn("h", F.col("placed.h"))
    rows = rows.withColumn("near", F.arrays_zip("placed", _shifted(F.col("h"), -1, "bigint").alias("a"), _shifted(F.col("h"), 1, "bigint").alias("b")))
    twice = F.filter("near", lambda x: (x["placed"]["h"] == x["a"]) | (x["placed"]["h"] == x["b"]))
    rows = rows.withColumn("places", F.sort_array(F.transform(twice, lambda x: x["placed"]["i"]))).drop("placed", "h", "near")
    new = F.zip_with("places", _shifted(F.col("places"), 1, "int"), lambda p, q: F.coalesce(F.least(q - p, F.lit(3)), F.lit(3)))
    return rows.withColumn("n_repeat_words", F.aggregate(new, F.lit(0), lambda total, words: total + words).cast("long")).drop("places")


def quality_rules(
    docs: DataFrame,
    trusted: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n: int = 2,
    threshold: float = -0.15,
    whole: bool = False,
) -> DataFrame:
    """Judge every whole text, first by simple rules, then by its likeness to trusted texts in runs of one to ``n`` words.

    ``trusted`` holds the ids of trusted texts in ``id_col``, which together make the target.  Returns
    one row per row of ``docs``: the id, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words`` (words inside windows of three
    words that the text holds twice or more), ``base_failed`` (under 50 words, or over half of them repeated),
    ``score`` (mean log ratio over the text's n-grams, 0 without any) and ``kept``.  A null or empty text has no words
    and fails.  With ``whole`` all columns of ``docs`` come instead of the id, as one struct ``row``.  Without trusted texts every score is 0, so that only the simple rules decide.  Write the result before
    you filter by it, since a filter directly on it repeats the rules' nested expressions.
    """
    ratios = n_gram_ratios(docs, trusted, n, id_col, text_col)
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.trim(F.translate(line, "\t\x0b\x0c\r", "    "))) > 0)
    kept = F.struct(*docs.columns).alias("row") if whole else F.col(id_col).alias("row")
    rows = docs.select(kept, F.col(text_col).alias("text"), words_of(F.col(text_col)).alias("words"))
    rows = rows.select(
        "row",
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        F.when(F.contains(text, F.lit("\n")), F.size(lines) - F.size(F.array_distinct(lines))).otherwise(0).cast("long").alias("n_dup_lines"),
    )
    rows = with_repeated_words(rows)
    rows = rows.withColumn("grams", gram_buckets(F.col("hashes"), n))
    rows = rows.withColumn("ratios", ratios.scalar())  # last, so that no row carries the whole array
    total = F.aggregate("grams", F.lit(0.0), lambda s, g: s + F.get("ratios", g + BUCKETS // 2))
    rows = rows.select(
        F.col("row").alias("row" if whole else id_col),
        F.size("hashes").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.coalesce(total / F.nullif(F.size("grams"), F.lit(0)), F.lit(0.0)).alias("score"),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
