"""URL filter: rules for hosts and paths, and boosted trees over lexical features where no rule decides.

Everything is DataFrame expressions and Spark's own tree learner, so no URL leaves the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Labelled URLs as the whole table has them that are added to the count of each host suffix.
PRIOR = 20.0
LEXICAL = ("length", "host_length", "path_length", "host_parts", "depth", "digit_ratio", "hyphens", "entropy", "parameters")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash sign, in small letters; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash sign; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule (``verdict``, ``host``, ``path``) that fits, as a struct of ``rule`` and ``verdict``, or null.

    A rule fits its host and every subdomain of it, where the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def with_features(urls: DataFrame) -> DataFrame:
    """Add the lexical features of ``url`` and its host suffixes: the last label (``last``) and the last two (``domain``)."""
    url, host, path = F.coalesce("url", F.lit("")), host_of(F.col("url")), path_of(F.col("url"))
    size = F.greatest(F.length(url), F.lit(1))
    # The information of a random character of the URL, in bits, from the share of each distinct one.
    shares = F.transform(F.array_distinct(F.split(url, "")), lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size)
    entropy = F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    values = {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_parts": F.size(F.split(host, "\\.")),
        "depth": F.regexp_count(path, F.lit("/[^/]")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / size,
        "hyphens": F.regexp_count(host, F.lit("-")),
        "entropy": entropy,
        "parameters": F.regexp_count(F.regexp_extract(url, "\\?([^#]*)", 1), F.lit("[^&]+")),
        "last": F.substring_index(host, ".", -1),
        "domain": F.substring_index(host, ".", -2),
    }
    return urls.withColumns({name: value.cast("double") if name in LEXICAL else value for name, value in values.items()})


def _suffix_shares(labelled: DataFrame, suffix: str) -> DataFrame:
    """Per host suffix and half of the labelled URLs, the share of bad ones in the other half; half 2 stands for new URLs."""
    counts = labelled.groupBy(suffix, "half").agg(F.count("*").alias("n"), F.sum("label").alias("bad"))
    seen = counts.select(suffix, "n", "bad", F.explode(F.array(1 - F.col("half"), F.lit(2))).alias("half"))
    return seen.groupBy(suffix, "half").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))


def with_scores(urls: DataFrame, labelled: DataFrame, most: int = 50_000, trees: int = 20, depth: int = 4) -> DataFrame:
    """Add ``score`` (0 to 1, higher is worse) to every row by its ``url``, after learning from ``labelled`` (``url``, ``label`` 0 or 1).

    Features are lengths, depth, digits, hyphens, entropy and parameters, and how many labelled URLs with the same host
    suffix are bad.  For a labelled URL these shares come from the half of the labelled URLs that it isn't in.  A
    labelled URL counts once; one with both labels counts as bad.  All of them enter the shares, and the trees are grown
    on about ``most`` of them, chosen by a hash.  Without both labels there is nothing to learn, and every score is the
    one label there is, or 0.  A null URL is scored as an empty one.
    """
    known = labelled.where("label in (0, 1)").groupBy("url").agg(F.max("label").cast("double").alias("label"))
    known = with_features(known.withColumn("half", F.pmod(F.xxhash64("url", F.lit("half")), F.lit(2))))
    n, bad = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if bad in (0, n):
        return urls.withColumn("score", F.lit(1.0 if bad else 0.0))
    suffixes = {suffix: _suffix_shares(known, suffix) for suffix in ("last", "domain")}
    assemble = VectorAssembler(inputCols=[*LEXICAL, "last_share", "domain_share"], outputCol="features")

    def vectors(rows: DataFrame) -> DataFrame:
        for suffix, shares in suffixes.items():
            share = (F.coalesce("bad", F.lit(0.0)) + PRIOR * bad / n) / (F.coalesce("n", F.lit(0)) + PRIOR)
            rows = rows.join(shares, [suffix, "half"], "left").withColumn(suffix + "_share", share).drop("n", "bad")
        return assemble.transform(rows)

    chosen = known.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, most / n)))
    learner = GBTClassifier(maxIter=trees, maxDepth=depth, minInstancesPerNode=5, seed=1)
    model = learner.fit(vectors(chosen).select("features", "label"))
    scored = model.transform(vectors(with_features(urls.withColumn("half", F.lit(2).cast("long")))))
    return scored.select(*urls.columns, vector_to_array("probability")[1].alias("score"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], labelled: DataFrame | None = None, id_col: str = "page_id", url_col: str = "url", threshold: float = 0.5) -> DataFrame:
    """Allow or block every URL: by the longest rule that fits it, or else by its score.

    ``rules`` are ``("allow" or "block", host, path)``.  The classifier learns from ``labelled`` (``url``, ``label`` with
    1 for bad ones); without it, the URLs that rules decide are the labelled ones.  Returns one row per row of
    ``pages``: the id, ``host``, ``path``, ``rule`` (host and path, null if none fits), ``score`` and ``verdict``.  A null
    URL and one without ``://`` have an empty host and path, so that no rule fits them.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    rows = rows.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    rows = rows.withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
    if labelled is None:
        labelled = rows.where("found is not null").select("url", (F.col("found.verdict") == "block").cast("int").alias("label"))
    out = with_scores(rows, labelled)
    verdict = F.coalesce("found.verdict", F.when(F.col("score") >= threshold, "block").otherwise("allow"))
    return out.select(F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"), "score", verdict.alias("verdict"))
