"""URL filter: rules for known hosts, gradient-boosted trees for the rest.

The URLs that a rule decides are the labelled examples from which the trees learn
to judge the others by their spelling alone. Everything runs as column
expressions and Spark's own tree learner.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Host, path and verdict of each rule: it fits the host and its subdomains where the path starts alike.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

FEATURES = ["length", "host_length", "depth", "host_depth", "digit_ratio", "entropy", "parameters", "has_fragment",
            "has_extension", "suffix_rate", "suffix_share"]
ALPHABET = string.ascii_lowercase + string.digits + "/.-_:?&=#%"


def url_host(url: Column) -> Column:
    """From behind the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """From behind the host up to ``?``, ``#`` or the end; empty where there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        chosen = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def lexical_features(df: DataFrame, suffix_rates: DataFrame) -> DataFrame:
    """Add the numeric ``FEATURES`` of each ``url``, ``host`` and ``path``.

    ``suffix_rates`` has how often URLs of a host suffix are blocked and how
    common the suffix is; unknown suffixes count as even and rare.
    """
    url = F.lower(F.coalesce(F.col("url"), F.lit("")))
    size = F.greatest(F.length(url), F.lit(1))
    count = lambda text, sign: F.length(text) - F.length(F.replace(text, F.lit(sign)))
    shares = F.array(*[count(url, sign) / size for sign in ALPHABET])
    entropy = F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    digits = F.length(url) - F.length(F.translate(url, string.digits, ""))
    return (
        df.withColumn("suffix", F.substring_index("host", ".", -1))
        .join(F.broadcast(suffix_rates), "suffix", "left")
        .withColumns({
            "length": F.length(url), "host_length": F.length("host"), "depth": count(F.col("path"), "/"),
            "host_depth": count(F.col("host"), "."), "digit_ratio": digits / size, "entropy": entropy,
            "parameters": count(url, "="), "has_fragment": F.contains(url, F.lit("#")).cast("int"),
            "has_extension": F.regexp_like("path", F.lit(r"\.[A-Za-z0-9]+$")).cast("int"),
            "suffix_rate": F.coalesce("suffix_rate", F.lit(0.5)), "suffix_share": F.coalesce("suffix_share", F.lit(0.0)),
        })
    )


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, max_examples: int = 20_000,
               trees: int = 12) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null where none fits),
    ``verdict`` (``allow`` or ``block``) and ``block_score`` of the trees, which decide
    where no rule does. The trees learn from at most ``max_examples`` URLs that
    a rule decides, chosen by a hash of the URL; where these are all of one kind,
    URLs without a rule are allowed. Null URLs have an empty host and path.
    """
    spark = pages.sparkSession
    judged = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    examples = judged.where("match is not null").select(
        "url", "host", "path", (F.col("match.verdict") == "block").cast("double").alias("label")
    ).orderBy(F.xxhash64("url"), "url").limit(max_examples)
    examples = spark.createDataFrame(examples.collect(), examples.schema).coalesce(1)
    known = examples.agg(F.count("*"), F.sum("label")).first()
    if not known[0] or known[1] in (0, known[0]):
        return judged.select("page_id", "host", "path", "match.rule",
                             F.coalesce("match.verdict", F.lit("allow")).alias("verdict"), F.lit(0.0).alias("block_score"))
    rates = examples.groupBy(F.substring_index("host", ".", -1).alias("suffix")).agg(
        ((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_rate"), (F.count("*") / known[0]).alias("suffix_share")
    )
    rates = spark.createDataFrame(rates.collect(), rates.schema)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    learner = GBTClassifier(maxIter=trees, maxDepth=4, seed=7, maxBins=32)
    model = learner.fit(assembler.transform(lexical_features(examples, rates)).select("features", "label"))
    scored = model.transform(assembler.transform(lexical_features(judged, rates)))
    score = F.element_at(_vector_to_array("probability"), 2)
    return scored.select(
        "page_id", "host", "path", "match.rule",
        F.coalesce("match.verdict", F.when(F.col("prediction") > 0, "block").otherwise("allow")).alias("verdict"),
        score.alias("block_score"),
    )


def _vector_to_array(column: str) -> Column:
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(column))
