"""URL verdicts: rules for hosts and paths first, gradient-boosted trees on lexical features for the rest."""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlake.llm.tables import first_by_hash

BLOCK, ALLOW = "block", "allow"
#: Labelled URLs that the trees are fitted on, picked by a hash of the URL.
TRAINING_ROWS = 20_000

#: Words that mark hosts of advertising, gambling and spam, for ``labelled_by_words``.
UNWANTED = ("ads", "adult", "bait", "bet", "bets", "casino", "click", "free", "loan", "loans", "lottery", "pills",
            "porn", "prize", "spam", "track", "tracker", "win", "xxx")


class Rule(NamedTuple):
    """Holds for ``host``, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def with_host_and_path(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (A-Z as a-z) and ``path``; both are empty for null URLs and URLs without ``://``."""
    host = F.translate(_part(F.col(url_col), 1), string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumn("host", host).withColumn("path", _part(F.col(url_col), 2))


def rule_of(rules: list[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct (rule, verdict), else null."""
    out = F.lit(None)
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((F.col("host") == r.host) | F.endswith("host", F.lit(f".{r.host}"))) & F.startswith("path", F.lit(r.path))
        out = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def _features(url: Column) -> dict[str, Column]:
    count = lambda text, kind: F.length(text) - F.length(F.regexp_replace(text, kind, ""))
    letters = F.split(url, "")
    shares = F.transform(F.array_distinct(letters), lambda c: F.size(F.filter(letters, lambda x: x == c)) / F.size(letters))
    length = F.greatest(F.length(url), F.lit(1))
    return {
        "length": F.length(url),
        "host_length": F.length("host"),
        "host_labels": count(F.col("host"), r"\."),
        "host_hyphens": count(F.col("host"), "-"),
        "depth": count(F.col("path"), "/"),
        "digit_ratio": count(url, "[0-9]") / length,
        "entropy": F.aggregate(shares, F.lit(0.0), lambda sum_, p: sum_ - p * F.log2(p)),
        "parameters": count(url, "[?&]"),
    }


def _described(pages: DataFrame) -> DataFrame:
    """Add the lexical features and ``suffix``, the last label of the host."""
    features = {k: v.cast("double") for k, v in _features(F.coalesce("url", F.lit(""))).items()}
    return pages.withColumns(features).withColumn("suffix", F.substring_index("host", ".", -1))


def labelled_by_words(urls: DataFrame, words: tuple[str, ...] = UNWANTED) -> DataFrame:
    """Label URLs (``url``, ``host``, ``path``) 1 where a word of the host is unwanted, else 0."""
    return urls.withColumn("label", F.arrays_overlap(F.split("host", "[^a-z]+"), F.array(*map(F.lit, words))).cast("double"))


def judge_urls(pages: DataFrame, rules: list[Rule], labelled: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` (the trees' chance that a URL is unwanted).

    labelled: URLs with ``url``, ``host``, ``path`` and ``label`` (1 unwanted, 0 not).  A rule decides
    where one fits, the longest of several; ``rule`` is null otherwise.  Where the labels
    are all alike there is nothing to learn: everything without a rule gets that label, or is
    allowed where there are no labels.  URLs without a host have no lexical evidence and are
    judged like the others, by their features of length 0.
    """
    sample = first_by_hash(labelled.where("label is not null"), "url", TRAINING_ROWS)
    sample = _described(sample.select("url", "host", "path", "label")).coalesce(2).cache()
    suffixes = sample.groupBy("suffix").agg(F.avg("label").alias("suffix_rate"))  # bounded by the sample
    rows, mean = sample.agg(F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))).first()
    rated = lambda df: df.join(F.broadcast(suffixes), "suffix", "left").fillna(mean, ["suffix_rate"])
    pages = _described(with_host_and_path(pages.withColumn("url", F.col(url_col))))
    if 0 < mean < 1:
        names = [*_features(F.lit("")), "suffix_rate"]
        trees = GBTClassifier(labelCol="label", featuresCol="_features", maxIter=10, maxDepth=3, seed=1)
        model = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="_features"), trees]).fit(rated(sample))
        judged = model.transform(rated(pages)).withColumn("score", vector_to_array("probability")[1])
    else:
        judged = pages.withColumn("score", F.lit(float(mean)))
    learned = F.when(F.col("score") > 0.5, BLOCK).otherwise(ALLOW)
    return (judged.withColumn("_rule", rule_of(rules)).withColumn("rule", F.col("_rule.rule"))
            .withColumn("verdict", F.coalesce("_rule.verdict", learned)))
