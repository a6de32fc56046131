"""The jobs over whole tables: each reads the tables under ``root`` and applies one operator to every row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.llm.decontaminate import benchmark_overlaps
from ladderlake.llm.filter_audit import audit_filters, with_earlier_copy
from ladderlake.llm.html import main_texts
from ladderlake.llm.jaccard import near_duplicates
from ladderlake.llm.language import identify_languages, learn_profiles
from ladderlake.llm.licenses import scan_licenses
from ladderlake.llm.mixing import interleave
from ladderlake.llm.negatives import hard_negatives
from ladderlake.llm.repeats import without_repeats
from ladderlake.llm.tables import stored
from ladderlake.llm.tokens import token_counts
from ladderlake.llm.topk import top_k
from ladderlake.llm.urls import Rule, judge_urls, labelled_by_words, with_host_and_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once passages of 13 words that an earlier one has are cut, as a digest of its words."""
    kept = without_repeats(_table(spark, root, "documents"), window=13)
    words = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word sequences, directly or through others."""
    return near_duplicates(_table(spark, root, "documents"), n=3, percent=90)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones; ``held_out`` marks the rest."""
    docs = _table(spark, root, "documents")
    found = identify_languages(docs, learn_profiles(docs.where(~_held_out())))
    return found.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 4,096.

    ``tokenizer``: path of a tokenizer file; by default piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return (token_counts(_table(spark, root, "documents"), tokenizer)
            .withColumn("over_limit", F.col("n_tokens") > 4096))


def documents_with_benchmark_text(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark passage, and where, even if some of its words were exchanged."""
    return benchmark_overlaps(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in each document."""
    return scan_licenses(_table(spark, root, "documents"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """A place for every document in a training order whose sources follow the square roots of their sizes."""
    return interleave(_table(spark, root, "documents").select("doc_id", "source"))


URL_RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
             Rule("allow", "org", "/fr/")]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed: by ``URL_RULES``, else by trees learned from hosts with unwanted words."""
    pages = _table(spark, root, "pages").select("page_id", "url")
    labelled = labelled_by_words(with_host_and_path(pages.where("url is not null")))
    return judge_urls(pages, URL_RULES, labelled).select("page_id", "host", "path", "rule", "verdict", "score")


def article_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of each page, without menus, notices, adverts, comments and the like."""
    pages = _table(spark, root, "pages").select(F.struct("page_id", "url").alias("page"), "html")
    return main_texts(pages, "page").select("page.*", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the greatest inner product for every fiftieth vector, searched among all others."""
    rows = _table(spark, root, "embeddings")
    found = top_k(rows, rows.where("vec_id % 50 = 0"), k=5)
    return found.select("query_id", "rank", "vec_id", "score")


def negatives_of_anchors(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth vector.

    Each seventh vector first takes the next of the ten labels, so that close vectors of different labels exist.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(_table(spark, root, "embeddings").withColumn("label", moved), F.col("vec_id") % 100 == 0)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove from each language, in all 120 orders.

    A: under 100 words.  B: under 80 % distinct words.  C: over 10 % capitals.  D: symbols of code or tables.
    E: copies of an earlier document.  ``good_lost`` and ``toxic_lost`` count removed documents labelled so.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    docs = _table(spark, root, "documents").select("doc_id", "lang", text.alias("text"), words.alias("words"))
    facts = stored(docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.sha2("text", 256).alias("digest"),
        (F.size("words") < 100).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 80 * F.size("words")).alias("B"),
        (100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 10 * F.length("text")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D")))
    labels = _table(spark, root, "labels").where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = with_earlier_copy(facts, "doc_id", "digest").join(labels, "doc_id", "left")
    fails = {name: F.col(name) for name in "ABCD"} | {"E": F.col("has_earlier_copy")}
    return audit_filters(marked, fails, F.col("lang"), {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
