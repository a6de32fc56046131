"""A corpus from documents: known languages, one of each group of near copies, no repeated passages, no benchmark text, mixed.

Each stage is a function (spark, docs, root) -> documents.  ``root`` holds the tables that a
stage needs besides.  Every result is written and read again before the next stage starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlake.llm.decontaminate import benchmark_overlaps
from ladderlake.llm.jaccard import near_duplicates
from ladderlake.llm.language import UNDETERMINED, identify_languages, learn_profiles
from ladderlake.llm.mixing import interleave
from ladderlake.llm.repeats import without_repeats
from ladderlake.llm.tables import having, stored


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter of any language; profiles are learned from the labelled documents."""
    found = identify_languages(docs, learn_profiles(docs))
    return having(docs, stored(found.where(F.col("lang_pred") == UNDETERMINED).select("doc_id")), "doc_id", "left_anti")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word sequences."""
    groups = near_duplicates(docs, n=5, percent=80)
    return having(docs, stored(groups.where("component_id < doc_id").select("doc_id").distinct()), "doc_id", "left_anti")


def new_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has; documents with nothing else go."""
    kept = without_repeats(docs, window=50).where("n_removed > 0").select("doc_id", "kept_text")
    cut = stored(kept)
    changed = having(docs, cut.select("doc_id"), "doc_id").join(cut, "doc_id").where(F.col("kept_text").rlike(r"[^\x20\x09-\x0D]"))
    changed = changed.withColumn("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return having(docs, cut.select("doc_id"), "doc_id", "left_anti").unionByName(changed.select(docs.columns))


def no_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark passage long enough to be evidence; an item such as 'yes' drops nothing."""
    found = benchmark_overlaps(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return having(docs, stored(found.where("evident").select("doc_id").distinct()), "doc_id", "left_anti")


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every document its place in a training order that evens out the sizes of sources."""
    return interleave(docs)


STAGES = [
    ("language", known_language),
    ("near copies", one_of_near_copies),
    ("repeated passages", new_passages),
    ("benchmark text", no_benchmark_text),
    ("source mix", mixed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs
