"""A corpus pipeline: from raw documents to a training mix, in five stages.

Each stage takes the documents that its predecessor kept, and its result is
written and read again before the next one, so a lost executor costs only
tasks of the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.llm import decontamination, line_dedup, mixing, ngram_join, quality
from retentia.llm.storage import sized, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject.

    The classifier learns from the labelled ones among the raw documents.
    """
    model = quality.fit(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rejected = quality.judge(docs, model).where("not kept").select("doc_id")
    return _without(docs, rejected)


def cut_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the lines that a large part of a source's documents share.

    Near copies count as one document.  Otherwise a large group of them would
    lose the text that they share, and none would be left to keep.
    """
    return line_dedup.remove_boilerplate(docs, "source").select(docs.columns).withColumn(
        "n_chars", F.coalesce(F.char_length("text"), F.lit(0)).cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id."""
    return _without(docs, ngram_join.near_duplicates(docs).where("doc_id <> component_id").select("doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontamination.contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, found.where("n_hit > 0").select("doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: each slot's block as pieces of documents, with their text."""
    _, pieces = mixing.mix(docs)
    return mixing.with_text(pieces, docs).select("shard", "slot", "block", "doc_id", "first_word", "n_words", "text")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_boilerplate_lines),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_sources),
]


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(sized(stored(dropped)), "doc_id", "left_anti").select(docs.columns)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of sf_dir and return the mix."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
