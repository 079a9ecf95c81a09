"""Prepares the ``documents`` table for training a language model, in five stages.

Toxic documents go first, then boilerplate lines, then near duplicates. What is
left is mixed by source and packed into training sequences. Each stage reads what
the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbed.llm import lines, mixing, packing, queries, simhash
from riverbed.llm.tokens import tokenizer_json
from riverbed.session import work_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the toxicity model rejects; the ``labels`` table trains it."""
    score = "toxicity score"
    scored = queries.toxicity_model(spark, docs, sf_dir).score(docs, score)
    return scored.where(scored[score] < queries.TOXIC_SCORE).drop(score)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out lines that many sources share; the first document keeps its copy."""
    return lines.without_boilerplate(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs, shingle_words=3, max_bits=2)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources meet their targets."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts the documents into sequences of 4096 tokens, similar ones side by side."""
    return packing.pack(docs, tokenizer_json())


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_boilerplate),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
