"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on everything the stage
before it kept. ``run`` writes every stage's result to the shared work folder,
so a later stage never computes an earlier one again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import bpe_codec, order_sampling, quality_ranking, secret_forest, simhash_trees
from tidelog.llm.common import read_documents, written


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality ranking rejects; it learns from the folder's labels."""
    return quality_ranking.keep_good(docs, quality_ranking.training_labels(spark, folder))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash_trees.keep_first(docs)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets inside the texts; every document stays, and ``n_chars`` follows its text."""
    return secret_forest.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents, some twice, up to its share of the mix."""
    return order_sampling.mixed(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each text's token ids."""
    return bpe_codec.encode_documents(docs, bpe_codec.tokenizer_path())


STAGES = [
    ("quality classifier", good_documents),
    ("SimHash near-dedup", distinct_documents),
    ("secret scans", documents_without_secrets),
    ("source mixing", mixed_documents),
    ("BPE encoding", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"stage-{name.lower().replace(' ', '-')}")
    return docs
