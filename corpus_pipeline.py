"""The corpus pipeline: from raw documents to a deduplicated, mixed and tokenised training set.

Each stage takes (spark, docs, folder), where docs is what the stage before it
kept and folder holds the label table. Its result is written as Parquet and
read again as the next stage's docs. All stages but the last return the columns
of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.llm.mixing import mixed_documents
from roadflow.llm.near_dups import distinct_documents
from roadflow.llm.quality import good_documents
from roadflow.llm.tables import table, written
from roadflow.llm.tokens import tokenized_documents
from roadflow.llm.toxicity import civil_documents


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_documents(docs, table(spark, folder, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents."""
    return civil_documents(docs, table(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one document of each group of exact and near copies."""
    return distinct_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until each source has its target share of words."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every document as token ids."""
    return tokenized_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents table; returns (doc_id, token_ids, n_tokens)."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"stage-{name}")
    return docs
