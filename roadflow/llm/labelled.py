"""A bounded sample of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents a classifier is fitted on. More would barely move a model of some dozen statistics.
SAMPLE_ROWS = 20_000


def fold(folds: int) -> Column:
    """The part of ``folds`` a document falls into, by its id alone; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, mark: str, usable: Column, rows: int = SAMPLE_ROWS) -> DataFrame:
    """(text, mark) of at most ``rows`` labelled documents, the same ones on every run.

    ``usable`` is a condition on doc_id that keeps held-out documents away.
    The labels are cut to ``rows`` first, so the side sent to every executor is small.
    """
    marks = labels.select(F.col("doc_id").cast("long"), F.col(mark).cast("int").alias("mark"))
    marks = marks.filter(usable & F.col("doc_id").isNotNull() & F.col("mark").isin(0, 1)).distinct()
    chosen = marks.orderBy(F.xxhash64("doc_id"), "doc_id", "mark").limit(rows)
    return documents.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").select("text", "mark")
