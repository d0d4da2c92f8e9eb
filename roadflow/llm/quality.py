"""Text quality by a sparse ensemble of readable rules.

Boosted trees over a few text statistics suggest conjunctions such as
"repeated > 0.2 and distinct <= 0.4". A lasso logistic regression keeps the few
rules that matter, and those become one Spark column expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from roadflow.llm.labelled import SAMPLE_ROWS, fold, labelled_sample
from roadflow.llm.tables import slices, table
from roadflow.llm.trees import Split, boost, sigmoid
from roadflow.llm.words import lowered_bytes, word_hashes

#: Per word: words, repeats of the word before, and distinct words; per character: the rest.
STATISTICS = ["words", "repeated", "distinct", "word_length", "capitals", "digits", "marks", "bars", "symbols", "exclamations", "lines"]
STATS = "__stats"
THRESHOLD = 0.3
FOLDS = 5


class Rule(NamedTuple):
    """A weight for texts that meet every (statistic, above, threshold)."""

    weight: float
    terms: tuple[tuple[str, bool, float], ...]


def _shares(raw: np.ndarray, starts: np.ndarray, sizes: np.ndarray, kinds: list[str]) -> list[np.ndarray]:
    """Per text, the share of bytes that belong to each kind."""
    found = []
    for kind in kinds:
        member = np.zeros(256, np.int64)
        member[list(kind.encode())] = 1
        sums = np.concatenate([[0], np.cumsum(member[raw])])
        found.append((sums[starts + sizes] - sums[starts]) / np.maximum(sizes, 1))
    return found


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text; null and empty texts are all zero."""
    raw, offsets = lowered_bytes(texts, lower=False)
    starts, sizes = offsets[:-1], np.diff(offsets)
    words, at = word_hashes(texts)
    counts = np.diff(at)
    again = np.zeros(len(words) + 1, np.int64)
    again[2:] = np.cumsum(words[1:] == words[:-1]) if len(words) > 1 else 0
    repeated = np.where(counts > 1, again[at[1:]] - again[np.minimum(at[:-1] + 1, len(words))], 0)
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(at[:-1], at[1:], strict=True)], float)
    of_words = np.maximum(counts, 1)
    capital = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    shares = _shares(raw, starts, sizes, [capital, "0123456789", ".,;:?'\"-()", "|", "#$%&*<>{}[]=+~^\\/@_", "!", "\n"])
    return np.stack([counts.astype(float), repeated / of_words, distinct / of_words, sizes / of_words, *shares], axis=1).reshape(len(texts), len(STATISTICS))


def with_statistics(documents: DataFrame, kept: list[str]) -> DataFrame:
    """The kept columns and a struct of STATISTICS for each whole text."""
    schema = documents.select(*kept).schema.add(STATS, StructType([StructField(name, DoubleType()) for name in STATISTICS]))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "__text"):
            columns = [pa.array(x) for x in text_statistics(batch.column("__text")).T]
            stats = pa.StructArray.from_arrays(columns, STATISTICS)
            yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in kept], stats], [*kept, STATS])

    return documents.select(*kept, F.col("text").cast("string").alias("__text")).mapInArrow(measure, schema)


def _paths(tree: Split | float, terms: tuple = ()) -> Iterator[tuple]:
    """The conjunctions that lead to the nodes of a tree."""
    if terms:
        yield terms
    if isinstance(tree, Split):
        yield from _paths(tree.low, (*terms, (STATISTICS[tree.feature], False, tree.threshold)))
        yield from _paths(tree.high, (*terms, (STATISTICS[tree.feature], True, tree.threshold)))


def _holds(terms: tuple, rows: np.ndarray) -> np.ndarray:
    tests = [(rows[:, STATISTICS.index(name)] > cut) == above for name, above, cut in terms]
    return np.logical_and.reduce(tests).astype(float)


def fit_rules(rows: np.ndarray, marks: np.ndarray, penalty: float = 0.002, steps: int = 400) -> tuple[float, list[Rule]]:
    """An intercept and the rules that a lasso logistic regression leaves with a weight."""
    start, trees = boost(rows, marks, trees=25, depth=3, rate=0.5)
    candidates = list(dict.fromkeys(terms for tree in trees for terms in _paths(tree)))
    if not candidates:
        return start, []
    held = np.stack([_holds(terms, rows) for terms in candidates], axis=1)
    spread = np.maximum(held.std(axis=0), 0.05)
    held, middle = (held - held.mean(axis=0)) / spread, held.mean(axis=0)
    weights, ahead, base, pace = np.zeros(len(candidates)), np.zeros(len(candidates)), start, 1.0
    step = 4 * len(rows) / np.linalg.norm(held.T @ held, 2)
    for _ in range(steps):  # accelerated proximal gradient
        error = sigmoid(base + held @ ahead) - marks
        moved = ahead - step * (held.T @ error) / len(rows)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        base -= 2 * error.mean()
        quicker = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, weights, pace = moved + (pace - 1) / quicker * (moved - weights), moved, quicker
    weights = weights / spread
    rules = [Rule(float(w), terms) for w, terms in zip(weights, candidates, strict=True) if abs(w) > 1e-3]
    return float(base - middle @ weights), rules


def rule_score(intercept: float, rules: list[Rule], stats: str = STATS) -> Column:
    """The rules as one Spark column: the probability of a good text."""
    total = F.lit(intercept)
    for rule in rules:
        tests = [(F.col(f"{stats}.{name}") > cut) if above else (F.col(f"{stats}.{name}") <= cut) for name, above, cut in rule.terms]
        total = total + F.when(reduce(Column.__and__, tests), rule.weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[float, list[Rule]]:
    """Learn the rules from at most ``rows`` labelled documents outside the held-out part."""
    sample = labelled_sample(documents, labels, "quality", fold(FOLDS) != 0, rows)
    found = with_statistics(sample, ["mark"]).select("mark", f"{STATS}.*").limit(2 * rows).toPandas().sort_values(["mark", *STATISTICS])
    return fit_rules(found[STATISTICS].to_numpy(float), found["mark"].to_numpy(float))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document: (doc_id, held_out, score, predicted).

    score is the probability of a good text and predicted is 1 from 0.3 on.
    Null and empty texts are scored like any other; without usable labels
    every score is the neutral 0.5.
    """
    documents = table(spark, folder, "documents")
    rules = fit_quality(documents, table(spark, folder, "labels"))
    scored = with_statistics(documents, ["doc_id"]).withColumn("score", rule_score(*rules))
    return scored.select("doc_id", (fold(FOLDS) == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules accept, with their columns as they were."""
    rules = fit_quality(documents, labels)
    return with_statistics(documents, documents.columns).filter(rule_score(*rules) >= THRESHOLD).drop(STATS)
