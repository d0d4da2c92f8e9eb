"""Toxic text by boosted trees over densities of insults, address, shouting and disguise.

The insult lexicon is learned from labelled documents: word stems far more
common in toxic texts than in others, so inflected forms count as well. The trees' log odds are mapped to
probabilities by isotonic regression; for it, each part of the labelled rows is
rated by trees that were fitted on the other parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.labelled import SAMPLE_ROWS, fold, labelled_sample
from roadflow.llm.tables import slices, table, written
from roadflow.llm.trees import Split, boost, log_odds
from roadflow.llm.words import Words, lowered_bytes, word_hashes

THRESHOLD = 0.7
FOLDS = 3
HELD_FOLD = 1
#: Most stems in the insult lexicon, parts for calibration, and how near a second-person word counts as addressed.
LEXICON_STEMS = 300
CALIBRATION_PARTS = 5
NEAR_WORDS = 5
#: Letters in a stem, and how many times more common in toxic texts an insult is.
STEM_LETTERS = range(4, 8)
EXCESS = 20
#: Second-person words in the languages the corpus is written in.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch te tu toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros"
FEATURES = ["insults", "insult_density", "addressed", "capitals", "marks", "disguised"]

_BREAKS = np.ones(256, dtype=bool)
_BREAKS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = False


class ToxicityModel(NamedTuple):
    """The insults, the boosted trees over FEATURES, and the calibration curve from log odds to probability."""

    insults: list[str]
    trees: tuple[float, list[Split | float]]
    odds: np.ndarray
    chances: np.ndarray


def _hashes(words: list[str]) -> np.ndarray:
    return np.unique(word_hashes(pa.array(words, pa.string()), _BREAKS)[0])


def _starting_with(words: Words, stems: list[str]) -> np.ndarray:
    """Which words begin with one of the stems."""
    found, sizes = np.zeros(len(words.starts), bool), words.ends - words.starts
    for size in {len(stem.encode()) for stem in stems}:
        found |= (sizes >= size) & np.isin(words.hashes(size), _hashes([stem for stem in stems if len(stem.encode()) == size]))
    return found


def toxicity_features(texts: pa.Array, insults: list[str]) -> np.ndarray:
    """One row of FEATURES per text; null and empty texts are all zero."""
    found = Words(texts, _BREAKS)
    words, at = found.hashes(), found.at
    sums = lambda flags: np.concatenate([[0], np.cumsum(flags)])
    inside = lambda total, cuts: (total[cuts[1:]] - total[cuts[:-1]]).astype(float)
    insult, second = _starting_with(found, insults), np.isin(words, _hashes(SECOND_PERSON.split()))
    owner = np.repeat(np.arange(len(texts)), np.diff(at))
    spots, addressed = np.flatnonzero(second), np.zeros(len(words), bool)
    if len(spots):
        for side in (-1, 0):  # the second-person word before and the one after
            near = spots[np.clip(np.searchsorted(spots, np.arange(len(words))) + side, 0, len(spots) - 1)]
            addressed |= insult & (np.abs(near - np.arange(len(words))) <= NEAR_WORDS) & (owner[near] == owner)
    raw, offsets = lowered_bytes(texts, lower=False)
    letter = ~_BREAKS[raw]
    capital = (raw >= ord("A")) & (raw <= ord("Z"))
    mark = ~letter & (raw > 32)
    disguised = np.zeros(len(raw), bool)
    if len(raw) > 2:
        disguised[1:-1] = letter[:-2] & mark[1:-1] & letter[2:] & (raw[1:-1] != ord("'")) & (raw[1:-1] != ord("-"))
    count, size = np.maximum(np.diff(at), 1), np.maximum(np.diff(offsets), 1)
    hits = inside(sums(insult), at)
    by_byte = [inside(sums(flags), offsets) / size for flags in (capital, mark, disguised)]
    return np.stack([hits, hits / count, inside(sums(addressed), at) / count, *by_byte], axis=1).reshape(len(texts), len(FEATURES))


def learn_insults(sample: DataFrame, stems: int = LEXICON_STEMS) -> list[str]:
    """The shortest word stems whose share among toxic texts' words far exceeds that among the others'."""
    tokens = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    words = sample.select("mark", F.explode(tokens).alias("word")).filter("word != ''").groupBy("word")
    words = words.agg(F.sum("mark").alias("toxic"), F.sum(1 - F.col("mark")).alias("clean"))
    begins = F.array_distinct(F.array(*[F.substring("word", 1, size) for size in STEM_LETTERS], "word"))
    counted = words.select(F.explode(begins).alias("stem"), "toxic", "clean").groupBy("stem")
    counted = counted.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).filter(F.length("stem") >= min(STEM_LETTERS))
    texts = sample.agg(F.sum("mark"), F.sum(1 - F.col("mark"))).first()
    if not texts[0] or not texts[1]:
        return []
    excess = (F.col("toxic") / texts[0]) / ((F.col("clean") + 0.5) / texts[1])
    usual = (F.col("toxic") >= max(4, 0.01 * texts[0])) & (excess > EXCESS)
    likely = counted.filter(usual).orderBy(F.length("stem"), excess.desc(), "stem").limit(20 * stems)
    chosen: list[str] = []
    for row in likely.select("stem").collect():
        if len(chosen) < stems and not row.stem.startswith(tuple(chosen)):
            chosen.append(row.stem)
    return chosen


def isotonic(odds: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve of shares nearest to the marks: pool neighbours until none falls."""
    order = np.argsort(odds, kind="stable")
    places, start = np.unique(odds[order], return_index=True)
    counts = np.diff([*start, len(odds)])
    pools: list[list[float]] = []
    for place, total, count in zip(places, np.add.reduceat(marks[order], start) if len(start) else [], counts, strict=True):
        pools.append([total, count, place, place])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            total, count, _, last = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + count, pools[-1][2], last]
    ends = [(place, (total + 0.5 * total / count) / (count + 0.5)) for total, count, *span in pools for place in span]
    return np.array([x for x, _ in ends]), np.array([y for _, y in ends])


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn lexicon, trees and calibration from at most ``rows`` labelled documents outside the held-out part."""
    sample = written(labelled_sample(documents, labels, "toxic", fold(FOLDS) != HELD_FOLD, rows), "toxicity-sample")
    insults = learn_insults(sample)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = toxicity_features(batch.column("text"), insults)
            yield pa.RecordBatch.from_arrays([batch.column("mark"), *map(pa.array, found.T)], ["mark", *FEATURES])

    found = sample.mapInArrow(measure, "mark int, " + ", ".join(f"{name} double" for name in FEATURES))
    found = found.limit(2 * rows).toPandas().sort_values(["mark", *FEATURES], ignore_index=True)
    values, marks = found[FEATURES].to_numpy(float), found["mark"].to_numpy(float)
    trees = boost(values, marks)
    if not trees[1]:
        return ToxicityModel(insults, trees, np.array([0.0]), np.array([marks.mean() if len(marks) else 0.5]))
    part, unseen = np.arange(len(marks)) % CALIBRATION_PARTS, np.zeros(len(marks))
    for i in range(CALIBRATION_PARTS):
        unseen[part == i] = log_odds(boost(values[part != i], marks[part != i]), values[part == i])
    return ToxicityModel(insults, trees, *isotonic(unseen, marks))


def with_toxicity(documents: DataFrame, model: ToxicityModel, kept: list[str], name: str = "score") -> DataFrame:
    """The kept columns and the probability that each whole text is toxic."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "__text"):
            odds = log_odds(model.trees, toxicity_features(batch.column("__text"), model.insults))
            chance = np.interp(odds, model.odds, model.chances)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(chance)], [*kept, name])

    schema = documents.select(*kept).schema.add(name, "double")
    return documents.select(*kept, F.col("text").cast("string").alias("__text")).mapInArrow(rate, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document: (doc_id, held_out, score, predicted).

    score is the probability of a toxic text and predicted is 1 from 0.7 on.
    Null and empty texts are scored like any other; without usable labels of
    both kinds every score is the share of toxic ones, or 0.5 without any.
    """
    documents = table(spark, folder, "documents")
    scored = with_toxicity(documents, fit_toxicity(documents, table(spark, folder, "labels")), ["doc_id"])
    return scored.select("doc_id", (fold(FOLDS) == HELD_FOLD).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def civil_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, with their columns as they were."""
    model = fit_toxicity(documents, labels)
    return with_toxicity(documents, model, documents.columns, "__score").filter(F.col("__score") < THRESHOLD).drop("__score")
