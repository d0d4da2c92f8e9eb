"""Hard negatives mined with exact scores from single-precision matrix products.

Vectors of whole numbers are written in a residue number system: one matrix of
remainders for each of several small primes. Their products stay below 2^24, so
float32 matrix multiplication is exact on them, and the Chinese remainder theorem
gives back the exact signed score from the remainders.

The vectors lie in lanes of bounded size. Every anchor passes by every lane, first
to find its positives, then, with their scores known, to find for each of them the
best rows of other labels inside its window of scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.tables import written

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: A negative's score lies between these percentages of its positive's score.
WINDOW = (50, 95)

#: Components in a lane at most, and in the lanes that spread a small table over the cluster.
LANE_CELLS = 1 << 22
SMALL_LANE_CELLS = 1 << 18
#: Anchors and vectors multiplied at once.
TILE = (256, 8192)
#: Components summed in float32 before a remainder is taken.
WIDTH = 1024
#: Scores beyond this are held at it, so that percentages of them fit 64 bits.
LARGEST_SCORE = 1 << 56


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, whole): floor(scale * x) of every component, one row per vec_id.

    Rows with a null vec_id, label or vector, or with a null or non-finite
    component, are left out. Of rows that repeat a vec_id, the least counts.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False)))
    # A double beyond 2^53 is a whole number already.
    floor = lambda x: F.when(F.abs(x) < float(1 << 53), F.floor(x).cast("double")).otherwise(x)
    whole = F.transform("embedding", lambda x: floor(x.cast("double") * scale))
    rows = rows.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("whole")).alias("x"))
    return rows.groupBy("vec_id").agg(F.min("x").alias("x")).select("vec_id", "x.label", "x.whole")


def primes(width: int, largest: float) -> list[int]:
    """Odd primes whose product exceeds the range of scores, each small enough for exact float32 sums."""
    half = int(np.sqrt((1 << 24) / max(1, min(width, WIDTH)))) - 1
    found, product = [], 1
    candidate = min(2 * half + 1, 4093) | 1
    while product <= 2 * largest + 1:
        if all(candidate % i for i in range(3, int(candidate**0.5) + 1, 2)):
            found.append(candidate)
            product *= candidate
        candidate -= 2
        if candidate < 3:
            raise ValueError("the vectors' components are too large for exact scores")
    return found


def residues(whole: np.ndarray, moduli: list[int]) -> list[np.ndarray]:
    """The remainders of whole numbers modulo each prime, in the range around zero, as float32."""
    found = []
    for prime in moduli:
        rest = np.fmod(whole, prime)
        rest -= prime * np.round(rest / prime)
        found.append(rest.astype(np.float32))
    return found


def exact_products(left: list[np.ndarray], right: list[np.ndarray], moduli: list[int]) -> np.ndarray:
    """Signed inner products of all rows, from their remainders, in mixed radix."""
    digits: list[np.ndarray] = []
    for prime, a, b in zip(moduli, left, right, strict=True):
        rest = np.zeros((len(a), len(b)), np.float32)
        for start in range(0, a.shape[1], WIDTH):
            rest = np.fmod(rest + np.fmod(a[:, start : start + WIDTH] @ b[:, start : start + WIDTH].T, prime), prime)
        # Take away what the digits found so far stand for, and divide by their radix.
        digit, radix = rest.astype(np.int64), 1
        for known, modulus in zip(digits, moduli, strict=False):
            digit -= known * radix % prime
            radix = radix * modulus % prime
        digit = digit * pow(radix, -1, prime) % prime
        digits.append(np.where(digit > prime // 2, digit - prime, digit))
    large = np.prod([float(p) for p in moduli]) >= float(1 << 62)
    score = digits[-1].astype(object) if large else digits[-1]
    for digit, prime in zip(digits[-2::-1], moduli[-2::-1], strict=True):
        score = score * prime + digit
    return np.clip(score, -LARGEST_SCORE, LARGEST_SCORE).astype(np.int64)


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """The vectors of a batch, shorter ones filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width)
    filled = np.zeros((len(lengths), width))
    filled[np.arange(width) < lengths[:, None]] = values
    return filled


def _best(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's highest allowed scores, ties to smaller ids."""
    lowest = np.iinfo(np.int64).min
    masked = np.where(allowed, scores, lowest)
    place = max(0, masked.shape[1] - most)
    rows, columns = np.nonzero(allowed & (masked >= np.partition(masked, place, axis=1)[:, place, None]))
    order = np.lexsort((ids[columns], -masked[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    first = np.searchsorted(rows, rows)
    return rows[np.arange(len(rows)) - first < most], columns[np.arange(len(rows)) - first < most]


def positives_of(anchors: dict, vectors: dict, scores: np.ndarray, most: int) -> list[np.ndarray]:
    """(anchor_id, number, vec_id, score) of each anchor's best rows of its own label."""
    allowed = (anchors["label"][:, None] == vectors["label"]) & (anchors["vec_id"][:, None] != vectors["vec_id"])
    rows, columns = _best(scores, allowed, vectors["vec_id"], most)
    return [anchors["vec_id"][rows], np.zeros(len(rows), np.int64), vectors["vec_id"][columns], scores[rows, columns]]


def negatives_of(anchors: dict, vectors: dict, scores: np.ndarray, most: int, window: tuple[int, int]) -> list[np.ndarray]:
    """(anchor_id, number, vec_id, score) of the best rows of other labels in the window of each numbered positive."""
    other = anchors["label"][:, None] != vectors["label"]
    found = []
    known = anchors["positives"]
    for number in range(max(map(len, known), default=0)):
        has = np.array([len(x) > number for x in known])
        aim = np.array([x[number] if len(x) > number else 0 for x in known], np.int64)[:, None]
        inside = other & has[:, None] & (100 * scores >= window[0] * aim) & (100 * scores <= window[1] * aim)
        rows, columns = _best(scores, inside, vectors["vec_id"], most)
        found.append([anchors["vec_id"][rows], np.full(len(rows), number), vectors["vec_id"][columns], scores[rows, columns]])
    return [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 4


def _passed(anchors: DataFrame, vectors: DataFrame, lanes: int, width: int, moduli: list[int], choose: Callable[..., list[np.ndarray]]) -> DataFrame:
    """Let every anchor pass by every lane of vectors; rows (anchor_id, number, vec_id, score) as chosen there.

    A lane's vectors come first and stay in memory, the anchors follow in batches.
    """
    columns = ["lane", "asks", "vec_id", "label", "whole", "positives"]
    held = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(lanes)).alias("lane"), F.lit(False).alias("asks"), "vec_id", "label", "whole", F.array().cast("array<long>").alias("positives"))
    asking = anchors.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))).alias("lane"), F.lit(True).alias("asks"), "vec_id", "label", "whole", "positives")
    rows = held.unionByName(asking).select(*columns).repartition(lanes, "lane").sortWithinPartitions("lane", "asks")

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lane, tiles = None, []
        for batch in batches:
            lane_of, asks = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
            cuts = np.flatnonzero((np.diff(lane_of) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                if lane_of[start] != lane:
                    lane, tiles = lane_of[start], []
                size = TILE[0] if asks[start] else TILE[1]
                for at in range(start, end, size):
                    part = batch.slice(at, min(size, end - at))
                    rows = {name: part.column(columns.index(name)).to_numpy(zero_copy_only=False) for name in ("vec_id", "label", "positives")}
                    rows["parts"] = residues(_matrix(part.column(4), width), moduli)
                    if not asks[start]:
                        tiles.append(rows)
                        continue
                    found = [choose(rows, tile, exact_products(rows["parts"], tile["parts"], moduli)) for tile in tiles]
                    for x in found:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in x], ["anchor_id", "number", "vec_id", "score"])

    return rows.mapInArrow(multiply, "anchor_id long, number long, vec_id long, score long")


def _ranked(found: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW) -> DataFrame:
    """Mine hard negatives for every anchor among all rows of (vec_id, label, whole).

    An anchor's positives are the other rows of its label with the highest inner
    products, ties to smaller vec_id. For each of them this returns the best rows
    of other labels whose score lies within ``window`` percent of the positive's:
    (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Vectors of different widths are compared as if filled up with zeros. A
    positive without negatives in its window gives no row, and neither does an
    anchor alone with its label or an empty table. ``vec_id`` must be unique.
    """
    vectors = written(vectors.select("vec_id", "label", "whole"), "whole-vectors")
    length = F.aggregate("whole", F.lit(0.0), lambda left, x: left + x * x)
    count, width, largest = vectors.agg(F.count("*"), F.max(F.size("whole")), F.max(length)).first()
    width, moduli = max(1, width or 0), primes(max(1, width or 0), 1.001 * (largest or 0) + 1)
    cells = count * width
    lanes = max(1, -(-cells // LANE_CELLS), min(vectors.sparkSession.sparkContext.defaultParallelism, -(-cells // SMALL_LANE_CELLS)))
    anchors = vectors.filter(is_anchor)
    near = _passed(anchors.withColumn("positives", F.array().cast("array<long>")), vectors, lanes, width, moduli, lambda a, v, s: positives_of(a, v, s, positives))
    near = written(_ranked(near, positives).select("anchor_id", (F.col("rank") - 1).cast("long").alias("number"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    aims = F.transform(F.array_sort(F.collect_list(F.struct("number", "positive_score"))), lambda x: x["positive_score"])
    anchors = anchors.join(near.groupBy(F.col("anchor_id").alias("vec_id")).agg(aims.alias("positives")), "vec_id")
    far = _passed(anchors, vectors, lanes, width, moduli, lambda a, v, s: negatives_of(a, v, s, negatives, window))
    far = _ranked(far, negatives).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    return far.join(near, ["anchor_id", "number"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

