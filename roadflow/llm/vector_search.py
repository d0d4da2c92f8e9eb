"""Exact top-k inner products over an impact-ordered index of whole-number vectors.

A vector's components are its postings, and a posting's impact is its size.
The index is cut into blocks of vectors; inside a block the postings are sorted
into segments by quantised impact, largest first. A search adds up one segment
after another for many queries at once. What the segments not yet read can still
change is bounded by the lengths of the unread parts, so the search stops as
soon as this proves which vectors may be among the best, and scores exactly
those from their full vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.llm.tables import table, written

#: Vectors in a block, queries searched together, and segments of falling impact in a block.
BLOCK_VECTORS = 4096
QUERY_VECTORS = 512
SEGMENTS = 4
#: Lanes of blocks that each core searches; every lane gets all queries.
LANES_PER_CORE = 4
#: A search turns to exact scores once at most this share of a block can still be among the best.
MEMBER_SHARE = 0.02
SCALE = 64
_EXACT = float(1 << 53)


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, whole): floor(scale * x) of every component.

    Vectors that are null or hold a null or non-finite component are left out,
    and so are rows without vec_id.
    """
    parts = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False)))
    return usable.select(F.col("vec_id").cast("long"), F.transform(parts, lambda x: F.floor(x * scale).cast("double")).alias("whole"))


def _narrowed(values: np.ndarray) -> np.ndarray:
    """Whole numbers in the smallest type that holds them all."""
    for kind in ("<i1", "<i2", "<i4"):
        limits = np.iinfo(kind)
        if limits.min <= values.min(initial=0) and values.max(initial=0) <= limits.max:
            return values.astype(kind)
    return values


def blocks(vectors: DataFrame, size: int) -> DataFrame:
    """(block, ids, kind, values): vectors packed by ``size`` as they lie, shorter ones filled up with zeros.

    ``kind`` is numpy's name for the type of the packed values.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                rows = part.column("whole").to_pylist()
                values = np.zeros((len(rows), max([1, *map(len, rows)])))
                for i, row in enumerate(rows):
                    values[i, : len(row)] = row
                ids, values = np.array(part.column("vec_id").to_pylist(), np.int64), _narrowed(values)
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (ids.tobytes(), values.dtype.str, values.tobytes())], ["ids", "kind", "values"])

    packed = vectors.mapInArrow(pack, "ids binary, kind string, values binary")
    return written(packed.withColumn("block", F.monotonically_increasing_id()), "vector-blocks")


def _segments(values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The postings of each impact level, largest first, and the length of what each vector has left after it."""
    impact = np.abs(values)
    top = impact.max(initial=0)
    level = np.minimum((SEGMENTS * (1 - impact / top)).astype(int), SEGMENTS - 1) if top else np.zeros(values.shape, int)
    for i in range(SEGMENTS):
        yield np.where(level == i, values, 0), np.sqrt((np.where(level > i, values, 0) ** 2).sum(axis=1))


def _exact_scores(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products without rounding, kept inside 64 bits."""
    if len(query) * np.abs(query).max(initial=0) * np.abs(vectors).max(initial=0) < _EXACT:
        return (vectors @ query).astype(np.int64)
    limit = (1 << 63) - 1
    whole = [int(x) for x in query]
    return np.array([max(-limit, min(limit, sum(a * int(b) for a, b in zip(whole, row, strict=True)))) for row in vectors], np.int64)


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query id, vector ids, scores) of each query's k best vectors of one block, ties to smaller ids."""
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, vectors))
    lengths = np.sqrt((queries**2).sum(axis=1))
    partial = np.zeros((len(queries), len(vectors)))
    members: dict[int, np.ndarray] = {}
    open_queries = np.arange(len(queries))
    for number, (postings, left) in enumerate(_segments(vectors), 1):
        partial[open_queries] += queries[open_queries] @ postings.T
        slack = np.outer(lengths[open_queries], left) * (1 + 1e-9) + 1e-6 * (1 + np.abs(partial[open_queries]))
        certain = partial[open_queries] - slack
        own = query_ids[open_queries][:, None] == ids[None, :]
        certain[own] = -np.inf
        place = max(0, len(ids) - k - own.sum(axis=1).max(initial=0))
        proven = np.partition(certain, place, axis=1)[:, place]
        possible = (partial[open_queries] + slack >= proven[:, None]) & ~own
        done = (possible.sum(axis=1) <= max(2 * k, MEMBER_SHARE * len(ids))) | (number == SEGMENTS)
        for at in np.flatnonzero(done):
            members[int(open_queries[at])] = np.flatnonzero(possible[at])
        open_queries = open_queries[~done]
        if not len(open_queries):
            break
    for at, some in members.items():
        scores = _exact_scores(queries[at], vectors[some])
        best = np.lexsort((ids[some], -scores))[:k]
        yield int(query_ids[at]), ids[some][best], scores[best]


def top_matches(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): every query's k best vectors other than itself.

    Both tables hold (vec_id, whole). Ties go to the smaller vec_id, and
    vectors of different widths are compared as if filled up with zeros. Rows
    that repeat a vec_id are each listed. Fewer than k vectors give fewer rows.
    """
    index, asked = blocks(vectors, BLOCK_VECTORS), blocks(queries, QUERY_VECTORS)
    lanes = max(1, min(index.count(), LANES_PER_CORE * vectors.sparkSession.sparkContext.defaultParallelism))
    # Every part of the queries visits every lane. Both sides are shuffled: a broadcast would gather all visits on the driver.
    asked = asked.select(F.col("ids").alias("query_ids"), F.col("kind").alias("query_kind"), F.col("values").alias("queries"))
    visits = asked.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))).repartition(lanes, "lane")
    index = index.withColumn("lane", F.pmod(F.xxhash64("block"), F.lit(lanes)).cast("int")).drop("block").repartition(lanes, "lane")

    def unpacked(batch: pa.RecordBatch, row: int, *names: str) -> tuple[np.ndarray, np.ndarray]:
        ids, kind, values = (batch.column(name)[row] for name in names)
        ids = np.frombuffer(ids.as_buffer(), np.int64)
        return ids, np.frombuffer(values.as_buffer(), kind.as_py()).reshape(len(ids), -1).astype(float)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = list(search_block(*unpacked(batch, row, "query_ids", "query_kind", "queries"), *unpacked(batch, row, "ids", "kind", "values"), k))
                columns = [np.repeat([x[0] for x in found], [len(x[1]) for x in found]), *(np.concatenate([x[i] for x in found]) for i in (1, 2))]
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in columns], ["query_id", "vec_id", "score"])

    found = visits.join(index.hint("merge"), "lane").drop("lane").mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all embeddings for every vec_id divisible by 20."""
    vectors = written(whole_vectors(table(spark, folder, "embeddings")), "whole-vectors")
    return top_matches(vectors.filter("vec_id % 20 = 0"), vectors)
