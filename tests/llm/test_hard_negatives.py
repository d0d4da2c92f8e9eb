"""Exact products from remainders, and mined negatives against a plain search."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadflow.llm import hard_negatives as mining


@pytest.mark.parametrize(("width", "size"), [(3, 5), (64, 300), (2500, 10**6), (8, 2**45)])
def test_remainders_give_exact_signed_products(width, size):
    pick = random.Random(width)
    left, right = ([[pick.randrange(-size, size + 1) for _ in range(width)] for _ in range(5)] for _ in range(2))
    moduli = mining.primes(width, float(width) * size * size)
    parts = [mining.residues(np.array(x, float), moduli) for x in (left, right)]
    held = lambda x: max(-mining.LARGEST_SCORE, min(mining.LARGEST_SCORE, x))
    want = [[held(sum(a * b for a, b in zip(x, y, strict=True))) for y in right] for x in left]
    assert mining.exact_products(*parts, moduli).tolist() == want


def plain(rows: list[tuple]) -> list[tuple]:
    found = []
    for anchor, label, vector in rows:
        if anchor % 5:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for score, positive, _ in [x for x in ranked if x[2] == label][: mining.POSITIVES]:
            near = [x for x in ranked if x[2] != label and 50 * -score <= 100 * -x[0] <= 95 * -score]
            found += [(anchor, positive, n, i, int(-score), int(-s)) for n, (s, i, _) in enumerate(near[: mining.NEGATIVES], 1)]
    return sorted(found)


def test_negatives_match_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(mining, "SMALL_LANE_CELLS", 500)
    pick = random.Random(1)
    rows = [(i, i % 3, [float(pick.randrange(-3, 9)) for _ in range(8 if i % 4 else 5)]) for i in range(200)]
    rows += [(200 + i, i % 2, [2.0] * 8) for i in range(100)] + [(400, 9, [1.0] * 8), (405, 1, [])]
    table = spark.createDataFrame(rows, "vec_id long, label long, whole array<double>").withColumns({"rank": F.lit(0), "lane": F.lit(0)})
    found = mining.hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows)
    assert mining.hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_unusable_and_repeated_rows(spark):
    rows = [(1, 0, [0.5, -0.001]), (1, 0, [0.5, -0.001]), (2, None, [1.0]), (3, 0, None), (4, 0, [None]), (5, 0, [float("nan")]), (6, 0, [float("-inf")]), (None, 0, [1.0]), (7, 1, [])]
    whole = mining.whole_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>"))
    assert sorted(map(tuple, whole.collect())) == [(1, 0, [128.0, -1.0]), (7, 1, [])]
