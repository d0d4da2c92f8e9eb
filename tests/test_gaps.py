"""Gaps in a zone's bucket coverage, on hand-built readings."""

from __future__ import annotations

import datetime as _dt

from roadflow.config import KpiSettings
from roadflow.operators.episodes import zone_bucket_gaps
from roadflow.operators.timeline import recent_readings
from roadflow.schemas import RAW_READING


def _reading(zone, minute, second=0, speed=40.0):
    t = _dt.datetime(2025, 10, 21, 6, 0, 0) + _dt.timedelta(minutes=minute, seconds=second)
    return ("s1", "r1", "avenue", zone, 5, speed, 10.0, t, t.date())


def test_gaps_between_covered_buckets(spark):
    # Made-up readings: "a" has buckets 0, 1, 5 and 6 covered; "b" one bucket;
    # "A" is another zone string; an invalid reading does not cover its bucket.
    rows = [
        _reading("a", 0),
        _reading("a", 4, 59),
        _reading("a", 7),
        _reading("a", 12, speed=float("nan")),
        _reading("a", 25),
        _reading("a", 30),
        _reading("b", 10),
        _reading("A", 0),
        _reading("A", 60),
    ]
    readings = spark.createDataFrame(rows, RAW_READING)
    bucketed = recent_readings(readings, KpiSettings(lookback_minutes=0))
    got = sorted(tuple(r) for r in zone_bucket_gaps(bucketed).collect())
    base = _dt.datetime(2025, 10, 21, 6, 0, 0)
    at = lambda m: base + _dt.timedelta(minutes=m)
    assert got == [
        ("A", at(5), at(60), 11),
        ("a", at(10), at(25), 3),
    ]
