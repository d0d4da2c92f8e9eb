"""Registry joins: the broadcast size check and enrichment under either join strategy."""

from __future__ import annotations

import contextlib
import datetime as _dt
import io

from compare import rows_of
from roadflow.operators.enrich import broadcast_if_small, sensor_enrichment


def _physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _join_plan(spark, dim):
    facts = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    return _physical_plan(facts.join(dim, "k", "left"))


def test_small_dimension_is_broadcast_and_large_one_is_not(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dim = spark.createDataFrame([("a", "x" * 100), ("b", None), (None, "y")], "k string, w string")
        assert "BroadcastHashJoin" in _join_plan(spark, broadcast_if_small(dim))
        assert "BroadcastHashJoin" not in _join_plan(spark, broadcast_if_small(dim, max_rows=2))
        # Values: 1 + 100 + 1 + 0 + 0 + 1 = 103 bytes.
        assert "BroadcastHashJoin" in _join_plan(spark, broadcast_if_small(dim, max_bytes=103))
        assert "BroadcastHashJoin" not in _join_plan(spark, broadcast_if_small(dim, max_bytes=102))
        empty = spark.createDataFrame([], "k string, w string")
        assert "BroadcastHashJoin" in _join_plan(spark, broadcast_if_small(empty))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_enrichment_is_the_same_broadcast_or_shuffled(spark):
    t = _dt.datetime(2025, 10, 21, 8, 0, 0)
    # Made-up registries and measurements, with the odd cases the real tables hold.
    measurements = spark.createDataFrame(
        [
            ("s1", t, 10, 50.0, 20.0),
            ("s1", t, 10, 50.0, 20.0),  # a resent reading
            ("s2", t, 3, 30.0, 5.0),  # sensor without a road
            ("s3", t, 4, 40.0, 6.0),  # road missing from the road registry
            ("s9", t, 5, 60.0, 7.0),  # sensor missing from the registry
            (None, None, -1, float("nan"), 101.0),
        ],
        "sensor_id string, event_time timestamp, vehicle_count int, average_speed double, "
        "occupancy_rate double",
    )
    sensors = spark.createDataFrame(
        [("s1", "r1"), ("s2", None), ("s3", "r7")], "sensor_id string, road_id string"
    )
    roads = spark.createDataFrame(
        [("r1", "avenue", "center"), ("r2", None, None)], "road_id string, road_type string, zone string"
    )
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        broadcast = sensor_enrichment(measurements, sensors, roads)
        shuffled = sensor_enrichment(measurements, sensors, roads, max_broadcast_rows=0)
        assert "BroadcastHashJoin" in _physical_plan(broadcast)
        assert "SortMergeJoin" in _physical_plan(shuffled)
        got = rows_of(tuple(r) for r in broadcast.collect())
        assert got == rows_of(tuple(r) for r in shuffled.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    by_sensor = {
        r.sensor_id: (r.road_id, r.road_type, r.zone)
        for r in broadcast.select("sensor_id", "road_id", "road_type", "zone").collect()
    }
    assert by_sensor == {
        "s1": ("r1", "avenue", "center"),
        "s2": (None, None, None),
        "s3": ("r7", None, None),
        "s9": (None, None, None),
        None: (None, None, None),
    }
    assert broadcast.count() == 6
