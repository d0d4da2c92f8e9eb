"""Lookups against the registries: sensors, roads and road classes.

Registries are dimension tables keyed by a unique id. Every one is broadcast
only behind a measured size check (``broadcast_if_small``): ``road_classes``
is a fixed lookup of a handful of rows, while the sensor and road registries
grow with the network, so beyond the bound the join falls back to a shuffle
join, where adaptive execution splits the hot sensor's partition (skew join).
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.functions.models import expected_occupancy, expected_speed
from roadflow.functions.time import utc_date
from roadflow.operators.quality import stored_readings
from roadflow.schemas import RAW_COLUMNS

#: Most rows, and most bytes of column values, a registry may have to be
#: broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024

#: Bytes counted for one value of a fixed-width type (numbers, dates, times).
_FIXED_WIDTH_BYTES = 8


def _value_bytes(dim: DataFrame) -> Column:
    """Bytes of one row's values: text and binary by length, other types by a fixed width."""
    sizes = [
        F.coalesce(F.octet_length(dim[field.name]), F.lit(0))
        if isinstance(field.dataType, (T.StringType, T.BinaryType))
        else F.lit(_FIXED_WIDTH_BYTES)
        for field in dim.schema.fields
    ]
    return reduce(operator.add, sizes, F.lit(0)).cast("bigint")


def broadcast_if_small(
    dim: DataFrame,
    max_rows: int = BROADCAST_ROW_LIMIT,
    max_bytes: int = BROADCAST_BYTE_LIMIT,
) -> DataFrame:
    """Mark a dimension for broadcast when both its rows and its bytes are within bounds.

    The size is measured, not estimated: one aggregate job over the dimension
    alone, partial on every task, returns its row count and the total length
    of its values. A larger table is left to Spark's shuffle joins instead of
    being copied to every executor.
    """
    size = dim.agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(_value_bytes(dim)), F.lit(0)).alias("bytes")
    ).first()
    if size["rows"] <= max_rows and size["bytes"] <= max_bytes:
        return F.broadcast(dim)
    return dim


def sensor_enrichment(
    measurements: DataFrame,
    sensors: DataFrame,
    roads: DataFrame,
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Give each id-only measurement its road, road type and zone.

    Left joins on exact ids: no measurement is dropped or multiplied (ids are
    unique in both registries). An unknown sensor gets NULL road, type and
    zone; a sensor without a known road gets NULL type and zone.
    """
    sensor_roads = sensors.select(
        F.col("sensor_id").alias("_sensor_key"), F.col("road_id")
    )
    road_attrs = roads.select(F.col("road_id").alias("_road_key"), "road_type", "zone")
    sensor_roads = broadcast_if_small(sensor_roads, max_broadcast_rows)
    road_attrs = broadcast_if_small(road_attrs, max_broadcast_rows)
    joined = measurements.join(
        sensor_roads, measurements["sensor_id"] == sensor_roads["_sensor_key"], "left"
    )
    joined = joined.join(road_attrs, joined["road_id"] == road_attrs["_road_key"], "left")
    ts = F.col("event_time")
    if dict(measurements.dtypes).get("event_time") != "timestamp":
        ts = ts.try_cast("timestamp")
    return joined.select(
        "sensor_id",
        "road_id",
        "road_type",
        "zone",
        "vehicle_count",
        "average_speed",
        "occupancy_rate",
        ts.alias("event_time"),
    ).withColumn("dt", utc_date("event_time"))


def road_class_lookup(readings: DataFrame, road_classes: DataFrame) -> DataFrame:
    """Add ``speed_limit`` and ``capacity`` by exact road type (case-sensitive, untrimmed).

    The class table is a fixed lookup that does not grow with the data, so
    its size check passes and it is broadcast; a NULL or unknown type gets
    NULLs. The reading's own columns stay as stored.
    """
    classes = broadcast_if_small(
        road_classes.select(F.col("road_type").alias("_class_key"), "speed_limit", "capacity")
    )
    base = stored_readings(readings)
    return base.join(classes, base["road_type"] == classes["_class_key"], "left").select(
        *RAW_COLUMNS, "speed_limit", "capacity"
    )


def with_expected_occupancy(readings: DataFrame, road_classes: DataFrame) -> DataFrame:
    """Readings with their class capacity and expected occupancy."""
    looked_up = road_class_lookup(readings, road_classes)
    return looked_up.select(
        *RAW_COLUMNS,
        "capacity",
        expected_occupancy(F.col("vehicle_count"), F.col("capacity")).alias("expected_occupancy"),
    )


def with_expected_speed(readings: DataFrame, road_classes: DataFrame) -> DataFrame:
    """Readings with their class speed limit, expected occupancy and expected speed."""
    looked_up = road_class_lookup(readings, road_classes)
    occupancy = expected_occupancy(F.col("vehicle_count"), F.col("capacity"))
    return looked_up.select(
        *RAW_COLUMNS,
        "speed_limit",
        occupancy.alias("expected_occupancy"),
    ).withColumn(
        "expected_speed", expected_speed(F.col("expected_occupancy"), F.col("speed_limit"))
    )
