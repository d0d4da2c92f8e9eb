"""Validity rules of a reading.

A reading is valid when event_time, sensor_id, road_id and zone are present,
vehicle_count >= 0, average_speed >= 0 and finite, and occupancy_rate lies in
[0, 100]. Each rule is a never-NULL boolean, so a NULL or NaN metric fails its
rule instead of making the whole predicate unknown.

Spark orders NaN above every number, including +Infinity, so
``speed < +Infinity`` rejects both NaN and infinite speeds, and
``occupancy <= 100`` rejects NaN occupancy.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")

#: Rule name (the column it tests) -> the condition a valid reading meets.
#: The order is the order rules are reported in.
RULE_NAMES = (
    "event_time",
    "sensor_id",
    "road_id",
    "zone",
    "vehicle_count",
    "average_speed",
    "occupancy_rate",
)


def rule_conditions() -> dict[str, Column]:
    """Each validity rule as a boolean that is never NULL."""
    speed = F.col("average_speed")
    occupancy = F.col("occupancy_rate")
    return {
        "event_time": F.col("event_time").isNotNull(),
        "sensor_id": F.col("sensor_id").isNotNull(),
        "road_id": F.col("road_id").isNotNull(),
        "zone": F.col("zone").isNotNull(),
        "vehicle_count": F.coalesce(F.col("vehicle_count") >= 0, F.lit(False)),
        "average_speed": F.coalesce((speed >= 0) & (speed < F.lit(_INF)), F.lit(False)),
        "occupancy_rate": F.coalesce((occupancy >= 0) & (occupancy <= 100), F.lit(False)),
    }


def is_valid_reading(timed: Column) -> Column:
    """Whether every rule holds, with ``timed`` in place of the rule for event times; never NULL."""
    return reduce(operator.and_, [timed, *[holds for name, holds in rule_conditions().items() if name != "event_time"]])


def is_valid() -> Column:
    """True exactly for valid readings; never NULL."""
    return is_valid_reading(rule_conditions()["event_time"])


def keeps_valid() -> Column:
    """``is_valid`` for use in a filter: NULL instead of false for a NULL metric.

    The rules are plain comparisons of columns here, which the Parquet reader applies itself.
    """
    speed, occupancy = F.col("average_speed"), F.col("occupancy_rate")
    present = [F.col(name).isNotNull() for name in ("event_time", "sensor_id", "road_id", "zone")]
    ranges = [F.col("vehicle_count") >= 0, speed >= 0, speed < F.lit(_INF), occupancy >= 0, occupancy <= 100]
    return reduce(operator.and_, [*present, *ranges])


#: The rules a reading's time and metrics must meet, whatever ids it carries.
METRIC_RULE_NAMES = ("event_time", "vehicle_count", "average_speed", "occupancy_rate")


def has_valid_metrics() -> Column:
    """True when the event time and the three metrics pass their rules; never NULL."""
    conds = rule_conditions()
    out = conds[METRIC_RULE_NAMES[0]]
    for name in METRIC_RULE_NAMES[1:]:
        out = out & conds[name]
    return out


def is_valid_compat() -> Column:
    """The original rule, in SQL three-valued logic.

    Eight conditions joined by AND; a NULL metric makes the result NULL, NaN
    speed and infinite speed pass and NaN occupancy fails.
    """
    return (
        F.col("event_time").isNotNull()
        & F.col("sensor_id").isNotNull()
        & F.col("road_id").isNotNull()
        & F.col("zone").isNotNull()
        & (F.col("vehicle_count") >= 0)
        & (F.col("average_speed") >= 0)
        & (F.col("occupancy_rate") >= 0)
        & (F.col("occupancy_rate") <= 100)
    )
