"""Traffic model columns: congestion flag, expected occupancy and speed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadflow.config import OCCUPANCY_THRESHOLD, SPEED_THRESHOLD

#: Bounds of the expected-speed model: speed falls linearly with occupancy,
#: reaching zero at 140 % occupancy, and never drops below 5 km/h.
SPEED_DROP_OCCUPANCY = 140.0
MIN_EXPECTED_SPEED = 5.0


def congestion_flag(
    occupancy_threshold: float = OCCUPANCY_THRESHOLD,
    speed_threshold: float = SPEED_THRESHOLD,
) -> Column:
    """1 when occupancy is at or above its threshold or speed at or below its own."""
    congested = (F.col("occupancy_rate") >= F.lit(float(occupancy_threshold))) | (
        F.col("average_speed") <= F.lit(float(speed_threshold))
    )
    return F.when(congested, F.lit(1)).otherwise(F.lit(0))


def _clamp(value: Column, low: Column, high: Column) -> Column:
    # least/greatest skip NULLs, so guard NULL explicitly: a missing input
    # must stay NULL instead of turning into a bound.
    # Raise to the lower bound first, then lower to the upper bound.
    return F.when(value.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(high, F.greatest(low, value))
    )


def expected_occupancy(vehicle_count: Column, capacity: Column) -> Column:
    """vehicle_count / capacity * 100, clamped to [0, 100]; NULL for a NULL input or zero capacity."""
    raw = F.try_divide(vehicle_count.cast("double"), capacity.cast("double")) * F.lit(100.0)
    raw = F.when(capacity == 0, F.lit(None).cast("double")).otherwise(raw)
    return _clamp(raw, F.lit(0.0), F.lit(100.0))


def expected_speed(occupancy: Column, speed_limit: Column) -> Column:
    """speed_limit * (1 - occupancy / 140), clamped to [5, speed_limit]; NULL for a NULL input."""
    raw = speed_limit * (F.lit(1.0) - occupancy / F.lit(SPEED_DROP_OCCUPANCY))
    raw = F.when(speed_limit.isNull() | occupancy.isNull(), F.lit(None).cast("double")).otherwise(raw)
    return _clamp(raw, F.lit(MIN_EXPECTED_SPEED), speed_limit)
