"""The KPI aggregates: traffic and congestion by zone, speed by road, critical zones.

All averages are plain means over readings (speed is not weighted by vehicle
count). Aggregation is a partial hash aggregate on every task followed by one
shuffle on the group keys, so a busy zone or a hot sensor is combined on the
map side before it can skew a reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.config import CONGESTION_THRESHOLD, KpiSettings
from roadflow.functions.models import congestion_flag
from roadflow.functions.time import utc_date
from roadflow.schemas import CONGESTION_BY_ZONE, SPEED_BY_ROAD, TRAFFIC_BY_ZONE

_ZONE_KEYS = ["dt", "event_hour", "zone"]
_ROAD_KEYS = ["dt", "event_hour", "road_id", "road_type"]


def _bucket_date(df: DataFrame) -> DataFrame:
    # dt is the date of the bucket; equal to the reading's date because
    # buckets divide a UTC day evenly for every supported width.
    return df.withColumn("dt", utc_date("event_hour"))


def zone_measures(recent: DataFrame, settings: KpiSettings) -> DataFrame:
    """One pass over recent readings giving every zone measure A1 and A3 need.

    traffic_by_zone and congestion_by_zone share their keys; computing both
    from one aggregate means one scan and one shuffle instead of two.
    """
    flagged = recent.withColumn(
        "is_congested", congestion_flag(settings.occupancy_threshold, settings.speed_threshold)
    )
    return _bucket_date(flagged).groupBy(*_ZONE_KEYS).agg(
        F.avg("vehicle_count").alias("avg_vehicle_count"),
        F.sum("vehicle_count").cast("bigint").alias("total_vehicle_count"),
        F.avg("average_speed").alias("avg_speed"),
        F.avg("occupancy_rate").alias("avg_occupancy"),
        F.count(F.lit(1)).alias("event_count"),
        F.avg("is_congested").alias("congestion_rate"),
    )


def zone_and_road_measures(recent: DataFrame, settings: KpiSettings) -> DataFrame:
    """Every measure of the four KPI tables from one scan, a row per zone bucket and per road bucket.

    ``by_zone`` tells the two kinds apart, for ``traffic_from_measures``,
    ``congestion_from_measures`` and ``speed_from_measures``.
    """
    flag = congestion_flag(settings.occupancy_threshold, settings.speed_threshold)
    dated = _bucket_date(recent.withColumn("is_congested", flag))
    keys = ["dt", "event_hour", "zone", "road_id", "road_type"]
    sets = dated.groupingSets([_ZONE_KEYS, _ROAD_KEYS], *keys)
    return sets.agg(
        (F.grouping("zone") == 0).alias("by_zone"),
        F.avg("vehicle_count").alias("avg_vehicle_count"),
        F.sum("vehicle_count").cast("bigint").alias("total_vehicle_count"),
        F.avg("average_speed").alias("avg_speed"),
        F.avg("occupancy_rate").alias("avg_occupancy"),
        F.count(F.lit(1)).alias("event_count"),
        F.avg("is_congested").alias("congestion_rate"),
    )


def speed_from_measures(measures: DataFrame) -> DataFrame:
    return measures.select(*SPEED_BY_ROAD.fieldNames())


def traffic_from_measures(measures: DataFrame) -> DataFrame:
    return measures.select(*TRAFFIC_BY_ZONE.fieldNames())


def congestion_from_measures(measures: DataFrame) -> DataFrame:
    return measures.select(*CONGESTION_BY_ZONE.fieldNames())


def traffic_by_zone(recent: DataFrame) -> DataFrame:
    """Per zone and bucket: mean and total vehicles, mean speed and occupancy, readings."""
    return (
        _bucket_date(recent)
        .groupBy(*_ZONE_KEYS)
        .agg(
            F.avg("vehicle_count").alias("avg_vehicle_count"),
            F.sum("vehicle_count").cast("bigint").alias("total_vehicle_count"),
            F.avg("average_speed").alias("avg_speed"),
            F.avg("occupancy_rate").alias("avg_occupancy"),
            F.count(F.lit(1)).alias("event_count"),
        )
    )


def speed_by_road(recent: DataFrame) -> DataFrame:
    """Per road, road type and bucket: mean speed, mean vehicles, readings.

    A NULL road type is a group of its own.
    """
    return (
        _bucket_date(recent)
        .groupBy(*_ROAD_KEYS)
        .agg(
            F.avg("average_speed").alias("avg_speed"),
            F.avg("vehicle_count").alias("avg_vehicle_count"),
            F.count(F.lit(1)).alias("event_count"),
        )
        .select(*SPEED_BY_ROAD.fieldNames())
    )


def congestion_by_zone(recent: DataFrame, settings: KpiSettings) -> DataFrame:
    """Per zone and bucket: share of congested readings, mean occupancy and speed, readings."""
    flagged = recent.withColumn(
        "is_congested", congestion_flag(settings.occupancy_threshold, settings.speed_threshold)
    )
    return (
        _bucket_date(flagged)
        .groupBy(*_ZONE_KEYS)
        .agg(
            F.avg("is_congested").alias("congestion_rate"),
            F.avg("occupancy_rate").alias("avg_occupancy"),
            F.avg("average_speed").alias("avg_speed"),
            F.count(F.lit(1)).alias("event_count"),
        )
    )


def critical_zones(congestion: DataFrame, congestion_threshold: float = CONGESTION_THRESHOLD) -> DataFrame:
    """Zone buckets whose congestion rate reaches the threshold (inclusive); may be empty."""
    return congestion.where(F.col("congestion_rate") >= F.lit(float(congestion_threshold)))


def congestion_flags(clean: DataFrame, settings: KpiSettings | None = None) -> DataFrame:
    """Valid readings with ``is_congested`` (1 or 0; never NULL on valid rows)."""
    settings = settings or KpiSettings(lookback_minutes=0)
    return clean.withColumn(
        "is_congested", congestion_flag(settings.occupancy_threshold, settings.speed_threshold)
    )


def threshold_sensitivity(
    recent: DataFrame,
    occupancy_thresholds: list[float],
    speed_thresholds: list[float],
    congestion_thresholds: list[float],
) -> DataFrame:
    """How many zone buckets, and in how many zones, turn critical under every combination of thresholds.

    One scan counts each bucket's congested readings under every pair of
    occupancy and speed thresholds; all combinations follow from those counts.
    """
    pairs = [(float(o), float(s)) for o in occupancy_thresholds for s in speed_thresholds]
    flags = [F.sum(congestion_flag(*pair)).alias(f"congested_{i}") for i, pair in enumerate(pairs)]
    buckets = recent.groupBy("event_hour", "zone").agg(F.count(F.lit(1)).alias("n"), *flags)
    combinations = [(i, *pair, float(c)) for i, pair in enumerate(pairs) for c in congestion_thresholds]
    critical = [F.count_if(F.col(f"congested_{i}") / F.col("n") >= c).alias(f"critical_{j}") for j, (i, _, _, c) in enumerate(combinations)]
    zones = buckets.groupBy("zone").agg(*critical)
    totals = zones.agg(
        *[F.coalesce(F.sum(f"critical_{j}"), F.lit(0)).alias(f"buckets_{j}") for j in range(len(combinations))],
        *[F.count_if(F.col(f"critical_{j}") > 0).alias(f"zones_{j}") for j in range(len(combinations))],
    )
    rows = ", ".join(f"{o!r}D, {s!r}D, {c!r}D, buckets_{j}, zones_{j}" for j, (_, o, s, c) in enumerate(combinations))
    names = "occupancy_threshold, speed_threshold, congestion_threshold, critical_buckets, critical_zone_count"
    return totals.selectExpr(f"stack({len(combinations)}, {rows}) as ({names})")
