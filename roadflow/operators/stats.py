"""Approximate statistics that stay cheap at any scale.

Both use mergeable sketches inside Spark's partial aggregation: every task
builds one small sketch per group, so a hot road or zone never gathers its
raw readings in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.config import HOURLY_BUCKET_SECONDS
from roadflow.functions.time import time_bucket, utc_date
from roadflow.operators.quality import clean_readings

#: Relative standard deviation of the distinct-sensor sketch (HyperLogLog++).
ACTIVE_SENSORS_RSD = 0.02
#: Rank accuracy of the speed quantile sketch: rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_active_sensors(
    readings: DataFrame,
    bucket_seconds: int = HOURLY_BUCKET_SECONDS,
    rsd: float = ACTIVE_SENSORS_RSD,
) -> DataFrame:
    """Estimated distinct reporting sensors and exact readings per zone and hour."""
    clean = clean_readings(readings).withColumn("event_hour", time_bucket("event_time", bucket_seconds))
    return (
        clean.withColumn("dt", utc_date("event_hour"))
        .groupBy("dt", "event_hour", "zone")
        .agg(
            F.approx_count_distinct("sensor_id", rsd).cast("bigint").alias("active_sensors"),
            F.count(F.lit(1)).alias("event_count"),
        )
    )


def speed_quantiles_by_road(
    readings: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Median and 85th-percentile speed per road and day, from a quantile sketch.

    Each value is one of the group's observed speeds, within a rank error of
    1 / accuracy.
    """
    quantiles = F.percentile_approx("average_speed", [0.5, 0.85], accuracy)
    return (
        clean_readings(readings)
        .groupBy("dt", "road_id")
        .agg(quantiles.alias("_q"), F.count(F.lit(1)).alias("event_count"))
        .select(
            "dt",
            "road_id",
            F.col("_q")[0].alias("median_speed"),
            F.col("_q")[1].alias("p85_speed"),
            "event_count",
        )
    )
