"""Checks of the traffic model against observed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.config import HOURLY_BUCKET_SECONDS
from roadflow.functions.time import time_bucket, utc_date
from roadflow.operators.enrich import broadcast_if_small, with_expected_speed
from roadflow.operators.quality import clean_readings


def speed_deviation(
    readings: DataFrame, road_classes: DataFrame, bucket_seconds: int = HOURLY_BUCKET_SECONDS
) -> DataFrame:
    """Observed against expected speed per road, road type and hour.

    ``speed_gap`` is expected minus observed mean speed: positive where a road
    runs slower than its class and volume predict.
    """
    modelled = with_expected_speed(clean_readings(readings), road_classes).where(
        F.col("expected_speed").isNotNull()
    )
    bucketed = modelled.withColumn("event_hour", time_bucket("event_time", bucket_seconds))
    return (
        bucketed.withColumn("dt", utc_date("event_hour"))
        .groupBy("dt", "event_hour", "road_id", "road_type")
        .agg(
            F.avg("average_speed").alias("avg_speed"),
            F.avg("expected_speed").alias("avg_expected_speed"),
            F.count(F.lit(1)).alias("event_count"),
        )
        .select(
            "dt",
            "event_hour",
            "road_id",
            "road_type",
            "avg_speed",
            "avg_expected_speed",
            (F.col("avg_expected_speed") - F.col("avg_speed")).alias("speed_gap"),
            "event_count",
        )
    )


def speed_occupancy_calibration(readings: DataFrame, road_classes: DataFrame) -> DataFrame:
    """Least-squares slope of speed loss against occupancy, per road class.

    With x = occupancy / 100 and y = 1 - speed / limit, the slope through the
    origin is sum(x*y) / sum(x*x), NULL when sum(x*x) is 0. The expected-speed
    model assumes 100 / 140. Both sums are partial aggregates, so each class
    reduces to two numbers per task before the shuffle.
    """
    classes = broadcast_if_small(
        road_classes.where(F.col("speed_limit").isNotNull()).select(
            F.col("road_type").alias("_class_key"), "speed_limit"
        )
    )
    clean = clean_readings(readings)
    joined = clean.join(classes, clean["road_type"] == classes["_class_key"], "inner")
    x = F.col("occupancy_rate") / F.lit(100.0)
    y = F.lit(1.0) - F.col("average_speed") / F.col("speed_limit")
    sums = joined.groupBy(F.col("_class_key").alias("road_type")).agg(
        F.sum(x * y).alias("_sxy"),
        F.sum(x * x).alias("_sxx"),
        F.count(F.lit(1)).alias("readings"),
    )
    return sums.select(
        "road_type",
        F.when(F.col("_sxx") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("_sxy") / F.col("_sxx"))
        .alias("slope"),
        "readings",
    )
