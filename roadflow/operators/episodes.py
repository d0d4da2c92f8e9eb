"""Runs of buckets per zone: critical-zone episodes and gaps with no valid reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.config import BUCKET_SECONDS


def critical_zone_episodes(critical: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Group critical buckets into maximal runs of consecutive buckets per zone.

    Gaps and islands: within a zone, consecutive buckets keep
    ``bucket index - row number`` constant, so that difference names the run.
    The input is the aggregated critical-bucket table (at most one row per
    zone and bucket), not raw readings, so a zone's partition is bounded by
    the covered time span whatever the reading volume.
    """
    step = F.unix_seconds(F.col("event_hour")) / F.lit(int(bucket_seconds))
    ordered = Window.partitionBy("zone").orderBy("event_hour")
    runs = critical.select("zone", "event_hour", "congestion_rate").withColumn(
        "_run", step.cast("bigint") - F.row_number().over(ordered)
    )
    return (
        runs.groupBy("zone", "_run")
        .agg(
            F.min("event_hour").alias("episode_start"),
            F.max("event_hour").alias("_last"),
            F.count(F.lit(1)).alias("bucket_count"),
            F.max("congestion_rate").alias("peak_congestion_rate"),
        )
        .select(
            "zone",
            "episode_start",
            (F.col("_last") + F.make_dt_interval(secs=F.lit(int(bucket_seconds)))).alias("episode_end"),
            "bucket_count",
            "peak_congestion_rate",
        )
    )


def zone_bucket_gaps(bucketed: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Runs of buckets with no valid reading, between two buckets of the same zone that have one.

    The KPI tables have no row for a bucket without readings; this lists those
    holes. ``gap_start`` is the first empty bucket, ``gap_end`` the next bucket
    with readings (exclusive), ``missing_buckets`` the empty buckets between.
    Buckets before a zone's first reading or after its last are not gaps.

    Readings are first reduced to one row per zone and bucket (partial
    aggregation, so a busy zone is combined on the map side); the window then
    orders a zone's buckets, which are bounded by the time span, not by
    reading volume.
    """
    width = int(bucket_seconds)
    present = bucketed.select("zone", "event_hour").distinct()
    ordered = Window.partitionBy("zone").orderBy("event_hour")
    paired = present.select("zone", "event_hour", F.lead("event_hour").over(ordered).alias("_next"))
    steps = (F.unix_seconds(F.col("_next")) - F.unix_seconds(F.col("event_hour"))) / F.lit(width)
    return (
        paired.where(F.col("_next").isNotNull())
        .select(
            "zone",
            (F.col("event_hour") + F.make_dt_interval(secs=F.lit(width))).alias("gap_start"),
            F.col("_next").alias("gap_end"),
            (F.floor(steps) - F.lit(1)).cast("bigint").alias("missing_buckets"),
        )
        .where(F.col("missing_buckets") > 0)
    )
