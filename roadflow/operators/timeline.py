"""Time placement of readings: partition date, bucket, lookback window."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.config import BUCKET_SECONDS, KpiSettings
from roadflow.functions.time import time_bucket, timestamp_literal, utc_date
from roadflow.operators.quality import as_readings, clean_readings


def time_buckets(readings: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Every reading's event time, UTC date and bucket start (NULL for a NULL time)."""
    return as_readings(readings).select(
        "event_time",
        utc_date("event_time").alias("dt"),
        time_bucket("event_time", bucket_seconds).alias("event_hour"),
    )


def with_bucket(readings: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``event_hour``, the start of the reading's bucket."""
    return readings.withColumn("event_hour", time_bucket("event_time", bucket_seconds))


def within_lookback(readings: DataFrame, cutoff: _dt.datetime | None) -> DataFrame:
    """Keep ``event_time >= cutoff`` (inclusive, no upper bound); all rows when cutoff is None.

    The bound is a literal on a plain column, so it reaches the Parquet reader
    as a pushed filter.
    """
    if cutoff is None:
        return readings
    return readings.where(F.col("event_time") >= timestamp_literal(cutoff))


def prune_dates(stored: DataFrame, cutoff: _dt.datetime | None) -> DataFrame:
    """Skip whole ``dt`` partitions older than the cutoff's date.

    Only sound for a layer whose stored ``dt`` is the UTC date of
    ``event_time``, as the ingest writes it; it lets Spark list and read only
    the partitions the lookback can touch.
    """
    if cutoff is None:
        return stored
    return stored.where(F.col("dt") >= F.lit(cutoff.date()))


def recent_readings(readings: DataFrame, settings: KpiSettings) -> DataFrame:
    """Valid readings inside the lookback window, with their bucket start."""
    recent = within_lookback(clean_readings(readings), settings.cutoff())
    return with_bucket(recent, settings.bucket_seconds)
