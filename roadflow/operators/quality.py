"""Validation of raw readings: clean and rejected sets, reasons, repeats."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.time import utc_date
from roadflow.functions.validity import (
    RULE_NAMES,
    has_valid_metrics,
    is_valid,
    is_valid_compat,
    keeps_valid,
    rule_conditions,
)
from roadflow.schemas import RAW_COLUMNS


def as_readings(df: DataFrame) -> DataFrame:
    """The nine reading columns in their declared order, dt recomputed.

    ``event_time`` may arrive as text or a timestamp; text is cast without a
    pattern and unreadable text becomes NULL. ``dt`` is always the UTC date of
    the event time, so a stale or missing stored date never leaks through.
    """
    ts = F.col("event_time")
    if dict(df.dtypes).get("event_time") != "timestamp":
        ts = ts.try_cast("timestamp")
    cols = [c for c in RAW_COLUMNS if c not in ("event_time", "dt")]
    return df.select(*cols, ts.alias("event_time")).withColumn("dt", utc_date("event_time"))


def stored_readings(df: DataFrame) -> DataFrame:
    """The nine reading columns as they are stored, dt included."""
    return df.select(*RAW_COLUMNS)


def clean_readings(readings: DataFrame) -> DataFrame:
    """Readings that pass every validity rule, unchanged; repeats stay repeated."""
    return as_readings(readings).where(keeps_valid())


def rejected_readings(readings: DataFrame) -> DataFrame:
    """Readings that break at least one rule; together with the clean set, the input."""
    return as_readings(readings).where(~is_valid())



def rejected_readings_compat(readings: DataFrame) -> DataFrame:
    """Reject set under the original rule: rows whose predicate is false.

    Rows whose predicate is unknown (a NULL metric, all else valid) are in
    neither this set nor the compat clean set, as the original job lost them.
    """
    return stored_readings(readings).where(~is_valid_compat())


def reject_reasons(readings: DataFrame) -> DataFrame:
    """Per validity rule, how many readings break it; always one row per rule.

    One pass with seven conditional counts (partial aggregation on every
    task, a single-row final merge), then unpivoted to one row per rule.
    """
    conds = rule_conditions()
    counts = as_readings(readings).agg(
        *[F.count_if(~conds[name]).alias(name) for name in RULE_NAMES]
    )
    pairs = ", ".join(f"'{name}', `{name}`" for name in RULE_NAMES)
    return counts.selectExpr(f"stack({len(RULE_NAMES)}, {pairs}) as (rule, failed_rows)").select(
        "rule", F.col("failed_rows").cast("bigint").alias("failed_rows")
    )


def repeated_readings(readings: DataFrame) -> DataFrame:
    """Readings stored more than once, with their number of copies.

    Rows are the same reading when all nine columns are equal; grouping treats
    NULL as equal to NULL and NaN as equal to NaN. The hash aggregate combines
    copies on the map side, so a hot sensor's repeats shrink before the shuffle.
    """
    return (
        stored_readings(readings)
        .groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


#: Registry states in which a sensor should not be sending readings.
OFF_DUTY_STATUSES = ("maintenance", "retired")


def sensor_health(feeds: list[DataFrame], registry: DataFrame) -> DataFrame:
    """Per sensor, its registry status against what it actually reports.

    ``feeds`` are reading tables with ``sensor_id``, ``event_time`` and the
    three metrics; ``registry`` has ``sensor_id`` and ``status``. One row per
    registry entry and per unregistered sensor id seen in a feed (readings
    with no id form one row with a NULL id): readings, readings whose time and
    metrics are valid, the last valid event time, ``silent`` (active in the
    registry but no valid reading) and ``off_duty_reports`` (in maintenance
    or retired, yet sending valid readings).

    The feeds are unioned and summed by sensor with partial aggregation on
    every task, so a sensor that sends a large share of all readings is
    combined before the shuffle. The full outer join then meets two
    sensor-sized inputs, never the readings themselves.
    """
    ok = has_valid_metrics()
    checked = reduce(
        DataFrame.unionByName,
        [f.select("sensor_id", "event_time", ok.alias("_ok")) for f in feeds],
    )
    activity = checked.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if("_ok").alias("valid_readings"),
        F.max(F.when(F.col("_ok"), F.col("event_time"))).alias("last_valid_time"),
    )
    entries = registry.select("sensor_id", "status", F.lit(True).alias("_registered"))
    joined = entries.join(activity, "sensor_id", "full")
    valid = F.coalesce(F.col("valid_readings"), F.lit(0)).cast("bigint")
    registered = F.coalesce(F.col("_registered"), F.lit(False))
    return joined.select(
        "sensor_id",
        "status",
        registered.alias("registered"),
        F.coalesce(F.col("readings"), F.lit(0)).cast("bigint").alias("readings"),
        valid.alias("valid_readings"),
        "last_valid_time",
        (registered & F.coalesce(F.col("status") == "active", F.lit(False)) & (valid == 0)).alias(
            "silent"
        ),
        (F.coalesce(F.col("status").isin(*OFF_DUTY_STATUSES), F.lit(False)) & (valid > 0)).alias(
            "off_duty_reports"
        ),
    )
