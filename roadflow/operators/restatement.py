"""Zone KPIs corrected for readings that arrived after every refresh that covered them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.config import KpiSettings
from roadflow.functions.models import congestion_flag
from roadflow.functions.time import utc_date
from roadflow.operators.history import ZONE_KEYS, congestion_from_sums
from roadflow.operators.timeline import with_bucket
from roadflow.sources.dated import DatedTable


def bucket_sums(readings: DataFrame, settings: KpiSettings) -> DataFrame:
    """Sums per zone and bucket over all valid readings, and (``first``) over those with ``is_late`` false."""
    flag = congestion_flag(settings.occupancy_threshold, settings.speed_threshold)
    values = {"n": F.lit(1).cast("bigint"), "congested": flag.cast("bigint"), "occupancy_sum": F.col("occupancy_rate"), "speed_sum": F.col("average_speed")}
    sums = [F.sum(value).alias(name) for name, value in values.items()]
    first = [F.sum(F.when(~F.col("is_late"), value)).alias(name) for name, value in values.items()]
    bucketed = with_bucket(readings, settings.bucket_seconds).withColumn("dt", utc_date("event_hour"))
    grouped = bucketed.groupBy(*ZONE_KEYS).agg(F.count_if("is_late").alias("late_count"), *sums, *[x.alias(f"first_{name}") for name, x in zip(values, first, strict=True)])
    return grouped


def first_kpis(sums: DataFrame) -> DataFrame:
    """congestion_by_zone as the refreshes saw it, without late readings."""
    first = sums.where("first_n > 0").select(*ZONE_KEYS, *[F.col(f"first_{c}").alias(c) for c in ("n", "congested", "occupancy_sum", "speed_sum")])
    return congestion_from_sums(first)


def restate(table: DatedTable, sums: DataFrame) -> int:
    """Replace the stored buckets that late readings belong to and that do not hold all of their readings yet.

    Other buckets stay as stored. Returns how many changed; repeating it changes none.
    """
    complete = congestion_from_sums(sums.where("late_count > 0"))
    stored = table.read().select(*ZONE_KEYS, "event_count")
    changed = complete.join(stored, [*ZONE_KEYS, "event_count"], "left_anti").persist()
    try:
        count = changed.count()
        if count:
            table.merge(changed, ZONE_KEYS)
        return count
    finally:
        changed.unpersist()


def restatement_report(sums: DataFrame, congestion_threshold: float) -> DataFrame:
    """Every bucket with late readings: its congestion rate before and after, and whether it turned critical or ceased to be."""
    first, now = F.col("first_congested") / F.col("first_n"), F.col("congested") / F.col("n")
    critical = lambda rate: F.coalesce(rate >= F.lit(float(congestion_threshold)), F.lit(False))
    return sums.where("late_count > 0").select(
        *ZONE_KEYS,
        "late_count",
        F.col("n").alias("event_count"),
        first.alias("first_congestion_rate"),
        now.alias("congestion_rate"),
        (critical(first) != critical(now)).alias("critical_changed"),
    )
