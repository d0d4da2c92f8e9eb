"""A growing history of zone congestion KPIs, merged one refresh snapshot at a time.

Each refresh's snapshot is congestion_by_zone over the readings from its
cutoff on. Rather than rescanning the readings for every snapshot, one scan
sums every zone bucket (count, congested count, occupancy and speed sums),
which is small: one row per zone and bucket. A snapshot is then the whole
buckets from its cutoff on, read from those sums, plus the one bucket the
cutoff falls inside, aggregated again over only its readings from the
cutoff on (a narrow time-range scan that Parquet statistics prune).
Means are sums divided by counts, as ``avg`` computes them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.config import KpiSettings
from roadflow.functions.models import congestion_flag
from roadflow.functions.time import timestamp_literal, utc_date
from roadflow.schemas import CONGESTION_BY_ZONE

ZONE_KEYS = ["dt", "event_hour", "zone"]


def zone_bucket_sums(bucketed: DataFrame, settings: KpiSettings) -> DataFrame:
    """Per zone and bucket: readings, congested readings, occupancy and speed sums."""
    flag = congestion_flag(settings.occupancy_threshold, settings.speed_threshold)
    return (
        bucketed.withColumn("dt", utc_date("event_hour"))
        .groupBy(*ZONE_KEYS)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(flag).cast("bigint").alias("congested"),
            F.sum("occupancy_rate").alias("occupancy_sum"),
            F.sum("average_speed").alias("speed_sum"),
        )
    )


def congestion_from_sums(sums: DataFrame) -> DataFrame:
    """congestion_by_zone rows from bucket sums."""
    n = F.col("n")
    return sums.select(
        *ZONE_KEYS,
        (F.col("congested") / n).alias("congestion_rate"),
        (F.col("occupancy_sum") / n).alias("avg_occupancy"),
        (F.col("speed_sum") / n).alias("avg_speed"),
        n.cast("bigint").alias("event_count"),
    ).select(*CONGESTION_BY_ZONE.fieldNames())


def _bucket_start(ts: _dt.datetime, bucket_seconds: int) -> _dt.datetime:
    epoch = _dt.datetime(1970, 1, 1)
    micros = (ts - epoch) // _dt.timedelta(microseconds=1)
    width = bucket_seconds * 1_000_000
    return epoch + _dt.timedelta(microseconds=micros - micros % width)


def cut_bucket(bucketed: DataFrame, settings: KpiSettings) -> DataFrame | None:
    """The bucket that the cutoff falls inside, over its readings from the cutoff on; None if it falls between two."""
    cutoff = settings.cutoff()
    start = None if cutoff is None else _bucket_start(cutoff, settings.bucket_seconds)
    if start == cutoff:
        return None
    end = start + _dt.timedelta(seconds=settings.bucket_seconds)
    inside = (F.col("event_time") >= timestamp_literal(cutoff)) & (F.col("event_time") < timestamp_literal(end))
    return congestion_from_sums(zone_bucket_sums(bucketed.where(inside), settings))


def whole_buckets(sums: DataFrame, settings: KpiSettings) -> DataFrame:
    """congestion_by_zone of every bucket that starts at the cutoff or later."""
    cutoff = settings.cutoff()
    return congestion_from_sums(sums if cutoff is None else sums.where(F.col("event_hour") >= timestamp_literal(cutoff)))


def snapshot(bucketed: DataFrame, sums: DataFrame, settings: KpiSettings) -> DataFrame:
    """congestion_by_zone for one refresh, from the bucket sums and the cutoff's bucket.

    ``bucketed`` holds the valid readings with their ``event_hour``; ``sums``
    is ``zone_bucket_sums`` over (at least) every reading from the cutoff on.
    """
    partial = cut_bucket(bucketed, settings)
    whole = whole_buckets(sums, settings)
    return whole if partial is None else whole.unionByName(partial)


def upsert(history: DataFrame, snapshot: DataFrame, keys: list[str]) -> DataFrame:
    """Merge a snapshot into a history by key: the snapshot's row wins, other keys stay.

    An anti join drops the history rows the snapshot replaces, then the
    snapshot is appended. Keys are never NULL (valid readings have a zone and
    time). A refresh snapshot is small, and adaptive execution turns the join
    into a broadcast of the snapshot's keys once it has measured them; a large
    one stays a shuffle join on the key.
    """
    replaced = snapshot.select(*keys).distinct()
    kept = history.join(replaced, on=keys, how="left_anti")
    return kept.unionByName(snapshot.select(*history.columns))


def upsert_many(history: DataFrame | None, snapshots: list[DataFrame], keys: list[str]) -> DataFrame:
    """Merge snapshots, in order, into a history: per key the latest snapshot's row wins.

    Equal to calling ``upsert`` once per snapshot, in one shuffle: every row is
    tagged with its snapshot's position (the stored history is 0), and each
    key keeps the row with the highest tag. A key holds at most one row per
    snapshot, so no group grows with the data.
    """
    parts = [] if history is None else [history.withColumn("_run", F.lit(0))]
    parts += [snap.withColumn("_run", F.lit(i)) for i, snap in enumerate(snapshots, start=1)]
    tagged = parts[0]
    for part in parts[1:]:
        tagged = tagged.unionByName(part)
    values = [c for c in tagged.columns if c not in keys and c != "_run"]
    latest = tagged.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_run")).alias("_row"))
    return latest.select(*keys, *[F.col("_row").getField(c).alias(c) for c in values])
