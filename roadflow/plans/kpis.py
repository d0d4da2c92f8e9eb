"""KPI reports over the raw readings: zone and road aggregates, dashboards, episodes.

With ``as_of``, a report covers the valid readings of the ``lookback_minutes``
before it and later. Without it, every valid reading counts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.config import BUCKET_SECONDS, HOURLY_BUCKET_SECONDS, LOOKBACK_MINUTES, KpiSettings, settings_at
from roadflow.operators import episodes, history, kpis, patterns, reports
from roadflow.operators.quality import clean_readings
from roadflow.operators.timeline import recent_readings, with_bucket, within_lookback
from roadflow.plans import tables
from roadflow.plans.readings import READINGS_SQL, VALID_SQL, bucket_sql
from roadflow.schemas import CONGESTION_BY_ZONE
from roadflow.session import ensure_checkpoint_dir
from roadflow.sources.dated import DatedTable


def _recent_sql(seconds: int) -> str:
    return f"""
WITH {READINGS_SQL},
recent AS (
  SELECT *, {bucket_sql(seconds)} AS event_hour, CAST({bucket_sql(seconds)} AS DATE) AS bucket_dt
  FROM readings WHERE {VALID_SQL}
)"""


def _traffic_sql(seconds: int) -> str:
    return f"""{_recent_sql(seconds)}
SELECT bucket_dt AS dt, event_hour, zone,
       avg(vehicle_count) AS avg_vehicle_count, sum(vehicle_count)::BIGINT AS total_vehicle_count,
       avg(average_speed) AS avg_speed, avg(occupancy_rate) AS avg_occupancy,
       count(*)::BIGINT AS event_count
FROM recent GROUP BY bucket_dt, event_hour, zone
"""


def _speed_sql(seconds: int) -> str:
    return f"""{_recent_sql(seconds)}
SELECT bucket_dt AS dt, event_hour, road_id, road_type,
       avg(average_speed) AS avg_speed, avg(vehicle_count) AS avg_vehicle_count,
       count(*)::BIGINT AS event_count
FROM recent GROUP BY bucket_dt, event_hour, road_id, road_type
"""


def _congestion_sql(seconds: int, having: str = "") -> str:
    return f"""{_recent_sql(seconds)}
SELECT bucket_dt AS dt, event_hour, zone,
       avg(CASE WHEN occupancy_rate >= 70.0 OR average_speed <= 20.0 THEN 1 ELSE 0 END) AS congestion_rate,
       avg(occupancy_rate) AS avg_occupancy, avg(average_speed) AS avg_speed,
       count(*)::BIGINT AS event_count
FROM recent GROUP BY bucket_dt, event_hour, zone
{having}
"""


_CRITICAL = "HAVING avg(CASE WHEN occupancy_rate >= 70.0 OR average_speed <= 20.0 THEN 1 ELSE 0 END) >= 0.6"

TRAFFIC_BY_ZONE_SQL = _traffic_sql(BUCKET_SECONDS)
SPEED_BY_ROAD_SQL = _speed_sql(BUCKET_SECONDS)
CONGESTION_BY_ZONE_SQL = _congestion_sql(BUCKET_SECONDS)
CRITICAL_ZONES_SQL = _congestion_sql(BUCKET_SECONDS, _CRITICAL)
HOURLY_TRAFFIC_BY_ZONE_SQL = _traffic_sql(HOURLY_BUCKET_SECONDS)
HOURLY_SPEED_BY_ROAD_SQL = _speed_sql(HOURLY_BUCKET_SECONDS)
HOURLY_CONGESTION_BY_ZONE_SQL = _congestion_sql(HOURLY_BUCKET_SECONDS)
HOURLY_CRITICAL_ZONES_SQL = _congestion_sql(HOURLY_BUCKET_SECONDS, _CRITICAL)

ZONE_VOLUME_SERIES_SQL = f"""
SELECT event_hour AS time, avg_vehicle_count, zone AS metric
FROM ({TRAFFIC_BY_ZONE_SQL}) ORDER BY time
"""

ROAD_SPEED_SERIES_SQL = f"""
SELECT event_hour AS time, avg_speed, road_id AS metric
FROM ({SPEED_BY_ROAD_SQL}) ORDER BY time
"""

TOP_CONGESTED_ZONES_SQL = f"""
SELECT zone, event_hour, congestion_rate, avg_speed, avg_occupancy
FROM ({CONGESTION_BY_ZONE_SQL})
ORDER BY event_hour DESC, congestion_rate DESC, zone ASC
LIMIT 20
"""

CRITICAL_ZONE_EPISODES_SQL = f"""
WITH critical AS ({CRITICAL_ZONES_SQL}),
runs AS (
  SELECT zone, event_hour, congestion_rate,
         epoch(event_hour)::BIGINT // 300 - row_number() OVER (PARTITION BY zone ORDER BY event_hour) AS run
  FROM critical
)
SELECT zone, min(event_hour) AS episode_start, max(event_hour) + INTERVAL 300 SECOND AS episode_end,
       count(*)::BIGINT AS bucket_count, max(congestion_rate) AS peak_congestion_rate
FROM runs GROUP BY zone, run
"""

ZONE_BUCKET_GAPS_SQL = f"""{_recent_sql(BUCKET_SECONDS)},
present AS (SELECT DISTINCT zone, event_hour FROM recent),
paired AS (
  SELECT zone, event_hour, lead(event_hour) OVER (PARTITION BY zone ORDER BY event_hour) AS next_hour
  FROM present
)
SELECT zone, event_hour + INTERVAL {BUCKET_SECONDS} SECOND AS gap_start, next_hour AS gap_end,
       ((epoch_us(next_hour) - epoch_us(event_hour)) // {BUCKET_SECONDS * 1_000_000} - 1)::BIGINT AS missing_buckets
FROM paired
WHERE next_hour IS NOT NULL AND next_hour > event_hour + INTERVAL {BUCKET_SECONDS} SECOND
"""

#: First hour forecast unless another is given.
FORECAST_START = "2025-11-02 00:00:00"

#: Thresholds compared with the standard ones, which stand in the middle.
OCCUPANCY_CHOICES = (60.0, 70.0, 80.0)
SPEED_CHOICES = (15.0, 20.0, 25.0)
CONGESTION_CHOICES = (0.5, 0.6, 0.7)

THRESHOLD_SENSITIVITY_SQL = f"""{_recent_sql(BUCKET_SECONDS)},
choices AS (
  SELECT o.v::DOUBLE AS occupancy_threshold, s.v::DOUBLE AS speed_threshold, c.v::DOUBLE AS congestion_threshold
  FROM (SELECT unnest([60.0, 70.0, 80.0]) AS v) o, (SELECT unnest([15.0, 20.0, 25.0]) AS v) s,
       (SELECT unnest([0.5, 0.6, 0.7]) AS v) c
),
critical AS (
  SELECT occupancy_threshold, speed_threshold, congestion_threshold, event_hour, zone FROM recent, choices
  GROUP BY ALL
  HAVING avg(CASE WHEN occupancy_rate >= occupancy_threshold OR average_speed <= speed_threshold THEN 1 ELSE 0 END)
         >= congestion_threshold
)
SELECT occupancy_threshold, speed_threshold, congestion_threshold, count(event_hour)::BIGINT AS critical_buckets,
       count(DISTINCT zone)::BIGINT AS critical_zone_count
FROM choices LEFT JOIN critical USING (occupancy_threshold, speed_threshold, congestion_threshold) GROUP BY ALL
"""

ZONE_HOUR_DEVIATION_SQL = f"""
WITH hourly AS ({HOURLY_TRAFFIC_BY_ZONE_SQL}),
compared AS (
  SELECT a.dt, a.event_hour, a.zone, a.avg_vehicle_count, a.avg_speed, count(b.dt)::BIGINT AS compared_days,
         median(b.avg_vehicle_count) AS usual_vehicle_count, median(b.avg_speed) AS usual_speed
  FROM hourly a LEFT JOIN hourly b ON a.zone = b.zone AND hour(a.event_hour) = hour(b.event_hour) AND a.dt <> b.dt
  GROUP BY ALL
)
SELECT *, avg_vehicle_count / nullif(usual_vehicle_count, 0) AS vehicle_count_ratio,
       avg_speed / nullif(usual_speed, 0) AS speed_ratio
FROM compared
"""

# Each refresh starts with a bucket and covers everything after, so every bucket
# ends up with the row of a refresh that saw all of it.
KPI_HISTORY_UPSERT_SQL = CONGESTION_BY_ZONE_SQL


def _settings(as_of, lookback_minutes: int, bucket_seconds: int = BUCKET_SECONDS, **kw) -> KpiSettings:
    return settings_at(as_of, lookback_minutes, bucket_seconds=bucket_seconds, **kw)


def _recent(spark, folder, settings) -> DataFrame:
    return recent_readings(tables.raw_readings(spark, folder), settings)


def traffic_by_zone(spark: SparkSession, folder: str, as_of=None, lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Vehicle volume, speed and occupancy per zone and five-minute bucket."""
    return kpis.traffic_by_zone(_recent(spark, folder, _settings(as_of, lookback_minutes)))


def speed_by_road(spark: SparkSession, folder: str, as_of=None, lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Mean speed and volume per road and five-minute bucket."""
    return kpis.speed_by_road(_recent(spark, folder, _settings(as_of, lookback_minutes)))


def congestion_by_zone(spark: SparkSession, folder: str, as_of=None, lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Share of congested readings per zone and five-minute bucket."""
    settings = _settings(as_of, lookback_minutes)
    return kpis.congestion_by_zone(_recent(spark, folder, settings), settings)


def critical_zones(spark: SparkSession, folder: str, as_of=None, lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Zone buckets whose congestion rate reaches the critical threshold."""
    settings = _settings(as_of, lookback_minutes)
    return kpis.critical_zones(
        kpis.congestion_by_zone(_recent(spark, folder, settings), settings), settings.congestion_threshold
    )


def hourly_traffic_by_zone(spark: SparkSession, folder: str, as_of=None, lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Traffic by zone per UTC clock hour."""
    settings = _settings(as_of, lookback_minutes, HOURLY_BUCKET_SECONDS)
    return kpis.traffic_by_zone(_recent(spark, folder, settings))


def hourly_speed_by_road(spark: SparkSession, folder: str, as_of=None, lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Speed by road per UTC clock hour."""
    settings = _settings(as_of, lookback_minutes, HOURLY_BUCKET_SECONDS)
    return kpis.speed_by_road(_recent(spark, folder, settings))


def hourly_congestion_by_zone(
    spark: SparkSession, folder: str, as_of=None, lookback_minutes: int = LOOKBACK_MINUTES
) -> DataFrame:
    """Congestion by zone per UTC clock hour."""
    settings = _settings(as_of, lookback_minutes, HOURLY_BUCKET_SECONDS)
    return kpis.congestion_by_zone(_recent(spark, folder, settings), settings)


def hourly_critical_zones(spark: SparkSession, folder: str, as_of=None, lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Critical zones per UTC clock hour."""
    settings = _settings(as_of, lookback_minutes, HOURLY_BUCKET_SECONDS)
    congestion = kpis.congestion_by_zone(_recent(spark, folder, settings), settings)
    return kpis.critical_zones(congestion, settings.congestion_threshold)


def zone_volume_series(spark: SparkSession, folder: str, as_of=None, lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Dashboard series: mean vehicle count per zone over time, oldest first."""
    return reports.zone_volume_series(traffic_by_zone(spark, folder, as_of, lookback_minutes))


def road_speed_series(spark: SparkSession, folder: str, as_of=None, lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Dashboard series: mean speed per road over time, oldest first."""
    return reports.road_speed_series(speed_by_road(spark, folder, as_of, lookback_minutes))


def top_congested_zones(spark: SparkSession, folder: str, as_of=None, lookback_minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Dashboard list: the twenty newest, most congested zone buckets."""
    return reports.top_congested_zones(congestion_by_zone(spark, folder, as_of, lookback_minutes))


def critical_zone_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken runs of critical five-minute buckets per zone, over all valid history."""
    return episodes.critical_zone_episodes(critical_zones(spark, folder))


def zone_bucket_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of five-minute buckets with no valid reading per zone, over all valid history."""
    return episodes.zone_bucket_gaps(_recent(spark, folder, _settings(None, 0)))


def _checkpointed(df: DataFrame) -> DataFrame:
    """``df`` checkpointed to the shared checkpoint folder, its lineage cut."""
    return df.checkpoint(eager=True)


#: Merges between two checkpoints of the history (bounds the lineage a lost task replays).
HISTORY_CHECKPOINT_EVERY = 8


#: Refreshes merged when no times are given.
HISTORY_REFRESHES = 4


def _refresh_times(bucketed: DataFrame, lookback_minutes: int) -> list[_dt.datetime]:
    """Refresh times over all readings: the first looks back to the oldest bucket, each later one half as far from the newest."""
    seconds = F.col("event_hour").cast("long")
    low, high = bucketed.agg(F.min(seconds), F.max(seconds)).first()
    if low is None:
        return []
    buckets = (high - low) // BUCKET_SECONDS
    starts = sorted({low + (buckets - (buckets >> i)) * BUCKET_SECONDS for i in range(HISTORY_REFRESHES)})
    return [_dt.datetime(1970, 1, 1) + _dt.timedelta(seconds=start, minutes=lookback_minutes) for start in starts]


def kpi_history_upsert(
    spark: SparkSession,
    folder: str,
    history_path: str | None = None,
    as_ofs=None,
    lookback_minutes: int = LOOKBACK_MINUTES,
) -> DataFrame:
    """Merge the zone congestion snapshots of several refreshes into the stored history.

    ``as_ofs`` are the refresh times, in increasing order. A key takes the row
    of the last refresh that produced it, and every other stored row stays. A
    refresh sees all readings from its cutoff on, so later refreshes repeat the
    whole buckets of the first: those are merged once, and each refresh adds
    only the bucket that its cutoff falls inside.

    Without ``as_ofs`` the times come from the readings. The first refresh
    covers all of them and is stored, and the whole snapshots of some later ones
    are merged into it; together those are smaller than the first. A run that breaks off
    leaves the history at ``history_path`` as it was.
    """
    ensure_checkpoint_dir(spark)
    bucketed = with_bucket(clean_readings(tables.raw_readings(spark, folder)))
    times = _refresh_times(bucketed, lookback_minutes) if as_ofs is None else as_ofs
    runs = [_settings(as_of, lookback_minutes) for as_of in times]
    stored = DatedTable(spark, history_path, CONGESTION_BY_ZONE) if history_path else None
    merged = stored.read() if stored and stored.exists() else None
    if not runs:
        return merged if merged is not None else spark.createDataFrame([], CONGESTION_BY_ZONE)
    if as_ofs is None:
        first, *later = [history.whole_buckets(history.zone_bucket_sums(within_lookback(bucketed, run.cutoff()), run), run) for run in runs]
        merged = _checkpointed(history.upsert_many(merged, [first], history.ZONE_KEYS))
        snapshots = later
    else:
        sums = history.zone_bucket_sums(within_lookback(bucketed, runs[0].cutoff()), runs[0])
        cut = [bucket for run in runs if (bucket := history.cut_bucket(bucketed, run)) is not None]
        snapshots = [history.whole_buckets(sums, runs[0]), *cut]
    for start in range(0, len(snapshots), HISTORY_CHECKPOINT_EVERY):
        merged = _checkpointed(history.upsert_many(merged, snapshots[start : start + HISTORY_CHECKPOINT_EVERY], history.ZONE_KEYS))
    if stored:
        stored.replace(merged, whole=True)
    return merged


def threshold_sensitivity(
    spark: SparkSession,
    folder: str,
    occupancy_thresholds=OCCUPANCY_CHOICES,
    speed_thresholds=SPEED_CHOICES,
    congestion_thresholds=CONGESTION_CHOICES,
) -> DataFrame:
    """Critical zone buckets under every combination of the three thresholds."""
    recent = _recent(spark, folder, _settings(None, 0))
    return kpis.threshold_sensitivity(recent, occupancy_thresholds, speed_thresholds, congestion_thresholds)


def zone_hour_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly volume and speed of every zone against the same hour on other days."""
    return patterns.zone_hour_deviation(hourly_traffic_by_zone(spark, folder))


def volume_forecast(spark: SparkSession, folder: str, start=FORECAST_START) -> DataFrame:
    """Each zone's expected mean vehicle count for the 24 hours from ``start`` on."""
    return patterns.volume_forecast(hourly_traffic_by_zone(spark, folder), start)
