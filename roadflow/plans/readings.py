"""Reports over individual readings: validation, time placement, enrichment, models.

Each report reads whole input tables from ``folder``. The ``*_SQL`` constants
state the same results in plain SQL over tables registered under their names
(as DuckDB runs it), and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.config import BUCKET_SECONDS, HOURLY_BUCKET_SECONDS, LOOKBACK_MINUTES, KpiSettings, settings_at
from roadflow.functions.time import demand_factor as demand_factor_column
from roadflow.operators import enrich, models, patterns, quality, registry, stats, timeline
from roadflow.operators.kpis import congestion_by_zone, congestion_flags as flag_readings
from roadflow.plans import tables

# Readings with event times as UTC wall-clock timestamps and their UTC date.
READINGS_SQL = """
readings AS (
  SELECT sensor_id, road_id, road_type, zone, vehicle_count, average_speed, occupancy_rate,
         timezone('UTC', event_time) AS event_time,
         CAST(timezone('UTC', event_time) AS DATE) AS dt
  FROM raw_readings
)"""

# The same with the date as stored, which may be missing or differ from the event time's.
STORED_READINGS_SQL = """
readings AS (
  SELECT sensor_id, road_id, road_type, zone, vehicle_count, average_speed, occupancy_rate,
         timezone('UTC', event_time) AS event_time, dt
  FROM raw_readings
)"""

# The validity rule: every condition is false, never unknown, for a NULL or NaN metric.
VALID_SQL = """(
  event_time IS NOT NULL AND sensor_id IS NOT NULL AND road_id IS NOT NULL AND zone IS NOT NULL
  AND coalesce(vehicle_count >= 0, false)
  AND coalesce(average_speed >= 0 AND isfinite(average_speed), false)
  AND coalesce(occupancy_rate >= 0 AND occupancy_rate <= 100, false)
)"""

READING_COLUMNS_SQL = (
    "sensor_id, road_id, road_type, zone, vehicle_count, average_speed, occupancy_rate, event_time, dt"
)


def bucket_sql(seconds: int) -> str:
    """SQL for the start of the epoch bucket of ``seconds`` holding event_time."""
    width = seconds * 1_000_000
    return f"make_timestamp((epoch_us(event_time) // {width}) * {width})"


CLEAN_READINGS_SQL = f"""
WITH {READINGS_SQL}
SELECT {READING_COLUMNS_SQL} FROM readings WHERE {VALID_SQL}
"""

REJECTED_READINGS_SQL = f"""
WITH {READINGS_SQL}
SELECT {READING_COLUMNS_SQL} FROM readings WHERE NOT {VALID_SQL}
"""

REJECTED_READINGS_COMPAT_SQL = f"""
WITH {STORED_READINGS_SQL}
SELECT {READING_COLUMNS_SQL} FROM readings
WHERE NOT (event_time IS NOT NULL AND sensor_id IS NOT NULL AND road_id IS NOT NULL
           AND zone IS NOT NULL AND vehicle_count >= 0 AND average_speed >= 0
           AND occupancy_rate >= 0 AND occupancy_rate <= 100)
"""

REJECT_REASONS_SQL = f"""
WITH {READINGS_SQL}
SELECT 'event_time' AS rule, count(*) FILTER (WHERE event_time IS NULL)::BIGINT AS failed_rows FROM readings
UNION ALL SELECT 'sensor_id', count(*) FILTER (WHERE sensor_id IS NULL)::BIGINT FROM readings
UNION ALL SELECT 'road_id', count(*) FILTER (WHERE road_id IS NULL)::BIGINT FROM readings
UNION ALL SELECT 'zone', count(*) FILTER (WHERE zone IS NULL)::BIGINT FROM readings
UNION ALL SELECT 'vehicle_count', count(*) FILTER (WHERE NOT coalesce(vehicle_count >= 0, false))::BIGINT FROM readings
UNION ALL SELECT 'average_speed', count(*) FILTER (
    WHERE NOT coalesce(average_speed >= 0 AND isfinite(average_speed), false))::BIGINT FROM readings
UNION ALL SELECT 'occupancy_rate', count(*) FILTER (
    WHERE NOT coalesce(occupancy_rate >= 0 AND occupancy_rate <= 100, false))::BIGINT FROM readings
"""

TIME_BUCKETS_SQL = f"""
WITH {READINGS_SQL}
SELECT event_time, dt, {bucket_sql(BUCKET_SECONDS)} AS event_hour FROM readings
"""

RECENT_READINGS_SQL = f"""
WITH {READINGS_SQL}
SELECT {READING_COLUMNS_SQL}, {bucket_sql(BUCKET_SECONDS)} AS event_hour
FROM readings WHERE {VALID_SQL}
"""

CONGESTION_FLAGS_SQL = f"""
WITH {READINGS_SQL}
SELECT {READING_COLUMNS_SQL},
       CASE WHEN occupancy_rate >= 70.0 OR average_speed <= 20.0 THEN 1 ELSE 0 END AS is_congested
FROM readings WHERE {VALID_SQL}
"""

REPEATED_READINGS_SQL = f"""
WITH {STORED_READINGS_SQL}
SELECT {READING_COLUMNS_SQL}, count(*)::BIGINT AS copies
FROM readings GROUP BY ALL HAVING count(*) > 1
"""

DEMAND_FACTOR_SQL = f"""
WITH {READINGS_SQL}
SELECT event_time,
       CASE WHEN event_time IS NULL THEN NULL
            WHEN hour(event_time) IN (7, 8, 17, 18) THEN 1.4
            WHEN hour(event_time) BETWEEN 9 AND 15 THEN 1.1
            ELSE 0.7 END::DOUBLE AS demand_factor
FROM readings
"""

ROAD_CLASS_LOOKUP_SQL = f"""
WITH {STORED_READINGS_SQL}
SELECT r.sensor_id, r.road_id, r.road_type, r.zone, r.vehicle_count, r.average_speed,
       r.occupancy_rate, r.event_time, r.dt, c.speed_limit, c.capacity
FROM readings r LEFT JOIN road_classes c ON r.road_type = c.road_type
"""

# Expected occupancy and speed of the traffic model, per reading.
_EXPECTED_SQL = f"""
WITH {STORED_READINGS_SQL},
looked_up AS (
  SELECT r.*, c.speed_limit, c.capacity,
         CASE WHEN r.vehicle_count IS NULL OR c.capacity IS NULL OR c.capacity = 0 THEN NULL
              ELSE least(100.0, greatest(0.0, r.vehicle_count::DOUBLE / c.capacity::DOUBLE * 100.0))
         END AS expected_occupancy
  FROM readings r LEFT JOIN road_classes c ON r.road_type = c.road_type
),
modelled AS (
  SELECT *,
         CASE WHEN speed_limit IS NULL OR expected_occupancy IS NULL THEN NULL
              ELSE least(speed_limit, greatest(5.0, speed_limit * (1.0 - expected_occupancy / 140.0)))
         END AS expected_speed
  FROM looked_up
)"""

EXPECTED_OCCUPANCY_SQL = f"""
{_EXPECTED_SQL}
SELECT {READING_COLUMNS_SQL}, capacity, expected_occupancy FROM modelled
"""

EXPECTED_SPEED_SQL = f"""
{_EXPECTED_SQL}
SELECT {READING_COLUMNS_SQL}, speed_limit, expected_occupancy, expected_speed FROM modelled
"""

SPEED_DEVIATION_SQL = f"""
{_EXPECTED_SQL}
SELECT CAST({bucket_sql(HOURLY_BUCKET_SECONDS)} AS DATE) AS dt,
       {bucket_sql(HOURLY_BUCKET_SECONDS)} AS event_hour, road_id, road_type,
       avg(average_speed) AS avg_speed, avg(expected_speed) AS avg_expected_speed,
       avg(expected_speed) - avg(average_speed) AS speed_gap, count(*)::BIGINT AS event_count
FROM modelled WHERE {VALID_SQL} AND expected_speed IS NOT NULL
GROUP BY ALL
"""

SPEED_OCCUPANCY_CALIBRATION_SQL = f"""
WITH {READINGS_SQL}
SELECT c.road_type,
       CASE WHEN sum((occupancy_rate / 100.0) * (occupancy_rate / 100.0)) = 0 THEN NULL
            ELSE sum((occupancy_rate / 100.0) * (1.0 - average_speed / c.speed_limit))
                 / sum((occupancy_rate / 100.0) * (occupancy_rate / 100.0)) END AS slope,
       count(*)::BIGINT AS readings
FROM readings r JOIN road_classes c ON r.road_type = c.road_type
WHERE {VALID_SQL} AND c.speed_limit IS NOT NULL
GROUP BY c.road_type
"""

# Measurements from id-only sensors, with road, type and zone from the registries.
ENRICHED_SQL = """
enriched AS (
  SELECT m.sensor_id, s.road_id, r.road_type, r.zone, m.vehicle_count, m.average_speed,
         m.occupancy_rate, timezone('UTC', m.event_time) AS event_time,
         CAST(timezone('UTC', m.event_time) AS DATE) AS dt
  FROM sensor_measurements m
  LEFT JOIN sensors s ON m.sensor_id = s.sensor_id
  LEFT JOIN roads r ON s.road_id = r.road_id
)"""

SENSOR_ENRICHMENT_SQL = f"""
WITH {ENRICHED_SQL}
SELECT {READING_COLUMNS_SQL} FROM enriched
"""

MEASUREMENT_ZONE_KPIS_SQL = f"""
WITH {ENRICHED_SQL}
SELECT CAST({bucket_sql(BUCKET_SECONDS)} AS DATE) AS dt, {bucket_sql(BUCKET_SECONDS)} AS event_hour, zone,
       avg(CASE WHEN occupancy_rate >= 70.0 OR average_speed <= 20.0 THEN 1 ELSE 0 END) AS congestion_rate,
       avg(occupancy_rate) AS avg_occupancy, avg(average_speed) AS avg_speed,
       count(*)::BIGINT AS event_count
FROM enriched WHERE {VALID_SQL}
GROUP BY ALL
"""

# Both reading feeds, each reading's time and metrics checked, summed per sensor
# and matched with the registry.
SENSOR_HEALTH_SQL = """
WITH feed AS (
  SELECT sensor_id, timezone('UTC', event_time) AS event_time, vehicle_count, average_speed,
         occupancy_rate FROM raw_readings
  UNION ALL
  SELECT sensor_id, timezone('UTC', event_time), vehicle_count, average_speed, occupancy_rate
  FROM sensor_measurements
),
checked AS (
  SELECT sensor_id, event_time,
         (event_time IS NOT NULL AND coalesce(vehicle_count >= 0, false)
          AND coalesce(average_speed >= 0 AND isfinite(average_speed), false)
          AND coalesce(occupancy_rate >= 0 AND occupancy_rate <= 100, false)) AS ok
  FROM feed
),
activity AS (
  SELECT sensor_id, count(*)::BIGINT AS readings,
         count(*) FILTER (WHERE ok)::BIGINT AS valid_readings,
         max(event_time) FILTER (WHERE ok) AS last_valid_time
  FROM checked GROUP BY sensor_id
),
registry AS (SELECT sensor_id, status, true AS registered FROM sensors)
SELECT coalesce(r.sensor_id, a.sensor_id) AS sensor_id, r.status,
       coalesce(r.registered, false) AS registered,
       coalesce(a.readings, 0)::BIGINT AS readings,
       coalesce(a.valid_readings, 0)::BIGINT AS valid_readings,
       a.last_valid_time,
       coalesce(r.registered, false) AND coalesce(r.status = 'active', false)
         AND coalesce(a.valid_readings, 0) = 0 AS silent,
       coalesce(r.status IN ('maintenance', 'retired'), false)
         AND coalesce(a.valid_readings, 0) > 0 AS off_duty_reports
FROM registry r FULL JOIN activity a ON r.sensor_id = a.sensor_id
"""

REGISTRY_MISMATCHES_SQL = f"""
WITH {READINGS_SQL},
registered AS (
  SELECT r.*, s.road_id AS own_road, o.road_id IS NOT NULL AS road_known, o.road_type AS own_type, o.zone AS own_zone
  FROM readings r JOIN sensors s USING (sensor_id) LEFT JOIN roads o ON o.road_id = s.road_id
),
compared AS (
  SELECT sensor_id, event_time, 'road_id' AS field, road_id AS reported, own_road AS registered FROM registered
  UNION ALL SELECT sensor_id, event_time, 'road_type', road_type, own_type FROM registered WHERE road_known
  UNION ALL SELECT sensor_id, event_time, 'zone', zone, own_zone FROM registered WHERE road_known
)
SELECT sensor_id, field, reported, registered, count(*)::BIGINT AS reading_count,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM compared WHERE reported IS DISTINCT FROM registered GROUP BY ALL
"""

SENSOR_DISAGREEMENT_SQL = f"""
WITH {READINGS_SQL},
means AS (
  SELECT road_id, sensor_id, date_trunc('hour', event_time) AS hour, avg(average_speed) AS speed, avg(occupancy_rate) AS occupancy
  FROM readings WHERE {VALID_SQL} GROUP BY ALL
),
gaps AS (
  SELECT a.road_id, a.sensor_id, a.hour, any_value(a.speed) - avg(b.speed) AS speed, any_value(a.occupancy) - avg(b.occupancy) AS occupancy
  FROM means a JOIN means b ON a.road_id = b.road_id AND a.hour = b.hour AND a.sensor_id <> b.sensor_id
  GROUP BY ALL
)
SELECT road_id, sensor_id, count(*) AS compared_hours, median(speed) AS speed_gap, median(occupancy) AS occupancy_gap
FROM gaps GROUP BY ALL
"""

MAINTENANCE_EFFECT_SQL = f"""
WITH {READINGS_SQL},
periods AS (
  SELECT sensor_id, timezone('UTC', valid_from) AS valid_from, timezone('UTC', valid_to) AS valid_to
  FROM sensor_status_history WHERE status = 'maintenance' AND valid_to > valid_from
),
checked AS (SELECT sensor_id, event_time, ({VALID_SQL}) AS ok FROM readings),
met AS (
  SELECT p.*, c.ok, c.event_time < p.valid_from AND c.event_time >= p.valid_from - INTERVAL 72 HOUR AS before,
         c.event_time >= p.valid_to AND c.event_time < p.valid_to + INTERVAL 72 HOUR AS after
  FROM periods p LEFT JOIN checked c USING (sensor_id)
)
SELECT sensor_id, valid_from, valid_to,
       count(*) FILTER (WHERE before)::BIGINT AS readings_before,
       avg(CASE WHEN ok THEN 0 ELSE 1 END) FILTER (WHERE before) AS invalid_share_before,
       count(*) FILTER (WHERE after)::BIGINT AS readings_after,
       avg(CASE WHEN ok THEN 0 ELSE 1 END) FILTER (WHERE after) AS invalid_share_after
FROM met GROUP BY sensor_id, valid_from, valid_to
"""


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings that pass every validity rule, unchanged."""
    return quality.clean_readings(tables.raw_readings(spark, folder))


def rejected_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings that break a validity rule, over all history."""
    return quality.rejected_readings(tables.raw_readings(spark, folder))


def rejected_readings_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Rejects under the original three-valued rule, for comparison with older outputs."""
    return quality.rejected_readings_compat(tables.raw_readings(spark, folder))


def reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Readings breaking each validity rule, one row per rule."""
    return quality.reject_reasons(tables.raw_readings(spark, folder))


def repeated_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings stored more than once, with their number of copies."""
    return quality.repeated_readings(tables.raw_readings(spark, folder))


def time_buckets(spark: SparkSession, folder: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Every reading's UTC date and bucket start."""
    return timeline.time_buckets(tables.raw_readings(spark, folder), bucket_seconds)


def recent_readings(
    spark: SparkSession, folder: str, as_of=None, lookback_minutes: int = LOOKBACK_MINUTES
) -> DataFrame:
    """Valid readings inside the lookback before ``as_of``, with their bucket.

    With the lookback off (the default here) every valid reading is kept.
    """
    settings = settings_at(as_of, lookback_minutes)
    return timeline.recent_readings(tables.raw_readings(spark, folder), settings)


def congestion_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings marked congested (1) or not (0) by the default thresholds."""
    return flag_readings(quality.clean_readings(tables.raw_readings(spark, folder)))


def demand_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's time-of-day demand factor."""
    return tables.raw_readings(spark, folder).select(
        "event_time", demand_factor_column("event_time").alias("demand_factor")
    )


def road_class_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with their class's speed limit and capacity."""
    return enrich.road_class_lookup(tables.raw_readings(spark, folder), tables.road_classes(spark, folder))


def expected_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with capacity and expected occupancy."""
    return enrich.with_expected_occupancy(
        tables.raw_readings(spark, folder), tables.road_classes(spark, folder)
    )


def expected_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with speed limit, expected occupancy and expected speed."""
    return enrich.with_expected_speed(tables.raw_readings(spark, folder), tables.road_classes(spark, folder))


def speed_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Observed against expected speed per road and hour."""
    return models.speed_deviation(tables.raw_readings(spark, folder), tables.road_classes(spark, folder))


def speed_occupancy_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted slope of speed loss against occupancy per road class."""
    return models.speed_occupancy_calibration(
        tables.raw_readings(spark, folder), tables.road_classes(spark, folder)
    )


def approx_active_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sensors and exact readings per zone and hour."""
    return stats.approx_active_sensors(tables.raw_readings(spark, folder))


def speed_quantiles_by_road(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 85th-percentile speed per road and day."""
    return stats.speed_quantiles_by_road(tables.raw_readings(spark, folder))


def sensor_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of id-only sensors with road, road type and zone."""
    return enrich.sensor_enrichment(
        tables.sensor_measurements(spark, folder), tables.sensors(spark, folder), tables.roads(spark, folder)
    )


def measurement_zone_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Congestion by zone for the id-only sensor feed, over all valid history."""
    enriched = sensor_enrichment(spark, folder)
    settings = KpiSettings(lookback_minutes=0)
    return congestion_by_zone(timeline.recent_readings(enriched, settings), settings)



def sensor_health(spark: SparkSession, folder: str) -> DataFrame:
    """Each registered or reporting sensor: readings from both feeds against its status."""
    return quality.sensor_health(
        [tables.raw_readings(spark, folder), tables.sensor_measurements(spark, folder)],
        tables.sensors(spark, folder),
    )


def registry_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors whose readings name another road, road type or zone than the registries."""
    return registry.registry_mismatches(tables.raw_readings(spark, folder), tables.sensors(spark, folder), tables.roads(spark, folder))


def maintenance_effect(spark: SparkSession, folder: str, days: int = 3) -> DataFrame:
    """Share of invalid readings in the days before and after every finished maintenance period."""
    return registry.maintenance_effect(tables.raw_readings(spark, folder), tables.sensor_status_history(spark, folder), days)


def sensor_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors that lastingly read faster or busier than the others on their road."""
    return patterns.sensor_disagreement(clean_readings(spark, folder))
