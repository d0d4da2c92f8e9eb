"""Every report with a plain-SQL statement of its result matches DuckDB over the same tables.

Runs on the mid-size tables and on the odd copy (NULLs, repeats, dirty keys).
"""

from __future__ import annotations

import pytest

from compare import assert_same, duckdb_over
from roadflow.plans import kpis, readings

CASES = {
    "clean_readings": (readings.clean_readings, readings.CLEAN_READINGS_SQL),
    "rejected_readings": (readings.rejected_readings, readings.REJECTED_READINGS_SQL),
    "rejected_readings_compat": (
        readings.rejected_readings_compat,
        readings.REJECTED_READINGS_COMPAT_SQL,
    ),
    "reject_reasons": (readings.reject_reasons, readings.REJECT_REASONS_SQL),
    "repeated_readings": (readings.repeated_readings, readings.REPEATED_READINGS_SQL),
    "time_buckets": (readings.time_buckets, readings.TIME_BUCKETS_SQL),
    "recent_readings": (readings.recent_readings, readings.RECENT_READINGS_SQL),
    "congestion_flags": (readings.congestion_flags, readings.CONGESTION_FLAGS_SQL),
    "demand_factor": (readings.demand_factor, readings.DEMAND_FACTOR_SQL),
    "road_class_lookup": (readings.road_class_lookup, readings.ROAD_CLASS_LOOKUP_SQL),
    "expected_occupancy": (readings.expected_occupancy, readings.EXPECTED_OCCUPANCY_SQL),
    "expected_speed": (readings.expected_speed, readings.EXPECTED_SPEED_SQL),
    "speed_deviation": (readings.speed_deviation, readings.SPEED_DEVIATION_SQL),
    "speed_occupancy_calibration": (
        readings.speed_occupancy_calibration,
        readings.SPEED_OCCUPANCY_CALIBRATION_SQL,
    ),
    "sensor_enrichment": (readings.sensor_enrichment, readings.SENSOR_ENRICHMENT_SQL),
    "measurement_zone_kpis": (readings.measurement_zone_kpis, readings.MEASUREMENT_ZONE_KPIS_SQL),
    "sensor_health": (readings.sensor_health, readings.SENSOR_HEALTH_SQL),
    "registry_mismatches": (readings.registry_mismatches, readings.REGISTRY_MISMATCHES_SQL),
    "maintenance_effect": (readings.maintenance_effect, readings.MAINTENANCE_EFFECT_SQL),
    "threshold_sensitivity": (kpis.threshold_sensitivity, kpis.THRESHOLD_SENSITIVITY_SQL),
    "zone_hour_deviation": (kpis.zone_hour_deviation, kpis.ZONE_HOUR_DEVIATION_SQL),
    "traffic_by_zone": (kpis.traffic_by_zone, kpis.TRAFFIC_BY_ZONE_SQL),
    "speed_by_road": (kpis.speed_by_road, kpis.SPEED_BY_ROAD_SQL),
    "congestion_by_zone": (kpis.congestion_by_zone, kpis.CONGESTION_BY_ZONE_SQL),
    "critical_zones": (kpis.critical_zones, kpis.CRITICAL_ZONES_SQL),
    "hourly_traffic_by_zone": (kpis.hourly_traffic_by_zone, kpis.HOURLY_TRAFFIC_BY_ZONE_SQL),
    "hourly_speed_by_road": (kpis.hourly_speed_by_road, kpis.HOURLY_SPEED_BY_ROAD_SQL),
    "hourly_congestion_by_zone": (
        kpis.hourly_congestion_by_zone,
        kpis.HOURLY_CONGESTION_BY_ZONE_SQL,
    ),
    "hourly_critical_zones": (kpis.hourly_critical_zones, kpis.HOURLY_CRITICAL_ZONES_SQL),
    "zone_volume_series": (kpis.zone_volume_series, kpis.ZONE_VOLUME_SERIES_SQL),
    "road_speed_series": (kpis.road_speed_series, kpis.ROAD_SPEED_SERIES_SQL),
    "top_congested_zones": (kpis.top_congested_zones, kpis.TOP_CONGESTED_ZONES_SQL),
    "critical_zone_episodes": (kpis.critical_zone_episodes, kpis.CRITICAL_ZONE_EPISODES_SQL),
    "zone_bucket_gaps": (kpis.zone_bucket_gaps, kpis.ZONE_BUCKET_GAPS_SQL),
    "kpi_history_upsert": (kpis.kpi_history_upsert, kpis.KPI_HISTORY_UPSERT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_mid_tables(spark, mid_dir, name):
    report, sql = CASES[name]
    assert_same(report(spark, mid_dir), duckdb_over(mid_dir), sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_tables(spark, odd_dir, name):
    report, sql = CASES[name]
    assert_same(report(spark, odd_dir), duckdb_over(odd_dir), sql)
