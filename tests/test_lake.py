"""The lake jobs: raw layer round trip, processed and reject layers, KPI refresh, publish, gate."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roadflow.config import KpiSettings, StoragePaths
from roadflow.operators.quality import clean_readings, rejected_readings
from roadflow.operators.reports import KpiGateError
from roadflow.plans import lake, tables
from roadflow.plans.publish import check_published, publish_kpis
from roadflow.sources.catalog import CatalogTarget


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_raw_layer_round_trip_keeps_every_row_and_zone_string(spark, odd_dir, scratch):
    raw = tables.raw_readings(spark, odd_dir)
    back = lake.raw_layer_scan(spark, odd_dir, path=os.path.join(scratch, "raw"))
    assert back.columns == raw.columns
    assert dict(back.dtypes)["zone"] == "string"
    expected = raw.withColumn(
        "zone", F.when(F.col("zone") == "", F.lit(None)).otherwise(F.col("zone"))
    )
    assert same_rows(back, expected)


def test_empty_raw_layer_reads_as_typed_empty_table(spark, scratch):
    from roadflow.schemas import RAW_READING
    from roadflow.sources.lake import read_raw_layer, write_raw_layer

    path = os.path.join(scratch, "empty")
    write_raw_layer(spark.createDataFrame([], RAW_READING), path, mode="overwrite")
    back = read_raw_layer(spark, path)
    assert back.count() == 0 and back.schema == RAW_READING
    with pytest.raises(Exception):
        read_raw_layer(spark, os.path.join(scratch, "missing")).count()


def test_processed_layer_holds_whole_dates_and_reruns_idempotently(spark, mid_dir, scratch):
    path = os.path.join(scratch, "processed")
    as_of = "2025-10-25 12:30:00"
    first = lake.processed_layer(spark, mid_dir, as_of=as_of, path=path).collect()
    again = lake.processed_layer(spark, mid_dir, as_of=as_of, path=path)
    assert again.count() == len(first)
    clean = clean_readings(tables.raw_readings(spark, mid_dir))
    expected = clean.where(F.col("dt") >= F.lit("2025-10-25").cast("date"))
    assert same_rows(again.drop("event_hour"), expected)
    assert again.where(F.col("event_hour") > F.col("event_time")).count() == 0


def test_reject_layer_equals_rejected_readings_and_replaces_earlier_runs(spark, odd_dir, scratch):
    path = os.path.join(scratch, "rejects")
    lake.reject_layer(spark, odd_dir, path=path).count()
    back = lake.reject_layer(spark, odd_dir, path=path)
    expected = rejected_readings(tables.raw_readings(spark, odd_dir))
    assert same_rows(back, expected)


def test_empty_critical_zones_read_as_typed_empty_table(spark, odd_dir, scratch):
    far_future = "2100-01-01 00:00:00"
    out = lake.empty_safe_kpi_read(
        spark, odd_dir, as_of=far_future, lookback_minutes=60, analytics_path=scratch
    )
    assert out.count() == 0
    assert out.columns == [
        "dt", "event_hour", "zone", "congestion_rate", "avg_occupancy", "avg_speed", "event_count",
    ]


def test_kpi_refresh_laws(spark, mid_dir, scratch):
    storage = StoragePaths(base=scratch)
    as_of = "2025-10-25 12:30:00"
    first = {r.output: r for r in lake.kpi_refresh(spark, mid_dir, as_of=as_of, storage=storage).collect()}
    assert list(first) == [
        "rejects", "processed", "traffic_by_zone", "speed_by_road", "congestion_by_zone", "critical_zones",
    ]
    counts = {first[n].reading_count for n in ("traffic_by_zone", "speed_by_road", "congestion_by_zone")}
    assert len(counts) == 1 and counts.pop() > 0
    analytics = storage.resolve(storage.analytics)
    from roadflow.sources.lake import read_kpi_table

    critical = read_kpi_table(spark, analytics, "critical_zones")
    congestion = read_kpi_table(spark, analytics, "congestion_by_zone")
    assert critical.exceptAll(congestion).count() == 0
    second = {r.output: r for r in lake.kpi_refresh(spark, mid_dir, as_of=as_of, storage=storage).collect()}
    assert second == first
    # The counts the writes observed equal what storage holds afterwards.
    from roadflow.plans.refresh import read_rejects
    from roadflow.sources.lake import read_processed_layer

    stored_rejects = read_rejects(spark, storage.resolve(storage.bad_records)).count()
    cutoff_day = KpiSettings(as_of=as_of, lookback_minutes=60).cutoff().date()
    stored_processed = (
        read_processed_layer(spark, storage.resolve(storage.processed))
        .where(F.col("dt") >= F.lit(cutoff_day))
        .count()
    )
    assert (first["rejects"].row_count, first["processed"].row_count) == (stored_rejects, stored_processed)
    assert stored_rejects > 0 and stored_processed > 0


def test_partitioned_write_reports_rows_written(spark, scratch):
    from roadflow.schemas import RAW_READING
    from roadflow.sources.lake import write_partitioned

    empty = spark.createDataFrame([], RAW_READING)
    assert write_partitioned(empty, os.path.join(scratch, "empty"), ["dt", "zone"]) == 0
    rows = spark.range(25).selectExpr("id", "cast(id % 3 as string) as zone")
    assert write_partitioned(rows, os.path.join(scratch, "some"), ["zone"]) == 25


def test_publish_overwrite_keeps_counts_and_append_adds_them(spark, mid_dir, scratch):
    storage = StoragePaths(base=scratch)
    lake.kpi_refresh(spark, mid_dir, as_of="2025-10-25 12:30:00", storage=storage)
    analytics = storage.resolve(storage.analytics)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS publish_test LOCATION '{scratch}/db'")
    target = CatalogTarget(database="publish_test", location=f"{scratch}/tables")
    once = {r.table: r.row_count for r in publish_kpis(spark, analytics, target).collect()}
    twice = {r.table: r.row_count for r in publish_kpis(spark, analytics, target).collect()}
    assert once == twice and once["kpi_traffic_by_zone"] > 0
    appended = {r.table: r.row_count for r in publish_kpis(spark, analytics, target, mode="append").collect()}
    assert appended == {t: 2 * n for t, n in once.items()}
    assert dict(spark.table("publish_test.kpi_traffic_by_zone").dtypes)["total_vehicle_count"] == "bigint"
    gate = {r.table: r.passed for r in check_published(spark, target).collect()}
    assert all(gate.values())


def test_gate_fails_on_an_empty_required_table(spark, odd_dir, scratch):
    storage = StoragePaths(base=scratch)
    lake.kpi_refresh(spark, odd_dir, as_of="2100-01-01 00:00:00", storage=storage)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS gate_test LOCATION '{scratch}/db'")
    target = CatalogTarget(database="gate_test", location=f"{scratch}/tables")
    publish_kpis(spark, storage.resolve(storage.analytics), target)
    with pytest.raises(KpiGateError) as err:
        check_published(spark, target)
    assert "kpi_traffic_by_zone" in str(err.value)
    assert {r["table"]: r["passed"] for r in err.value.rows}["kpi_critical_zones"] is True


def test_settings_require_as_of_with_lookback():
    with pytest.raises(ValueError):
        KpiSettings(as_of=None, lookback_minutes=60)


def test_validity_rules_reach_the_parquet_reader(spark, odd_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = clean_readings(tables.raw_readings(spark, odd_dir))._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan.split("PushedFilters: ", 1)[1].split("]", 1)[0]
    assert "GreaterThanOrEqual(vehicle_count,0)" in pushed and "LessThanOrEqual(occupancy_rate," in pushed
