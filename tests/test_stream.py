"""The streaming jobs, checked against the same steps run as batch queries."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import functions as F

from compare import rows_of
from roadflow.config import KpiSettings, StoragePaths
from roadflow.operators import kpis
from roadflow.operators.messages import dead_letters, landed_readings
from roadflow.operators.timeline import recent_readings
from roadflow.plans import stream, tables
from roadflow.plans.messages import REPORT_FALLBACK_TIME
from roadflow.sources.catalog import CatalogTarget

FALLBACK = _dt.datetime(1970, 1, 1)


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def batch_landed(spark, folder):
    return landed_readings(tables.traffic_messages(spark, folder), fallback=REPORT_FALLBACK_TIME)


def test_ingest_lands_every_parsable_message_once(spark, odd_dir, scratch):
    storage = StoragePaths(base=scratch)
    landed = stream.ingest_messages(spark, odd_dir, storage=storage)
    dead = stream.read_dead_letters(spark, storage.resolve(storage.raw_bad_records))
    total = tables.traffic_messages(spark, odd_dir).count()
    assert landed.count() + dead.count() == total
    assert same_rows(landed, batch_landed(spark, odd_dir))
    assert same_rows(dead, dead_letters(tables.traffic_messages(spark, odd_dir)))


def test_ingest_reads_a_topic_export_of_several_files(spark, odd_dir, scratch):
    messages = tables.traffic_messages(spark, odd_dir)
    messages.repartition(3).write.parquet(f"{scratch}/{stream.TOPIC_EXPORT}")
    assert same_rows(stream.ingest_messages(spark, scratch), batch_landed(spark, odd_dir))
    assert same_rows(stream.ingest_dead_letters(spark, scratch), dead_letters(messages))


def test_rerun_on_same_checkpoints_adds_nothing(spark, odd_dir, scratch):
    storage = StoragePaths(base=scratch)
    first = stream.ingest_messages(spark, odd_dir, storage=storage).count()
    again = stream.ingest_messages(spark, odd_dir, storage=storage).count()
    assert first == again


def test_raw_layer_partitions_cover_all_landed_rows(spark, odd_dir):
    parts = stream.raw_layer_partitions(spark, odd_dir)
    assert parts.agg(F.sum("row_count")).first()[0] == batch_landed(spark, odd_dir).count()
    assert parts.groupBy("dt", "zone").count().where("count > 1").count() == 0


def test_backfill_lands_each_reading_with_its_second_and_fallback(spark, odd_dir):
    raw = tables.raw_readings(spark, odd_dir)
    back = stream.backfill_raw_layer(spark, odd_dir)
    event_time = F.coalesce(
        F.date_trunc("second", F.col("event_time")), F.lit(FALLBACK).cast("timestamp")
    )
    expected = raw.withColumn("event_time", event_time).withColumn("dt", F.to_date("event_time"))
    assert same_rows(back, expected)


def test_live_traffic_by_zone_equals_batch_kpi_over_landed_readings(spark, odd_dir):
    live = stream.stream_traffic_by_zone(spark, odd_dir)
    settings = KpiSettings(lookback_minutes=0)
    batch = kpis.traffic_by_zone(recent_readings(batch_landed(spark, odd_dir), settings))
    assert live.columns == batch.columns
    assert same_rows(live, batch)


def test_live_critical_zones_equal_batch_kpi_over_landed_readings(spark, odd_dir):
    live = stream.stream_critical_zones(spark, odd_dir)
    settings = KpiSettings(lookback_minutes=0)
    congestion = kpis.congestion_by_zone(recent_readings(batch_landed(spark, odd_dir), settings), settings)
    batch = kpis.critical_zones(congestion)
    assert live.columns == batch.columns
    assert same_rows(live, batch)


def test_refresh_cycle_repeats_its_counts_without_new_messages(spark, odd_dir, scratch):
    storage = StoragePaths(base=scratch)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS cycle_test LOCATION '{scratch}/db'")
    target = CatalogTarget(database="cycle_test", location=f"{scratch}/tables")
    as_of = "2025-10-25 12:30:00"
    first = stream.refresh_cycle(spark, odd_dir, as_of=as_of, storage=storage, target=target).collect()
    again = stream.refresh_cycle(spark, odd_dir, as_of=as_of, storage=storage, target=target).collect()
    assert [r.table for r in first] == [
        "kpi_traffic_by_zone", "kpi_speed_by_road", "kpi_congestion_by_zone", "kpi_critical_zones",
    ]
    assert first == again
    settings = KpiSettings(as_of=as_of, lookback_minutes=60)
    recent = recent_readings(batch_landed(spark, odd_dir), settings)
    assert first[0]["count"] == kpis.traffic_by_zone(recent).count()


def test_live_kpis_merge_many_micro_batches_into_the_batch_result(spark, odd_dir, scratch):
    """Four micro-batches over a shuffled topic: later batches update buckets earlier ones wrote."""
    from roadflow.sources.topic import TopicSource
    from roadflow.streaming.live_kpis import LiveKpiSettings, read_live_kpis, run_live_kpis

    topic_path = f"{scratch}/topic"
    tables.traffic_messages(spark, odd_dir).repartition(4).write.parquet(topic_path)
    source = TopicSource(format="parquet", path=topic_path, options={"maxFilesPerTrigger": "1"})
    kpi = KpiSettings(lookback_minutes=0)
    landed = recent_readings(batch_landed(spark, odd_dir), kpi)
    expected = {
        "traffic_by_zone": kpis.traffic_by_zone(landed),
        "critical_zones": kpis.critical_zones(kpis.congestion_by_zone(landed, kpi)),
    }
    for output, batch in expected.items():
        settings = LiveKpiSettings(
            table_path=f"{scratch}/{output}",
            checkpoint_path=f"{scratch}/{output}_checkpoint",
            output=output,
            kpi=kpi,
            fallback_time=REPORT_FALLBACK_TIME,
            bounded=True,
        )
        run_live_kpis(spark, source.read_stream(spark), settings)
        live = read_live_kpis(spark, settings)
        assert live.columns == batch.columns
        # Means summed across batches in another order differ only in the last bits.
        want = rows_of(tuple(r) for r in batch.collect())
        assert rows_of(tuple(r) for r in live.collect()) == want, output
        # A second run on the same checkpoint finds nothing new and changes nothing.
        run_live_kpis(spark, source.read_stream(spark), settings)
        assert rows_of(tuple(r) for r in read_live_kpis(spark, settings).collect()) == want, output
