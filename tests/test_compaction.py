"""Compaction keeps every reading, beside a running ingest and after an interrupted run."""

import math

from pyspark.sql import functions as F

from roadflow.operators.messages import landed_readings
from roadflow.plans import tables
from roadflow.plans.messages import REPORT_FALLBACK_TIME
from roadflow.schemas import RAW_COLUMNS
from roadflow.sources.compaction import compact_raw_layer
from roadflow.sources.lake import read_raw_layer
from roadflow.sources.topic import TopicSource
from roadflow.streaming.ingest import IngestSettings, run_ingest


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_few_files_hold_every_reading(spark, odd_dir, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # or one task writes all of a small partition
    path = f"{scratch}/raw"
    tables.raw_readings(spark, odd_dir).select(*RAW_COLUMNS).repartition(4).write.partitionBy("dt", "zone").parquet(path)
    before = read_raw_layer(spark, path).checkpoint()
    found = compact_raw_layer(spark, path, rows_per_file=100).collect()
    assert same_rows(read_raw_layer(spark, path), before)
    assert sum(r.row_count for r in found) == before.count() and len(found) == before.select("dt", "zone").distinct().count()
    assert all(1 <= r.file_count <= math.ceil(r.row_count / 100) for r in found) and max(r.file_count for r in found) > 1
    # What a run leaves that was interrupted before its list was complete.
    before.limit(50).write.partitionBy("dt", "zone").parquet(f"{path}_compacted/run=000000777")
    assert sorted(map(str, compact_raw_layer(spark, path, rows_per_file=100).collect())) == sorted(map(str, found))
    assert same_rows(read_raw_layer(spark, path), before)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_large_layers_are_compacted_by_many_tasks(spark, odd_dir, scratch):
    path = f"{scratch}/raw"
    readings = tables.raw_readings(spark, odd_dir).select(*RAW_COLUMNS)
    readings.write.partitionBy("dt", "zone").parquet(path)
    total = readings.count()
    assert all(r.file_count == 1 for r in compact_raw_layer(spark, path, rows_per_task=total // 40).collect())
    stored = spark.read.parquet(f"{path}_compacted/run=000000000")
    by_task = stored.groupBy(F.regexp_extract(F.input_file_name(), "part-([0-9]+)", 1)).count().collect()
    largest = stored.groupBy("dt", "zone").count().agg(F.max("count")).first()[0]
    assert sum(r["count"] for r in by_task) == total and max(r["count"] for r in by_task) <= largest + total // 10


def test_ingest_goes_on_beside_compacted_readings(spark, odd_dir, scratch):
    messages = tables.traffic_messages(spark, odd_dir).sample(0.1, 1).repartition(2, "offset").checkpoint()
    source = TopicSource(format="parquet", path=f"{scratch}/topic", options={"maxFilesPerTrigger": "1"})
    settings = IngestSettings(raw_path=f"{scratch}/raw", checkpoint_path=f"{scratch}/checkpoint", bounded=True, fallback_time=REPORT_FALLBACK_TIME)
    for turn in range(3):
        part = messages.where(f"offset % 3 = {turn}")
        part.write.mode("append").parquet(f"{scratch}/topic")
        run_ingest(spark, source, settings)
        landed = landed_readings(messages.where(f"offset % 3 <= {turn}"), fallback=REPORT_FALLBACK_TIME)
        assert same_rows(read_raw_layer(spark, settings.raw_path), landed)
        if turn < 2:
            assert {r.file_count for r in compact_raw_layer(spark, settings.raw_path).collect()} == {1}
            assert same_rows(read_raw_layer(spark, settings.raw_path), landed)
