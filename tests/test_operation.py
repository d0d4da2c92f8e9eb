"""Refreshes beside a live ingest, the lock between them, and the jobs as submitted."""

import datetime as dt
import os
import time

import pytest

from roadflow.config import KpiSettings, StoragePaths
from roadflow.jobs import ingest as ingest_job
from roadflow.jobs import publish as publish_job
from roadflow.jobs import refresh as refresh_job
from roadflow.plans import operation, tables
from roadflow.plans.lake import refresh_paths
from roadflow.plans.messages import REPORT_FALLBACK_TIME
from roadflow.sources.catalog import new_database
from roadflow.sources.lake import read_kpi_table
from roadflow.sources.lock import RefreshRunningError, one_at_a_time
from roadflow.sources.topic import TopicSource
from roadflow.streaming.ingest import IngestSettings, start_ingest


def test_one_refresh_at_a_time(spark, scratch):
    with one_at_a_time(spark, scratch):
        with pytest.raises(RefreshRunningError):
            with one_at_a_time(spark, scratch):
                pass
        with one_at_a_time(spark, f"{scratch}/other"):
            pass
    with pytest.raises(ValueError), one_at_a_time(spark, scratch):
        raise ValueError
    os.close(os.open(f"{scratch}/_refresh.lock", os.O_CREAT))
    os.utime(f"{scratch}/_refresh.lock", (0, time.time() - 7200))  # left over from a killed run
    with one_at_a_time(spark, scratch):
        pass


def test_a_failed_gate_ends_only_its_own_cycle(spark, odd_dir, scratch):
    """The first refresh looks at a time before any reading, so its tables are empty."""
    messages = tables.traffic_messages(spark, odd_dir).sample(0.1, 1).checkpoint()
    messages.limit(0).write.parquet(f"{scratch}/topic")
    ingest = IngestSettings(f"{scratch}/raw", f"{scratch}/checkpoint", f"{scratch}/bad", "1 second", fallback_time=REPORT_FALLBACK_TIME)
    queries = start_ingest(TopicSource(format="parquet", path=f"{scratch}/topic").read_stream(spark), ingest)
    early = messages.where("timestamp <= '2025-10-21'")
    parts = iter([early, messages.subtract(early)])
    refreshes = [KpiSettings(as_of=as_of) for as_of in ("2100-01-01 00:00:00", "2025-10-25 12:00:00")]
    paths = refresh_paths(spark, StoragePaths(base=f"{scratch}/lake"))
    target = new_database(spark)
    report = operation.operate(spark, queries, ingest, refreshes, paths, target, lambda _: next(parts).write.mode("append").parquet(f"{scratch}/topic"), stop_after=True)
    found = {(r.as_of, r.table): (r.row_count, r.passed) for r in report.collect()}
    assert len(found) == 8
    first, second = dt.datetime(2100, 1, 1), dt.datetime(2025, 10, 25, 12)
    assert found[first, "kpi_traffic_by_zone"] == (0, False) and found[first, "kpi_critical_zones"] == (0, True)
    assert found[second, "kpi_traffic_by_zone"] == (read_kpi_table(spark, paths.analytics, "traffic_by_zone").count(), True)
    assert not any(q.isActive for q in queries)


def test_submitted_jobs_run_one_after_another(spark, odd_dir, scratch):
    tables.traffic_messages(spark, odd_dir).sample(0.1, 1).write.parquet(f"{scratch}/topic")
    on = lambda name: f"file://{scratch}/{name}"
    ingest_job.main(["--topic-export", f"{scratch}/topic", "--available-now", "--raw-path", on("raw"), "--checkpoint-path", on("check"), "--bad-records-path", on("dead")])
    refresh = ["--raw-path", on("raw"), "--processed-path", on("processed"), "--analytics-path", on("kpis"), "--bad-records-path", "", "--lookback-minutes", "0"]
    rows = lambda: read_kpi_table(spark, on("kpis"), "critical_zones").count()
    refresh_job.main([*refresh, "--congestion-threshold", "0"])
    every = rows()
    refresh_job.main([*refresh, "--occupancy-threshold", "101", "--speed-threshold", "-1"])
    assert every > 0 and rows() == 0
    database = new_database(spark).database
    publish_job.main(["--analytics-path", on("kpis"), "--catalog-database", database])
    assert spark.table(f"{database}.kpi_traffic_by_zone").count() == every
    with pytest.raises(FileNotFoundError):
        refresh_job.main(["--raw-path", on("nothing"), "--wait-seconds", "0"])

