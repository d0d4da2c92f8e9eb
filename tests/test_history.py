"""Merging KPI snapshots into a history: batched merge equals one upsert per snapshot."""

from __future__ import annotations

import datetime as _dt

from roadflow.config import KpiSettings
from roadflow.operators import history
from roadflow.operators.kpis import congestion_by_zone
from roadflow.operators.quality import clean_readings
from roadflow.operators.timeline import recent_readings, with_bucket
from roadflow.plans import kpis, tables
from roadflow.schemas import CONGESTION_BY_ZONE

KEYS = ["dt", "event_hour", "zone"]


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _rows(spark, items):
    return spark.createDataFrame(
        [
            (_dt.date(2025, 10, 20), _dt.datetime(2025, 10, 20, 8, m), z, rate, 50.0, 30.0, n)
            for m, z, rate, n in items
        ],
        CONGESTION_BY_ZONE,
    )


def test_batched_merge_equals_sequential_upserts(spark):
    stored = _rows(spark, [(0, "a", 0.1, 1), (5, "a", 0.2, 2), (5, "b", 0.3, 3)])
    first = _rows(spark, [(5, "a", 0.9, 9), (10, "a", 0.5, 5)])
    second = _rows(spark, [(10, "a", 0.7, 7), (5, "b", 0.4, 4), (15, "c", 1.0, 1)])
    sequential = history.upsert(history.upsert(stored, first, KEYS), second, KEYS)
    batched = history.upsert_many(stored, [first, second], KEYS)
    assert batched.columns == stored.columns
    assert same_rows(batched, sequential)
    assert batched.count() == 5


def test_snapshot_from_sums_equals_congestion_by_zone_at_any_cutoff(spark, odd_dir):
    raw = tables.raw_readings(spark, odd_dir)
    bucketed = with_bucket(clean_readings(raw))
    for as_of in ("2025-10-25 12:30:00", "2025-10-25 12:32:17", "2025-10-30 00:00:00"):
        settings = KpiSettings(as_of=as_of, lookback_minutes=90)
        sums = history.zone_bucket_sums(bucketed, settings)
        got = history.snapshot(bucketed, sums, settings)
        want = congestion_by_zone(recent_readings(raw, settings), settings)
        assert got.count() == want.count()
        joined = got.alias("g").join(want.alias("w"), KEYS)
        assert joined.count() == want.count()
        off = joined.where(
            "abs(g.congestion_rate - w.congestion_rate) > 1e-9 OR abs(g.avg_speed - w.avg_speed) > 1e-9"
            " OR abs(g.avg_occupancy - w.avg_occupancy) > 1e-9 OR g.event_count != w.event_count"
        )
        assert off.count() == 0


def test_history_keeps_what_earlier_runs_stored(spark, small_dir, scratch):
    path = f"{scratch}/history"
    first = kpis.kpi_history_upsert(spark, small_dir, path, ["2025-11-01 12:02:00"])
    stored = first.count()
    early = first.where("event_hour < '2025-11-01 13:00:00'").count()
    assert early
    second = kpis.kpi_history_upsert(spark, small_dir, path, ["2025-11-02 12:02:00"])
    assert second.where("event_hour < '2025-11-01 13:00:00'").count() == early
    assert second.count() == stored
    again = kpis.kpi_history_upsert(spark, small_dir, path, ["2025-11-02 12:02:00"])
    assert same_rows(second.drop("congestion_rate", "avg_occupancy", "avg_speed"), again.drop("congestion_rate", "avg_occupancy", "avg_speed"))


def test_history_of_several_refreshes_equals_one_merge_per_refresh(spark, small_dir):
    runs = ["2025-10-25 12:32:17", "2025-10-25 12:34:00", "2025-10-30 08:00:00", "2025-10-30 09:01:30"]
    bucketed = with_bucket(clean_readings(tables.raw_readings(spark, small_dir)))
    want = None
    for as_of in runs:
        settings = KpiSettings(as_of=as_of, lookback_minutes=60)
        one = history.snapshot(bucketed, history.zone_bucket_sums(bucketed, settings), settings)
        want = one if want is None else history.upsert(want, one, KEYS)
    got = kpis.kpi_history_upsert(spark, small_dir, as_ofs=runs)
    assert same_rows(got.select(*KEYS, "event_count"), want.select(*KEYS, "event_count"))


def test_history_without_times_merges_later_refreshes_into_the_first(spark, small_dir, monkeypatch):
    merges = []

    def counted(stored, snapshots, keys, merge=history.upsert_many):
        merges.append((0 if stored is None else stored.count(), [snapshot.count() for snapshot in snapshots]))
        return merge(stored, snapshots, keys)

    monkeypatch.setattr(history, "upsert_many", counted)
    got = kpis.kpi_history_upsert(spark, small_dir)
    assert same_rows(got.select(*KEYS, "event_count"), kpis.congestion_by_zone(spark, small_dir).select(*KEYS, "event_count"))
    stored, later = merges[-1]
    assert stored == got.count() and later and all(0 < rows < stored for rows in later)
