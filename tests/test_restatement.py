"""Late readings correct the stored KPIs once, and leave all other buckets alone."""

from compare import rows_of

from roadflow.config import KpiSettings
from roadflow.operators import messages as topic
from roadflow.operators.kpis import congestion_by_zone
from roadflow.operators.timeline import with_bucket
from roadflow.plans import messages, tables
from roadflow.schemas import CONGESTION_BY_ZONE
from roadflow.sources.dated import DatedTable
from roadflow.sources.files import names_in

KEYS = ["dt", "event_hour", "zone"]


def test_stored_kpis_cover_all_readings_afterwards(spark, mid_dir, scratch):
    path = f"{scratch}/kpis"
    report = messages.late_kpi_restatement(spark, mid_dir, table_path=path)
    readings = with_bucket(topic.timed_readings(tables.traffic_messages(spark, mid_dir)))
    settings = KpiSettings(lookback_minutes=0)
    every, on_time = (congestion_by_zone(x, settings) for x in (readings, readings.where("not is_late")))
    stored = DatedTable(spark, path, CONGESTION_BY_ZONE)
    assert rows_of(map(tuple, stored.read().collect())) == rows_of(map(tuple, every.select(*stored.schema.fieldNames()).collect()))

    first = {tuple(r[k] for k in KEYS): r.congestion_rate for r in on_time.collect()}
    now = {tuple(r[k] for k in KEYS): (r.event_count, r.congestion_rate) for r in every.collect()}
    late = {tuple(r[k] for k in KEYS): r["count"] for r in readings.where("is_late").withColumn("dt", readings.event_time.cast("date")).groupBy(*KEYS).count().collect()}
    want = [(*k, n, now[k][0], first.get(k), now[k][1], ((first.get(k) or 0) >= 0.6) != (now[k][1] >= 0.6)) for k, n in late.items()]
    assert len(want) > 10 and rows_of(map(tuple, report.collect())) == rows_of(want)

    writes = names_in(spark, path)
    again = messages.late_kpi_restatement(spark, mid_dir, table_path=path)
    assert names_in(spark, path) == writes and again.count() == len(want)


def test_buckets_without_late_readings_stay_as_stored(spark, mid_dir, scratch):
    table = DatedTable(spark, f"{scratch}/kpis", CONGESTION_BY_ZONE)
    late = {tuple(r[k] for k in KEYS) for r in messages.late_kpi_restatement(spark, mid_dir).collect()}
    kept = next(r for r in congestion_by_zone(with_bucket(topic.timed_readings(tables.traffic_messages(spark, mid_dir))), KpiSettings(lookback_minutes=0)).collect() if tuple(r[k] for k in KEYS) not in late)
    marked = spark.createDataFrame([tuple(kept[c] if c != "event_count" else -1 for c in CONGESTION_BY_ZONE.fieldNames())], CONGESTION_BY_ZONE)
    table.replace(marked)
    messages.late_kpi_restatement(spark, mid_dir, table_path=f"{scratch}/kpis")
    rows = {tuple(r[k] for k in KEYS): r.event_count for r in table.read().collect()}
    assert rows.pop(tuple(kept[k] for k in KEYS)) == -1 and set(rows) == late
