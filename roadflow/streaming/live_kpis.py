"""Zone KPIs kept current from the message stream.

The stream is parsed and validated exactly as the ingest and the batch job do,
then aggregated per zone and bucket in Spark's state store. There is no
watermark: a reading arriving hours late still updates its own bucket, and the
state holds one small row per zone and bucket (bounded by the zones and the
covered time span, not by the reading volume). Partial aggregation runs
before the state shuffle, so a busy zone is combined on the map side.

The query runs in update mode: each micro-batch emits only the zone buckets
it changed, with their new totals. ``foreachBatch`` merges those into a table
stored by date: only the dates the batch touched are read, and new versions of
them are written beside the old ones, so the cost of a batch follows what it
changed, not the whole history, and a crash during a write leaves the table as
it was. Replaying a batch after a failure recomputes the same changed rows from
the checkpointed state and merges them again to the same table, so a restart
neither loses nor double-counts readings.

Critical zones are kept as the full congestion table and filtered by the
threshold when read, so a bucket that late readings pull below the threshold
leaves the result.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadflow.config import CONGESTION_THRESHOLD, EVENT_TIME_PATTERN, TRIGGER_INTERVAL, KpiSettings
from roadflow.functions.validity import is_valid
from roadflow.operators.kpis import zone_measures
from roadflow.operators.messages import landed_readings
from roadflow.operators.timeline import with_bucket
from roadflow.schemas import CONGESTION_BY_ZONE, TRAFFIC_BY_ZONE
from roadflow.session import use_utc
from roadflow.sources.dated import DatedTable


@dataclass(frozen=True)
class LiveKpiSettings:
    """Where and how the live zone KPIs are kept.

    ``output`` is "traffic_by_zone" or "critical_zones". ``bounded`` drains
    what the topic holds and stops; otherwise micro-batches run every
    ``trigger_interval``.
    """

    table_path: str
    checkpoint_path: str
    output: str = "traffic_by_zone"
    kpi: KpiSettings = KpiSettings(lookback_minutes=0)
    timestamp_pattern: str = EVENT_TIME_PATTERN
    fallback_time: _dt.datetime | str | None = None
    trigger_interval: str = TRIGGER_INTERVAL
    bounded: bool = False


def live_zone_measures(messages: DataFrame, settings: LiveKpiSettings) -> DataFrame:
    """Streaming aggregate of every zone measure from raw messages."""
    readings = landed_readings(messages, settings.timestamp_pattern, settings.fallback_time)
    valid = with_bucket(readings.where(is_valid()), settings.kpi.bucket_seconds)
    return zone_measures(valid, settings.kpi)


#: Key of a stored live KPI row; the table is partitioned by its first column.
LIVE_KEYS = ["dt", "event_hour", "zone"]


def stored_schema(output: str) -> T.StructType:
    """Schema of the table a live output is kept in."""
    if output == "traffic_by_zone":
        return TRAFFIC_BY_ZONE
    if output in ("congestion_by_zone", "critical_zones"):
        return CONGESTION_BY_ZONE
    raise ValueError(f"unknown live output {output!r}")


def _threshold(settings: LiveKpiSettings) -> float:
    return float(settings.kpi.congestion_threshold if settings.kpi else CONGESTION_THRESHOLD)


def stored_table(spark: SparkSession, settings: LiveKpiSettings) -> DatedTable:
    """The table that a live output is kept in."""
    return DatedTable(spark, settings.table_path, stored_schema(settings.output))


def read_live_kpis(spark: SparkSession, settings: LiveKpiSettings) -> DataFrame:
    """The live output as it stands: the stored table, filtered for critical zones."""
    table = stored_table(spark, settings).read()
    if settings.output == "critical_zones":
        table = table.where(F.col("congestion_rate") >= F.lit(_threshold(settings)))
    return table


def start_live_kpis(messages: DataFrame, settings: LiveKpiSettings) -> StreamingQuery:
    """Start the stateful query that keeps ``settings.table_path`` current."""
    spark = messages.sparkSession
    use_utc(spark)
    measures = live_zone_measures(messages, settings)
    table = stored_table(spark, settings)

    def publish(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(*table.schema.fieldNames()).persist()
        try:
            table.merge(changed, LIVE_KEYS)
        finally:
            changed.unpersist()

    writer = (
        measures.writeStream.outputMode("update")
        .option("checkpointLocation", settings.checkpoint_path)
        .foreachBatch(publish)
    )
    if settings.bounded:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=settings.trigger_interval)
    return writer.start()


def run_live_kpis(spark: SparkSession, messages: DataFrame, settings: LiveKpiSettings) -> None:
    """Run the live KPI query; a bounded run returns once the topic is drained."""
    query = start_live_kpis(messages, settings)
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
