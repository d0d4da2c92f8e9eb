"""Reports that run the streaming jobs over the topic and read their sinks back.

The topic here is an export of its messages (``traffic_messages``: key,
value, topic, partition, offset, timestamp, timestampType) read as a file
stream; production points the same jobs at Kafka through ``TopicSource``.
Each report runs its query with an ``availableNow`` trigger, which drains
what the topic holds in one or more micro-batches and stops, then reads
what the sink committed. Outputs and checkpoints go to a fresh folder under
the shared checkpoint root unless a storage layout is given.

``fallback_time`` stamps event times that cannot be read; reports default to
the Unix epoch so that reruns are identical (live jobs pass None, meaning
processing time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.config import LOOKBACK_MINUTES, KpiSettings, StoragePaths, settings_at
from roadflow.operators.messages import encode_readings
from roadflow.plans import tables
from roadflow.plans.lake import refresh_paths
from roadflow.plans.messages import REPORT_FALLBACK_TIME
from roadflow.plans.operation import refresh_and_publish
from roadflow.schemas import DEAD_LETTER
from roadflow.session import scratch_path, use_utc
from roadflow.sources.catalog import new_database
from roadflow.sources.lake import read_raw_layer
from roadflow.sources.topic import TopicSource, write_messages
from roadflow.streaming.ingest import IngestSettings, run_ingest
from roadflow.streaming.live_kpis import LiveKpiSettings, read_live_kpis, run_live_kpis

#: File name of the topic export inside an input folder.
TOPIC_EXPORT = "traffic_messages.parquet"


def topic_export(folder: str, file_name: str = TOPIC_EXPORT, **options) -> TopicSource:
    """The topic export in ``folder`` as a stream source (one file or a folder of them)."""
    # Spark streams a single file only from a pattern; braces around the name match just that name.
    return TopicSource(format="parquet", path=f"{folder.rstrip('/')}/{{{file_name}}}", options=options)


def ingest_settings(
    spark: SparkSession,
    storage: StoragePaths | None = None,
    fallback_time=REPORT_FALLBACK_TIME,
    bounded: bool = True,
    **kw,
) -> IngestSettings:
    """Ingest locations from a storage layout (a fresh one by default)."""
    if storage is None:
        storage = StoragePaths(base=scratch_path(spark, "lake"))
    return IngestSettings(
        raw_path=storage.resolve(storage.raw),
        checkpoint_path=storage.resolve(storage.raw_checkpoint),
        bad_records_path=storage.resolve(storage.raw_bad_records),
        bounded=bounded,
        fallback_time=fallback_time,
        **kw,
    )


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    """The dead-letter sink as committed: one row per dead message."""
    return spark.read.schema(DEAD_LETTER).json(path)


def ingest_messages(
    spark: SparkSession, folder: str, fallback_time=REPORT_FALLBACK_TIME, storage=None
) -> DataFrame:
    """Run the ingest over the whole topic and read the raw layer back."""
    use_utc(spark)
    settings = ingest_settings(spark, storage, fallback_time)
    run_ingest(spark, topic_export(folder), settings)
    return read_raw_layer(spark, settings.raw_path)


def ingest_dead_letters(
    spark: SparkSession, folder: str, fallback_time=REPORT_FALLBACK_TIME, storage=None
) -> DataFrame:
    """Run the ingest over the whole topic and read the dead-letter sink back."""
    use_utc(spark)
    settings = ingest_settings(spark, storage, fallback_time)
    run_ingest(spark, topic_export(folder), settings)
    return read_dead_letters(spark, settings.bad_records_path)


def raw_layer_partitions(
    spark: SparkSession, folder: str, fallback_time=REPORT_FALLBACK_TIME, storage=None
) -> DataFrame:
    """Landed rows per (dt, zone) partition of the raw layer after an ingest."""
    raw = ingest_messages(spark, folder, fallback_time, storage)
    return raw.groupBy("dt", "zone").agg(F.count(F.lit(1)).alias("row_count"))


def backfill_raw_layer(
    spark: SparkSession, folder: str, fallback_time=REPORT_FALLBACK_TIME, storage=None
) -> DataFrame:
    """Replay the raw readings through a topic and the streaming ingest.

    The readings are published as wire messages to a topic export, then the
    ingest lands them through its own streaming sink into the raw layer.
    """
    use_utc(spark)
    settings = ingest_settings(spark, storage, fallback_time)
    topic_path = scratch_path(spark, "replay-topic")
    write_messages(
        encode_readings(tables.raw_readings(spark, folder)), format="parquet", path=topic_path
    )
    source = TopicSource(format="parquet", path=topic_path)
    run_ingest(spark, source, settings)
    return read_raw_layer(spark, settings.raw_path)


def _live(spark, folder, output, fallback_time, table_path, checkpoint_path):
    use_utc(spark)
    table_path = table_path or scratch_path(spark, f"live-{output}")
    settings = LiveKpiSettings(
        table_path=table_path,
        checkpoint_path=checkpoint_path or f"{table_path}_checkpoint",
        output=output,
        kpi=KpiSettings(lookback_minutes=0),
        fallback_time=fallback_time,
        bounded=True,
    )
    run_live_kpis(spark, topic_export(folder).read_stream(spark), settings)
    return read_live_kpis(spark, settings)


def stream_traffic_by_zone(
    spark: SparkSession,
    folder: str,
    fallback_time=REPORT_FALLBACK_TIME,
    table_path: str | None = None,
    checkpoint_path: str | None = None,
) -> DataFrame:
    """Traffic by zone kept by the stateful stream, as it stands once the topic is drained."""
    return _live(spark, folder, "traffic_by_zone", fallback_time, table_path, checkpoint_path)


def stream_critical_zones(
    spark: SparkSession,
    folder: str,
    fallback_time=REPORT_FALLBACK_TIME,
    table_path: str | None = None,
    checkpoint_path: str | None = None,
) -> DataFrame:
    """Critical zone buckets kept by the stateful stream, once the topic is drained."""
    return _live(spark, folder, "critical_zones", fallback_time, table_path, checkpoint_path)


def refresh_cycle(
    spark: SparkSession,
    folder: str,
    as_of=None,
    lookback_minutes: int = LOOKBACK_MINUTES,
    fallback_time=REPORT_FALLBACK_TIME,
    storage: StoragePaths | None = None,
    target=None,
    **thresholds: float,
) -> DataFrame:
    """One scheduled cycle: bounded ingest, KPI refresh, publish, gate; published counts.

    ``thresholds`` are any of ``KpiSettings``' three. A cycle fails while another
    refresh of the same ``storage`` runs.

    With the same ``storage`` and ``target``, a rerun with no new messages
    ingests nothing and rewrites the same KPI rows, so the counts repeat.
    """
    use_utc(spark)
    if storage is None:
        storage = StoragePaths(base=scratch_path(spark, "lake"))
    ingest = ingest_settings(spark, storage, fallback_time)
    run_ingest(spark, topic_export(folder), ingest)
    settings = settings_at(as_of, lookback_minutes, **thresholds)
    rows = refresh_and_publish(spark, ingest.raw_path, refresh_paths(spark, storage), settings, target or new_database(spark))
    return spark.createDataFrame([(r["table"], r["count"]) for r in rows], "table string, count bigint")
