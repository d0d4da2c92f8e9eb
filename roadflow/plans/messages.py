"""Reports over the topic's messages: parsing, routing, time repair, sampling, replay.

``fallback_time`` stamps unreadable event times. Reports default to a fixed
time, the Unix epoch, so reruns give identical rows and such readings gather
in one recognisable date; the live ingest passes None for processing time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.config import EVENT_TIME_PATTERN, LOOKBACK_MINUTES, KpiSettings
from roadflow.functions.wire import decode_value
from roadflow.operators import messages, restatement
from roadflow.plans import tables
from roadflow.schemas import CONGESTION_BY_ZONE
from roadflow.session import ensure_checkpoint_dir, scratch_path, use_utc
from roadflow.sources.dated import DatedTable
from roadflow.sources.topic import TopicSource, write_messages

#: Fallback event time of reproducible reports: 1970-01-01 00:00:00 UTC.
REPORT_FALLBACK_TIME = "1970-01-01 00:00:00"


def parse_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed reading fields of every message that is not dead, with partition and offset."""
    return messages.parse_messages(tables.traffic_messages(spark, folder))


def parse_messages_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed fields under the original routing (only empty payloads are dead)."""
    return messages.parse_messages(tables.traffic_messages(spark, folder), compat=True)


def event_time_repair(
    spark: SparkSession,
    folder: str,
    pattern: str = EVENT_TIME_PATTERN,
    fallback_time=REPORT_FALLBACK_TIME,
) -> DataFrame:
    """Text event times read as UTC timestamps, unreadable ones replaced by the fallback."""
    parsed = messages.parse_messages(tables.traffic_messages(spark, folder))
    return messages.repair_event_time(parsed, pattern, fallback_time)


def sample_topic(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` earliest messages, decoded, in broker order."""
    return messages.sample_topic(tables.traffic_messages(spark, folder), n)


def replay_readings(spark: SparkSession, folder: str, topic: TopicSource | None = None) -> DataFrame:
    """Publish every raw reading as one keyless wire message; returns the values the topic then holds.

    ``topic`` is by default a new topic export under the shared checkpoint
    folder. A topic that held messages before returns those as well.
    """
    use_utc(spark)
    topic = topic or TopicSource(format="parquet", path=scratch_path(spark, "topic"))
    values = messages.encode_readings(tables.raw_readings(spark, folder))
    write_messages(values, topic.bootstrap_servers, topic.topic, topic.format, topic.path)
    return topic.read_batch(spark).select(decode_value("value").alias("value"))


def late_readings(
    spark: SparkSession, folder: str, lateness_minutes: int = LOOKBACK_MINUTES
) -> DataFrame:
    """Valid readings per event date and how many arrived later than the lookback."""
    return messages.late_readings(tables.traffic_messages(spark, folder), lateness_minutes)


def dead_letter_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the ingest sets aside as dead letters, counted by cause."""
    return messages.dead_letter_causes(tables.traffic_messages(spark, folder))


def topic_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of every topic partition that were lost, dead, rejected or resent."""
    return messages.topic_audit(tables.traffic_messages(spark, folder))


def late_kpi_restatement(
    spark: SparkSession,
    folder: str,
    lateness_minutes: int = LOOKBACK_MINUTES,
    table_path: str | None = None,
) -> DataFrame:
    """Correct the stored zone congestion KPIs for late readings, and list the buckets that have any.

    ``table_path`` holds the KPIs that the refreshes stored; if it is new, it is
    first filled with what they saw, which is every reading but the late ones.
    """
    ensure_checkpoint_dir(spark)
    settings = KpiSettings(lookback_minutes=0)
    readings = messages.timed_readings(tables.traffic_messages(spark, folder), lateness_minutes)
    sums = restatement.bucket_sums(readings, settings).checkpoint()
    table = DatedTable(spark, table_path or scratch_path(spark, "zone-kpis"), CONGESTION_BY_ZONE)
    if not table.exists():
        table.replace(restatement.first_kpis(sums))
    restatement.restate(table, sums)
    return restatement.restatement_report(sums, settings.congestion_threshold)
