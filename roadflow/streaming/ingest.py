"""The streaming ingest: topic -> raw layer and dead letters.

Two independent queries read the same source definition. The raw query lands
parsed readings as Parquet partitioned by dt and zone; the dead-letter query
keeps the text of every message that cannot be parsed, as JSON lines. Each
has its own checkpoint, and the file sinks' commit logs make a restart resume
from the saved offsets without writing any message twice.

The stream is stateless: there is no watermark, so a late reading is never
dropped; it lands in the partition of its own event date.
"""

from __future__ import annotations

import datetime as _dt
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadflow.config import EVENT_TIME_PATTERN, TRIGGER_INTERVAL
from roadflow.operators.messages import dead_letters, landed_readings
from roadflow.session import use_utc
from roadflow.sources.topic import TopicSource

#: How often a running ingest looks whether all its queries still run.
POLL_SECONDS = 1.0


@dataclass(frozen=True)
class IngestSettings:
    """Settings of one ingest run.

    ``bad_records_path`` None turns the dead-letter query off. ``run_seconds``
    0 with ``bounded`` False runs until stopped; ``bounded`` processes what
    the topic holds now and stops both queries. ``fallback_time`` None stamps
    unreadable event times with processing time. ``parse_partitions`` spreads
    each micro-batch over that many tasks before parsing, hashed on the
    message position (deterministic on retry), for a source with fewer
    partitions than cores; with Kafka, the ``minPartitions`` option of the
    source does the same without a shuffle.
    """

    raw_path: str
    checkpoint_path: str
    bad_records_path: str | None = None
    trigger_interval: str = TRIGGER_INTERVAL
    bounded: bool = False
    run_seconds: int = 0
    timestamp_pattern: str = EVENT_TIME_PATTERN
    fallback_time: _dt.datetime | str | None = None
    compat: bool = False
    parse_partitions: int | None = None


def _trigger(writer, settings: IngestSettings):
    if settings.bounded:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=settings.trigger_interval)


def start_ingest(
    messages: DataFrame, settings: IngestSettings
) -> list[StreamingQuery]:
    """Start the raw query and, when a location is set, the dead-letter query."""
    use_utc(messages.sparkSession)
    if settings.parse_partitions:
        messages = messages.repartition(settings.parse_partitions, "topic", "partition", "offset")
    readings = landed_readings(
        messages, settings.timestamp_pattern, settings.fallback_time, settings.compat
    )
    raw_writer = (
        readings.writeStream.outputMode("append")
        .format("parquet")
        .option("path", settings.raw_path)
        .option("checkpointLocation", settings.checkpoint_path)
        .partitionBy("dt", "zone")
    )
    queries = [_trigger(raw_writer, settings).start()]
    if settings.bad_records_path:
        bad_path = settings.bad_records_path.rstrip("/")
        dead_writer = (
            dead_letters(messages, settings.compat)
            .writeStream.outputMode("append")
            .format("json")
            .option("path", bad_path)
            .option("checkpointLocation", f"{bad_path}/_checkpoints")
        )
        queries.append(_trigger(dead_writer, settings).start())
    return queries


def await_ingest(queries: list[StreamingQuery], settings: IngestSettings) -> None:
    """Block as the run mode asks, then stop what is still running.

    A bounded run waits until every query has drained the topic, a timed run
    ends after ``run_seconds``, and any other runs until one of its queries is
    stopped. If one fails, the others are stopped and its error is raised.
    Other queries of the session make no difference.
    """
    ends = time.monotonic() + settings.run_seconds if settings.run_seconds > 0 and not settings.bounded else None
    running = list(queries)
    try:
        while running and (settings.bounded or len(running) == len(queries)):
            left = POLL_SECONDS if ends is None else min(POLL_SECONDS, ends - time.monotonic())
            if left <= 0:
                break
            running[0].awaitTermination(left)
            if any(q.exception() for q in queries):
                break
            running = [q for q in running if q.isActive]
    finally:
        for q in queries:
            q.stop()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise err


def run_ingest(spark: SparkSession, source: TopicSource, settings: IngestSettings) -> None:
    """Read the topic as a stream and run the ingest in the configured mode."""
    queries = start_ingest(source.read_stream(spark), settings)
    await_ingest(queries, settings)
