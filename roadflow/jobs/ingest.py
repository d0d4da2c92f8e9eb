"""Land the sensor topic in the raw layer: ``spark-submit ingest.py --topic traffic-events``."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from roadflow.config import EVENT_TIME_PATTERN, TOPIC, TRIGGER_INTERVAL, StoragePaths
from roadflow.jobs.options import parser, stored, truth
from roadflow.sources.topic import TopicSource
from roadflow.streaming.ingest import IngestSettings, run_ingest


def main(arguments: list[str] | None = None) -> None:
    paths = StoragePaths()
    options = parser("Land the sensor topic in the raw layer")
    options.add_argument("--bootstrap-servers", default=os.environ.get("KAFKA_BOOTSTRAP_SERVERS", "kafka:9092"))
    options.add_argument("--topic", default=os.environ.get("KAFKA_TOPIC", TOPIC))
    options.add_argument("--topic-export", help="read Parquet files of the topic's messages from this folder instead")
    options.add_argument("--raw-path", default=paths.raw, type=stored)
    options.add_argument("--checkpoint-path", default=paths.raw_checkpoint, type=stored)
    options.add_argument("--bad-records-path", default=paths.raw_bad_records, type=stored, help="empty: keep no dead letters")
    options.add_argument("--starting-offsets", default="latest")
    options.add_argument("--trigger-interval", default=TRIGGER_INTERVAL)
    options.add_argument("--run-seconds", type=int, default=0, help="0: until stopped")
    options.add_argument("--available-now", action="store_true", help="stop when all that the topic holds has landed")
    options.add_argument("--fail-on-data-loss", type=truth, default=False)
    options.add_argument("--timestamp-format", default=EVENT_TIME_PATTERN)
    given = options.parse_args(arguments)
    source = TopicSource(
        format="parquet" if given.topic_export else "kafka",
        path=given.topic_export,
        bootstrap_servers=given.bootstrap_servers,
        topic=given.topic,
        starting_offsets=given.starting_offsets,
        fail_on_data_loss=given.fail_on_data_loss,
    )
    settings = IngestSettings(
        raw_path=given.raw_path,
        checkpoint_path=given.checkpoint_path,
        bad_records_path=given.bad_records_path,
        trigger_interval=given.trigger_interval,
        bounded=given.available_now,
        run_seconds=given.run_seconds,
        timestamp_pattern=given.timestamp_format,
    )
    run_ingest(SparkSession.builder.appName("traffic-ingest").getOrCreate(), source, settings)


if __name__ == "__main__":
    main()
