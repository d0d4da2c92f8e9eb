"""The sensor topic, read and written as a Spark source and sink.

In production the topic is Kafka (``format("kafka")``, which needs the
spark-sql-kafka connector on the classpath). Any other format reads an export
of the topic with the same columns (key, value, topic, partition, offset,
timestamp, timestampType), for example Parquet files, which is how replays
and tests drive the same code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.config import TOPIC
from roadflow.schemas import TOPIC_MESSAGE


@dataclass(frozen=True)
class TopicSource:
    """Where messages come from.

    ``format`` "kafka" subscribes to ``topic`` on ``bootstrap_servers``;
    another format (such as "parquet") reads ``path``. ``starting_offsets``
    applies to Kafka; production ingest starts at "latest", replays at
    "earliest". ``options`` pass through to the reader (``maxOffsetsPerTrigger``,
    ``maxFilesPerTrigger``, ``pathGlobFilter`` ...).
    """

    format: str = "kafka"
    bootstrap_servers: str | None = None
    topic: str = TOPIC
    path: str | None = None
    starting_offsets: str = "latest"
    fail_on_data_loss: bool = False
    options: dict = field(default_factory=dict)

    def _kafka_options(self) -> dict:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            **self.options,
        }

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """The topic as a streaming DataFrame of messages."""
        if self.format == "kafka":
            reader = spark.readStream.format("kafka").options(**self._kafka_options())
            return reader.load()
        reader = spark.readStream.format(self.format).schema(TOPIC_MESSAGE).options(**self.options)
        return reader.load(self.path)

    def read_batch(self, spark: SparkSession) -> DataFrame:
        """The messages the topic holds now, as a batch DataFrame."""
        if self.format == "kafka":
            opts = self._kafka_options()
            if opts.get("startingOffsets") == "latest":
                # A batch read cannot start at the end; sample from the start.
                opts["startingOffsets"] = "earliest"
            return spark.read.format("kafka").options(**opts).load()
        return spark.read.format(self.format).schema(TOPIC_MESSAGE).options(**self.options).load(
            self.path
        )


def write_messages(
    values: DataFrame,
    bootstrap_servers: str | None = None,
    topic: str = TOPIC,
    format: str = "kafka",
    path: str | None = None,
    mode: str = "append",
) -> None:
    """Publish ``value`` text rows as keyless messages.

    With Kafka each row becomes one record on ``topic``. Another format
    writes a topic export (key, value, topic, partition, offset, timestamp,
    timestampType) that ``TopicSource`` reads back; offsets follow the rows'
    order within each partition, and one write shows up as one batch.
    """
    if format == "kafka":
        (
            values.select(F.col("value").cast("binary").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .mode(mode)
            .save()
        )
        return
    export = values.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    export.write.mode(mode).format(format).save(path)
