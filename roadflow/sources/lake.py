"""The Parquet lake: raw, processed and KPI layers partitioned by date.

Layers are always read with their declared schema, never inferred: partition
values come from directory names, and inference would turn an all-digit zone
into a number or move partition columns last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.schemas import KPI_TABLES, PROCESSED_READING, RAW_READING
from roadflow.sources.compaction import is_compacted, read_compacted


def read_layer(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet layer with its declared schema and column order.

    A folder without data files gives an empty, typed table; a missing path
    is an error.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_raw_layer(spark: SparkSession, path: str) -> DataFrame:
    """The raw layer, one row per landed reading, in the reading column order."""
    if is_compacted(spark, path):
        return read_compacted(spark, path)
    return read_layer(spark, path, RAW_READING)


def read_processed_layer(spark: SparkSession, path: str) -> DataFrame:
    return read_layer(spark, path, PROCESSED_READING)


def read_kpi_table(spark: SparkSession, analytics_path: str, name: str) -> DataFrame:
    """A stored KPI table; an empty snapshot folder reads as an empty typed table."""
    schema, _ = KPI_TABLES[name]
    return read_layer(spark, f"{analytics_path.rstrip('/')}/{name}", schema)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: list[str],
    mode: str = "overwrite",
    dynamic: bool = False,
    small: bool = False,
) -> int:
    """Write Parquet partitioned by ``partition_by``; return the number of rows written.

    Rows are first rebalanced on the partition columns, so each task writes
    few files per partition instead of one per value it meets. Adaptive
    execution sizes that shuffle and splits a hot value (a busy zone on one
    day) across several tasks instead of sending it all to one.
    ``dynamic`` replaces only the partitions present in ``df``; otherwise an
    overwrite replaces the whole table. A ``small`` table with many partitions
    is dealt to as many tasks as the cluster runs at once: by size alone, one
    task would write all of its files.

    The row count is observed by the write itself, after the rebalance, so it
    is taken in the writing tasks (each counted once even when retried) and
    costs no second scan.
    """
    clustered = df
    if partition_by and small:
        clustered = df.repartition(df.sparkSession.sparkContext.defaultParallelism, *partition_by)
    elif partition_by:
        clustered = df.hint("rebalance", *partition_by)
    written = Observation()
    clustered = clustered.observe(written, F.count(F.lit(1)).alias("rows"))
    writer = clustered.write.mode(mode).option(
        "partitionOverwriteMode", "dynamic" if dynamic else "static"
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(written.get["rows"])


def write_raw_layer(readings: DataFrame, path: str, mode: str = "append") -> None:
    """Store readings as a raw layer, Parquet partitioned by dt then zone."""
    write_partitioned(readings.select(*RAW_READING.fieldNames()), path, ["dt", "zone"], mode=mode)


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet``, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*schema.fieldNames()) if schema is not None else df
