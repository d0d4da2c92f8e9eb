"""The KPI refresh job: raw layer -> rejects, processed layer, four KPI snapshots.

One ``as_of`` is fixed for the whole run, so every output describes the same
window. The raw layer is scanned three times: over all history for the
rejects, and over the dates the lookback touches (partition pruning on the
stored ``dt``) for the processed layer and for the four KPI tables together.
The large outputs are counted by their own writes, never scanned again for the
summary.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadflow.config import KpiSettings
from roadflow.operators.kpis import (
    congestion_from_measures,
    critical_zones,
    speed_from_measures,
    traffic_from_measures,
    zone_and_road_measures,
)
from roadflow.operators.quality import clean_readings, rejected_readings
from roadflow.operators.timeline import prune_dates, with_bucket, within_lookback
from roadflow.schemas import KPI_TABLES, PROCESSED_COLUMNS, RAW_READING
from roadflow.session import use_utc
from roadflow.sources.lake import read_kpi_table, write_partitioned

KPI_NAMES = tuple(KPI_TABLES)


@dataclass(frozen=True)
class RefreshPaths:
    """Outputs of one refresh. ``rejects`` None skips the reject sink."""

    processed: str
    analytics: str
    rejects: str | None = None


#: Timestamps in reject files keep microseconds and say they are UTC.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_rejects(readings: DataFrame, path: str | None) -> int:
    """Replace the reject location with this run's rejected readings, as JSON lines.

    NaN and infinite numbers are written as the JSON reader's NaN/Infinity
    tokens, so they read back unchanged. No location, no write. Returns the
    rows written, observed by the writing tasks (no second scan).
    """
    if not path:
        return 0
    written = Observation()
    (
        rejected_readings(readings)
        .observe(written, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .json(path)
    )
    return int(written.get["rows"])


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The reject location read back with the reading schema."""
    return (
        spark.read.schema(RAW_READING)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .json(path)
        .select(*RAW_READING.fieldNames())
    )


def processed_rows(readings: DataFrame, settings: KpiSettings) -> DataFrame:
    """Valid readings of every whole date from the cutoff's date on, bucketed.

    Whole dates, not just the window, so replacing those date partitions never
    erases earlier readings of the same day.
    """
    cutoff = settings.cutoff()
    # dt is the UTC date of event_time, so "dt on or after the cutoff's date" is
    # "event_time from that midnight on": a plain bound the Parquet reader applies.
    start = None if cutoff is None else _dt.datetime.combine(cutoff.date(), _dt.time())
    clean = within_lookback(clean_readings(readings), start)
    return with_bucket(clean, settings.bucket_seconds).select(*PROCESSED_COLUMNS)


def write_processed(readings: DataFrame, path: str, settings: KpiSettings) -> int:
    """Replace the processed layer's partitions for the dates this run covers.

    Dynamic partition overwrite: partitions of earlier dates stay as they
    were, and a rerun with the same ``as_of`` writes the same rows once.
    Returns the rows written.
    """
    return write_partitioned(processed_rows(readings, settings), path, ["dt", "zone"], dynamic=True)


def write_kpis(recent: DataFrame, analytics_path: str, settings: KpiSettings) -> None:
    """Replace the four KPI snapshot tables whole (static overwrite), all at the same time.

    They come from one scan of the readings, kept as one row per zone or road and bucket.
    """
    base = analytics_path.rstrip("/")
    measures = zone_and_road_measures(recent, settings).persist(StorageLevel.MEMORY_AND_DISK)
    zones, roads = measures.where("by_zone"), measures.where("NOT by_zone")
    outputs = {
        "traffic_by_zone": traffic_from_measures(zones),
        "congestion_by_zone": congestion_from_measures(zones),
        "critical_zones": critical_zones(congestion_from_measures(zones), settings.congestion_threshold),
        "speed_by_road": speed_from_measures(roads),
    }

    def write(name: str) -> None:
        schema, partition_by = KPI_TABLES[name]
        write_partitioned(outputs[name].select(*schema.fieldNames()), f"{base}/{name}", partition_by, small=True)

    try:
        measures.count()  # kept before the writers share it
        with ThreadPoolExecutor(len(KPI_NAMES)) as writers:
            list(writers.map(inheritable_thread_target(recent.sparkSession)(write), KPI_NAMES))
    finally:
        measures.unpersist()


def refresh_kpis(
    spark: SparkSession, raw: DataFrame, paths: RefreshPaths, settings: KpiSettings,
    stored_dt_is_event_date: bool = False,
) -> DataFrame:
    """Run the refresh and return one summary row per output.

    ``raw`` is the raw layer as read (``read_raw_layer``). When its stored
    ``dt`` is the event date, as the ingest writes it, set
    ``stored_dt_is_event_date`` so the lookback also prunes whole partitions.
    """
    use_utc(spark)
    written = {"rejects": write_rejects(raw, paths.rejects)}
    cutoff = settings.cutoff()
    window_input = prune_dates(raw, cutoff) if stored_dt_is_event_date else raw
    written["processed"] = write_processed(window_input, paths.processed, settings)
    recent = with_bucket(
        within_lookback(clean_readings(window_input), cutoff), settings.bucket_seconds
    )
    write_kpis(recent, paths.analytics, settings)
    return summarize(spark, paths, written)


def summarize(spark: SparkSession, paths: RefreshPaths, written: dict[str, int]) -> DataFrame:
    """Row and reading counts of each output as written.

    Rejects and processed rows, the two large outputs, are the counts their
    writes observed; the four KPI tables are small and are read back from
    storage.
    """
    schema = "output string, row_count bigint, reading_count bigint"
    parts = [
        spark.createDataFrame([(name, written[name], written[name])], schema)
        for name in ("rejects", "processed")
    ]
    for name in KPI_NAMES:
        table = read_kpi_table(spark, paths.analytics, name)
        parts.append(
            table.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.coalesce(F.sum("event_count"), F.lit(0)).cast("bigint").alias("reading_count"),
            ).select(F.lit(name).alias("output"), "row_count", "reading_count")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

