"""Reports over the lake's layers and the batch jobs that write them.

Every report here runs the real job against a fresh folder under the shared
checkpoint root (``spark.checkpoint.dir``) unless given paths, then reads the
stored result back, so what it returns is what the job wrote.

With ``as_of``, a refresh covers the lookback before it. Without it, the
lookback is off and every valid reading counts. Readings after ``as_of`` count
too, as in any refresh (the window has no upper bound).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.config import LOOKBACK_MINUTES, StoragePaths, settings_at
from roadflow.operators.kpis import congestion_by_zone, critical_zones as critical_from_congestion
from roadflow.operators.reports import settled
from roadflow.operators.timeline import recent_readings
from roadflow.plans import tables
from roadflow.plans.publish import check_published, publish_kpis as publish_tables
from roadflow.plans.publish import published_row_counts
from roadflow.plans.refresh import RefreshPaths, read_rejects, refresh_kpis, write_processed
from roadflow.plans.refresh import write_rejects
from roadflow.schemas import KPI_TABLES
from roadflow.session import scratch_path, use_utc
from roadflow.sources.catalog import new_database
from roadflow.sources.lake import (
    read_kpi_table,
    read_processed_layer,
    read_raw_layer,
    write_partitioned,
    write_raw_layer,
)


def refresh_paths(spark: SparkSession, storage: StoragePaths | None = None) -> RefreshPaths:
    """Outputs of a refresh: the given storage layout, or a fresh one under the checkpoint root."""
    if storage is None:
        storage = StoragePaths(base=scratch_path(spark, "lake"))
    return RefreshPaths(
        processed=storage.resolve(storage.processed),
        analytics=storage.resolve(storage.analytics),
        rejects=storage.resolve(storage.bad_records),
    )


def raw_layer_scan(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Land the raw readings as a raw layer (by dt, then zone) and read it back."""
    use_utc(spark)
    path = path or scratch_path(spark, "raw-layer")
    write_raw_layer(tables.raw_readings(spark, folder), path, mode="overwrite")
    return read_raw_layer(spark, path)


def processed_layer(
    spark: SparkSession,
    folder: str,
    as_of=None,
    lookback_minutes: int = LOOKBACK_MINUTES,
    path: str | None = None,
) -> DataFrame:
    """Write the processed layer for one ``as_of`` and read the whole layer back."""
    use_utc(spark)
    raw = tables.raw_readings(spark, folder)
    path = path or scratch_path(spark, "processed")
    write_processed(raw, path, settings_at(as_of, lookback_minutes))
    return read_processed_layer(spark, path)


def reject_layer(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write this run's rejected readings as JSON lines and read them back."""
    use_utc(spark)
    path = path or scratch_path(spark, "rejects")
    write_rejects(tables.raw_readings(spark, folder), path)
    return read_rejects(spark, path)


def empty_safe_kpi_read(
    spark: SparkSession,
    folder: str,
    as_of=None,
    lookback_minutes: int = 0,
    analytics_path: str | None = None,
) -> DataFrame:
    """Store critical zones as the KPI job does, then read them with the declared schema.

    A snapshot with no rows leaves a folder without data files, which reads
    as an empty table of the declared schema.
    """
    use_utc(spark)
    raw = tables.raw_readings(spark, folder)
    settings = settings_at(as_of, lookback_minutes)
    critical = critical_from_congestion(
        congestion_by_zone(recent_readings(raw, settings), settings), settings.congestion_threshold
    )
    analytics_path = analytics_path or scratch_path(spark, "analytics")
    schema, partition_by = KPI_TABLES["critical_zones"]
    write_partitioned(
        critical.select(*schema.fieldNames()), f"{analytics_path}/critical_zones", partition_by
    )
    return read_kpi_table(spark, analytics_path, "critical_zones")


def kpi_refresh(
    spark: SparkSession,
    folder: str,
    as_of=None,
    lookback_minutes: int = LOOKBACK_MINUTES,
    storage: StoragePaths | None = None,
    **thresholds: float,
) -> DataFrame:
    """The batch KPI job over the raw readings, summarised as six output rows.

    ``thresholds`` are any of ``KpiSettings``' three.
    """
    use_utc(spark)
    raw = read_raw_layer(spark, f"{folder.rstrip('/')}/raw_readings.parquet")
    settings = settings_at(as_of, lookback_minutes, **thresholds)
    return settled(refresh_kpis(spark, raw, refresh_paths(spark, storage), settings))


def _published(spark: SparkSession, folder: str, as_of=None, mode: str = "overwrite", target=None):
    """Refresh the KPIs into a fresh lake, publish them, and return the target."""
    use_utc(spark)
    raw = read_raw_layer(spark, f"{folder.rstrip('/')}/raw_readings.parquet")
    paths = refresh_paths(spark)
    refresh_kpis(spark, raw, paths, settings_at(as_of))
    if target is None:
        target = new_database(spark)
    return paths, target, publish_tables(spark, paths.analytics, target, mode)


def publish_kpis(
    spark: SparkSession, folder: str, as_of=None, mode: str = "overwrite", target=None
) -> DataFrame:
    """Refresh, then publish the four KPI tables; rows read back per table.

    ``target`` is a ``JdbcTarget`` for the dashboards' database; by default
    the tables are published to a new database of the session catalog. The
    gate runs last.
    """
    _, target, counts = _published(spark, folder, as_of, mode, target)
    result = settled(counts)
    check_published(spark, target)
    return result


def kpi_row_counts(spark: SparkSession, folder: str, as_of=None, target=None) -> DataFrame:
    """Row count of each published KPI table, four labelled rows."""
    _, target, _ = _published(spark, folder, as_of, "overwrite", target)
    return settled(published_row_counts(spark, target))


def kpi_gate(spark: SparkSession, folder: str, as_of=None, target=None) -> DataFrame:
    """Publish, then check that every table but critical zones holds rows."""
    _, target, _ = _published(spark, folder, as_of, "overwrite", target)
    return check_published(spark, target)
