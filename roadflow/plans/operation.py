"""Scheduled operation: refresh, publish and check, once or again and again beside a live ingest."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadflow.config import KpiSettings, to_utc_datetime
from roadflow.operators.reports import KpiGateError
from roadflow.plans.publish import Target, check_published, publish_kpis
from roadflow.plans.refresh import RefreshPaths, refresh_kpis
from roadflow.sources.lake import read_raw_layer
from roadflow.sources.lock import one_at_a_time
from roadflow.streaming.ingest import IngestSettings, await_ingest

CYCLE_REPORT = T.StructType(
    [
        T.StructField("as_of", T.TimestampType()),
        T.StructField("table", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def refresh_and_publish(spark: SparkSession, raw_path: str, paths: RefreshPaths, settings: KpiSettings, target: Target) -> list[Row]:
    """One refresh of the KPIs, published and checked: (table, count, passed) per published table.

    Only one runs at a time in a lake. Raises ``KpiGateError``, which holds the
    same rows, if a table that must not be empty is.
    """
    with one_at_a_time(spark, paths.analytics):
        refresh_kpis(spark, read_raw_layer(spark, raw_path), paths, settings, stored_dt_is_event_date=True)
        publish_kpis(spark, paths.analytics, target, mode="overwrite")
        return check_published(spark, target).collect()


def operate(
    spark: SparkSession,
    queries: list[StreamingQuery],
    ingest: IngestSettings,
    refreshes: Iterable[KpiSettings],
    paths: RefreshPaths,
    target: Target,
    wait_until: Callable[[_dt.datetime], None],
    stop_after: bool = False,
) -> DataFrame:
    """Repeat the refresh beside a running ingest, and report every cycle's published tables.

    ``queries`` are the ingest's, started with ``ingest``. Before each refresh,
    ``wait_until`` is given its ``as_of`` and returns when that time has come;
    the ingest then takes up all that the topic holds. A failed gate ends only
    its own cycle. If one output of the ingest ends, both stop and its error is
    raised. After the last refresh the ingest runs on as ``ingest`` says, or
    stops with ``stop_after``.
    """
    report = []
    try:
        for settings in refreshes:
            as_of = to_utc_datetime(settings.as_of)
            wait_until(as_of)
            for query in queries:
                query.processAllAvailable()
            if not all(query.isActive for query in queries):
                break
            try:
                rows = refresh_and_publish(spark, ingest.raw_path, paths, settings, target)
            except KpiGateError as failed:
                rows = failed.rows
            report += [(as_of, r["table"], r["count"], r["passed"]) for r in rows]
    except BaseException:
        for query in queries:
            query.stop()
        raise
    if stop_after:
        for query in queries:
            query.stop()
    await_ingest(queries, ingest)
    return spark.createDataFrame(report, CYCLE_REPORT)
