"""Dashboard reads of the KPI tables, row-count report and the non-empty gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Label of each published KPI table, in report order.
PUBLISHED_TABLES = {
    "traffic_by_zone": "kpi_traffic_by_zone",
    "speed_by_road": "kpi_speed_by_road",
    "congestion_by_zone": "kpi_congestion_by_zone",
    "critical_zones": "kpi_critical_zones",
}

#: Published tables that may legitimately be empty.
MAY_BE_EMPTY = ("kpi_critical_zones",)


class KpiGateError(RuntimeError):
    """A required KPI table is empty after publishing; ``rows`` holds the gate's rows."""

    def __init__(self, message: str, rows=()):
        super().__init__(message)
        self.rows = list(rows)


def zone_volume_series(traffic: DataFrame) -> DataFrame:
    """Mean vehicle count per zone as a long-format series, oldest first."""
    return traffic.select(
        F.col("event_hour").alias("time"),
        "avg_vehicle_count",
        F.col("zone").alias("metric"),
    ).orderBy("time")


def road_speed_series(speed: DataFrame) -> DataFrame:
    """Mean speed per road as a long-format series, oldest first."""
    return speed.select(
        F.col("event_hour").alias("time"),
        "avg_speed",
        F.col("road_id").alias("metric"),
    ).orderBy("time")


def top_congested_zones(congestion: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest, most congested zone buckets (a top-k, planned as one sorted take)."""
    return (
        congestion.orderBy(
            F.col("event_hour").desc(), F.col("congestion_rate").desc(), F.col("zone").asc()
        )
        .limit(n)
        .select("zone", "event_hour", "congestion_rate", "avg_speed", "avg_occupancy")
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One labelled row count per table, stacked in the given order."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("count")).select(F.lit(label).alias("table"), "count")
        for label, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def gate(counts: DataFrame, may_be_empty=MAY_BE_EMPTY) -> DataFrame:
    """Check that every table but the optional ones has rows.

    Returns the four ``(table, count, passed)`` rows, computed once; raises
    ``KpiGateError`` naming the empty tables when a required one is empty.
    The collected result is one row per table, never the tables' data.
    """
    checked = counts.select(
        "table",
        "count",
        (F.col("table").isin(*may_be_empty) | (F.col("count") > 0)).alias("passed"),
    )
    rows = checked.collect()
    failed = [r["table"] for r in rows if not r["passed"]]
    if failed:
        raise KpiGateError("empty KPI table(s): " + ", ".join(failed), rows)
    return counts.sparkSession.createDataFrame(rows, checked.schema)


def settled(counts: DataFrame) -> DataFrame:
    """A small report computed now, so later writes to its tables cannot change it."""
    return counts.sparkSession.createDataFrame(counts.collect(), counts.schema)
