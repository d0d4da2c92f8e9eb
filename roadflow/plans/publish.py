"""The publish job: KPI snapshots -> database tables, then the non-empty gate.

Tables are loaded one after another, so a dashboard may briefly see a mix of
two refreshes; the gate runs once all four are in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators.reports import PUBLISHED_TABLES, gate, row_counts
from roadflow.sources import catalog, jdbc
from roadflow.sources.catalog import CatalogTarget
from roadflow.sources.jdbc import JdbcTarget
from roadflow.sources.lake import read_kpi_table

Target = JdbcTarget | CatalogTarget


def _io(target: Target):
    """The writer and reader of a target: JDBC tables or catalog tables."""
    if isinstance(target, JdbcTarget):
        return jdbc.write_table, jdbc.read_table
    return catalog.write_table, catalog.read_table


def publish_kpis(
    spark: SparkSession, analytics_path: str, target: Target, mode: str = "overwrite"
) -> DataFrame:
    """Copy the four KPI tables to ``kpi_*`` database tables; return rows read back.

    A snapshot folder with no data files publishes an empty table; a missing
    folder is an error. Overwrite empties an existing table and keeps its
    definition; append adds rows.
    """
    write_table, read_table = _io(target)
    for name, table in PUBLISHED_TABLES.items():
        write_table(read_kpi_table(spark, analytics_path, name), target, table, mode)
    published = {table: read_table(spark, target, table) for table in PUBLISHED_TABLES.values()}
    return row_counts(published).withColumnRenamed("count", "row_count")


def published_row_counts(spark: SparkSession, target: Target) -> DataFrame:
    """Row counts of the four published tables, read back from the target."""
    _, read_table = _io(target)
    published = {table: read_table(spark, target, table) for table in PUBLISHED_TABLES.values()}
    return row_counts(published)


def check_published(spark: SparkSession, target: Target) -> DataFrame:
    """Row counts of the published tables with the gate applied (raises when one is empty)."""
    _, read_table = _io(target)
    published = {table: read_table(spark, target, table) for table in PUBLISHED_TABLES.values()}
    return gate(row_counts(published))
