"""Tables in the Spark session's catalog, as a publish target beside JDBC.

A deployment without a dashboards database (or a test) publishes the KPI
tables as catalog tables instead: the same create-if-absent, overwrite keeps
the definition, append adds rows behaviour, stored as Parquet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadflow.session import scratch_path


@dataclass(frozen=True)
class CatalogTarget:
    """A catalog database; new tables are created under ``location`` when given."""

    database: str | None = None
    location: str | None = None

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`" if self.database else f"`{table}`"


def new_database(spark: SparkSession) -> CatalogTarget:
    """A database of this run's own, so that tables of the same names elsewhere stay as they are."""
    location = scratch_path(spark, "published")
    name = location.rsplit("/", 1)[-1].replace("-", "_")
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '{location}'")
    return CatalogTarget(database=name, location=location)


def write_table(df: DataFrame, target: CatalogTarget, table: str, mode: str = "overwrite") -> None:
    """Write ``df`` to ``table``, creating it when absent.

    An existing table keeps its definition: rows are inserted by the table's
    own column order, replacing its rows (overwrite) or adding to them (append).
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unsupported mode {mode!r}")
    spark = df.sparkSession
    name = target.qualified(table)
    if spark.catalog.tableExists(name):
        columns = spark.table(name).columns
        df.select(*columns).write.insertInto(name, overwrite=(mode == "overwrite"))
        return
    writer = df.write.format("parquet").mode("errorifexists")
    if target.location:
        writer = writer.option("path", f"{target.location.rstrip('/')}/{table}")
    writer.saveAsTable(name)


def read_table(spark: SparkSession, target: CatalogTarget, table: str) -> DataFrame:
    """The table as stored now; a missing table is an error."""
    return spark.table(target.qualified(table))
