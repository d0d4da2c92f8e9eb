"""JDBC tables for the dashboards' database."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcTarget:
    """A database reached over JDBC. The driver class must be on the classpath."""

    url: str
    user: str | None = None
    password: str | None = None
    driver: str = "org.postgresql.Driver"
    batch_size: int = 10_000
    num_partitions: int | None = None

    def properties(self) -> dict:
        props = {"driver": self.driver, "batchsize": str(self.batch_size)}
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        return props


def write_table(df: DataFrame, target: JdbcTarget, table: str, mode: str = "overwrite") -> None:
    """Write ``df`` to ``table``, creating it when absent.

    Overwrite truncates an existing table instead of dropping it, so its
    definition, grants and indexes survive; append adds rows. Each task
    inserts its partition in batches; ``num_partitions`` caps the number of
    concurrent connections.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unsupported mode {mode!r}")
    out = df
    if target.num_partitions:
        out = out.coalesce(target.num_partitions)
    props = target.properties()
    (
        out.write.format("jdbc")
        .option("url", target.url)
        .option("dbtable", table)
        .option("truncate", "true")
        .options(**props)
        .mode(mode)
        .save()
    )


def read_table(spark: SparkSession, target: JdbcTarget, table: str) -> DataFrame:
    """Read a table back; filters are evaluated by Spark, not pushed to the database."""
    return (
        spark.read.format("jdbc")
        .option("url", target.url)
        .option("dbtable", table)
        .option("pushDownPredicate", "false")
        .options(**target.properties())
        .load()
    )
