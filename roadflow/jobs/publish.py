"""Copy the KPI tables to the dashboards' database: ``spark-submit publish.py --jdbc-url ...``."""

from __future__ import annotations

from pyspark.sql import SparkSession

from roadflow.config import StoragePaths
from roadflow.jobs.options import parser, stored
from roadflow.plans.publish import Target, check_published, publish_kpis
from roadflow.sources.catalog import CatalogTarget
from roadflow.sources.jdbc import JdbcTarget


def main(arguments: list[str] | None = None) -> None:
    options = parser("Copy the KPI tables to the dashboards' database and check them")
    options.add_argument("--analytics-path", default=StoragePaths().analytics, type=stored)
    to = options.add_mutually_exclusive_group(required=True)
    to.add_argument("--jdbc-url")
    to.add_argument("--catalog-database", help="publish to tables of this catalog database instead")
    options.add_argument("--jdbc-user")
    options.add_argument("--jdbc-password")
    options.add_argument("--jdbc-driver", default=JdbcTarget.driver)
    options.add_argument("--mode", choices=("overwrite", "append"), default="overwrite")
    given = options.parse_args(arguments)
    target: Target = CatalogTarget(database=given.catalog_database)
    if given.jdbc_url:
        target = JdbcTarget(given.jdbc_url, given.jdbc_user, given.jdbc_password, given.jdbc_driver)
    spark = SparkSession.builder.appName("traffic-publish").getOrCreate()
    publish_kpis(spark, given.analytics_path, target, given.mode)
    check_published(spark, target).show(truncate=False)


if __name__ == "__main__":
    main()
