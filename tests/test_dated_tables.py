"""Dates are replaced whole, and a write that breaks off changes nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.sources.dated import COMMITS_BETWEEN_REWRITES, DatedTable
from roadflow.sources.files import names_in

SCHEMA = T.StructType([T.StructField("zone", T.StringType()), T.StructField("n", T.LongType()), T.StructField("dt", T.DateType())])
DAYS = [dt.date(2025, 10, day) for day in (1, 2, 3)]


def rows(spark, *items):
    return spark.createDataFrame([(zone, n, DAYS[day] if day is not None else None) for zone, n, day in items], SCHEMA)


def stored(table):
    return sorted((r.zone, r.n) for r in table.read().collect())


def test_only_touched_rows_and_dates_change(spark, scratch):
    table = DatedTable(spark, f"{scratch}/table", SCHEMA)
    assert not table.exists() and stored(table) == []
    table.merge(rows(spark, ("a", 1, 0), ("b", 2, 0), ("c", 3, 1), ("é", 4, None)), ["zone"])
    table.merge(rows(spark, ("a", 10, 0), ("d", 5, 2), ("é", 40, None)), ["zone"])
    assert stored(table) == [("a", 10), ("b", 2), ("c", 3), ("d", 5), ("é", 40)]
    table.merge(rows(spark), ["zone"])
    assert len(names_in(spark, f"{scratch}/table")) == 2


def test_a_broken_write_leaves_the_table_and_can_be_repeated(spark, scratch):
    table = DatedTable(spark, f"{scratch}/table", SCHEMA)
    table.replace(rows(spark, ("a", 1, 0), ("b", 2, 1)))
    fails = F.udf(lambda n: n // (n - 6), "long")
    change = rows(spark, ("a", 5, 0), ("b", 6, 1)).repartition(2, "zone")
    with pytest.raises(Exception, match="ZeroDivisionError"):
        table.replace(change.withColumn("n", fails("n")))
    # What a crash after some files leaves behind: data without the mark of a complete write.
    change.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("dt").parquet(f"{scratch}/table/commit=000000000007")
    assert stored(table) == [("a", 1), ("b", 2)]
    table.replace(change)
    assert stored(table) == [("a", 5), ("b", 6)]


def test_many_commits_are_gathered(spark, scratch):
    table = DatedTable(spark, f"{scratch}/table", SCHEMA)
    for n in range(COMMITS_BETWEEN_REWRITES + 2):
        table.merge(rows(spark, ("a", n, 0), (f"z{n % 3}", n, n % 3)), ["zone", "dt"])
    assert stored(table) == [("a", 21), ("z0", 21), ("z1", 19), ("z2", 20)]
    assert len(names_in(spark, f"{scratch}/table")) == 3
