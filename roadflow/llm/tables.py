"""Reading, freezing and slicing the tables these operators work on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roadflow.session import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, and what was
    computed once is not computed again.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, name)
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of one text column, or a single longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = batch.column(column).cast(pa.large_string()).fill_null("")
        ends = np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset + 1 : lengths.offset + len(lengths) + 1]
        start, base = 0, np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset]
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, base + size, side="right")))
            yield batch.slice(start, stop - start)
            start, base = stop, ends[stop - 1]
