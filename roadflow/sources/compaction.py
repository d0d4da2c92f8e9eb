"""Few large files in place of the many small ones that streaming leaves in the raw layer.

The ingest keeps a log of the files it wrote to the raw layer, so those are never
touched. Compacted readings go to a folder beside the layer, each run in one of
its own, followed by a list of all files whose readings they hold. Readers
take what the ingest wrote and what was compacted, less the files on the newest
complete list. A run that breaks off leaves no complete list and changes nothing.

Listed files are no longer read and can be left to the storage's own retention.
As in any scan, the names of all files pass through the driver.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.schemas import RAW_READING
from roadflow.sources.files import exists, names_in

ROWS_PER_FILE = 1_000_000
#: Readings that one task sorts and writes, about; a task writes whole files.
ROWS_PER_TASK = 1_000_000

_SUFFIX = "_compacted"


def _store(path: str) -> str:
    return f"{path.rstrip('/')}{_SUFFIX}"


def _runs(spark: SparkSession, path: str) -> list[str]:
    """Numbers of the complete runs, oldest first."""
    store = _store(path)
    lists = [name.removeprefix("replaced-") for name in names_in(spark, store) if name.startswith("replaced-")]
    return [run for run in lists if exists(spark, f"{store}/replaced-{run}/_SUCCESS")]


def is_compacted(spark: SparkSession, path: str) -> bool:
    """Whether any readings of this layer were compacted."""
    return bool(_runs(spark, path))


def _scan(spark: SparkSession, base: str, files: list[str]) -> DataFrame | None:
    return spark.read.schema(RAW_READING).option("basePath", base).parquet(*files) if files else None


def _files_of(spark: SparkSession, *paths: str) -> set[str]:
    return {unquote(name) for path in paths for name in spark.read.schema(RAW_READING).parquet(path).inputFiles()}


def _current(spark: SparkSession, path: str) -> tuple[list[str], list[str], set[str]]:
    """The files to read as the ingest wrote them, those to read as compacted, and those that are replaced."""
    store, runs = _store(path), _runs(spark, path)
    replaced = {r[0] for r in spark.read.text(f"{store}/replaced-{runs[-1]}").collect()} if runs else set()
    landed = _files_of(spark, path) - replaced
    compacted = _files_of(spark, *[f"{store}/run={run}" for run in runs]) - replaced
    return sorted(landed), sorted(compacted), replaced


def _read(spark: SparkSession, path: str, landed: list[str], compacted: list[str], *more) -> DataFrame:
    parts = [part.select(*RAW_READING.fieldNames(), *more) for part in (_scan(spark, path, landed), _scan(spark, _store(path), compacted)) if part is not None]
    if not parts:
        return spark.createDataFrame([], RAW_READING).select(*RAW_READING.fieldNames(), *[F.lit(None).cast("string").alias("file") for _ in more])
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """The raw layer with each reading once, compacted or not."""
    landed, compacted, _ = _current(spark, path)
    return _read(spark, path, landed, compacted)


def _partition(file: str) -> str:
    """The ``dt=.../zone=...`` part of a file's name."""
    return "/".join(file.split("/")[-3:-1])


def compact_raw_layer(spark: SparkSession, path: str, rows_per_file: int = ROWS_PER_FILE, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Merge the files of every partition in which readings landed since the last run.

    Returns a row per (dt, zone): ``row_count`` and ``file_count`` afterwards, the
    latter at most row_count / rows_per_file rounded up. The ingest may go on
    meanwhile: what it lands after the files were listed is left for the next run.
    """
    landed, compacted, replaced = _current(spark, path)
    touched = {_partition(file) for file in landed}
    merged = [file for file in compacted if _partition(file) in touched]
    if landed:
        rows = _read(spark, path, landed, merged)
        keys = ["dt", "zone"]
        sizes = rows.groupBy(*[F.col(k).alias(f"own_{k}") for k in keys]).agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("files"))
        same = F.col("dt").eqNullSafe(F.col("own_dt")) & F.col("zone").eqNullSafe(F.col("own_zone"))
        # The share of a row follows from the row itself, so a repeated task writes the same file.
        dealt = rows.join(sizes, same).withColumn("share", F.pmod(F.xxhash64(*RAW_READING.fieldNames()), F.col("files")))
        number = f"{len(names_in(spark, _store(path))):09d}"  # interrupted runs count too
        marked = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        tasks = max(spark.sparkContext.defaultParallelism, -(-rows.count() // rows_per_task))
        # Ranges hold about as many readings each; hashed, several large files could meet in one task.
        dealt.repartitionByRange(tasks, *keys, "share").select(*RAW_READING.fieldNames()).write.options(**marked).partitionBy(*keys).parquet(f"{_store(path)}/run={number}")
        names = spark.createDataFrame([(file,) for file in sorted({*replaced, *landed, *merged})], "value string")
        names.write.options(**marked).text(f"{_store(path)}/replaced-{number}")
        landed, compacted, _ = _current(spark, path)
    stored = _read(spark, path, landed, compacted, F.col("_metadata.file_path").alias("file"))
    return stored.groupBy("dt", "zone").agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("file").alias("file_count"))
