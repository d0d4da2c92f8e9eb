"""Tables stored by date, in which whole dates are replaced safely.

Every write makes a new commit folder, ``commit=<number>/dt=<date>/...``, and
never touches an earlier one. Spark marks a folder as complete when all of its
files are in place, and a date is read from the newest complete commit that holds
it. A write that breaks off therefore changes nothing, and repeating it gives the
table it was meant to give. Readers keep the files they started with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.sources.files import exists, hadoop_path, names_in

#: After so many commits one rewrites every date, so that reading does not slow down.
COMMITS_BETWEEN_REWRITES = 20

_WHOLE = "-whole"


class DatedTable:
    """One table of ``schema`` at ``path``, stored by its ``dt`` column.

    One writer at a time. Commits that newer ones have replaced stay in the
    folder; those this object made itself are removed after the next rewrite.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType) -> None:
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._made: list[str] = []

    def _commits(self) -> list[str]:
        """Complete commits, newest first, back to the last that holds every date."""
        found = []
        for name in reversed(names_in(self.spark, self.path)):
            if name.startswith("commit=") and exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                found.append(name)
                if name.endswith(_WHOLE):
                    break
        return found

    def _folders(self) -> dict[str, str]:
        """The folder that each date is read from."""
        found: dict[str, str] = {}
        for commit in self._commits():
            for name in names_in(self.spark, f"{self.path}/{commit}"):
                if name.startswith("dt="):
                    found.setdefault(name, f"{self.path}/{commit}/{name}")
        return found

    def exists(self) -> bool:
        """Whether anything was ever stored."""
        return bool(self._commits())

    def read(self) -> DataFrame:
        """The table as it stands now; an absent one is empty."""
        folders = sorted(self._folders().values())
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders).select(*self.schema.fieldNames())

    def replace(self, rows: DataFrame, whole: bool = False) -> None:
        """Store rows in place of all earlier rows of their dates, or with ``whole`` of the whole table."""
        taken = [int(name.removeprefix("commit=").removesuffix(_WHOLE)) for name in names_in(self.spark, self.path) if name.startswith("commit=")]
        folder = f"{self.path}/commit={max(taken, default=0) + 1:012d}{_WHOLE if whole else ''}"
        writer = rows.select(*self.schema.fieldNames()).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.partitionBy("dt").parquet(folder)
        if whole:
            files, _ = hadoop_path(self.spark, self.path)
            for made in self._made[:-1]:  # the last one may still be read
                files.delete(hadoop_path(self.spark, made)[1], True)
            self._made = self._made[-1:]
        self._made.append(folder)

    def merge(self, changed: DataFrame, keys: list[str]) -> None:
        """Replace the rows whose keys are in ``changed`` and add new ones, rewriting only the dates these fall on.

        ``changed`` is read more than once, so it should be stored or persisted.
        """
        dates = [r[0] for r in changed.select("dt").distinct().collect()]
        if not dates:
            return
        whole = len(self._commits()) >= COMMITS_BETWEEN_REWRITES
        stored = self.read()
        if not whole:
            stored = stored.where(F.col("dt").isin([d for d in dates if d is not None]) | (F.col("dt").isNull() & F.lit(None in dates)))
        kept = stored.join(changed.select(*keys), keys, "left_anti")
        self.replace(kept.unionByName(changed.select(*stored.columns)), whole)
