"""A lock that lets one refresh of a lake run at a time, kept as a file beside its tables."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from roadflow.sources.files import hadoop_path

#: A lock this old is taken to be left over from a run that was killed.
STALE_SECONDS = 3600.0


class RefreshRunningError(RuntimeError):
    """Another refresh of the same lake is still running."""


@contextmanager
def one_at_a_time(spark: SparkSession, folder: str, stale_seconds: float = STALE_SECONDS) -> Iterator[None]:
    """Hold the lock of ``folder`` while the body runs; raise ``RefreshRunningError`` if another run holds it.

    The file system creates the lock only if it is absent, so of two runs that
    start together one fails.
    """
    files, lock = hadoop_path(spark, f"{folder.rstrip('/')}/_refresh.lock")
    stale = files.exists(lock) and time.time() - files.getFileStatus(lock).getModificationTime() / 1000 > stale_seconds
    try:
        files.create(lock, bool(stale)).close()
    except Exception as error:
        if files.exists(lock):
            raise RefreshRunningError(f"a refresh of {folder} is running") from error
        raise
    try:
        yield
    finally:
        files.delete(lock, False)
