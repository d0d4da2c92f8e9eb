"""Refresh the KPI tables from the raw layer: ``spark-submit refresh.py --lookback-minutes 60``."""

from __future__ import annotations

import datetime as _dt
import time

from pyspark.sql import SparkSession

from roadflow.config import CONGESTION_THRESHOLD, LOOKBACK_MINUTES, OCCUPANCY_THRESHOLD, SPEED_THRESHOLD, KpiSettings, StoragePaths
from roadflow.jobs.options import parser, stored
from roadflow.plans.refresh import RefreshPaths, refresh_kpis
from roadflow.sources.files import names_in
from roadflow.sources.lake import read_raw_layer
from roadflow.sources.lock import one_at_a_time


def wait_for_readings(spark: SparkSession, path: str, seconds: float, interval: float) -> None:
    """Return once the raw layer has a date; raise ``FileNotFoundError`` if none appears in time."""
    deadline = time.monotonic() + seconds
    while not any(name.startswith("dt=") for name in names_in(spark, path)):
        if time.monotonic() >= deadline:
            raise FileNotFoundError(f"no readings under {path} after {seconds:g} seconds")
        time.sleep(interval)


def main(arguments: list[str] | None = None) -> None:
    paths = StoragePaths()
    options = parser("Refresh the KPI tables from the raw layer")
    options.add_argument("--raw-path", default=paths.raw, type=stored)
    options.add_argument("--processed-path", default=paths.processed, type=stored)
    options.add_argument("--analytics-path", default=paths.analytics, type=stored)
    options.add_argument("--bad-records-path", default=paths.bad_records, type=stored, help="empty: keep no rejects")
    options.add_argument("--wait-seconds", type=int, default=120, help="wait so long for the first readings")
    options.add_argument("--wait-interval", type=int, default=5)
    options.add_argument("--as-of", help="UTC time that the lookback ends at; by default now")
    options.add_argument("--lookback-minutes", type=int, default=LOOKBACK_MINUTES, help="0: all history")
    options.add_argument("--occupancy-threshold", type=float, default=OCCUPANCY_THRESHOLD)
    options.add_argument("--speed-threshold", type=float, default=SPEED_THRESHOLD)
    options.add_argument("--congestion-threshold", type=float, default=CONGESTION_THRESHOLD)
    given = options.parse_args(arguments)
    settings = KpiSettings(
        as_of=given.as_of or _dt.datetime.now(_dt.timezone.utc),
        lookback_minutes=given.lookback_minutes,
        occupancy_threshold=given.occupancy_threshold,
        speed_threshold=given.speed_threshold,
        congestion_threshold=given.congestion_threshold,
    )
    spark = SparkSession.builder.appName("traffic-kpis").getOrCreate()
    wait_for_readings(spark, given.raw_path, given.wait_seconds, given.wait_interval)
    outputs = RefreshPaths(processed=given.processed_path, analytics=given.analytics_path, rejects=given.bad_records_path)
    with one_at_a_time(spark, given.analytics_path):
        refresh_kpis(spark, read_raw_layer(spark, given.raw_path), outputs, settings, stored_dt_is_event_date=True).show(truncate=False)


if __name__ == "__main__":
    main()
