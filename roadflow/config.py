"""Job settings: thresholds, bucket width, lookback window and storage paths."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

#: Default KPI thresholds and widths.
BUCKET_SECONDS = 300
HOURLY_BUCKET_SECONDS = 3600
LOOKBACK_MINUTES = 60
OCCUPANCY_THRESHOLD = 70.0
SPEED_THRESHOLD = 20.0
CONGESTION_THRESHOLD = 0.6

#: Wire format of event times and the topic's default name.
EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
TOPIC = "traffic-events"
TRIGGER_INTERVAL = "30 seconds"


@dataclass(frozen=True)
class KpiSettings:
    """Parameters of one KPI refresh.

    ``as_of`` fixes "now" once for every output of a run, so all tables agree.
    It is required whenever the lookback is on (``lookback_minutes > 0``);
    with the lookback off every valid reading counts and ``as_of`` may be None.
    """

    as_of: _dt.datetime | str | None = None
    lookback_minutes: int = LOOKBACK_MINUTES
    occupancy_threshold: float = OCCUPANCY_THRESHOLD
    speed_threshold: float = SPEED_THRESHOLD
    congestion_threshold: float = CONGESTION_THRESHOLD
    bucket_seconds: int = BUCKET_SECONDS

    def __post_init__(self):
        if self.lookback_minutes and self.lookback_minutes > 0 and self.as_of is None:
            raise ValueError("as_of is required when the lookback window is on")
        if self.bucket_seconds <= 0:
            raise ValueError("bucket_seconds must be positive")

    @property
    def lookback_on(self) -> bool:
        return bool(self.lookback_minutes) and self.lookback_minutes > 0

    def as_of_datetime(self) -> _dt.datetime | None:
        return to_utc_datetime(self.as_of)

    def cutoff(self) -> _dt.datetime | None:
        """Oldest event time inside the lookback window, or None when it is off."""
        if not self.lookback_on:
            return None
        return self.as_of_datetime() - _dt.timedelta(minutes=self.lookback_minutes)


def to_utc_datetime(value: _dt.datetime | str | None) -> _dt.datetime | None:
    """A naive UTC datetime from a datetime or 'yyyy-MM-dd HH:mm:ss' text."""
    if value is None:
        return None
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is not None:
        value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return value


@dataclass(frozen=True)
class StoragePaths:
    """Locations of the lake's layers.

    A path that starts with ``/`` and has no scheme is placed under ``base``
    (for example ``hdfs://namenode:8020``); anything else is used as given.
    ``bad_records`` set to None turns the reject and dead-letter sinks off.
    """

    base: str = ""
    raw: str = "/data/raw/traffic"
    processed: str = "/data/processed/traffic"
    analytics: str = "/data/analytics/traffic"
    bad_records: str | None = "/data/bad/traffic_processed"
    raw_checkpoint: str = "/data/checkpoints/traffic_raw"
    raw_bad_records: str | None = "/data/bad/traffic_raw"
    extra: dict = field(default_factory=dict)

    def resolve(self, path: str | None) -> str | None:
        return resolve_path(path, self.base)


def resolve_path(path: str | None, base: str = "") -> str | None:
    """Prefix an absolute, scheme-less path with the storage base URI."""
    if path is None or path == "":
        return None
    if "://" in path or not base:
        return path
    if path.startswith("/"):
        return base.rstrip("/") + path
    return path


def settings_at(as_of=None, lookback_minutes: int = LOOKBACK_MINUTES, **kw) -> KpiSettings:
    """KPI settings for a refresh at ``as_of``; without one the lookback is off and every valid reading counts."""
    return KpiSettings(as_of=as_of, lookback_minutes=0 if as_of is None else lookback_minutes, **kw)
