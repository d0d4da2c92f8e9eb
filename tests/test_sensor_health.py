"""Sensor health on a hand-built registry and two reading feeds."""

from __future__ import annotations

import datetime as _dt

from roadflow.operators.quality import sensor_health

T0 = _dt.datetime(2025, 10, 21, 8, 0, 0)
FEED = "sensor_id string, event_time timestamp, vehicle_count int, average_speed double, occupancy_rate double"


def test_each_flag_follows_registry_status_and_valid_readings(spark):
    # Made-up registry and readings; each sensor exercises one case.
    registry = spark.createDataFrame(
        [
            ("ok", "active"),
            ("quiet", "active"),  # only invalid readings: silent
            ("gone", "retired"),  # still reporting: off duty
            ("fixing", "maintenance"),  # nothing at all
            ("unknown_state", None),
            ("side", "active"),  # reports only on the second feed
        ],
        "sensor_id string, status string",
    )
    raw = spark.createDataFrame(
        [
            ("ok", T0, 5, 40.0, 10.0),
            ("ok", T0 + _dt.timedelta(minutes=5), 5, 40.0, 10.0),
            ("quiet", T0, -1, 40.0, 10.0),
            ("quiet", None, 5, 40.0, 10.0),
            ("gone", T0, 3, 30.0, 5.0),
            ("stray", T0, 1, float("nan"), 5.0),  # not in the registry
            (None, T0, 1, 20.0, 5.0),
            ("unknown_state", T0, 2, 25.0, 101.0),
        ],
        FEED,
    )
    measurements = spark.createDataFrame(
        [("side", T0 + _dt.timedelta(hours=1), 4, 50.0, 20.0), ("ok", T0, 5, float("inf"), 10.0)],
        FEED,
    )
    got = {
        r.sensor_id: (r.status, r.registered, r.readings, r.valid_readings, r.last_valid_time, r.silent, r.off_duty_reports)
        for r in sensor_health([raw, measurements], registry).collect()
    }
    assert got == {
        "ok": ("active", True, 3, 2, T0 + _dt.timedelta(minutes=5), False, False),
        "quiet": ("active", True, 2, 0, None, True, False),
        "gone": ("retired", True, 1, 1, T0, False, True),
        "fixing": ("maintenance", True, 0, 0, None, False, False),
        "unknown_state": (None, True, 1, 0, None, False, False),
        "side": ("active", True, 1, 1, T0 + _dt.timedelta(hours=1), False, False),
        "stray": (None, False, 1, 0, None, False, False),
        None: (None, False, 1, 1, T0, False, False),
    }
