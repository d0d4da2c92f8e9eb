"""Forecasts against a plain guess, and thresholds given in another order."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from compare import duckdb_over
from roadflow.plans import kpis, readings


@pytest.mark.parametrize("start", [kpis.FORECAST_START, "2025-10-27 00:00:00", "2025-10-22 05:00:00"])
def test_forecast_is_close_to_what_followed(spark, mid_dir, start):
    found = kpis.volume_forecast(spark, mid_dir, start).collect()
    begin = dt.datetime.fromisoformat(start)
    past, at_hour = defaultdict(list), defaultdict(list)
    for r in kpis.hourly_traffic_by_zone(spark, mid_dir).collect():
        if r.event_hour < begin:
            past[r.zone].append(r.avg_vehicle_count)
            at_hour[r.zone, r.event_hour.hour].append(r.avg_vehicle_count)
    assert sorted((r.zone, r.event_hour) for r in found) == sorted((zone, begin + dt.timedelta(hours=i)) for zone in past for i in range(24))
    mean = lambda x: sum(x) / len(x)
    known = [r for r in found if r.actual_vehicle_count is not None]
    guess = [mean(at_hour.get((r.zone, r.event_hour.hour)) or past[r.zone]) for r in known]
    error = mean([abs(r.predicted_vehicle_count - r.actual_vehicle_count) for r in known])
    assert error <= 1.1 * mean([abs(g - r.actual_vehicle_count) for g, r in zip(guess, known, strict=True)])
    assert all(0 <= r.predicted_vehicle_count < float("inf") for r in found)


def test_order_of_thresholds_does_not_matter(spark, odd_dir):
    usual = kpis.threshold_sensitivity(spark, odd_dir).collect()
    turned = kpis.threshold_sensitivity(spark, odd_dir, (80, 60, 70), (25, 15, 20), (0.7, 0.5, 0.6)).collect()
    assert len(usual) == 27 and sorted(usual) == sorted(turned)


@pytest.mark.parametrize("tables", ["mid_dir", "odd_dir"])
def test_disagreement_matches_sql(spark, request, tables):
    """Compared by distance, since many gaps end in a half of the last digit."""
    folder = request.getfixturevalue(tables)
    found = sorted(map(tuple, readings.sensor_disagreement(spark, folder).collect()))
    want = sorted(duckdb_over(folder).execute(readings.SENSOR_DISAGREEMENT_SQL).fetchall())
    assert found and [r[:3] for r in found] == [r[:3] for r in want]
    assert all(math.isclose(a, b, rel_tol=0, abs_tol=1e-9) for x, y in zip(found, want, strict=True) for a, b in zip(x[3:], y[3:], strict=True))
