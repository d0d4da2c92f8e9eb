"""Sketch-based reports, checked against exact figures within their stated error.

DuckDB computes the exact group sizes, ranks and distinct counts over the same
tables; each estimate must fall inside the error its report promises.
"""

from __future__ import annotations

import pytest

from compare import duckdb_over
from roadflow.config import HOURLY_BUCKET_SECONDS
from roadflow.plans import readings
from roadflow.plans.readings import READINGS_SQL, VALID_SQL, bucket_sql

CLEAN_SQL = f"WITH {READINGS_SQL}, clean AS (SELECT * FROM readings WHERE {VALID_SQL})"


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_speed_quantiles_are_observed_speeds_within_rank_error(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = readings.speed_quantiles_by_road(spark, path).toPandas()
    assert (got["median_speed"] <= got["p85_speed"]).all()
    con = duckdb_over(path)
    con.register("got", got)
    groups = con.execute(f"{CLEAN_SQL} SELECT count(*) FROM (SELECT DISTINCT dt, road_id FROM clean)").fetchone()[0]
    assert groups == len(got) > 0
    wrong = con.execute(
        f"""{CLEAN_SQL},
        estimates AS (
          SELECT dt, road_id, 0.5 AS q, median_speed AS v, event_count FROM got
          UNION ALL SELECT dt, road_id, 0.85 AS q, p85_speed AS v, event_count FROM got
        ),
        ranks AS (
          SELECT e.dt, e.road_id, e.q, e.v, e.event_count, count(*) AS n,
                 count(*) FILTER (WHERE c.average_speed < e.v) AS below,
                 count(*) FILTER (WHERE c.average_speed <= e.v) AS at_or_below,
                 bool_or(c.average_speed = e.v) AS observed
          FROM estimates e JOIN clean c ON c.dt = e.dt AND c.road_id = e.road_id
          GROUP BY e.dt, e.road_id, e.q, e.v, e.event_count
        )
        SELECT * FROM ranks
        WHERE n <> event_count OR NOT observed
           OR below > q * n + 0.01 * n OR at_or_below < q * n - 0.01 * n"""
    ).fetchall()
    assert wrong == []


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_active_sensor_estimates_within_error(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = readings.approx_active_sensors(spark, path).toPandas()
    con = duckdb_over(path)
    con.register("got", got)
    hour = bucket_sql(HOURLY_BUCKET_SECONDS)
    wrong = con.execute(
        f"""{CLEAN_SQL},
        exact AS (
          SELECT CAST({hour} AS DATE) AS dt, {hour} AS event_hour, zone,
                 count(DISTINCT sensor_id) AS c, count(*) AS n
          FROM clean GROUP BY ALL
        )
        SELECT * FROM exact e FULL JOIN got g
          ON e.dt = g.dt AND e.event_hour = g.event_hour AND e.zone = g.zone
        WHERE e.zone IS NULL OR g.zone IS NULL OR g.event_count <> e.n
           OR abs(g.active_sensors - e.c) > greatest(1, 0.15 * e.c)"""
    ).fetchall()
    assert wrong == []
    assert len(got) > 0
