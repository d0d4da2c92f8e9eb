"""Readings held against the registries: wrong copies of road and zone, and the effect of maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.validity import is_valid
from roadflow.operators.quality import as_readings

#: Length of the maintenance windows' time bins.
_DAY_MICROS = 86_400_000_000


def registry_mismatches(readings: DataFrame, sensors: DataFrame, roads: DataFrame) -> DataFrame:
    """Where readings of registered sensors name another road, road type or zone than the registries.

    One row per (sensor_id, field, reported) with the registered value, the
    number of such readings and their first and last event time. Road type and
    zone are compared only if the registered road is known. NULL equals NULL and
    differs from any text.

    Readings are counted by what they claim before the registries are joined, so a
    busy sensor is a few rows by then.
    """
    fields = ["road_id", "road_type", "zone"]
    claims = as_readings(readings).where(F.col("sensor_id").isNotNull()).groupBy("sensor_id", *fields)
    claims = claims.agg(F.count(F.lit(1)).alias("n"), F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    known = sensors.select("sensor_id", F.col("road_id").alias("own_road_id")).join(
        roads.select(F.col("road_id").alias("own_road_id"), F.col("road_type").alias("own_road_type"), F.col("zone").alias("own_zone"), F.lit(True).alias("road_known")),
        "own_road_id",
        "left",
    )
    compared = F.array(
        *[
            F.when(
                ~F.col(field).eqNullSafe(F.col(f"own_{field}")) & (F.lit(field == "road_id") | F.col("road_known")),
                F.struct(F.lit(field).alias("field"), F.col(field).alias("reported"), F.col(f"own_{field}").alias("registered")),
            )
            for field in fields
        ]
    )
    differing = claims.join(known, "sensor_id").select("sensor_id", "n", "first", "last", F.explode(F.filter(compared, lambda x: x.isNotNull())).alias("x"))
    return differing.groupBy("sensor_id", "x.field", "x.reported", "x.registered").agg(
        F.sum("n").alias("reading_count"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen")
    )


def maintenance_effect(readings: DataFrame, history: DataFrame, days: int = 3) -> DataFrame:
    """Each finished maintenance period with the share of invalid readings before and after it.

    The two windows are the ``days`` before its start and after its end; a reading
    counts in every window that holds it. Windows and readings are cut into bins of
    as many days, so they meet by an equality join on sensor and bin: a window lies
    in at most two bins. Readings of one moment are counted together first.
    """
    width = int(days) * _DAY_MICROS
    start, end = F.unix_micros("valid_from"), F.unix_micros("valid_to")
    periods = history.where((F.col("status") == "maintenance") & (F.col("valid_to") > F.col("valid_from")))
    periods = periods.select("sensor_id", "valid_from", "valid_to")
    sides = F.array(F.struct(F.lit(True).alias("before"), (start - width).alias("low"), start.alias("high")), F.struct(F.lit(False).alias("before"), end.alias("low"), (end + width).alias("high")))
    bin_of = lambda micros: F.floor(micros / F.lit(width))
    windows = periods.select("*", F.explode(sides).alias("w")).select("*", F.explode(F.sequence(bin_of(F.col("w.low")), bin_of(F.col("w.high") - 1))).alias("bin"))
    moments = as_readings(readings).select("sensor_id", F.unix_micros("event_time").alias("at"), (~is_valid()).cast("long").alias("invalid"))
    moments = moments.where(F.col("sensor_id").isNotNull() & F.col("at").isNotNull()).groupBy("sensor_id", "at").agg(F.count(F.lit(1)).alias("n"), F.sum("invalid").alias("invalid"))
    inside = windows.join(moments.withColumn("bin", bin_of(F.col("at"))), ["sensor_id", "bin"]).where((F.col("at") >= F.col("w.low")) & (F.col("at") < F.col("w.high")))
    keys = ["sensor_id", "valid_from", "valid_to"]
    side = lambda before, column: F.sum(F.when(F.col("w.before") == before, F.col(column)))
    sums = inside.groupBy(*keys).agg(
        side(True, "n").alias("n_before"), side(True, "invalid").alias("invalid_before"), side(False, "n").alias("n_after"), side(False, "invalid").alias("invalid_after")
    )
    return periods.join(sums, keys, "left").select(
        *keys,
        F.coalesce("n_before", F.lit(0)).alias("readings_before"),
        (F.col("invalid_before") / F.col("n_before")).alias("invalid_share_before"),
        F.coalesce("n_after", F.lit(0)).alias("readings_after"),
        (F.col("invalid_after") / F.col("n_after")).alias("invalid_share_after"),
    )
