"""Input tables of the reports, read from one folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.schemas import (
    RAW_READING,
    ROAD_CLASSES,
    ROADS,
    SENSOR_MEASUREMENT,
    SENSOR_STATUS,
    SENSORS,
    TOPIC_MESSAGE,
)
from roadflow.session import use_utc
from roadflow.sources.lake import read_table


def raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "raw_readings", RAW_READING)


def traffic_messages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "traffic_messages", TOPIC_MESSAGE)


def sensor_measurements(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "sensor_measurements", SENSOR_MEASUREMENT)


def sensors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensors", SENSORS)


def sensor_status_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_status_history", SENSOR_STATUS)


def roads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "roads", ROADS)


def road_classes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "road_classes", ROAD_CLASSES)
