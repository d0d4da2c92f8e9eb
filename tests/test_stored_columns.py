"""Reports that leave a reading's columns as stored, and jobs that leave other tables alone."""

import datetime as dt

from roadflow.operators.enrich import road_class_lookup
from roadflow.operators.quality import rejected_readings_compat, repeated_readings
from roadflow.plans import lake, messages
from roadflow.schemas import RAW_READING

TIME = dt.datetime(2025, 10, 22, 8, 0)
OTHER_DAY = dt.date(2025, 10, 21)


def _readings(spark):
    row = ("s1", "r1", "avenue", "center", -1, 30.0, 20.0, TIME)
    return spark.createDataFrame([(*row, OTHER_DAY), (*row, OTHER_DAY), (*row, None)], RAW_READING)


def test_stored_date_is_kept(spark):
    readings = _readings(spark)
    classes = spark.createDataFrame([("avenue", 50.0, 40)], "road_type string, speed_limit double, capacity int")
    stored = sorted(map(str, readings.collect()))
    assert sorted(map(str, rejected_readings_compat(readings).collect())) == stored
    assert sorted(map(str, road_class_lookup(readings, classes).select(*readings.columns).collect())) == stored
    (repeated,) = repeated_readings(readings).collect()
    assert (repeated["dt"], repeated["copies"]) == (OTHER_DAY, 2)


def test_replay_publishes_one_keyless_message_per_reading(spark, tmp_path):
    from roadflow.sources.topic import TopicSource

    _readings(spark).write.parquet(f"{tmp_path}/raw_readings.parquet")
    topic = TopicSource(format="parquet", path=f"{tmp_path}/topic")
    assert messages.replay_readings(spark, str(tmp_path), topic).count() == 3
    held = topic.read_batch(spark)
    assert held.count() == held.filter("key IS NULL").count() == 3


def test_row_counts_leave_existing_tables_alone(spark, tmp_path):
    _readings(spark).write.parquet(f"{tmp_path}/raw_readings.parquet")
    spark.range(7).write.option("path", f"{tmp_path}/live").saveAsTable("kpi_traffic_by_zone")
    try:
        assert lake.kpi_row_counts(spark, str(tmp_path)).count() == 4
        assert spark.table("kpi_traffic_by_zone").count() == 7
    finally:
        spark.sql("DROP TABLE kpi_traffic_by_zone")
