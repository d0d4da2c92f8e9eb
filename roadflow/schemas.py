"""Schemas of every dataset the jobs read or write.

Column order matters: it is the order tables are written, published and
returned in, whatever order a file layout would give.
"""

from pyspark.sql import types as T

#: Fields of one JSON message on the sensor topic, as sent on the wire.
WIRE_READING = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("road_id", T.StringType()),
        T.StructField("road_type", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("vehicle_count", T.IntegerType()),
        T.StructField("average_speed", T.DoubleType()),
        T.StructField("occupancy_rate", T.DoubleType()),
        T.StructField("event_time", T.StringType()),
    ]
)

READING_FIELDS = [f.name for f in WIRE_READING.fields]

#: A landed reading: the wire fields with a parsed event time and its UTC date.
RAW_READING = T.StructType(
    WIRE_READING.fields[:-1]
    + [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("dt", T.DateType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_READING.fields]

#: A processed reading: a valid raw reading with its time bucket.
PROCESSED_READING = T.StructType(
    RAW_READING.fields + [T.StructField("event_hour", T.TimestampType())]
)

PROCESSED_COLUMNS = [f.name for f in PROCESSED_READING.fields]

#: One message as a stream source such as Kafka delivers it.
TOPIC_MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

DEAD_LETTER = T.StructType([T.StructField("raw_value", T.StringType())])

TRAFFIC_BY_ZONE = T.StructType(
    [
        T.StructField("dt", T.DateType()),
        T.StructField("event_hour", T.TimestampType()),
        T.StructField("zone", T.StringType()),
        T.StructField("avg_vehicle_count", T.DoubleType()),
        T.StructField("total_vehicle_count", T.LongType()),
        T.StructField("avg_speed", T.DoubleType()),
        T.StructField("avg_occupancy", T.DoubleType()),
        T.StructField("event_count", T.LongType()),
    ]
)

SPEED_BY_ROAD = T.StructType(
    [
        T.StructField("dt", T.DateType()),
        T.StructField("event_hour", T.TimestampType()),
        T.StructField("road_id", T.StringType()),
        T.StructField("road_type", T.StringType()),
        T.StructField("avg_speed", T.DoubleType()),
        T.StructField("avg_vehicle_count", T.DoubleType()),
        T.StructField("event_count", T.LongType()),
    ]
)

CONGESTION_BY_ZONE = T.StructType(
    [
        T.StructField("dt", T.DateType()),
        T.StructField("event_hour", T.TimestampType()),
        T.StructField("zone", T.StringType()),
        T.StructField("congestion_rate", T.DoubleType()),
        T.StructField("avg_occupancy", T.DoubleType()),
        T.StructField("avg_speed", T.DoubleType()),
        T.StructField("event_count", T.LongType()),
    ]
)

CRITICAL_ZONES = CONGESTION_BY_ZONE

#: KPI table name -> (schema, partition columns) as the KPI job stores them.
KPI_TABLES = {
    "traffic_by_zone": (TRAFFIC_BY_ZONE, ["dt", "zone"]),
    "speed_by_road": (SPEED_BY_ROAD, ["dt", "road_type"]),
    "congestion_by_zone": (CONGESTION_BY_ZONE, ["dt", "zone"]),
    "critical_zones": (CRITICAL_ZONES, ["dt", "zone"]),
}

SENSORS = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("road_id", T.StringType()),
        T.StructField("installed_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)

SENSOR_STATUS = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
    ]
)

ROADS = T.StructType(
    [
        T.StructField("road_id", T.StringType()),
        T.StructField("road_type", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("road_name", T.StringType()),
    ]
)

ROAD_CLASSES = T.StructType(
    [
        T.StructField("road_type", T.StringType()),
        T.StructField("speed_limit", T.DoubleType()),
        T.StructField("capacity", T.IntegerType()),
    ]
)

SENSOR_MEASUREMENT = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("vehicle_count", T.IntegerType()),
        T.StructField("average_speed", T.DoubleType()),
        T.StructField("occupancy_rate", T.DoubleType()),
    ]
)
