"""roadflow: road-sensor analytics on Apache Spark.

Sensor readings arrive as JSON messages on a topic, are landed as a raw
Parquet layer partitioned by date and zone, validated, bucketed in time and
aggregated into congestion and traffic indicators that dashboards read.

Every transformation is a plain ``DataFrame -> DataFrame`` function built from
Spark's built-in expressions, so batch jobs and Structured Streaming queries
share the same code and Catalyst plans all of it.
"""

__version__ = "0.1.0"
