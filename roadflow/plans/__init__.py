"""Jobs and ready-made reports built from the operators.

``refresh``, ``publish`` and ``cycle`` are the batch jobs a scheduler runs.
The other modules expose one function per report, taking a Spark session and
the folder holding the input tables (``raw_readings.parquet``,
``traffic_messages.parquet``, ``sensors.parquet`` ...).
"""
