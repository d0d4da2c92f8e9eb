"""Connectors: the Parquet lake, the sensor topic and JDBC tables."""
