"""Jobs to start with ``spark-submit``: the ingest, the KPI refresh and the publish job."""
