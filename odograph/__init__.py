"""Fleet telemetry analytics on Spark, for archived tables and live streams."""

__version__ = "0.1.0"
