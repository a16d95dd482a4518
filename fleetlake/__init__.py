"""Device telemetry on Spark: ingestion, a star schema, dashboards, streaming alerts and models."""

__version__ = "0.1.0"
