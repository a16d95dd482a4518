"""Data quality checks and pipeline health monitoring."""
