"""Data access and storage for extracts, lake zones and their tables."""
