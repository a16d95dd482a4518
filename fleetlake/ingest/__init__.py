"""Raw zone ingestion: the event stream, historical backfills and dead-letter redrives."""
