"""Data sources and sinks: the archive, raw feeds, API pages and the table store."""
