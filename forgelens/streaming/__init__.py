"""Structured Streaming jobs that update feeds, tables and reports with exactly-once semantics across restarts."""
