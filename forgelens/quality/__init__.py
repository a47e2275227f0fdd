"""Data quality checks for raw feeds and tables, persisted validation reports, and quarantine handling."""
