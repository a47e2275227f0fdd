"""Ingest repository data from the host's paginated API into raw feeds."""
