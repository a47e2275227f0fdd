"""Ingest, validate, load, analyse and forecast code repository activity with Spark."""

__version__ = "0.1.0"
