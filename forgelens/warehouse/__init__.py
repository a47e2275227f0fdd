"""Warehouse table definitions, loaders, daily issue snapshots and derived models."""
