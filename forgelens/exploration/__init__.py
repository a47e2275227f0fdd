"""Exploration of feeds with unknown schemas: file inventories, field profiles and wide tables."""
