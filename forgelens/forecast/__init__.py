"""Forecasting of daily commit counts: features, models, evaluation and train/test splits."""
