"""Forecasting, prediction and outlier detection models trained on historical tracker data."""
