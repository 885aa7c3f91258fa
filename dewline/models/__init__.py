"""Forecast models and statistical fits."""
