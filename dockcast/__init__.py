"""Spark pipeline that turns raw logs into hourly forecasts of docked bikes per station."""

__version__ = "0.1.0"
