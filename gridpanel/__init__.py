"""Spark jobs that relate weather, network outages, prices and demand in an electricity market."""

__version__ = "0.2.0"
