"""Spark jobs that clean, serve and analyse data from published fuel-price archives."""

__version__ = "0.1.0"
