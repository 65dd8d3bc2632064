"""Cupel transforms raw feeds into bronze, silver and gold tables with Spark."""

__version__ = "0.1.0"
