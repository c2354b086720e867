"""Retail sales analytics on Spark: from a daily JSON feed to dashboard tables."""

__version__ = "0.1.0"
