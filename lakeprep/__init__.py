"""Spark jobs to load, catalog and extract data in a date-partitioned data lake."""

__version__ = "0.1.0"
