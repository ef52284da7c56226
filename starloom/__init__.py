"""Spark jobs for star-schema loads, nested documents, property graphs and move logs."""

__version__ = "0.1.0"
