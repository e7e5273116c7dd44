"""Spark jobs that turn a cloud's compute catalog and price feed into tables, prices and reports."""

__version__ = "0.1.0"
