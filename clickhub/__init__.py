"""Clickstream and change-data-capture jobs for an e-commerce data warehouse, built on PySpark."""

__version__ = "0.1.0"
