"""Batch jobs and reports, grouped by domain.

A function with the parameters ``(spark, data_dir)`` is a *report*: it reads its input tables
from ``data_dir`` and returns a DataFrame. If the same directory contains a ``.sql`` file named
after the report, that file holds the equivalent SQL query.
"""
