"""Aggregate functions not built into Spark. Both support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when, zeroifnull


def most_frequent(value: Column, count: Column) -> Column:
    """Return the non-null value with the highest count, breaking ties by the smallest value."""
    candidate = struct((-count).alias("rarity"), value.alias("value"))
    return F.min(when(value.isNotNull(), candidate))["value"]


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over rows matching ``condition``, returning 0 if none match."""
    return zeroifnull(F.sum(when(condition, value)))
