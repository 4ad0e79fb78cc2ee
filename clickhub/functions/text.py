"""Strict string parsing for fields where Spark's built-in casts are too permissive."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, sha2, translate, when

_DIGEST_MARKER = "~"


def parse_unsigned_integer(text: Column, max_digits: int) -> Column:
    """Parse 1 to ``max_digits`` ASCII digits as a bigint, returning null for any other input."""
    return when(text.rlike(rf"\A\d{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def parse_signed_integer(text: Column, data_type: str) -> Column:
    """Parse optionally signed ASCII digits as ``data_type``; null if invalid or out of range."""
    return when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast(data_type))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def has_value(field: Column) -> Column:
    """Check whether a log field is populated. Servers log missing values as ``""`` or ``"-"``."""
    return ~field.isin("", "-")


def safe_partition_value(text: Column) -> Column:
    """Return a partition value that is safe on any file system.

    Short, path-safe ASCII strings are unchanged. Anything else, such as an oversized malformed
    date, is hashed so it produces a valid partition directory instead of failing the write.
    """
    is_safe = text.rlike(r"\A(?!_)[\w./:-]{1,64}\z") & ~text.endswith("_")
    return when(is_safe, text).otherwise(concat(lit(_DIGEST_MARKER), sha2(text, 256)))


def is_hashed_partition_value(value: Column) -> Column:
    """Check whether the value was hashed by :func:`safe_partition_value`."""
    return value.startswith(_DIGEST_MARKER)
