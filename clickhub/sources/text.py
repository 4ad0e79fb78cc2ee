"""Readers and writers for raw log files and the warehouse's delimited text formats."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract,
    substring,
    substring_index,
)

from clickhub.sources.inputs import empty_dataframe
from clickhub.sources.schemas import EXCLUDED_PAGES_SCHEMA, WEBLOG_COLUMNS

FIELD_SEPARATOR = "\x01"

# The record may contain commas and parentheses, so lines are parsed from the right.
_PAGE_VIEW_SUFFIX_PATTERN = r"\A([^,]*),(\d+),(\d+)\)\z"


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under ``path``, one row per ``line``."""
    return spark.read.text(path).select(col("value").alias("line"))


def read_excluded_pages(spark: SparkSession, path: str | None) -> DataFrame:
    """Read an exclusion list with one ``request`` per line. It is empty if ``path`` is None."""
    if path is None:
        return empty_dataframe(spark, EXCLUDED_PAGES_SCHEMA)
    return spark.read.text(path).select(col("value").alias("request"))


def delimited_record() -> Column:
    """Concatenate the clean log columns with U+0001, unquoted. Nulls are written as ``null``."""
    fields = [
        coalesce(col(name).cast("string"), lit("null")) for name in WEBLOG_COLUMNS
    ]
    return concat_ws(FIELD_SEPARATOR, *fields)


def write_delimited_log(weblog: DataFrame, path: str) -> None:
    """Write one :func:`delimited_record` per line."""
    weblog.select(delimited_record()).write.text(path)


def write_pageview_text(page_views: DataFrame, path: str) -> None:
    """Write lines of ``(record,session,visit_step,page_staylong)``, preserving row order."""
    delimited_fields = concat_ws(
        ",", delimited_record(), "session", "visit_step", "page_staylong"
    )
    page_views.select(concat(lit("("), delimited_fields, lit(")"))).write.text(path)


def read_pageview_text(spark: SparkSession, path: str) -> DataFrame:
    """Parse the lines written by :func:`write_pageview_text` into their four fields."""
    line = col("value")
    suffix = substring_index(line, ",", -3)
    return spark.read.text(path).select(
        substring(line, 2, length(line) - length(suffix) - 2).alias("record"),
        regexp_extract(suffix, _PAGE_VIEW_SUFFIX_PATTERN, 1).alias("session"),
        regexp_extract(suffix, _PAGE_VIEW_SUFFIX_PATTERN, 2)
        .cast("int")
        .alias("visit_step"),
        regexp_extract(suffix, _PAGE_VIEW_SUFFIX_PATTERN, 3)
        .cast("bigint")
        .alias("page_staylong"),
    )
