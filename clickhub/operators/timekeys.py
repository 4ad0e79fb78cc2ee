"""Timestamp formats and calendar keys for fact tables."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, map_from_arrays, translate

from clickhub.functions import times
from clickhub.operators.frames import evaluate_once
from clickhub.sources.day_table import UNKNOWN_DAY, DayPartitionedTable

PARSERS = {
    "iso": times.parse_iso_time,
    "log": times.parse_log_time,
    "gmt": times.parse_gmt_time,
}
FORMATTERS = {"iso": times.iso_text, "log": times.log_text, "gmt": times.gmt_text}


def convert_log_times(
    df: DataFrame, column: str, source_format: str, target_format: str
) -> DataFrame:
    """Convert a timestamp column between the ``iso``, ``log`` and ``gmt`` formats, in UTC.

    Values that don't match the source format exactly become null.
    """
    return df.withColumn(
        column, FORMATTERS[target_format](PARSERS[source_format](col(column)))
    )


def add_time_keys(df: DataFrame, seconds_col: str = "ts") -> DataFrame:
    """Add ``day_text``, ``day_key``, ``month_key``, ``hour_key`` and ``minute_key``."""
    iso_time = col("_iso")
    digits = translate(iso_time, "- :", "")
    time_keys = {
        "day_text": iso_time.substr(1, 10),
        "day_key": digits.substr(1, 8),
        "month_key": iso_time.substr(1, 7),
        "hour_key": iso_time.substr(12, 2),
        "minute_key": digits.substr(1, 12),
    }
    formatted = evaluate_once(df, "_iso", times.iso_text(col(seconds_col)))
    return formatted.withColumns(time_keys).drop("_iso")


def add_epoch_columns(df: DataFrame, seconds_col: str = "ts") -> DataFrame:
    """Add ``epoch_ms`` for the timestamp and ``day_epoch_ms`` for the start of its UTC day."""
    day_start = times.period(col(seconds_col), times.DAY) * times.DAY
    return df.withColumns(
        {"epoch_ms": col(seconds_col) * 1000, "day_epoch_ms": day_start * 1000}
    )


def add_day_partition(df: DataFrame, seconds_col: str = "ts") -> DataFrame:
    """Add the ``dt`` partition column as ``yyyyMMdd``, or ``unknown`` for null timestamps."""
    day = times.day_key(times.to_utc_date(col(seconds_col)))
    return df.withColumn("dt", coalesce(day, lit(UNKNOWN_DAY)))


def select_days(
    table: DayPartitionedTable, offsets: Sequence[int], run_date: date | None = None
) -> DataFrame:
    """Read the partitions at the given day offsets from the run date, adding ``day_offset``.

    The run date defaults to today in UTC. Other partition directories are never listed.
    """
    run_date = run_date or datetime.now(timezone.utc).date()
    offset_by_day = {
        f"{run_date + timedelta(days=offset):%Y%m%d}": offset for offset in offsets
    }
    lookup = map_from_arrays(
        lit(list(offset_by_day)), lit(list(offset_by_day.values()))
    )
    day_offset = lookup.cast("map<string,int>")[col("dt")]
    return table.read(offset_by_day).withColumn("day_offset", day_offset)
