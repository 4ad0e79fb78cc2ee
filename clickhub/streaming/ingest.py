"""Load landed JSON files of binlog entries into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    flatten,
    from_json,
    max_by,
    octet_length,
    size,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from clickhub.operators.changes import is_transaction_marker
from clickhub.operators.frames import evaluate_once
from clickhub.sources.schemas import CHANGE_ENTRIES_SCHEMA
from clickhub.sources.streams import TEXT_SCHEMA, AVAILABLE_NOW, Pace

# Required to locate an entry within its poll batch and within the binlog.
REQUIRED_FIELDS = (
    "batch_id",
    "entry_index",
    "polled_at",
    "entry_type",
    "logfile_name",
    "logfile_offset",
    "execute_time",
)


def parse_entry_json(lines: DataFrame) -> DataFrame:
    """Parse the JSON in ``value`` into entry fields and a ``readable`` flag. Drop blank lines."""
    entry = from_json(
        "value",
        f"{CHANGE_ENTRIES_SCHEMA}, _corrupt string",
        {"columnNameOfCorruptRecord": "_corrupt"},
    )
    is_valid = col("_corrupt").isNull()
    for name in REQUIRED_FIELDS:
        is_valid &= col(name).isNotNull()
    parsed = evaluate_once(lines.where(col("value").rlike(r"\S")), "_entry", entry)
    return (
        parsed.select("value", "_entry.*")
        .withColumn("readable", is_valid)
        .drop("_corrupt")
    )


def load_entry_files(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Append valid entries to ``entries`` and malformed lines to ``unreadable``.

    Entries are partitioned by ``poll_day``. The checkpoint tracks processed files, so a rerun loads
    only new ones.
    """
    lines = parse_entry_json(pace.read(spark, source, TEXT_SCHEMA, "text"))
    entries = lines.where(col("readable")).drop("value", "readable")
    entries = entries.withColumn("poll_day", col("polled_at").cast("date"))
    malformed = lines.where(~col("readable")).select("value")
    return [
        pace.append(entries, f"{output}/entries", f"{checkpoint}/entries", "poll_day"),
        pace.append(
            malformed, f"{output}/unreadable", f"{checkpoint}/unreadable", None, "text"
        ),
    ]


def read_loaded_entries(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(f"{CHANGE_ENTRIES_SCHEMA}, poll_day date").parquet(
        f"{output}/entries"
    )


def summarize_poll_batches(entries: DataFrame) -> DataFrame:
    """Return source reconciliation counts and the binlog resume position for each poll batch."""
    images = concat("row_images.before_cols", "row_images.after_cols")
    values = coalesce(flatten(array_compact(images))["col_value"], array())
    return (
        entries.withColumn("values", values)
        .groupBy("batch_id")
        .agg(
            count("*").alias("entries"),
            count_if(is_transaction_marker()).alias("markers"),
            zeroifnull(F.sum(array_size("row_images"))).alias("images"),
            F.sum(size("values")).alias("cells"),
            F.sum(size("values") - size(array_compact("values"))).alias("null_cells"),
            F.sum(octet_length(array_join("values", ""))).alias("value_bytes"),
            max_by("logfile_name", "entry_index").alias("last_logfile_name"),
            max_by("logfile_offset", "entry_index").alias("last_logfile_offset"),
        )
    )
