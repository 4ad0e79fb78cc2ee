"""Collapse each poll batch into a single change record.

Some consumers only need a heartbeat with the latest values. Both aggregations are intentionally
lossy, and both group by the ``batch_id`` in the data, so they are independent of trigger timing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    flatten,
    inline_outer,
    max_by,
    sort_array,
    struct,
    when,
)

from clickhub.functions.cells import empty_cells, normalize_cells
from clickhub.operators.changes import (
    HEADER_COLUMNS,
    extract_change_headers,
    effective_row_image,
    flatten_entries,
    record_count,
)
from clickhub.operators.frames import evaluate_once


def last_change_per_batch(entries: DataFrame) -> DataFrame:
    """Return the last non-marker entry of each batch, with its rows merged into ``cols``.

    Each column takes its value from the last row that contains it. ``records`` counts the row
    changes in the whole batch.
    """
    last_entries = (
        extract_change_headers(entries)
        .groupBy("batch_id")
        .agg(
            max_by(struct(*HEADER_COLUMNS, "row_images"), "entry_index").alias("_last"),
            F.sum(record_count()).alias("records"),
        )
        .select("batch_id", "_last.*", "records")
    )
    cells = flatten(array_compact(effective_row_image(col("row_images"))))
    merged = evaluate_once(last_entries, "_cells", coalesce(cells, empty_cells()))
    return merged.select(
        "batch_id",
        *HEADER_COLUMNS,
        normalize_cells(col("_cells")).alias("cols"),
        "records",
    )


def merge_batch_columns(entries: DataFrame) -> DataFrame:
    """Return each batch's last header and the last value of every column across its entries."""
    cells = flatten_entries(entries).select("*", inline_outer("cols"))
    last_cells = cells.groupBy("batch_id", "col_name").agg(
        max_by("col_value", struct("entry_index", "row_index")).alias("col_value"),
        F.max(struct("entry_index", *HEADER_COLUMNS)).alias("_header"),
    )
    named_cell = when(col("col_name").isNotNull(), struct("col_name", "col_value"))
    return (
        last_cells.groupBy("batch_id")
        .agg(
            F.max("_header").alias("_header"),
            sort_array(collect_list(named_cell)).alias("cols"),
        )
        .select("batch_id", *[f"_header.{name}" for name in HEADER_COLUMNS], "cols")
    )
