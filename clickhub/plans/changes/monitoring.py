"""Monitor the change feed for completeness, replication lag and schema drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_size,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from clickhub.functions.aggregates import sum_where
from clickhub.functions.cells import normalize_cells
from clickhub.functions.text import null_to_empty
from clickhub.functions.times import epoch_millis
from clickhub.operators.changes import (
    DELIVERY_COLUMNS,
    LOG_ORDER,
    POSITION_COLUMNS,
    ROW_EVENTS,
    SOURCE_ROW_KEY,
    SOURCE_TABLE_KEY,
    TRANSACTION_BEGIN,
    TRANSACTION_END,
    build_change_audit,
    change_day,
    extract_change_headers,
    deduplicate_entries,
    flag_redeliveries,
    flatten_entries,
    log_order_struct,
    has_event_type,
    is_transaction_marker,
    extract_distinct_keyed_changes,
    record_count,
)
from clickhub.operators.frames import evaluate_once
from clickhub.operators.timeline import (
    Timeline,
    earlier,
    last_non_null,
    lag_value,
    running_total,
)
from clickhub.sources.inputs import read_table


def reassemble_transactions(entries: DataFrame) -> DataFrame:
    """Summarize each transaction, from its begin marker to the next marker in the same log file."""
    entry_type = col("entry_type")
    offset = col("logfile_offset")
    entry_summary = struct(
        *DELIVERY_COLUMNS,
        entry_type,
        "execute_time",
        struct(*[null_to_empty(name).alias(name) for name in SOURCE_TABLE_KEY]).alias(
            "table"
        ),
        zeroifnull(array_size("row_images")).alias("images"),
    )
    first_deliveries = entries.groupBy(offset, "logfile_name").agg(
        F.min(entry_summary).alias("first")
    )
    timeline = Timeline.of(
        first_deliveries.select(*POSITION_COLUMNS, "first.*"),
        ["logfile_name"],
        ["logfile_offset"],
    )
    with_marker = timeline.scan(
        marker=last_non_null(
            when(is_transaction_marker(), struct(entry_type, offset)), earlier
        )
    ).rows

    is_begin = entry_type == TRANSACTION_BEGIN
    is_data_entry = ~is_transaction_marker()
    in_transaction = col("marker.entry_type") == TRANSACTION_BEGIN
    active_begin_offset = when(in_transaction, col("marker.logfile_offset"))
    return (
        with_marker.withColumn(
            "begin_offset", when(is_begin, offset).otherwise(active_begin_offset)
        )
        .where(col("begin_offset").isNotNull())
        .groupBy("logfile_name", "begin_offset")
        .agg(
            F.max(when(entry_type == TRANSACTION_END, offset)).alias("end_offset"),
            F.max(when(is_begin, col("execute_time"))).alias("execute_time"),
            bool_or(entry_type == TRANSACTION_END).alias("complete"),
            count_if(is_data_entry).alias("entries"),
            sum_where(is_data_entry, col("images")).alias("changed_rows"),
            count_distinct(when(is_data_entry, col("table"))).alias("tables_touched"),
            count_distinct(when(is_data_entry, col("batch_id"))).alias("batches"),
        )
    )


def change_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble database transactions across poll batches and flag incomplete ones."""
    return reassemble_transactions(read_table(spark, data_dir, "change_entries"))


def compute_feed_metrics(entries: DataFrame) -> DataFrame:
    """Compute change volume and replication lag per day and table.

    Only ``entries`` and ``redelivered_entries`` include redeliveries.
    """
    is_first_delivery = ~col("redelivered")
    lag_ms = when(
        is_first_delivery, epoch_millis(col("polled_at")) - col("execute_time")
    )

    def count_rows(event_type: str) -> Column:
        return sum_where(is_first_delivery & has_event_type(event_type), record_count())

    return (
        extract_change_headers(flag_redeliveries(entries))
        .groupBy(change_day().alias("change_day"), *SOURCE_TABLE_KEY)
        .agg(
            count("*").alias("entries"),
            count_if("redelivered").alias("redelivered_entries"),
            count_rows("insert").alias("inserted_rows"),
            count_rows("update").alias("updated_rows"),
            count_rows("delete").alias("deleted_rows"),
            count_if(is_first_delivery & ~has_event_type(*ROW_EVENTS)).alias(
                "other_entries"
            ),
            F.max(lag_ms).alias("max_lag_ms"),
            avg(lag_ms).alias("mean_lag_ms"),
        )
    )


def change_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily change volume, redeliveries and replication lag for each source table."""
    return compute_feed_metrics(read_table(spark, data_dir, "change_entries"))


def find_schema_versions(entries: DataFrame) -> DataFrame:
    """Return one row per schema version: consecutive table changes with the same column names."""
    column_names = col("names")
    change_schemas = (
        flatten_entries(deduplicate_entries(entries))
        .select(
            *SOURCE_TABLE_KEY,
            *LOG_ORDER,
            "execute_time",
            col("cols.col_name").alias("names"),
        )
        .where(size(column_names) > 0)
    )
    is_new_version = ~column_names.eqNullSafe(col("names_before"))
    versioned = (
        Timeline.of(change_schemas, SOURCE_TABLE_KEY, LOG_ORDER)
        .scan(names_before=lag_value(column_names))
        .scan(version_no=running_total(is_new_version.cast("int")))
    )
    version_start = when(
        is_new_version, log_order_struct("execute_time", column_names, "names_before")
    )
    versions = versioned.rows.groupBy(*SOURCE_TABLE_KEY, "version_no").agg(
        F.min(version_start).alias("opening"), count("*").alias("changes")
    )
    current_columns = col("opening.names")
    previous_columns = coalesce("opening.names_before", array())
    return versions.select(
        *SOURCE_TABLE_KEY,
        col("version_no").cast("int"),
        array_join(current_columns, ",").alias("column_names"),
        array_join(array_except(current_columns, previous_columns), ",").alias("added"),
        array_join(array_except(previous_columns, current_columns), ",").alias(
            "dropped"
        ),
        "opening.logfile_name",
        "opening.logfile_offset",
        "opening.execute_time",
        "changes",
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when columns were added or dropped in each source table's change feed."""
    return find_schema_versions(read_table(spark, data_dir, "change_entries"))


def find_inconsistent_changes(changes: DataFrame) -> DataFrame:
    """Return changes that conflict with the previous change for the same row key."""
    projected = changes.select(
        *SOURCE_ROW_KEY, *LOG_ORDER, "event_type", "cols", "before_cols"
    )
    timeline = Timeline.of(projected, ["row_id", *SOURCE_TABLE_KEY], LOG_ORDER)
    with_previous = timeline.scan(
        last=lag_value(struct(*POSITION_COLUMNS, "event_type", "cols"))
    ).rows

    unmatched_columns = array_except(normalize_cells(col("before_cols")), "last.cols")[
        "col_name"
    ]
    conflicting_columns = array_intersect(unmatched_columns, "last.cols.col_name")
    compared = evaluate_once(
        with_previous.where(col("last").isNotNull()), "differing", conflicting_columns
    )

    was_deleted = col("last.event_type") == "delete"
    is_insert = has_event_type("insert")
    has_image_mismatch = ~is_insert & ~was_deleted & (array_size("differing") > 0)
    problem = (
        when(is_insert & ~was_deleted, "insert_over_live")
        .when(~is_insert & was_deleted, "change_after_delete")
        .when(has_image_mismatch, "image_mismatch")
    )
    return compared.where(problem.isNotNull()).select(
        *SOURCE_ROW_KEY,
        *LOG_ORDER,
        problem.alias("problem"),
        when(has_image_mismatch, array_join(sort_array("differing"), ",")).alias(
            "mismatched"
        ),
        col("last.logfile_name").alias("previous_logfile_name"),
        col("last.logfile_offset").alias("previous_logfile_offset"),
    )


def change_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inconsistencies between a row's consecutive changes, which may indicate data loss."""
    return find_inconsistent_changes(
        extract_distinct_keyed_changes(read_table(spark, data_dir, "change_entries"))
    )


def count_column_updates(entries: DataFrame) -> DataFrame:
    """For each source column, count the updates that included it, changed it or set it to null."""
    column_audit = build_change_audit(deduplicate_entries(entries))
    column_audit = column_audit.where(
        has_event_type("update") & (col("image") == "after")
    )
    is_changed = col("changed")
    return column_audit.groupBy(*SOURCE_TABLE_KEY, "col_name").agg(
        count("*").alias("updates"),
        count_if(is_changed).alias("changes"),
        count_if(is_changed & col("col_value").isNull()).alias("cleared"),
        avg(is_changed.cast("int")).alias("change_rate"),
    )


def column_update_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-column change rates to help decide which columns a history table should track."""
    return count_column_updates(read_table(spark, data_dir, "change_entries"))
