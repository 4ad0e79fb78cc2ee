"""Incrementally maintained views of the orders in the change stream.

Processed binlog positions and minimal per-order state are kept in Spark's state store, so the cost
of a micro-batch depends on its size rather than on the length of the history.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    current_timestamp,
    floor,
    greatest,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from clickhub.functions.cells import cell, cents
from clickhub.functions.times import MINUTE
from clickhub.operators.changes import (
    DELIVERY_COLUMNS,
    ORDERS,
    PAYMENTS,
    POSITION_COLUMNS,
    extract_keyed_changes,
    log_order_struct,
    has_event_type,
    is_from_tables,
)
from clickhub.operators.frames import union_by_name
from clickhub.sources.change_feed import read_change_feed
from clickhub.sources.inputs import stream_source_path
from clickhub.sources.keyed_table import KeyedTable
from clickhub.sources.streams import AVAILABLE_NOW, Pace, await_all, create_job_folders

PAYMENT_TIMEOUT_MS = 15 * MINUTE * 1000

_LOG_BLOCK_BYTES = 1 << 22


def deduplicate_entry_stream(entries: DataFrame, *tables: tuple[str, str]) -> DataFrame:
    """Filter a stream to the given tables, keeping the first delivery of each binlog position."""

    def keep_first_deliveries(block: pa.Table) -> pa.Table:
        block = block.sort_by([(name, "ascending") for name in DELIVERY_COLUMNS])
        offsets = block["logfile_offset"].combine_chunks()
        return block.take(pc.index_in(offsets.unique(), offsets))

    # dropDuplicates keeps an arbitrary row within a micro-batch, so pick the first one beforehand.
    pruned = entries.withColumn(
        "row_images", when(is_from_tables(*tables), col("row_images"))
    )
    blocks = pruned.groupBy(
        "logfile_name", floor(col("logfile_offset") / _LOG_BLOCK_BYTES)
    )
    first_deliveries = blocks.applyInArrow(keep_first_deliveries, pruned.schema)
    return first_deliveries.dropDuplicates(list(POSITION_COLUMNS)).where(
        is_from_tables(*tables)
    )


def order_totals_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/totals", ["status"])


def maintain_order_totals(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Maintain the count and value of non-deleted orders per status in ``totals``.

    When an order changes, its previous state is retracted from the totals and its current state is
    added. The before image isn't reliable for this, since the preceding change may have been lost.
    The state store holds each order's few changes, tagged with their micro-batch timestamp.
    """
    totals = order_totals_table(spark, output)
    # In a streaming query, this is the micro-batch timestamp, which is stable across retries.
    batch_timestamp = current_timestamp()
    state = log_order_struct(
        (~has_event_type("delete")).alias("is_live"),
        coalesce(cell("status"), lit("unknown")).alias("status"),
        cents("amount_cents").alias("cents"),
        batch_timestamp.alias("arrived"),
    )
    changes = extract_keyed_changes(
        deduplicate_entry_stream(read_change_feed(spark, source, pace), ORDERS)
    )
    by_order = changes.withColumn("state", state).groupBy("row_id")
    states = by_order.agg(collect_list("state").alias("states"))
    orders = states.select(
        array_max("states").alias("now"),
        array_max(
            F.filter("states", lambda version: version["arrived"] != batch_timestamp)
        ).alias("before"),
    )

    def update_totals(updates: DataFrame, batch: int) -> None:
        deltas = union_by_name(
            _signed_order_totals(updates, "now", 1),
            _signed_order_totals(updates, "before", -1),
        )
        new_totals = (
            union_by_name(totals.read(before=batch, like=deltas), deltas)
            .groupBy("status")
            .agg(*[F.sum(name).alias(name) for name in deltas.columns[1:]])
        )
        totals.replace(batch, new_totals.where(col("live_orders") > 0))

    return [pace.for_each_update(orders, update_totals, output, checkpoint)]


def _signed_order_totals(orders: DataFrame, state_column: str, sign: int) -> DataFrame:
    return (
        orders.select(f"{state_column}.*")
        .where(col("is_live"))
        .select(
            "status",
            lit(sign).alias("live_orders"),
            (sign * zeroifnull("cents")).alias("amount_cents"),
            (sign * col("cents").isNull().cast("int")).alias("unpriced_orders"),
        )
    )


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed and return current order counts and revenue per status."""
    output, checkpoint = create_job_folders(spark)
    source = stream_source_path(data_dir, "change_entries")
    await_all(maintain_order_totals(spark, source, output, checkpoint))
    return order_totals_table(spark, output).read()


class UnpaidOrders:
    """Orders without an on-time payment: ``waiting`` until their deadline, then ``overdue``."""

    def __init__(self, spark: SparkSession, path: str):
        self.overdue = KeyedTable(spark, f"{path}/overdue", ["order_id"])
        self.waiting = KeyedTable(spark, f"{path}/waiting", ["order_id"])

    def update(self, updates: DataFrame, batch: int) -> None:
        """Update both tables with the orders placed or paid in a micro-batch.

        Deadlines are checked against the latest order or payment time seen so far.
        """
        max_event_time = F.max(greatest("ordered_at", "paid_at"))
        stream_time = max(
            updates.agg(max_event_time).first()[0] or 0,
            self.waiting.note().get("clock", 0),
        )
        placed = updates.where(col("is_placed")).drop("is_placed")
        previous_pending = self.waiting.read(before=batch, like=placed.drop("paid_at"))
        orders = union_by_name(
            placed, previous_pending.join(placed, "order_id", "left_anti")
        )
        is_paid_on_time = coalesce(col("paid_at") <= col("deadline"), lit(False))
        is_past_deadline = coalesce(col("deadline") < stream_time, lit(False))
        overdue_changes = orders.withColumn(
            "is_fine", is_paid_on_time | ~is_past_deadline
        ).drop("paid_at")
        self.overdue.apply(batch, overdue_changes, deleted="is_fine")
        pending = orders.where(~is_paid_on_time & ~is_past_deadline).drop("paid_at")
        self.waiting.replace(batch, pending, {"clock": stream_time})

    def read(self) -> DataFrame:
        """Return overdue and waiting orders as of the last micro-batch committed to both tables."""
        next_version = self.waiting.next_version()
        return union_by_name(
            self.overdue.read(before=next_version),
            self.waiting.read(before=next_version),
        )


def flag_unpaid_orders(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    term_ms: int = PAYMENT_TIMEOUT_MS,
    pace: Pace = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Track unpaid orders in ``waiting``, moving them to ``overdue`` after their deadline.

    A payment made by the deadline removes the order from either table, however late it arrives.
    """
    is_order = is_from_tables(ORDERS)
    placed = log_order_struct(
        col("execute_time").alias("ordered_at"), cell("user_id").alias("user_id")
    )
    changes = extract_keyed_changes(
        deduplicate_entry_stream(
            read_change_feed(spark, source, pace), ORDERS, PAYMENTS
        )
    )
    orders = (
        changes.where(has_event_type("insert"))
        .withColumn(
            "order_id", when(is_order, col("row_id")).otherwise(cell("order_id"))
        )
        .where(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min(when(is_order, placed)).alias("placed"),
            F.min(when(~is_order, col("execute_time"))).alias("paid_at"),
        )
        .select(
            "order_id",
            "placed.user_id",
            "placed.ordered_at",
            (col("placed.ordered_at") + term_ms).alias("deadline"),
            "paid_at",
            col("placed").isNotNull().alias("is_placed"),
        )
    )
    return [
        pace.for_each_update(
            orders, UnpaidOrders(spark, output).update, output, checkpoint
        )
    ]


def stream_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed and return the orders not paid within fifteen minutes."""
    output, checkpoint = create_job_folders(spark)
    source = stream_source_path(data_dir, "change_entries")
    await_all(flag_unpaid_orders(spark, source, output, checkpoint))
    return UnpaidOrders(spark, output).read()
