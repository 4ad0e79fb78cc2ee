"""Binlog feed reports: entry headers, row changes, column audits and per-poll digests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickhub.operators.changes import (
    DELIVERY_COLUMNS,
    HEADER_COLUMNS,
    SHOP_SUBSCRIPTION,
    build_change_audit,
    extract_change_headers,
    flag_redeliveries,
    flatten_entries,
    filter_subscribed_tables,
)
from clickhub.operators.encoding import CHANGE_COLUMNS, decode_changes, encode_changes
from clickhub.operators.polls import merge_batch_columns
from clickhub.sources.inputs import read_table

USER_SUBSCRIPTION = (r"test\.user",)


def subscribed_change_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entry headers for the shop schema and user table, excluding transaction markers."""
    entries = filter_subscribed_tables(
        read_table(spark, data_dir, "change_entries"), SHOP_SUBSCRIPTION
    )
    return extract_change_headers(entries).select(*DELIVERY_COLUMNS, *HEADER_COLUMNS)


def row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per row change, with its column values and a redelivery flag."""
    records = flatten_entries(
        flag_redeliveries(read_table(spark, data_dir, "change_entries"))
    )
    return records.select(
        *DELIVERY_COLUMNS, "row_index", *CHANGE_COLUMNS, "redelivered"
    )


def change_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a column-level audit trail, including before and after images for updates."""
    return build_change_audit(read_table(spark, data_dir, "change_entries"))


def round_trip_poll_batches(
    entries: DataFrame, subscription: Sequence[str], layout: str = "legacy"
) -> DataFrame:
    """Merge each poll's subscribed changes into one Protobuf record, then decode it."""
    merged = merge_batch_columns(filter_subscribed_tables(entries, subscription))
    messages = encode_changes(merged, layout).select("batch_id", "value")
    payload_hex = F.hex("value").alias("payload_hex")
    return decode_changes(messages, layout).select(
        "batch_id", payload_hex, *CHANGE_COLUMNS
    )


def user_feed_batch_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user table's changes as one legacy-layout Protobuf record per poll."""
    return round_trip_poll_batches(
        read_table(spark, data_dir, "change_entries"), USER_SUBSCRIPTION
    )
