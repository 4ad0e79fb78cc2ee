"""Command-line interface. A command function's parameters after ``spark`` become its options."""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from clickhub.catalog import Report, reports, get_docstring_summary
from clickhub.operators.changes import SHOP_SUBSCRIPTION
from clickhub.operators.encoding import STANDARD_TOPIC
from clickhub.operators.timekeys import select_days
from clickhub.operators.weblog import clean_lines, filter_valid_timestamps
from clickhub.plans.changes.feed import USER_SUBSCRIPTION, round_trip_poll_batches
from clickhub.plans.changes.replicas import ReplicaStore
from clickhub.plans.users import accounts, history
from clickhub.plans.warehouse.backfill import merge_late_lines, backfill_days
from clickhub.plans.warehouse.daily import run_daily_etl
from clickhub.plans.warehouse.exports import EXPORT_FILES, run_skew_safe_etl
from clickhub.plans.warehouse.tables import Warehouse
from clickhub.plans.warehouse.visit_table import VisitTable
from clickhub.session import build_session
from clickhub.sources import schemas
from clickhub.sources.inputs import read_parquet
from clickhub.sources.jdbc import Database
from clickhub.sources.streams import Pace, await_all
from clickhub.sources.text import read_excluded_pages
from clickhub.sources.topics import Topic
from clickhub.streaming import (
    confirmations,
    ingest,
    logins,
    logs,
    orders,
    relay,
    replica,
    sessions,
)


def daily_etl(spark, source, warehouse, dt, excluded=None):
    """Overwrite one daily partition of the three warehouse tables from raw log files."""
    run_daily_etl(spark, source, warehouse, dt, read_excluded_pages(spark, excluded))


def export_page_views(spark, source, output, excluded=None, files=EXPORT_FILES):
    """Export page views from raw log files as sorted, evenly sized text files."""
    run_skew_safe_etl(
        spark, source, output, read_excluded_pages(spark, excluded), files
    )


def backfill(spark, source, warehouse, load="backfill", excluded=None):
    """Overwrite the warehouse partitions for every date in an access log table."""
    logs_df = read_parquet(spark, source, schemas.ACCESS_LOG_SCHEMA)
    backfill_days(
        logs_df, read_excluded_pages(spark, excluded), Warehouse(spark, warehouse), load
    )


def load_late_lines(spark, source, warehouse, load, excluded=None):
    """Merge late-arriving log lines into the warehouse, rebuilding only the affected days."""
    logs_df = read_parquet(spark, source, schemas.ACCESS_LOG_SCHEMA)
    merge_late_lines(
        logs_df, read_excluded_pages(spark, excluded), Warehouse(spark, warehouse), load
    )


def merge_visits(spark, source, output, load, excluded=None):
    """Merge one numbered load of access log lines into a visit table."""
    logs_df = read_parquet(spark, source, schemas.ACCESS_LOG_SCHEMA)
    requests_df = filter_valid_timestamps(
        clean_lines(logs_df, read_excluded_pages(spark, excluded))
    )
    VisitTable(spark, output).add(requests_df, int(load))


def extract_days(spark, warehouse, output, offsets=(0,), run_date=None):
    """Export cleaned logs at the given day offsets from the run date (default: today)."""
    base_date = date.fromisoformat(run_date) if run_date else None
    select_days(Warehouse(spark, warehouse).weblog, offsets, base_date).write.parquet(
        output
    )


def digest_changes(
    spark, source, output, subscription=USER_SUBSCRIPTION, layout="legacy"
):
    """Merge each poll's subscribed changes into one Protobuf record."""
    entries_df = read_parquet(spark, source, schemas.CHANGE_ENTRIES_SCHEMA)
    round_trip_poll_batches(entries_df, subscription, layout).write.parquet(output)


def replicate_tables(spark, source, output, subscription=SHOP_SUBSCRIPTION):
    """Merge binlog entries into one typed table per subscribed source table."""
    ReplicaStore(spark, output).apply(
        read_parquet(spark, source, schemas.CHANGE_ENTRIES_SCHEMA), subscription
    )


def save_users(spark, source, snapshot, output):
    """Upsert pending user records into a table initialized from the snapshot."""
    table = accounts.start_saved_users(
        read_parquet(spark, snapshot, schemas.USER_ACCOUNTS_SCHEMA), output
    )
    accounts.apply_saves(table, read_parquet(spark, source, schemas.USER_SAVES_SCHEMA))


def merge_users(spark, source, snapshot, output):
    """Apply binlog entries to a user table initialized from the snapshot."""
    user_replica = history.UserReplica(
        read_parquet(spark, snapshot, schemas.USER_ACCOUNTS_SCHEMA), output
    )
    user_replica.apply(read_parquet(spark, source, schemas.CHANGE_ENTRIES_SCHEMA))


def append_users(spark, source, url, table, properties=None, load=None):
    """Insert pending user records that have no id into a database table.

    --properties is a file of KEY=VALUE connection properties, such as user and password. A load
    named with --load resumes where it stopped.
    """
    saves_df = read_parquet(spark, source, schemas.USER_SAVES_SCHEMA)
    accounts.append_new_users(
        saves_df, _load_database_config(url, properties), table, load
    )


def store_users(spark, source, url, table, properties=None, load=None):
    """Upsert all pending user records into a database table by id.

    Takes the same options as append-users.
    """
    saves_df = read_parquet(spark, source, schemas.USER_SAVES_SCHEMA)
    accounts.save_to_database(
        saves_df, _load_database_config(url, properties), table, load
    )


def _load_database_config(url: str, properties_file: str | None) -> Database:
    """Load connection properties from a file to keep passwords out of the process list."""
    lines = (
        Path(properties_file).read_text("utf-8").splitlines() if properties_file else []
    )
    return Database(url, dict(line.split("=", 1) for line in lines if "=" in line))


def relay_changes(
    spark,
    source,
    sink,
    checkpoint,
    pace,
    topic=STANDARD_TOPIC,
    subscription=SHOP_SUBSCRIPTION,
    encoding="standard",
    source_format="parquet",
    producer=(),
    one_per_poll=False,
):
    """Publish subscribed changes to a topic.

    The sink is a directory or kafka://BROKERS. Pass producer settings as KEY=VALUE.
    """
    topic_sink = Topic(sink, topic, dict(setting.split("=", 1) for setting in producer))
    job = relay.relay_poll_stream if one_per_poll else relay.relay_change_stream
    return job(
        spark,
        source,
        topic_sink,
        checkpoint,
        subscription,
        encoding,
        source_format,
        pace,
    )


def clean_logs(spark, source, output, checkpoint, pace, excluded=None):
    """Clean an access log stream into a date-partitioned table, quarantining invalid lines."""
    excluded_pages = read_excluded_pages(spark, excluded)
    return logs.clean_log_stream(
        spark, source, output, checkpoint, excluded_pages, pace
    )


def live_visits(spark, source, output, checkpoint, pace, excluded=None):
    """Incrementally update a visit table from an access log stream."""
    excluded_pages = read_excluded_pages(spark, excluded)
    return sessions.maintain_visits(
        spark, source, output, checkpoint, excluded_pages, pace
    )


def live_page_views(
    spark, source, output, checkpoint, pace, excluded=None, close=False
):
    """Append completed page views from a log stream; --close permanently finalizes the output."""
    excluded_pages = read_excluded_pages(spark, excluded)
    await_all(
        sessions.append_page_views(
            spark, source, output, checkpoint, excluded_pages, pace
        )
    )
    if close:
        sessions.PageViewLog(spark, output).close()


def match_orders(
    spark, log_source, change_source, output, checkpoint, pace, excluded=None
):
    """Match orders in a CDC stream with confirmation page views in a log stream."""
    excluded_pages = read_excluded_pages(spark, excluded)
    sources = (log_source, change_source)
    return confirmations.match_order_confirmations(
        spark, *sources, output, checkpoint, excluded_pages, pace
    )


def watch_logins(spark, source, snapshot, output, checkpoint, pace):
    """Alert on consecutive failed login attempts."""
    users_df = read_parquet(spark, snapshot, schemas.USER_ACCOUNTS_SCHEMA)
    return logins.alert_on_failed_logins(
        spark, source, output, checkpoint, users_df, pace
    )


COMMANDS = (
    daily_etl,
    export_page_views,
    backfill,
    load_late_lines,
    merge_visits,
    extract_days,
    digest_changes,
    replicate_tables,
    save_users,
    merge_users,
    append_users,
    store_users,
    relay_changes,
    clean_logs,
    live_visits,
    live_page_views,
    match_orders,
    watch_logins,
    logs.route_log_stream,
    logs.dedup_log_stream,
    logs.count_traffic_stream,
    ingest.load_entry_files,
    replica.replicate_topics,
    orders.maintain_order_totals,
    orders.flag_unpaid_orders,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "clickhub", description="Clickstream and change-data jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    help_text = (
        "Run a report on a data folder, and show its first rows or write it as Parquet."
    )
    report_group = subparsers.add_parser(
        "report", help=help_text, description=help_text
    )
    report_group = report_group.add_subparsers(required=True, metavar="NAME")
    for name, report in reports().items():
        report_parser = _add_command(report_group, name, report)
        report_parser.add_argument("--output", help="a new folder for the result")
        report_parser.set_defaults(command=partial(_run_report, report))
    for command in COMMANDS:
        _add_command(subparsers, command.__name__.replace("_", "-"), command)
    return parser


def _run_report(
    report: Report, spark: SparkSession, output: str | None, **options
) -> None:
    result_df = report(spark, **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)


def _add_command(subparsers, name: str, function: Callable) -> argparse.ArgumentParser:
    help_text = get_docstring_summary(function).replace("%", "%%")
    parser = subparsers.add_parser(name, help=help_text, description=function.__doc__)
    parser.set_defaults(command=function, job_name=f"clickhub {name}")
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        _add_option(parser, parameter)
    return parser


def _add_option(options: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if parameter.name == "pace":
        options.add_argument(
            "--interval", help="keep running, with a batch every e.g. '1 minute'"
        )
        options.add_argument(
            "--files-per-batch", type=int, default=Pace.files_per_batch
        )
        options.add_argument(
            "--messages-per-batch", type=int, default=Pace.messages_per_batch
        )
    elif default is parameter.empty:
        options.add_argument(flag, required=True)
    elif default is False:
        options.add_argument(flag, action="store_true")
    elif default is None:
        options.add_argument(flag)
    else:
        is_list = isinstance(default, tuple)
        default_values = default if is_list else [default]
        value_type = type(default_values[0]) if default_values else str
        options.add_argument(
            flag,
            nargs="+" if is_list else None,
            type=getattr(value_type, "fromisoformat", value_type),
            default=default,
            help=f"default: {' '.join(map(str, default_values)) or 'none'}",
        )


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    spark = build_session(options.pop("job_name"))
    if "interval" in options:
        options["pace"] = Pace(
            *[options.pop(field.name) for field in dataclasses.fields(Pace)]
        )
    await_all(command(spark, **options) or [])
