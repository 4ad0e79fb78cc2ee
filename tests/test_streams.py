"""Test that streaming results are unaffected by micro-batch boundaries, restarts and crashes."""

import os
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from clickhub.functions.times import iso_text
from clickhub.operators.encoding import (
    CHANGE_COLUMNS,
    decode_changes,
    decode_json_changes,
)
from clickhub.plans.warehouse.visit_table import VisitTable
from clickhub.sources.change_feed import write_entry_json
from clickhub.sources.inputs import read_table
from clickhub.sources.keyed_table import KeyedTable
from clickhub.sources.streams import Pace, await_all
from clickhub.sources.topics import Topic, read_published_messages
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
from tests import wire
from tests.support import (
    BASE_TIME,
    to_arrow_table,
    assert_same_rows,
    entry,
    make_log_line,
    spark_work,
    values,
)

NUM_BATCHES = 4


class BatchFeeder:
    """Writes input batches to source directories and runs a streaming job between writes."""

    def __init__(self, base_dir: Path):
        self.folder = base_dir
        self.output = f"{base_dir}/output"
        self.checkpoint = f"{base_dir}/checkpoint"

    def source(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def drop(self, table: str, file_index: int, rows: list) -> None:
        path = self.folder / table / f"part-{file_index}"
        path.parent.mkdir(exist_ok=True)
        if table == "text":
            path.write_text(
                "".join(f"{line or ''}\n" for line in rows), encoding="utf-8"
            )
        else:
            pq.write_table(to_arrow_table(table, rows), path)
        os.utime(path, (1_700_000_000 + file_index,) * 2)

    def run(self, start, **tables: list) -> None:
        """Process half the input, delete the last commit to force a replay, then process the rest."""
        for file_indices in (
            range(NUM_BATCHES // 2),
            range(NUM_BATCHES // 2, NUM_BATCHES),
        ):
            for table, rows in tables.items():
                batch_size = -(-len(rows) // NUM_BATCHES)
                for file_index in file_indices:
                    self.drop(
                        table,
                        file_index,
                        rows[file_index * batch_size : (file_index + 1) * batch_size],
                    )
            self._forget_last_commits()
            sources = map(self.source, tables)
            await_all(
                start(
                    *sources, self.output, self.checkpoint, pace=Pace(files_per_batch=1)
                )
            )

    def _forget_last_commits(self) -> None:
        for commits_dir in Path(self.checkpoint).rglob("commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def feed(tmp_path):
    return BatchFeeder(tmp_path)


@pytest.fixture
def excluded(spark, odd):
    return read_table(spark, odd.path, "excluded_pages")


def bind_job(job, spark, *extra_args):
    return lambda *paths, pace: job(spark, *paths, *extra_args, pace=pace)


def shuffle_rows(rows):
    return random.Random(1).sample(rows, len(rows))


def logs_sorted_by_received_at(odd):
    return sorted(odd.rows("access_log"), key=lambda row: row["received_at"])


def filter_expected_lines(odd, predicate):
    return values(
        [row for row in odd.expected("judged_lines") if predicate(row)], "seq", "line"
    )


def test_routing(spark, odd, feed):
    lines = [row["line"] for row in odd.rows("access_log")]
    feed.run(bind_job(logs.route_log_stream, spark), text=lines)
    expected = [
        (row["event_time"], row["line"] or "") for row in odd.expected("parsed_lines")
    ]
    assert values(logs.read_routed_lines(spark, feed.output)) == sorted(expected)
    partitions = {path.name for path in Path(feed.output).glob("event_time=*")}
    assert "event_time=2024-03-01" in partitions and len(partitions) == len(
        dict(expected)
    )


def test_cleaning(spark, odd, feed, excluded):
    feed.run(
        bind_job(logs.clean_log_stream, spark, excluded),
        access_log=odd.rows("access_log"),
    )
    clean_df = spark.read.parquet(f"{feed.output}/clean").drop("dt")
    assert_same_rows(clean_df, odd.expected("clean_weblog"))
    rejected_rows = values(
        spark.read.parquet(f"{feed.output}/quarantine"), "seq", "line"
    )
    assert rejected_rows == filter_expected_lines(
        odd, lambda row: row["outcome"] != "clean"
    )


def test_deduplication_evicts_expired_state(spark, odd, feed):
    feed.run(
        bind_job(logs.dedup_log_stream, spark),
        access_log=logs_sorted_by_received_at(odd),
    )
    expected = odd.expected("stream_dedup_log_lines")
    output_tables = logs.DeduplicationTables(spark, feed.output)
    assert_same_rows(output_tables.read(), expected)
    not_on_time_rows = values(output_tables.read("not_on_time"), "seq", "line")
    assert not_on_time_rows == filter_expected_lines(
        odd, lambda row: not row["on_time"]
    )
    assert output_tables.read("behind").isEmpty()
    state_row_count = spark.read.format("statestore").load(feed.checkpoint).count()
    assert 0 < state_row_count < len(expected) / 3


def test_deduplication_handles_out_of_order_file(spark, feed):
    def make_log_row(seq: int, hours: int) -> dict:
        received_at = BASE_TIME + timedelta(hours=hours)
        return {
            "seq": seq,
            "received_at": received_at,
            "line": make_log_line(at=3600 * hours),
        }

    for file_index, rows in enumerate(
        [
            [make_log_row(0, 9)],
            [make_log_row(1, 0), make_log_row(2, 9), make_log_row(3, 8)],
        ]
    ):
        feed.drop("access_log", file_index, rows)
        paths = (feed.source("access_log"), feed.output, feed.checkpoint)
        await_all(logs.dedup_log_stream(spark, *paths))
    output_tables = logs.DeduplicationTables(spark, feed.output)
    assert values(output_tables.read(), "time_local") == [
        ("2024-03-01 20:00:00",),
        ("2024-03-01 21:00:00",),
    ]
    assert_same_rows(output_tables.read("behind"), [make_log_row(1, 0)])


def test_deduplication_shuffle_size_scales_with_distinct_lines(spark, feed):
    distinct_lines = [make_log_line(at=offset) for offset in range(1000)]
    lines = enumerate(distinct_lines + distinct_lines[:1] * 5000)
    feed.drop(
        "access_log",
        0,
        [{"seq": seq, "received_at": BASE_TIME, "line": line} for seq, line in lines],
    )
    with spark_work(spark) as metrics:
        paths = (feed.source("access_log"), feed.output, feed.checkpoint)
        await_all(logs.dedup_log_stream(spark, *paths))
    deduplicated_df = logs.DeduplicationTables(spark, feed.output).read()
    assert values(deduplicated_df, "line") == [(line,) for line in distinct_lines]
    assert metrics.rows_shuffled < 1.1 * len(distinct_lines)


def test_traffic_windows_handle_out_of_order_files(spark, odd, feed):
    feed.run(
        bind_job(logs.count_traffic_stream, spark),
        access_log=shuffle_rows(logs_sorted_by_received_at(odd)),
    )
    windows_df = logs.traffic_window_table(spark, feed.output).read()
    assert_same_rows(windows_df, odd.expected("stream_traffic_windows"))


def test_visits_handle_out_of_order_lines(spark, odd, feed, excluded):
    feed.run(
        bind_job(sessions.maintain_visits, spark, excluded),
        access_log=shuffle_rows(logs_sorted_by_received_at(odd)),
    )
    visits_df = VisitTable(spark, feed.output).read().drop("last_load")
    assert_same_rows(visits_df, odd.expected("stream_visits"))


@pytest.mark.parametrize("session", ["spark", "slicing_spark"])
def test_page_views_are_written_only_when_finalized(request, session, odd, feed):
    spark = request.getfixturevalue(session)
    start = bind_job(
        sessions.append_page_views, spark, read_table(spark, odd.path, "excluded_pages")
    )
    feed.run(start, access_log=logs_sorted_by_received_at(odd))
    log = sessions.PageViewLog(spark, feed.output)
    expected = odd.expected("stream_page_views")
    finalized_rows = values(log.read())
    assert len(expected) / 2 < len(finalized_rows) and set(finalized_rows) < set(
        values(expected)
    )

    log.close()
    log.close()
    assert_same_rows(log.read(), expected)
    not_on_time_rows = values(
        spark.read.parquet(f"{feed.output}/not_on_time"), "seq", "line"
    )
    assert not_on_time_rows == filter_expected_lines(
        odd, lambda row: row["outcome"] == "clean" and not row["on_time"]
    )

    feed.drop("access_log", NUM_BATCHES, logs_sorted_by_received_at(odd)[-1:])
    with pytest.raises(StreamingQueryException, match="has been closed"):
        await_all(
            start(feed.source("access_log"), feed.output, feed.checkpoint, pace=Pace())
        )


def test_long_visit_continues_step_numbering_with_bounded_state(spark, tmp_path):
    log = sessions.PageViewLog(spark, str(tmp_path))
    for batch_id in range(3):
        ts = col("id") * 1800
        requests_df = spark.range(20 * batch_id, 20 * batch_id + 20).select(
            *[lit("x").alias(name) for name in ("guid", "request", "line")],
            col("id").alias("seq"),
            ts.alias("ts"),
            iso_text(ts).cast("timestamp_ntz").alias("received_at"),
        )
        log.add(requests_df, batch_id)
        assert log.read().count() == 20 * batch_id + 14
    log.close()
    assert values(log.read(), "intime", "visit_step", "page_staylong") == [
        ("1970-01-01 00:00:00", step, 1_800_000 if step < 60 else 60_000)
        for step in range(1, 61)
    ]


def test_change_relay(spark, odd, feed):
    def start(source, output_path, checkpoint, pace):
        sink = Topic(output_path, "changes")
        options = {"encoding": "json", "pace": pace}
        return relay.relay_change_stream(spark, source, sink, checkpoint, **options)

    feed.run(start, change_entries=odd.rows("change_entries"))
    json_df = read_published_messages(spark, feed.output).select(
        col("value").cast("string")
    )
    changes_df = decode_json_changes(json_df, "value").select(*CHANGE_COLUMNS)
    assert_same_rows(changes_df, odd.expected("relayed_changes"))


def test_poll_relay(spark, odd, feed):
    entries = odd.rows("change_entries")
    sink = Topic(feed.output, "changes")
    for file_index in range(3):
        feed.drop(
            "change_entries",
            file_index,
            [row for row in entries if row["batch_id"] % 3 == file_index],
        )
        source = feed.source("change_entries")
        await_all(relay.relay_poll_stream(spark, source, sink, feed.checkpoint))
    messages_df = decode_changes(
        read_published_messages(spark, feed.output, relay.POLL_HEADER_COLUMNS),
        "standard",
    )
    expected = odd.expected("relay_last_change_per_batch")
    assert_same_rows(
        messages_df.select("batch_id", *CHANGE_COLUMNS, "records"), expected
    )


def test_topic_replica_handles_out_of_order_messages(spark, odd, feed):
    messages = odd.rows("topic_messages")
    feed.run(
        bind_job(replica.replicate_topics, spark),
        topic_messages=shuffle_rows(messages * 2),
    )
    assert_same_rows(
        replica.replica_table(spark, feed.output).read(),
        wire.build_expected_replica(messages),
    )
    corrupt_rows = [
        row for row in wire.decode_distinct_messages(messages) if row["corrupt"]
    ]
    quarantined_df = replica.quarantine_table(spark, feed.output).read()
    assert values(quarantined_df, "topic_offset") == values(
        corrupt_rows, "topic_offset"
    )


def test_order_totals(spark, odd, feed):
    feed.run(
        bind_job(orders.maintain_order_totals, spark),
        change_entries=odd.rows("change_entries"),
    )
    totals_df = orders.order_totals_table(spark, feed.output).read()
    assert_same_rows(totals_df, odd.expected("stream_order_totals"))


def test_order_totals_recover_from_crash_between_table_writes(
    spark, odd, feed, monkeypatch
):
    entries = odd.rows("change_entries")
    paths = (feed.source("change_entries"), feed.output, feed.checkpoint)
    feed.drop("change_entries", 0, entries[:400])
    await_all(orders.maintain_order_totals(spark, *paths))

    def raise_storage_error(*_):
        raise OSError("storage went away")

    feed.drop("change_entries", 1, entries[400:])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "replace", raise_storage_error)
        await_all(orders.maintain_order_totals(spark, *paths))
    await_all(orders.maintain_order_totals(spark, *paths))
    totals_df = orders.order_totals_table(spark, feed.output).read()
    assert_same_rows(totals_df, odd.expected("stream_order_totals"))


def test_unpaid_orders(spark, odd, feed):
    feed.run(
        bind_job(orders.flag_unpaid_orders, spark),
        change_entries=odd.rows("change_entries"),
    )
    unpaid_df = orders.UnpaidOrders(spark, feed.output).read()
    assert_same_rows(unpaid_df, odd.expected("stream_unpaid_orders"))


def test_pending_orders_become_overdue_as_event_time_advances(spark, feed):
    def process_batch(file_index: int, *entries: dict) -> list[list[str]]:
        feed.drop("change_entries", file_index, list(entries))
        paths = (feed.source("change_entries"), feed.output, feed.checkpoint)
        await_all(orders.flag_unpaid_orders(spark, *paths))
        unpaid_orders = orders.UnpaidOrders(spark, feed.output)
        return [
            [row[0] for row in values(table.read())]
            for table in (unpaid_orders.waiting, unpaid_orders.overdue)
        ]

    # Each entry's offset is also its event time in seconds.
    assert process_batch(
        0, entry(1, "INSERT", "shop.orders", {"id": "a"}, {"id": "b"})
    ) == [["a", "b"], []]
    assert process_batch(1, entry(902, "INSERT", "shop.orders", {"id": "c"})) == [
        ["c"],
        ["a", "b"],
    ]
    assert process_batch(
        2, entry(901, "INSERT", "shop.payments", {"id": "1", "order_id": "a"})
    ) == [["c"], ["b"]]


@pytest.mark.parametrize("name", ["totals", "unpaid", "confirmations"])
def test_single_order_batch_does_not_scan_history(spark, feed, excluded, name):
    def process_orders(file_index: int, offsets: range) -> None:
        entries = [
            entry(n, "INSERT", "shop.orders", {"id": str(n), "guid": "g"})
            for n in offsets
        ]
        feed.drop("change_entries", file_index, entries)
        paths = (feed.source("change_entries"), feed.output, feed.checkpoint)
        if name == "confirmations":
            feed.drop("access_log", file_index, [])
            start = confirmations.match_order_confirmations
            await_all(start(spark, feed.source("access_log"), *paths, excluded))
        else:
            start = (
                orders.maintain_order_totals
                if name == "totals"
                else orders.flag_unpaid_orders
            )
            await_all(start(spark, *paths))

    process_orders(0, range(0, 500_000, 100))
    with spark_work(spark) as metrics:
        process_orders(1, range(1_000_000, 1_000_001))
    assert 0 < metrics.rows_read < 200


def test_order_confirmations_handle_unsynchronized_streams(spark, odd, feed, excluded):
    feed.run(
        bind_job(confirmations.match_order_confirmations, spark, excluded),
        access_log=shuffle_rows(logs_sorted_by_received_at(odd)),
        change_entries=odd.rows("change_entries"),
    )
    expected = odd.expected("stream_order_click_match")
    assert {min(row["matches"], 1) for row in expected} == {0, 1}
    assert_same_rows(confirmations.OrderMatches(spark, feed.output).read(), expected)


@pytest.mark.parametrize("session", ["spark", "slicing_spark"])
def test_login_alerts_handle_out_of_order_attempts(request, session, odd, feed):
    spark = request.getfixturevalue(session)
    accounts_df = read_table(spark, odd.path, "user_accounts")
    lookups = shuffle_rows(odd.rows("user_lookups"))
    feed.run(
        bind_job(logins.alert_on_failed_logins, spark, accounts_df),
        user_lookups=lookups,
    )
    alerts_df = logins.login_alerts_table(spark, feed.output).read()
    assert_same_rows(alerts_df, odd.expected("stream_failed_login_alerts"))


def test_entry_files_are_ingested_unchanged_exactly_once(spark, odd, feed):
    source = feed.source("json")
    write_entry_json(odd.table("change_entries"), source)
    # Inject synthetic malformed records.
    malformed_lines = ['{"batch_id": 1}', '{"batch_id": 1, "entry_', "plain text"]
    Path(source, "damaged.json").write_text("\n\n".join(malformed_lines))
    Path(source, "empty.json").write_text("")
    for _ in range(2):
        await_all(ingest.load_entry_files(spark, source, feed.output, feed.checkpoint))

    expected = [
        row | {"poll_day": row["polled_at"].date()}
        for row in odd.rows("change_entries")
    ]
    assert_same_rows(ingest.read_loaded_entries(spark, feed.output), expected)
    quarantined_rows = values(spark.read.text(f"{feed.output}/unreadable"))
    assert quarantined_rows == sorted((line,) for line in malformed_lines)


def test_query_with_trigger_interval_stays_active(spark, feed):
    feed.drop("text", 0, ["first"])
    options = Pace(interval="100 milliseconds")
    [query] = logs.route_log_stream(
        spark, feed.source("text"), feed.output, feed.checkpoint, options
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert values(logs.read_routed_lines(spark, feed.output)) == [("unknown", "first")]


def test_rejects_existing_output_with_new_checkpoint(spark, feed):
    feed.drop("text", 0, ["first"])
    await_all(
        logs.route_log_stream(spark, feed.source("text"), feed.output, feed.checkpoint)
    )
    for start in (logs.route_log_stream, orders.maintain_order_totals):
        with pytest.raises(FileExistsError, match="another checkpoint"):
            start(spark, feed.source("text"), feed.output, f"{feed.checkpoint}-new")
