"""Validate Protobuf and JSON payloads against pure-Python reference decoders."""

import json
import re
from collections import defaultdict

import pytest

from clickhub.operators.changes import flatten_entries
from clickhub.operators.encoding import JSON_KEYS, encode_changes, parse_change_records
from clickhub.operators.polls import last_change_per_batch, merge_batch_columns
from clickhub.plans.changes.messages import (
    republish_legacy_changes,
    validate_and_route_records,
)
from clickhub.sources.streams import Pace
from clickhub.sources.topics import Topic, as_topic_messages, consumer_options
from tests import wire
from tests.support import (
    BASE_TIME,
    assert_same_rows,
    cells,
    entry,
    frame,
    to_rows,
    values,
    drop_columns,
)


@pytest.fixture(scope="module", params=["sample", "odd"])
def dataset(request):
    return request.getfixturevalue(request.param)


def assert_payloads_match(rows, layout):
    for row in rows:
        change = wire.decode(layout, bytes.fromhex(row["payload_hex"]))
        assert change == {name: row[name] for name in change}


@pytest.mark.parametrize(
    "layout, payload",
    [
        (
            "standard",
            "0a0562696e2e3110ac0218e8072201732a01743206696e736572743a070a026964120131",
        ),
        (
            "legacy",
            "08e8071201731a01742206696e736572742a070a02696412013170ac027a0562696e2e31",
        ),
    ],
)
def test_encoding_matches_known_payloads(spark, layout, payload):
    entries = [entry(300, "INSERT", "s.t", {"id": "1"}) | {"execute_time": 1000}]
    changes_df = flatten_entries(frame(spark, "change_entries", entries))
    assert encode_changes(changes_df, layout).first().value.hex() == payload


def test_encoding_rejects_unknown_layout(spark):
    with pytest.raises(ValueError, match="unknown Protobuf layout"):
        encode_changes(flatten_entries(frame(spark, "change_entries", [])), "newest")


def test_decoding_matches_reference(dataset):
    expected = wire.decode_distinct_messages(dataset.rows("topic_messages"))
    assert {row["corrupt"] for row in expected} == {True, False}
    assert_same_rows(dataset.result("decode_topic_changes"), expected)


def test_topic_replica(dataset):
    expected = wire.build_expected_replica(dataset.rows("topic_messages"))
    assert_same_rows(dataset.result("stream_topic_replica"), expected)


def test_migration_publishes_each_missing_change_once(dataset):
    messages_by_change = defaultdict(list)
    for row in wire.decode_distinct_messages(dataset.rows("topic_messages")):
        if not row["corrupt"] and row["topic"] != "other":
            messages_by_change[
                repr([row[name] for name in (*wire.HEADER_FIELDS, "cols")])
            ].append(row)
    expected = []
    for rows in messages_by_change.values():
        if all(row["topic"] == "changes_legacy" for row in rows):
            first_message = min(
                rows, key=lambda row: (row["topic_partition"], row["topic_offset"])
            )
            source_position = {
                name: first_message[name]
                for name in ("topic_partition", "topic_offset")
            }
            expected.append({**source_position, "copies": len(rows), **first_message})

    migrated = dataset.result("migrate_legacy_topic")
    assert_same_rows(
        drop_columns(migrated, "payload_hex"),
        drop_columns(expected, "topic", "corrupt"),
    )
    assert_payloads_match(migrated, "standard")


def test_migration_quarantines_corrupt_legacy_payloads(spark, odd, tmp_path):
    sink = Topic(f"{tmp_path}/topic", "changes_standard")
    republish_legacy_changes(odd.table("topic_messages"), sink, f"{tmp_path}/q")
    legacy_rows = [
        row for row in odd.rows("topic_messages") if row["topic"] == "changes_legacy"
    ]
    corrupt_rows = [
        row for row in legacy_rows if wire.decode("legacy", row["msg_value"]) is None
    ]
    columns = ("topic_offset", "msg_value")
    assert values(spark.read.parquet(f"{tmp_path}/q"), *columns) == sorted(
        set(values(corrupt_rows, *columns))
    )


def test_protobuf_relay(dataset):
    expected = dataset.expected("relayed_changes")
    for row in expected:
        row["cols"] = [
            cell | {"col_value": cell["col_value"] or ""} for cell in row["cols"]
        ]
    messages = dataset.result("relay_changes_protobuf")
    assert set(values(messages, "topic", "msg_key")) == {("changes_standard", None)}
    assert_same_rows(
        drop_columns(messages, "topic", "msg_key", "payload_hex"), expected
    )
    assert_payloads_match(messages, "standard")


def test_json_relay(dataset):
    messages = dataset.result("relay_changes_json")
    assert_same_rows(
        drop_columns(messages, "topic", "json_text"),
        dataset.expected("relayed_changes"),
    )
    for row in messages:
        header = {key: row[name] for name, key in JSON_KEYS.items()}
        columns = {cell["col_name"]: cell["col_value"] for cell in row["cols"]}
        assert json.loads(row["json_text"]) == {**header, "columns": columns}
        assert "\n" not in row["json_text"] and row["topic"] == "changes_json"


def test_poll_digests(dataset):
    digests = dataset.result("user_feed_batch_digest")
    assert_same_rows(
        drop_columns(digests, "payload_hex"), dataset.expected("merged_user_polls")
    )
    assert_payloads_match(digests, "legacy")


def test_batch_aggregation_by_last_change_and_column_merge(spark):
    entries = [
        entry(
            1, "INSERT", "s.t1", {"id": "1", "x": "a"}, {"id": "2", "x": "b"}, batch=1
        ),
        entry(2, "DELETE", "s.t2", {"id": "9", "y": "c"}, batch=1),
        entry(3, "UPDATE", "s.t1", {"id": "1", "x": "b"}, batch=2),
        entry(4, "ALTER", "s.t1", batch=2),
        entry(5, "TRANSACTIONEND", "", batch=3),
    ]

    def aggregate_batches(operator):
        rows = to_rows(
            operator(frame(spark, "change_entries", entries)).orderBy("batch_id")
        )
        return [(row["event_type"], row["cols"]) for row in rows]

    assert aggregate_batches(last_change_per_batch) == [
        ("delete", cells({"id": "9", "y": "c"})),
        ("alter", []),
    ]
    assert aggregate_batches(merge_batch_columns) == [
        ("delete", cells({"id": "9", "x": "b", "y": "c"})),
        ("alter", cells({"id": "1", "x": "b"})),
    ]


class RawJsonNumber(str):
    """A JSON number stored as its original source text."""


def json_source(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{json_source(k)}:{json_source(v)}" for k, v in value.items())
            + "}"
        )
    if isinstance(value, list):
        return f"[{','.join(map(json_source, value))}]"
    return (
        str(value)
        if isinstance(value, RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def parse_record(body: str | None) -> dict:
    def to_text(value):
        return value if value is None or type(value) is str else json_source(value)

    def make_rejected_record(reason):
        return {"reject_reason": reason, **dict.fromkeys([*JSON_KEYS, "cols"])}

    try:
        record = json.loads(
            body or "",
            parse_constant=int,
            parse_float=RawJsonNumber,
            parse_int=RawJsonNumber,
        )
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return make_rejected_record("bad_json")
    header = {name: to_text(record.get(key)) for name, key in JSON_KEYS.items()}
    if None in header.values():
        return make_rejected_record("missing_field")
    for name in ("logfile_offset", "execute_time"):
        is_integer = re.fullmatch("[+-]?[0-9]+", header[name])
        if not is_integer or not -(2**63) <= int(header[name]) < 2**63:
            return make_rejected_record("bad_number")
        header[name] = int(header[name])
    columns = record.get("columns")
    if not isinstance(columns, dict):
        return {"reject_reason": None, **header, "cols": None}
    column_values = {name: to_text(columns[name]) for name in sorted(columns)}
    return {"reject_reason": None, **header, "cols": cells(column_values)}


def test_record_validation_matches_reference(dataset):
    records = dataset.rows("change_records")
    expected = [
        {"record_id": row["record_id"], **parse_record(row["body"])} for row in records
    ]
    assert_same_rows(dataset.result("validate_change_records"), expected)


def test_parsing_preserves_numeric_literals(spark):
    literals = [
        "12.50",
        "12345678.90",
        "1234567890123456789.01",
        "1e400",
        "-0",
        "-0.10E+2",
    ]
    literals += ['[1.10,{"x":"2.50 \\" 3.0","y":4.00}]', f"[{'1.0,' * 20_000}true]"]
    columns = ", ".join(f'"c{n}" : {text}' for n, text in enumerate(literals))
    note = "é 1.0" * 9000
    header = '"logfileName":"f","executeTime":7,"schemaName":"s","tableName":1.50,"eventType":"e"'
    bodies = [
        (
            index,
            f'{{{header},"logfileOffset":{offset},"columns":{{{columns},"note":"{note}"}}}}',
        )
        for index, offset in enumerate(["12", "12.0", "012", "12, 3: 4"])
    ]
    valid_row, *rejected_rows = to_rows(
        parse_change_records(spark.createDataFrame(bodies, ["n", "body"])).orderBy("n")
    )
    assert [cell["col_value"] for cell in valid_row["cols"]] == [*literals, note]
    assert (valid_row["logfile_offset"], valid_row["table_name"]) == (12, "1.50")
    assert [row["reject_reason"] for row in rejected_rows] == [
        "bad_number",
        "bad_json",
        "bad_json",
    ]


def test_rejected_bodies_are_quarantined_unchanged(spark, odd, tmp_path):
    validate_and_route_records(odd.table("change_records"), str(tmp_path))
    records = odd.rows("change_records")
    rejected_rows = [
        row for row in records if parse_record(row["body"])["reject_reason"]
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert values(quarantined_df, "record_id", "body") == values(rejected_rows)


def test_kafka_sink_options_include_producer_settings():
    sink = Topic(
        "kafka://one.example:9092,two.example:9092", "changes", {"acks": "all"}
    )
    assert sink.is_kafka and sink.kafka_options() == {
        "kafka.acks": "all",
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
    }


def test_kafka_source_options_include_topics_and_batch_size():
    options = consumer_options(
        "kafka://one.example:9092/a,b", Pace(messages_per_batch=5120)
    )
    assert options["kafka.bootstrap.servers"] == "one.example:9092"
    assert (options["subscribe"], options["maxOffsetsPerTrigger"]) == ("a,b", "5120")


def test_kafka_records_convert_to_topic_messages_schema(spark):
    records_df = spark.sql(
        "SELECT X'01' AS key, X'02' AS value, 't' AS topic, 3 AS partition, 4L AS offset,"
        " TIMESTAMP '2024-03-01 12:00:00Z' AS timestamp"
    )
    messages_df = as_topic_messages(records_df)
    assert messages_df.dtypes == frame(spark, "topic_messages", []).dtypes
    assert values(messages_df) == [("t", 3, 4, BASE_TIME, b"\x01", b"\x02")]
