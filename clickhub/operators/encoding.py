"""Serialize and deserialize row changes as message payloads, in batch or streaming queries.

A row change consists of the six :data:`~clickhub.operators.changes.HEADER_COLUMNS` and ``cols``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    from_json,
    lit,
    map_entries,
    map_from_entries,
    sort_array,
    when,
)

from clickhub.functions.cells import CELLS_TYPE, cell, normalize_cells
from clickhub.functions.json_objects import is_object, json_text, parse_object_members
from clickhub.functions.protobuf import deserialize_payload, serialize_payload
from clickhub.functions.text import parse_signed_integer
from clickhub.operators.changes import HEADER_COLUMNS
from clickhub.operators.frames import evaluate_once

CHANGE_COLUMNS = (*HEADER_COLUMNS, "cols")
MESSAGE_ID_COLUMNS = ("topic", "topic_partition", "topic_offset")

STANDARD_TOPIC = "changes_standard"
LEGACY_TOPIC = "changes_legacy"
JSON_TOPIC = "changes_json"

# Maps the columns of a row change to their JSON keys.
JSON_KEYS = {
    "logfile_name": "logfileName",
    "logfile_offset": "logfileOffset",
    "execute_time": "executeTime",
    "schema_name": "schemaName",
    "table_name": "tableName",
    "event_type": "eventType",
}
JSON_CELLS_KEY = "columns"
_NUMERIC_FIELDS = ("logfile_offset", "execute_time")


def encode_changes(changes: DataFrame, encoding: str) -> DataFrame:
    """Add the binary ``value``, as ``json`` or in the Protobuf layout ``standard`` or ``legacy``.

    JSON preserves null cell values; Protobuf has no nulls and encodes them as empty strings.
    """
    if encoding != "json":
        return changes.withColumn("value", serialize_payload(encoding))
    header = [col(name).alias(key) for name, key in JSON_KEYS.items()]
    cells = map_from_entries("cols").alias(JSON_CELLS_KEY)
    return changes.withColumn("value", json_text(*header, cells).cast("binary"))


def decode_changes(
    messages: DataFrame, layout: Column | str, payload: str = "value"
) -> DataFrame:
    """Decode a Protobuf payload into a ``corrupt`` flag and row change columns (null if corrupt).

    ``layout`` is a layout name, or a column of names if the layout varies by message.
    """
    decoded = evaluate_once(
        messages, "_change", deserialize_payload(col(payload), lit(layout))
    )
    change = col("_change")
    header = {name: change[name] for name in HEADER_COLUMNS}
    fields = {
        "corrupt": change.isNull(),
        **header,
        "cols": normalize_cells(change["cols"]),
    }
    return decoded.withColumns(fields).drop("_change")


def decode_json_changes(messages: DataFrame, json_column: str) -> DataFrame:
    """Add row change columns parsed from JSON written by :func:`encode_changes`."""
    fields = [
        f"{JSON_KEYS[name]} {'bigint' if name in _NUMERIC_FIELDS else 'string'}"
        for name in HEADER_COLUMNS
    ]
    change = from_json(
        json_column, f"{', '.join(fields)}, {JSON_CELLS_KEY} map<string,string>"
    )
    header = {name: col("_change")[key] for name, key in JSON_KEYS.items()}
    cols = sort_array(map_entries(col("_change")[JSON_CELLS_KEY]).cast(CELLS_TYPE))
    parsed = evaluate_once(messages, "_change", change)
    return parsed.withColumns({**header, "cols": cols}).drop("_change")


def decode_topic_messages(messages: DataFrame) -> DataFrame:
    """Apply :func:`decode_changes` to consumed messages, selecting the layout by topic."""
    layout = when(col("topic") == LEGACY_TOPIC, "legacy").otherwise("standard")
    return decode_changes(messages, layout, "msg_value")


def parse_change_records(records: DataFrame, body: str = "body") -> DataFrame:
    """Parse a loosely typed JSON body, adding row change columns and ``reject_reason``.

    Rejected rows have the reason ``bad_json``, ``missing_field`` or ``bad_number``, and null change
    columns. Numeric strings are accepted. ``cols`` is null if the body has no ``columns`` object.
    """
    parsed = evaluate_once(records, "_members", parse_object_members(col(body)))
    parsed = evaluate_once(parsed, "_fields", normalize_cells(col("_members")))
    cells_json = when(
        is_object(col(body), JSON_CELLS_KEY), cell(JSON_CELLS_KEY, "_fields")
    )
    parsed = evaluate_once(parsed, "_cells", parse_object_members(cells_json))

    raw_fields = {name: cell(key, "_fields") for name, key in JSON_KEYS.items()}
    numeric_fields = {
        name: parse_signed_integer(raw_fields[name], "bigint")
        for name in _NUMERIC_FIELDS
    }
    reason = (
        when(col("_fields").isNull(), "bad_json")
        .when(_any_null(raw_fields), "missing_field")
        .when(_any_null(numeric_fields), "bad_number")
    )
    change = raw_fields | numeric_fields | {"cols": normalize_cells(col("_cells"))}
    is_valid = col("reject_reason").isNull()
    return (
        evaluate_once(parsed, "reject_reason", reason)
        .withColumns({name: when(is_valid, value) for name, value in change.items()})
        .drop("_members", "_fields", "_cells")
    )


def _any_null(columns: dict[str, Column]) -> Column:
    return array_contains(array(*[value.isNull() for value in columns.values()]), True)
