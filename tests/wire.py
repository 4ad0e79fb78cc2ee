"""Minimal Protobuf wire format codec for verifying payloads independently of the Protobuf library."""

from tests.support import cells

HEADER_FIELDS = (
    "logfile_name logfile_offset execute_time schema_name table_name event_type".split()
)
FIELD_NUMBERS = {"standard": (1, 2, 3, 4, 5, 6, 7), "legacy": (15, 14, 1, 2, 3, 4, 5)}


def encode_varint(number: int) -> bytes:
    number %= 1 << 64
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + encode_varint(number >> 7)
    )


def field(number: int, value: int | str | bytes) -> bytes:
    if isinstance(value, int):
        return encode_varint(number << 3) + encode_varint(value)
    data = value.encode() if isinstance(value, str) else value
    return encode_varint(number << 3 | 2) + encode_varint(len(data)) + data


def encode(layout: str, header: tuple, columns: list[tuple[str, str]]) -> bytes:
    *header_numbers, map_number = FIELD_NUMBERS[layout]
    map_entries = [
        field(map_number, field(1, name) + field(2, value)) for name, value in columns
    ]
    return b"".join([*map(field, header_numbers, header), *map_entries])


def decode(layout: str, payload: bytes | None) -> dict | None:
    """Decode a payload into a row change, or return None if it is corrupt."""
    *header_numbers, map_number = FIELD_NUMBERS[layout]
    header = dict(zip(header_numbers, ("", 0, 0, "", "", "")))
    row = {}
    try:
        for number, value in _fields(list(payload)):
            if isinstance(value, bytes) and number == map_number:
                entry_fields = [
                    (n, data)
                    for n, data in _fields(list(value))
                    if isinstance(data, bytes)
                ]
                map_entry = {
                    n: data.decode() for n, data in entry_fields if n in (1, 2)
                }
                row[map_entry.get(1, "")] = map_entry.get(2, "")
            elif isinstance(value, bytes) and isinstance(header.get(number), str):
                header[number] = value.decode()
            elif isinstance(value, int) and isinstance(header.get(number), int):
                header[number] = (value + (1 << 63)) % (1 << 64) - (1 << 63)
    except (TypeError, ValueError, LookupError):
        return None
    return {
        **dict(zip(HEADER_FIELDS, header.values())),
        "cols": cells(dict(sorted(row.items()))),
    }


def _fields(data: list[int]):
    while data:
        number, wire_type = divmod(_read_varint(data), 8)
        if number == 0:
            raise ValueError("no field has the number 0")
        if wire_type == 0:
            yield number, _read_varint(data)
            continue
        size = _read_varint(data) if wire_type == 2 else {1: 8, 5: 4}[wire_type]
        content = bytes(data.pop(0) for _ in range(size))
        if wire_type == 2:
            yield number, content


def _read_varint(data: list[int]) -> int:
    byte = data.pop(0)
    return byte if byte < 128 else byte - 128 + (_read_varint(data) << 7)


def decode_distinct_messages(messages: list[dict]) -> list[dict]:
    """Decode consumed messages, deduplicating by topic, partition and offset."""
    rows = {}
    for message in messages:
        position = {
            name: message[name] for name in ("topic", "topic_partition", "topic_offset")
        }
        layout = "legacy" if message["topic"] == "changes_legacy" else "standard"
        change = decode(layout, message["msg_value"])
        fields = change or dict.fromkeys([*HEADER_FIELDS, "cols"])
        rows[repr(position)] = {**position, "corrupt": change is None, **fields}
    return list(rows.values())


def build_expected_replica(messages: list[dict]) -> list[dict]:
    """Replay upserts and deletes in log order and return the resulting replica rows."""
    sort_columns = (
        "logfile_name",
        "logfile_offset",
        "topic",
        "topic_partition",
        "topic_offset",
    )
    changes = [
        change for change in decode_distinct_messages(messages) if not change["corrupt"]
    ]
    rows = {}
    for change in sorted(
        changes, key=lambda change: [change[name] for name in sort_columns]
    ):
        row_id = {cell["col_name"]: cell["col_value"] for cell in change["cols"]}.get(
            "id"
        )
        key = {"schema_name": change["schema_name"], "table_name": change["table_name"]}
        key["row_id"] = row_id
        if change["event_type"] == "delete":
            rows.pop(repr(key), None)
        elif change["event_type"] in ("insert", "update") and row_id is not None:
            rows[repr(key)] = key | {
                name: change[name] for name in (*HEADER_FIELDS[:3], "cols")
            }
    return list(rows.values())
