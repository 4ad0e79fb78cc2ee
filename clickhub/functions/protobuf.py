"""Serialize and deserialize row changes as Protobuf messages.

Spark's built-in ``to_protobuf`` requires a JAR that PySpark doesn't ship, so this module uses the
``protobuf`` package in Arrow UDFs instead.
"""

import sys
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import from_arrow_type

# Field numbers for each message layout. Payloads are unversioned, so callers specify the layout.
LAYOUTS = {
    "standard": {
        "logfile_name": 1,
        "logfile_offset": 2,
        "execute_time": 3,
        "schema_name": 4,
        "table_name": 5,
        "event_type": 6,
        "cols": 7,
    },
    "legacy": {
        "logfile_name": 15,
        "logfile_offset": 14,
        "execute_time": 1,
        "schema_name": 2,
        "table_name": 3,
        "event_type": 4,
        "cols": 5,
    },
}

_CHANGE_TYPE = pa.struct(
    {
        "logfile_name": pa.string(),
        "logfile_offset": pa.int64(),
        "execute_time": pa.int64(),
        "schema_name": pa.string(),
        "table_name": pa.string(),
        "event_type": pa.string(),
        "cols": pa.list_(
            pa.struct({"col_name": pa.string(), "col_value": pa.string()})
        ),
    }
)

# Pickle this module by value so the library doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _message_class(layout: str) -> type:
    """Build the Protobuf message class for a layout.

    A map is wire-compatible with a repeated key-value message, as ``uint64`` is with ``int64``.
    Declaring repeated messages and ``int64`` matches Spark's types without conversion.
    """
    try:
        from google.protobuf import descriptor_pb2, message_factory
    except ImportError as error:
        raise ImportError(
            "Protobuf payloads need the 'protobuf' package on executors"
        ) from error

    field = descriptor_pb2.FieldDescriptorProto
    file_proto = descriptor_pb2.FileDescriptorProto(
        name=f"{layout}.proto", syntax="proto3"
    )
    cell_proto = file_proto.message_type.add(name="Cell")
    cell_proto.field.add(name="col_name", number=1, type=field.TYPE_STRING)
    cell_proto.field.add(name="col_value", number=2, type=field.TYPE_STRING)
    change_proto = file_proto.message_type.add(name="Change")
    for name, number in LAYOUTS[layout].items():
        data_type = _CHANGE_TYPE.field(name).type
        if pa.types.is_list(data_type):
            type_kwargs = {
                "type": field.TYPE_MESSAGE,
                "type_name": "Cell",
                "label": field.LABEL_REPEATED,
            }
        else:
            type_kwargs = {
                "type": (
                    field.TYPE_INT64 if data_type == pa.int64() else field.TYPE_STRING
                )
            }
        change_proto.field.add(name=name, number=number, **type_kwargs)
    return message_factory.GetMessages([file_proto])["Change"]


def serialize_payload(layout: str) -> Column:
    """Serialize the seven change columns as one message. Null strings are encoded as empty."""
    if layout not in LAYOUTS:
        raise ValueError(
            f"unknown Protobuf layout {layout!r}; choose from {sorted(LAYOUTS)}"
        )

    @arrow_udf("binary")
    def encode_change(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        message_cls = _message_class(layout)
        for changes in batches:
            yield pa.array(_serialize_all(changes, message_cls), pa.binary())

    return encode_change(struct(*LAYOUTS[layout]))


def deserialize_payload(payload: Column, layout: Column) -> Column:
    """Return a struct of the seven change columns with cells in wire order, or null if corrupt."""

    @arrow_udf(from_arrow_type(_CHANGE_TYPE))
    def decode_change(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        class_by_layout = {name: _message_class(name) for name in LAYOUTS}
        for payloads, layouts in batches:
            message_classes = [
                class_by_layout[name] for name in _to_python_values(layouts)
            ]
            yield pa.array(
                _parse_all(_to_python_values(payloads), message_classes), _CHANGE_TYPE
            )

    return decode_change(payload, layout)


def _to_python_values(column: pa.Array) -> list:
    """Convert a flat Arrow array to a Python list, several times faster than ``to_pylist``."""
    filled = column.fill_null(0) if pa.types.is_integer(column.type) else column
    return filled.to_numpy(zero_copy_only=False).tolist()


def _serialize_all(changes: pa.StructArray, message_cls: type) -> Iterator[bytes]:
    *header, cols = changes.flatten()
    field_names = _CHANGE_TYPE.names
    cells = zip(*map(_to_python_values, cols.flatten().flatten()))
    for values, num_cells in zip(
        zip(*map(_to_python_values, header)), _to_python_values(cols.value_lengths())
    ):
        change = message_cls(**dict(zip(field_names, values)))
        for name, value in islice(cells, num_cells):
            change.cols.add(col_name=name, col_value=value)
        yield change.SerializeToString()


def _parse_all(
    payloads: list[bytes | None], message_classes: list[type]
) -> Iterator[tuple | None]:
    from google.protobuf.message import DecodeError

    for payload, message_cls in zip(payloads, message_classes):
        try:
            yield None if payload is None else _fields(message_cls.FromString(payload))
        except (DecodeError, UnicodeDecodeError):
            yield None


def _fields(change) -> tuple:
    return (
        change.logfile_name,
        change.logfile_offset,
        change.execute_time,
        change.schema_name,
        change.table_name,
        change.event_type,
        [(cell.col_name, cell.col_value) for cell in change.cols],
    )
