"""Maintain a typed warehouse replica of each source table from the change feed.

All feed values are strings, so each column is inferred as the narrowest type that fits its values.
Schemas evolve automatically: new columns are null in older rows, and dropped columns are retained
and null in newer rows. A value that doesn't fit widens its column's type, rewriting only that table.

Each row stores its raw strings and latest binlog position alongside its typed values, and deleted
rows are retained as tombstones. The result is therefore independent of batch boundaries and of the
order in which batches are applied.
"""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline, lit, struct, when

from clickhub.functions.cells import cell
from clickhub.functions.json_objects import json_text
from clickhub.functions.times import parse_date, parse_iso_time
from clickhub.operators.changes import (
    POSITION_COLUMNS,
    SHOP_SUBSCRIPTION,
    SOURCE_TABLE_KEY,
    deduplicate_entries,
    extract_keyed_changes,
    log_order_struct,
    has_event_type,
    is_from_tables,
    get_latest_changes,
    filter_unapplied_changes,
    filter_subscribed_tables,
)
from clickhub.operators.frames import union_by_name
from clickhub.sources.filesystem import Folder
from clickhub.sources.inputs import empty_dataframe, read_table
from clickhub.sources.keyed_table import KeyedTable
from clickhub.sources.scratch import materialize, resolve_tables_dir

DECIMAL_TYPE = "decimal(38,12)"
ROW_ID = "_row_id"
# Row key, raw source values (null for a tombstone) and binlog position of the latest change.
_METADATA_COLUMNS = (ROW_ID, "_cells", "_position")
_MAX_FOLDER_LENGTH = 200

# Sanity limit: no real catalogue has this many columns, so exceeding it indicates a corrupt feed.
MAX_CATALOGUE_COLUMNS = 200_000


@dataclass(frozen=True)
class _TableProfile:
    """A source table's latest binlog position and observed column types in one batch."""

    name: tuple[str, str]
    position: list
    types: dict[str, set[str]]


def infer_narrowest_type(value: Column) -> Column:
    """Infer the narrowest lossless type for a string. Zero-padded codes like 007 remain strings."""
    integer_pattern = r"(?:0|-?[1-9]\d{0,17})"
    return (
        when(value.rlike(rf"\A{integer_pattern}\z"), "bigint")
        .when(value.rlike(rf"\A(?:-0|{integer_pattern})\.\d{{1,12}}\z"), DECIMAL_TYPE)
        .when(parse_date(value).isNotNull(), "date")
        .when(parse_iso_time(value).isNotNull(), "timestamp_ntz")
        .when(value.isNotNull(), "string")
    )


class ReplicaStore:
    """Replica tables in one directory, each keyed by ``_row_id`` (the source ``id`` as a string)."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def table(self, schema_name: str, table_name: str) -> KeyedTable:
        name_parts = (schema_name, table_name)
        folder = ".".join(
            quote(part, safe="").replace(".", "%2E") for part in name_parts
        )
        if len(folder) > _MAX_FOLDER_LENGTH:
            folder = hashlib.sha256(folder.encode()).hexdigest()
        return self._table_in(f"replica-{folder}")

    def apply(
        self, entries: DataFrame, subscription: Sequence[str] = SHOP_SUBSCRIPTION
    ) -> None:
        """Merge entries into the replicas, skipping only changes superseded for the same row."""
        changes = extract_keyed_changes(
            filter_subscribed_tables(deduplicate_entries(entries), subscription)
        )
        changes = materialize(changes.drop("before_cols"))
        latest = get_latest_changes(changes, ["row_id", *SOURCE_TABLE_KEY], "cols")
        latest = materialize(latest.sortWithinPartitions(*SOURCE_TABLE_KEY))
        metadata_columns = [
            col("row_id"),
            when(~has_event_type("delete"), col("cols")),
            log_order_struct(),
        ]
        for profile in _profile_tables(changes):
            self._merge(
                profile,
                latest.where(is_from_tables(profile.name))
                .select(*metadata_columns)
                .toDF(*_METADATA_COLUMNS),
            )

    def read(self, schema_name: str, table_name: str) -> DataFrame:
        """Return a replica's rows, excluding tombstones."""
        return _read_live_rows(self.table(schema_name, table_name))

    def read_as_json(self) -> DataFrame:
        """Return the live rows of all replicas as typed JSON, with each table's ``column_types``."""
        tables = map(self._table_in, Folder(self._spark, self._path).names())
        columns = [*SOURCE_TABLE_KEY, "column_types", "row_id", "row_json"]
        dfs = [
            empty_dataframe(
                self._spark, ", ".join(f"{name} string" for name in columns)
            )
        ]
        for table in filter(KeyedTable.versions, tables):
            rows = _read_live_rows(table)
            values = rows.drop(ROW_ID)
            column_types = ", ".join(
                f"{name} {data_type}" for name, data_type in values.dtypes
            )
            table_metadata = map(lit, [*table.note()["name"], column_types])
            dfs.append(
                rows.select(*table_metadata, ROW_ID, json_text(*values.columns)).toDF(
                    *columns
                )
            )
        return union_by_name(*dfs)

    def _table_in(self, folder: str) -> KeyedTable:
        return KeyedTable(self._spark, f"{self._path}/{folder}", [ROW_ID])

    def _merge(self, profile: _TableProfile, changes: DataFrame) -> None:
        table = self.table(*profile.name)
        stored_metadata = table.note() or {"position": [], "types": {}}
        merged_types = {
            name: sorted(
                {*stored_metadata["types"].get(name, ()), *profile.types.get(name, ())}
            )
            for name in stored_metadata["types"] | profile.types
        }
        position = max(stored_metadata["position"], profile.position)
        metadata = {
            "name": list(profile.name),
            "position": position,
            "types": merged_types,
        }
        stored_rows = table.read(like=changes).select(*_METADATA_COLUMNS)
        unapplied = filter_unapplied_changes(changes, stored_rows, ROW_ID)
        column_mappings = _map_replica_columns(merged_types)
        typed_columns = [
            cell(name, "_cells").try_cast(data_type).alias(replica_name)
            for name, replica_name, data_type in column_mappings
        ]
        if not set(_map_replica_columns(stored_metadata["types"])) <= set(
            column_mappings
        ):
            rows = union_by_name(
                unapplied, stored_rows.join(unapplied, ROW_ID, "left_anti")
            )
            table.replace(
                table.next_version(), rows.select("*", *typed_columns), metadata
            )
        elif metadata != stored_metadata or not unapplied.isEmpty():
            table.merge(
                table.next_version(),
                unapplied.select("*", *typed_columns),
                note=metadata,
            )


def _read_live_rows(table: KeyedTable) -> DataFrame:
    return table.read().where(col("_cells").isNotNull()).drop("_cells", "_position")


def _profile_tables(changes: DataFrame) -> list[_TableProfile]:
    """Profile a batch's tables, columns and types. Only this metadata is collected to the driver."""
    column_profiles = (
        changes.select(*SOURCE_TABLE_KEY, *POSITION_COLUMNS, inline("cols"))
        .groupBy(*SOURCE_TABLE_KEY, "col_name")
        .agg(
            collect_set(infer_narrowest_type(col("col_value"))),
            F.max(struct(*POSITION_COLUMNS)),
        )
        .take(MAX_CATALOGUE_COLUMNS + 1)
    )
    if len(column_profiles) > MAX_CATALOGUE_COLUMNS:
        raise ValueError(f"the feed names more than {MAX_CATALOGUE_COLUMNS} columns")
    types, positions = {}, {}
    for schema_name, table_name, column_name, column_types, position in sorted(
        column_profiles
    ):
        table_key = (schema_name, table_name)
        types.setdefault(table_key, {})[column_name] = set(column_types)
        positions[table_key] = max(positions.get(table_key, []), list(position))
    return [
        _TableProfile(table_key, positions[table_key], types[table_key])
        for table_key in types
    ]


def _map_replica_columns(types: dict[str, list[str]]) -> list[tuple[str, str, str]]:
    """Return (source name, normalized replica name, replica type) for each column."""
    normalized_names = {
        name: re.sub(r"\W", "_", name.lower()).lstrip("_") or "column" for name in types
    }
    replica_to_source = {}
    # Names that differ only in case or punctuation can collide. Already normalized names take priority.
    for name in sorted(types, key=lambda name: (name != normalized_names[name], name)):
        replica_name = normalized_names[name]
        while replica_name in replica_to_source:
            replica_name += "_"
        replica_to_source[replica_name] = name
    return sorted(
        (name, replica_name, _common_type(types[name]))
        for replica_name, name in replica_to_source.items()
    )


def _common_type(observed_types: list[str]) -> str:
    if set(observed_types) == {"bigint", DECIMAL_TYPE}:
        return DECIMAL_TYPE
    return observed_types[0] if len(observed_types) == 1 else "string"


def typed_table_replicas(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Build a typed replica of each subscribed table, and return all their rows as typed JSON."""
    replicas = ReplicaStore(spark, resolve_tables_dir(spark, tables_dir))
    replicas.apply(read_table(spark, data_dir, "change_entries"))
    return replicas.read_as_json()
