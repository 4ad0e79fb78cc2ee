"""Upserts and deletes on plain Parquet, for clusters without a table format that has ``MERGE``.

A table consists of a snapshot directory and subsequent delta directories (merge-on-read). A merge
writes only its own changes to a new directory, then commits by publishing a small manifest under
``_versions``. Readers see the previous version until the commit, and merging an already published
version is a no-op, so a job can safely be rerun after failing at any point. Concurrent writers are
not supported.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from clickhub.sources.filesystem import Folder


@dataclass(frozen=True)
class _Manifest:
    snapshot: str
    deltas: list[str]
    own_delta: str | None
    schema: dict
    note: dict


class KeyedTable:
    """A versioned table with one row per non-null key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_cols: Sequence[str],
        cluster_by: Sequence[str] = (),
        max_deltas: int = 16,
    ):
        """Configure the table's keys, clustering and compaction.

        Files are sorted by ``cluster_by`` to enable data skipping on those columns. A merge that
        would exceed ``max_deltas`` also compacts the table into a new snapshot.
        """
        self._spark = spark
        self._path = path
        self._keys = list(key_cols)
        self._cluster_by = list(cluster_by)
        self._max_deltas = max_deltas
        self._manifests = Folder(spark, f"{path}/_versions")

    def versions(self) -> list[int]:
        """Return the published versions in ascending order."""
        names = self._manifests.names()
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def note(self) -> dict:
        """Return the latest version's commit metadata, such as the writer's input offset."""
        manifest = self._manifest()
        return manifest.note if manifest else {}

    def read(
        self, before: int | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest version, or the latest one earlier than ``before``.

        If there is none, return an empty DataFrame with the schema of ``like``, or raise
        ``FileNotFoundError`` if ``like`` is not given.
        """
        manifest = self._manifest(before)
        if manifest:
            return self._rows(manifest)
        if like is None:
            raise FileNotFoundError(f"no version of {self._path} has been published")
        return like.limit(0)

    def replace(self, version: int, df: DataFrame, note: dict | None = None) -> None:
        """Overwrite the table by publishing ``df`` as a full snapshot."""
        if not self._is_published(version):
            snapshot = self._write("snapshot", version, df)
            schema = df.schema.jsonValue()
            self._publish(version, _Manifest(snapshot, [], None, schema, note or {}))

    def merge(
        self,
        version: int,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        note: dict | None = None,
    ) -> None:
        """Delete the keys in ``deletes``, then apply ``upserts``, which may add columns."""
        changes = upserts.withColumn("_deleted", lit(False))
        if deletes is not None:
            tombstones = deletes.select(*self._keys, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.apply(version, changes, "_deleted", note)

    def apply(
        self, version: int, changes: DataFrame, deleted: str, note: dict | None = None
    ) -> None:
        """Like :meth:`merge`, for one DataFrame whose delete flag column is named by ``deleted``."""
        if self._is_published(version):
            return
        upserts = changes.where(~col(deleted)).drop(deleted)
        current_manifest = self._manifest()
        if current_manifest is None:
            self.replace(version, upserts, note)
            return
        delta_df = changes.withColumnRenamed(deleted, "_deleted")
        delta_df = delta_df.withColumn("_version", lit(version).cast("bigint"))
        delta = self._write("delta", version, delta_df)
        schema = upserts.schema.jsonValue()
        new_manifest = _Manifest(
            current_manifest.snapshot,
            [*current_manifest.deltas, delta],
            delta,
            schema,
            note or {},
        )
        if len(new_manifest.deltas) > self._max_deltas:
            snapshot = self._write("snapshot", version, self._rows(new_manifest))
            new_manifest = replace(new_manifest, snapshot=snapshot, deltas=[])
        self._publish(version, new_manifest)

    def upserted(self, version: int) -> DataFrame:
        """Return the rows upserted by a published version."""
        manifest = self._manifest(before=version + 1)
        if manifest.own_delta is None:
            return self._rows(manifest)
        return _select_upserts(self._read_deltas(manifest, [manifest.own_delta]))

    def superseded_folders(self, keep_versions: int = 2) -> list[str]:
        """List data directories that the latest ``keep_versions`` versions no longer need.

        The table never deletes them itself.
        """
        retained_versions = self.versions()[-keep_versions:]
        if not retained_versions:
            return []
        min_required_version = _parse_version(
            self._manifest(before=retained_versions[0] + 1).snapshot
        )
        names = Folder(self._spark, self._path).names()
        data_dirs = [name for name in names if name.startswith(("snapshot-", "delta-"))]
        return [
            f"{self._path}/{name}"
            for name in data_dirs
            if _parse_version(name) < min_required_version
        ]

    def _is_published(self, version: int) -> bool:
        versions = self.versions()
        if versions and version < versions[-1] and version not in versions:
            raise ValueError(
                f"{self._path} is at version {versions[-1]}; {version} comes too late"
            )
        return version in versions

    def _manifest(self, before: int | None = None) -> _Manifest | None:
        versions = [
            version for version in self.versions() if before is None or version < before
        ]
        if not versions:
            return None
        return _Manifest(
            **json.loads(self._manifests.read_text(f"{versions[-1]:012}.json"))
        )

    def _publish(self, version: int, manifest: _Manifest) -> None:
        self._manifests.publish_text(
            f"{version:012}.json", json.dumps(asdict(manifest))
        )

    def _write(self, prefix: str, version: int, df: DataFrame) -> str:
        dir_name = f"{prefix}-{version:012}-{uuid.uuid4().hex[:8]}"
        clustered = (
            df.sortWithinPartitions(*self._cluster_by) if self._cluster_by else df
        )
        clustered.write.parquet(f"{self._path}/{dir_name}")
        return dir_name

    def _read_deltas(self, manifest: _Manifest, dir_names: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema).add("_deleted", "boolean")
        reader = self._spark.read.schema(schema.add("_version", "long"))
        return reader.parquet(*[f"{self._path}/{name}" for name in dir_names])

    def _rows(self, manifest: _Manifest) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(manifest.schema))
        snapshot = reader.parquet(f"{self._path}/{manifest.snapshot}")
        if not manifest.deltas:
            return snapshot
        changes = self._read_deltas(manifest, manifest.deltas)
        latest_row = max_by(struct("*"), struct("_version", ~col("_deleted")))
        latest_changes = (
            changes.groupBy(*self._keys).agg(latest_row.alias("_row")).select("_row.*")
        )
        return _select_upserts(latest_changes).unionByName(
            snapshot.join(changes, self._keys, "left_anti")
        )


def _select_upserts(changes: DataFrame) -> DataFrame:
    return changes.where(~col("_deleted")).drop("_deleted", "_version")


def _parse_version(dir_name: str) -> int:
    return int(dir_name.split("-")[1])
