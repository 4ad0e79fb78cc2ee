"""Parquet tables with one ``dt=yyyyMMdd`` partition per day."""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from clickhub.sources.filesystem import Folder
from clickhub.sources.inputs import empty_dataframe
from clickhub.sources.scratch import write_and_reload

UNKNOWN_DAY = "unknown"


class DayPartitionedTable:
    """A table whose daily partitions are overwritten in full, so that reruns are idempotent."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._schema = schema
        self.path = path

    def days(self) -> set[str]:
        """Return the ``dt`` values of the existing partitions."""
        names = Folder(self._spark, self.path).names()
        return {name.removeprefix("dt=") for name in names if name.startswith("dt=")}

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the given days (all by default), including the ``dt`` column.

        Files in other partitions are not listed.
        """
        selected_days = self.days() if days is None else self.days() & set(days)
        schema = f"{self._schema}, dt string"
        if not selected_days:
            return empty_dataframe(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[self._folder(dt) for dt in sorted(selected_days)])

    def replace_day(self, df: DataFrame, dt: str) -> DataFrame:
        """Overwrite one partition with ``df``, even if it is empty, and read it back."""
        return write_and_reload(df, self._folder(dt), mode="overwrite")

    def replace_days(self, df: DataFrame, days: Collection[str] = ()) -> None:
        """Overwrite each ``dt`` partition present in ``df``, and truncate the others in ``days``.

        Each task writes one file for every day in its data.
        """
        days_to_truncate = self.days() & set(days)
        if days_to_truncate:
            days_to_truncate -= {row.dt for row in df.select("dt").distinct().collect()}
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy="dt")
        for dt in days_to_truncate:
            self.replace_day(df.drop("dt").limit(0), dt)

    def _folder(self, dt: str) -> str:
        if dt != UNKNOWN_DAY and not re.fullmatch(r"[0-9]{8}", dt):
            raise ValueError(f"dt must be written yyyyMMdd, not {dt!r}")
        return f"{self.path}/dt={dt}"
