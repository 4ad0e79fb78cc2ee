"""An append-only table for streaming jobs that accept arbitrarily late events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from clickhub.functions.times import DAY, period
from clickhub.sources.filesystem import Folder

_DAY_MS = DAY * 1000


class BatchLog:
    """An event log partitioned by day and micro-batch, with ``at`` in epoch milliseconds.

    Earlier batches are never rewritten, and a micro-batch reads only the day partitions it needs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def append(self, events: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently: a replayed batch overwrites its own partitions."""
        with_partition_cols = events.withColumns(
            {"day": period(col("at"), _DAY_MS), "batch": lit(batch_id)}
        )
        writer = (
            with_partition_cols.hint("rebalance", "day")
            .sortWithinPartitions("day", "batch", "at")
            .write
        )
        writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._path, mode="overwrite", partitionBy=["day", "batch"])

    def around(
        self, timestamps: DataFrame, margin_ms: int, like: DataFrame
    ) -> DataFrame:
        """Read the events within ``margin_ms`` of any ``at`` in ``timestamps``.

        The result has the schema of ``like`` and may also include events outside the margin.
        """
        lower_bound = col("at") - margin_ms
        upper_bound = col("at") + margin_ms
        day = explode(
            sequence(period(lower_bound, _DAY_MS), period(upper_bound, _DAY_MS))
        )
        day_ranges = (
            timestamps.withColumn("day", day)
            .groupBy("day")
            .agg(F.min(lower_bound), F.max(upper_bound))
            .collect()
        )
        existing_partitions = set(Folder(self._spark, self._path).names())
        day_ranges = sorted(
            row for row in day_ranges if f"day={row.day}" in existing_partitions
        )
        reader = self._spark.read.schema(like.schema).option(
            "recursiveFileLookup", True
        )
        events = reader.parquet(*[f"{self._path}/day={row.day}" for row in day_ranges])
        return events.where(
            col("at").between(day_ranges[0][1], day_ranges[-1][2])
            if day_ranges
            else lit(False)
        )
