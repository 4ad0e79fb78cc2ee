"""Helpers for reading file streams, and for starting and awaiting streaming queries."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickhub.sources.filesystem import Folder
from clickhub.sources.scratch import materialize, create_scratch_folder, scratch_scope

TEXT_SCHEMA = "value string"

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit options for a streaming job."""

    interval: str | None = None
    """Trigger interval, such as ``1 minute``. By default, process the available data and stop."""

    files_per_batch: int | None = 1000
    """Maximum files per micro-batch, oldest first, to limit reprocessing after a failure."""

    messages_per_batch: int | None = 1_000_000
    """Maximum messages per micro-batch for a Kafka source."""

    def read(
        self,
        spark: SparkSession,
        source: str,
        schema: str,
        file_format: str = "parquet",
    ) -> DataFrame:
        reader = (
            spark.readStream.format(file_format)
            .schema(schema)
            .option("mode", "FAILFAST")
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.load(source)

    def start(self, writer: DataStreamWriter, checkpoint_dir: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_dir)
            .start()
        )

    def append(
        self,
        df: DataFrame,
        output_dir: str,
        checkpoint_dir: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> StreamingQuery:
        """Append a stream to a file sink, with exactly-once semantics across restarts."""
        _validate_checkpoint_matches_output(df.sparkSession, output_dir, checkpoint_dir)
        writer = df.writeStream.format(file_format).option("path", output_dir)
        return self.start(
            writer.partitionBy(partition_by) if partition_by else writer, checkpoint_dir
        )

    def for_each_batch(
        self,
        df: DataFrame,
        handler: BatchHandler,
        output_dir: str | None,
        checkpoint_dir: str,
    ) -> StreamingQuery:
        """Pass each micro-batch and its batch ID to a handler that writes to ``output_dir``.

        The last batch is replayed after a crash.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(batch_df, batch_id)

        if output_dir:
            _validate_checkpoint_matches_output(
                df.sparkSession, output_dir, checkpoint_dir
            )
        writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
        return self.start(writer, checkpoint_dir)

    def for_each_update(
        self, df: DataFrame, handler: BatchHandler, output_dir: str, checkpoint_dir: str
    ) -> StreamingQuery:
        """Like :meth:`for_each_batch`, for the new or updated rows of a stateful query.

        Empty batches after the first are skipped. Spark commits a batch's state only while computing
        its rows, so they are materialized first. The handler can then safely skip a replayed batch.
        """

        def process_updates(updates: DataFrame, batch_id: int) -> None:
            updates = materialize(updates)
            if batch_id == 0 or not updates.isEmpty():
                handler(updates, batch_id)

        return self.for_each_batch(df, process_updates, output_dir, checkpoint_dir)


AVAILABLE_NOW = Pace()
# For tables whose files are neither in arrival order nor split on poll boundaries.
SINGLE_BATCH = Pace(files_per_batch=None, messages_per_batch=None)


def _validate_checkpoint_matches_output(
    spark: SparkSession, output_dir: str, checkpoint_dir: str
) -> None:
    """Reject a new checkpoint for existing output.

    Batch IDs would restart at 0, and the sink would skip those batches as duplicates.
    """
    if Folder(spark, output_dir).names() and not Folder(spark, checkpoint_dir).names():
        raise FileExistsError(
            f"{output_dir} was written with another checkpoint than {checkpoint_dir}"
        )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def create_job_folders(spark: SparkSession) -> tuple[str, str]:
    """Return output and checkpoint paths in a new scratch directory, for a one-off job."""
    job_dir = create_scratch_folder(spark, "stream")
    return f"{job_dir}/output", f"{job_dir}/checkpoint"
