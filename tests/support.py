"""Helpers for building test inputs and comparing results."""

from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickhub.catalog import reports
from clickhub.definitions import build_definition_sql
from clickhub.sources.inputs import read_table
from clickhub.sources.schemas import INPUT_SCHEMAS

REPORTS = reports()
BASE_TIME = datetime(2024, 3, 1, 12)


class Dataset:
    """A data directory with cached report results and DuckDB views over its tables."""

    _pool = ThreadPoolExecutor(4)
    started: list[Future] = []

    def __init__(self, spark, path: str):
        self.spark = spark
        self.path = path
        self._results: dict[str, Future] = {}
        self._duckdb = duckdb.connect(config={"threads": 2})
        for name in INPUT_SCHEMAS:
            self._duckdb.sql(f"CREATE VIEW {name} AS FROM '{path}/{name}.parquet'")

    def start(self, *names: str) -> None:
        """Run reports in the background, since query planning dominates on small inputs."""
        for name in names:
            if name not in self._results:
                self._results[name] = self._pool.submit(self._run, name)
                self.started.append(self._results[name])

    def result(self, name: str) -> list[dict]:
        self.start(name)
        return self._results[name].result().to_pylist()

    def expected(self, name: str, columns: str = "*") -> list[dict]:
        """Run the named SQL definition in DuckDB and return its rows."""
        return self.query(f"SELECT {columns} FROM ({build_definition_sql(name)})")

    def query(self, sql: str) -> list[dict]:
        relation = self._duckdb.sql(sql)
        columns = relation.columns
        return [dict(zip(columns, row)) for row in relation.fetchall()]

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path, name)

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.path}/{name}.parquet").to_pylist()

    def _run(self, name: str) -> pa.Table:
        return REPORTS[name](self.spark, self.path).toArrow()


@dataclass
class ExecutionMetrics:
    jobs: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0


@contextmanager
def spark_work(spark) -> Iterator[ExecutionMetrics]:
    """Capture Spark execution metrics for the block. The metrics are populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    wait(Dataset.started)
    scheduler = jvm_context.dagScheduler()
    metrics = ExecutionMetrics()
    first_job_id = scheduler.numTotalJobs()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in range(first_job_id, scheduler.numTotalJobs())
    ]
    metrics.jobs = len(jobs)
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage_metrics = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.rows_read += stage_metrics.inputRecords()
        metrics.rows_shuffled += stage_metrics.shuffleWriteRecords()


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
    )


def frame(spark, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(to_arrow_table(name, rows), INPUT_SCHEMAS[name])


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def to_rows(rows: DataFrame | list[dict]) -> list[dict]:
    return rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else rows


def values(rows: DataFrame | list[dict], *columns: str) -> list[tuple]:
    """Return the selected columns (all by default) as sorted tuples."""
    projected = [tuple(row[name] for name in columns or row) for row in to_rows(rows)]
    return sorted(
        projected, key=lambda row: [(value is not None, value) for value in row]
    )


def drop_columns(rows: list[dict], *columns: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows match as multisets, with the same column order and a float tolerance."""

    def split_floats(row: dict) -> tuple[str, list[float]]:
        exact = {
            name: ... if isinstance(value, float) else value
            for name, value in row.items()
        }
        return repr(exact), [
            value for value in row.values() if isinstance(value, float)
        ]

    actual_rows, expected_rows = (
        sorted(map(split_floats, to_rows(rows))) for rows in (actual, expected)
    )
    actual_counts, expected_counts = (
        Counter(exact for exact, _ in rows) for rows in (actual_rows, expected_rows)
    )
    missing = list(expected_counts - actual_counts)
    extra = list(actual_counts - expected_counts)
    assert not missing and not extra, f"missing {missing[:3]}, unexpected {extra[:3]}"
    for (row, actual_floats), (_, expected_floats) in zip(actual_rows, expected_rows):
        if actual_floats != expected_floats:
            assert actual_floats == pytest.approx(expected_floats, rel=1e-9), row


def make_log_line(
    guid="a", at=0, request="/", status="200", user="-", referer='"-"'
) -> str:
    """Build an access log line. ``at`` is seconds after ``BASE_TIME`` or a timestamp string."""
    timestamp = at if isinstance(at, str) else BASE_TIME + timedelta(seconds=at)
    user_agent = '"Agent/1.0 (X11; Linux)"'
    suffix = f"{status} 10 {referer} {user_agent}"
    return f'{guid} 192.0.2.1 {user} - {timestamp} "GET {request} HTTP/1.1" {suffix}'


def to_access_log_rows(lines: list[str], first_seq: int = 0) -> list[dict]:
    """Convert log lines to ``access_log`` rows."""
    return [
        {"seq": seq, "received_at": BASE_TIME, "line": x}
        for seq, x in enumerate(lines, first_seq)
    ]


def cells(row: dict) -> list[dict]:
    return [{"col_name": name, "col_value": value} for name, value in row.items()]


def entry(
    offset: int, event_type: str, table: str, *rows: dict, batch: int = 1
) -> dict:
    """Build a binlog entry whose rows have identical before and after images."""
    is_transaction_marker = event_type.startswith("TRANSACTION")
    schema_name, _, table_name = table.partition(".")
    return {
        "batch_id": batch,
        "entry_index": offset,
        "polled_at": BASE_TIME,
        "entry_type": event_type if is_transaction_marker else "ROWDATA",
        "logfile_name": "bin.1",
        "logfile_offset": offset,
        "execute_time": 1000 * offset,
        "schema_name": schema_name,
        "table_name": table_name,
        "event_type": "" if is_transaction_marker else event_type,
        "row_images": [
            {"before_cols": cells(row), "after_cols": cells(row)} for row in rows
        ],
    }
