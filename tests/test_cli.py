import inspect
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickhub import cli
from clickhub.sources.inputs import stream_source_path
from clickhub.sources.topics import read_published_messages
from tests.support import REPORTS, make_log_line, values


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(*args, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        cli.main([*args, *flags])

    return run_command


def test_help_lists_all_reports(run, capsys):
    with pytest.raises(SystemExit):
        run("report", "--help")
    assert set(capsys.readouterr().out.split()) >= set(REPORTS)


def test_documentation_lists_all_reports():
    docs_text = (Path(__file__).parent.parent / "docs" / "reports.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in REPORTS if f"`{name}`" not in docs_text] == []


def test_report_accepts_parameters_and_persists_tables(run, spark, odd, tmp_path):
    paths = {
        "data_dir": odd.path,
        "output": tmp_path / "out",
        "tables_dir": tmp_path / "kept",
    }
    run(
        "report",
        "select_relative_day",
        "--offsets",
        "0",
        "-1",
        run_date="2024-02-23",
        **paths,
    )
    days = set(values(spark.read.parquet(f"{tmp_path}/out"), "dt", "day_offset"))
    assert days == {("20240223", 0), ("20240222", -1)}
    assert (tmp_path / "kept" / "weblog_origin" / "dt=20240301").is_dir()


def test_extracts_previous_day_after_daily_etl(run, spark, tmp_path):
    source = tmp_path / "access.log"
    excluded = tmp_path / "skip.txt"
    warehouse = tmp_path / "w"
    source.write_text(f"{make_log_line(request='/a')}\n{make_log_line(request='/b')}\n")
    excluded.write_text("/b\n")
    run(
        "daily-etl",
        source=source,
        warehouse=warehouse,
        dt="20240229",
        excluded=excluded,
    )
    date_options = {"offsets": -1, "run_date": "2024-03-01"}
    run("extract-days", warehouse=warehouse, output=tmp_path / "out", **date_options)
    assert values(spark.read.parquet(f"{tmp_path}/out"), "request", "day_offset") == [
        ("/a", -1)
    ]


def test_relay_filters_by_custom_subscription(run, spark, odd, tmp_path):
    run(
        "relay-changes",
        source=stream_source_path(odd.path, "change_entries"),
        sink=tmp_path / "topic",
        checkpoint=tmp_path / "checkpoint",
        subscription=r"shop\.pay.*",
        encoding="json",
        producer="acks=all",
    )
    payloads = values(read_published_messages(spark, f"{tmp_path}/topic"), "value")
    assert {json.loads(payload)["tableName"] for (payload,) in payloads} == {"payments"}


# Input tables for the remaining jobs, keyed by CLI option.
LINES = {"source": "access_log"}
ENTRIES = {"source": "change_entries"}
SNAPSHOT_INPUTS = {"snapshot": "user_accounts"}
JOB_INPUTS = {
    "backfill": LINES,
    "load_late_lines": LINES,
    "merge_visits": LINES,
    "clean_logs": LINES,
    "live_visits": LINES,
    "live_page_views": LINES,
    "digest_changes": ENTRIES,
    "replicate_tables": ENTRIES,
    "flag_unpaid_orders": ENTRIES,
    "merge_users": ENTRIES | SNAPSHOT_INPUTS,
    "save_users": {"source": "user_saves"} | SNAPSHOT_INPUTS,
    "watch_logins": {"source": "user_lookups"} | SNAPSHOT_INPUTS,
    "match_orders": {"log_source": "access_log", "change_source": "change_entries"},
}


@pytest.mark.parametrize("name", JOB_INPUTS)
def test_job_writes_output(run, odd, tmp_path, name):
    [command] = [command for command in cli.COMMANDS if command.__name__ == name]
    output = tmp_path / "output"
    defaults = {
        "output": output,
        "warehouse": output,
        "checkpoint": tmp_path / "state",
        "load": 1,
    }
    options = {
        key: defaults[key]
        for key in inspect.signature(command).parameters
        if key in defaults
    }
    inputs = {
        option: stream_source_path(odd.path, table)
        for option, table in JOB_INPUTS[name].items()
    }
    run(name.replace("_", "-"), **inputs, **options)
    assert (
        sum(pq.read_metadata(path).num_rows for path in output.rglob("*.parquet")) > 0
    )
