import random
from collections import Counter
from pathlib import Path

import pytest

from clickhub.operators.weblog import clean_lines, filter_valid_timestamps
from clickhub.plans.warehouse.backfill import merge_late_lines, backfill_days
from clickhub.plans.warehouse.daily import reconcile_day, run_daily_etl
from clickhub.plans.warehouse.exports import run_skew_safe_etl
from clickhub.plans.warehouse.tables import Warehouse
from clickhub.plans.warehouse.visit_table import VisitTable
from clickhub.plans.weblog.quality import audit_lines
from clickhub.sources.text import read_pageview_text
from tests.support import to_access_log_rows, frame, make_log_line, values

SECONDS_PER_DAY = 86_400


@pytest.fixture
def excluded(spark):
    return frame(spark, "excluded_pages", [{"request": "/about"}])


def write_landing_logs(landing_dir: Path, lines: list[str]) -> str:
    landing_dir.mkdir()
    (landing_dir / "access.log").write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return str(landing_dir)


def make_access_log_df(spark, lines, first_seq=0):
    return frame(spark, "access_log", to_access_log_rows(lines, first_seq))


def read_warehouse_tables(warehouse, days=None):
    tables = (warehouse.weblog, warehouse.page_views, warehouse.visits)
    return [values(table.read(days)) for table in tables]


def test_daily_etl_builds_same_tables_regardless_of_line_order(
    spark, slicing_spark, tmp_path
):
    lines = [
        make_log_line("a", 0, "/b"),
        make_log_line("a", 0, "/a"),
        make_log_line("a", 1800, "/c"),
    ]
    lines += [make_log_line("b", SECONDS_PER_DAY)] * 20
    lines += [make_log_line(request="/about"), make_log_line(status="404"), ""]
    snapshots = []
    for run, session in enumerate([spark, slicing_spark]):
        random.Random(run).shuffle(lines)
        excluded_pages = frame(session, "excluded_pages", [{"request": "/about"}])
        run_daily_etl(
            session,
            write_landing_logs(tmp_path / str(run), lines),
            f"{tmp_path}/w",
            "20240310",
            excluded_pages,
        )
        warehouse = Warehouse(spark, f"{tmp_path}/w")
        snapshots.append(read_warehouse_tables(warehouse))

    assert snapshots[0] == snapshots[1]
    columns = (
        "guid",
        "inpage",
        "outpage",
        "pagevisits",
        "stored_views",
        "stored_staylong",
    )
    assert values(reconcile_day(warehouse, "20240310"), *columns) == [
        ("a", "/a", "/c", 3, 3, 1_860_000),
        ("b", "/", "/", 20, 20, 60_000),
    ]


def test_rerun_with_empty_input_clears_only_target_partition(spark, excluded, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/w")
    source = write_landing_logs(tmp_path / "full", [make_log_line()])
    for dt in ("20240301", "20240302"):
        run_daily_etl(spark, source, warehouse.path, dt, excluded)
    first_day = read_warehouse_tables(warehouse, ["20240301"])
    run_daily_etl(
        spark,
        write_landing_logs(tmp_path / "none", []),
        warehouse.path,
        "20240302",
        excluded,
    )
    assert all(first_day) and read_warehouse_tables(warehouse) == first_day


def test_daily_etl_rejects_invalid_partition_date(spark, excluded, tmp_path):
    with pytest.raises(ValueError, match="yyyyMMdd"):
        run_daily_etl(
            spark,
            write_landing_logs(tmp_path / "in", []),
            f"{tmp_path}/w",
            "1/..",
            excluded,
        )


def test_backfill_overwrites_partitions_and_quarantines_undated_lines(
    spark, excluded, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    backfill_days(
        make_access_log_df(
            spark, [make_log_line(), make_log_line(at=SECONDS_PER_DAY), "cut"]
        ),
        excluded,
        warehouse,
    )
    first_day = read_warehouse_tables(warehouse, ["20240301"])
    corrected_lines = [
        make_log_line(),
        make_log_line(at=SECONDS_PER_DAY, status="500"),
        "cut",
    ]
    backfill_days(make_access_log_df(spark, corrected_lines), excluded, warehouse)
    assert all(first_day) and read_warehouse_tables(warehouse) == first_day
    assert values(spark.read.parquet(f"{tmp_path}/undated_lines"), "seq", "line") == [
        (2, "cut")
    ]


def test_late_line_merge_is_idempotent_and_rewrites_only_affected_partition(
    spark, excluded, tmp_path
):
    def get_second_day_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in tmp_path.glob("*/dt=20240302/*")
        }

    warehouse = Warehouse(spark, str(tmp_path))
    initial_df = make_access_log_df(
        spark, [make_log_line(at=offset) for offset in (0, 3000, SECONDS_PER_DAY)]
    )
    backfill_days(initial_df, excluded, warehouse)
    original_mtimes = get_second_day_mtimes()
    for _ in range(2):
        merge_late_lines(
            make_access_log_df(spark, [make_log_line(at=1500)], 10),
            excluded,
            warehouse,
            "late",
        )
        visits = values(warehouse.visits.read(), "dt", "pagevisits")
        assert visits == [("20240301", 3), ("20240302", 1)]
    assert original_mtimes and get_second_day_mtimes() == original_mtimes


def test_incremental_loads_extend_and_merge_visits_idempotently(
    spark, excluded, tmp_path
):
    table = VisitTable(spark, str(tmp_path))
    offsets_by_load = {1: [0, 3600, 9000], 2: [1800], 3: [-1800]}
    for load_id in (1, 2, 2, 3, 1):
        lines = make_access_log_df(
            spark,
            [
                make_log_line("a", offset, f"/{offset}")
                for offset in offsets_by_load[load_id]
            ],
            10 * load_id,
        )
        table.add(filter_valid_timestamps(clean_lines(lines, excluded)), load_id)
    assert values(table.read(), "inpage", "outpage", "pagevisits", "last_load") == [
        ("/-1800", "/3600", 4, 3),
        ("/9000", "/9000", 1, 1),
    ]


def test_export_splits_hot_key_across_balanced_sorted_files(slicing_spark, tmp_path):
    lines = [make_log_line("robot", n // 4 * 60, "/a,(b) ") for n in range(600)]
    lines += [make_log_line(guid, offset) for guid in "az" for offset in (0, 1800)]
    source = write_landing_logs(tmp_path / "in", lines)
    excluded_pages = frame(slicing_spark, "excluded_pages", [])
    run_skew_safe_etl(
        slicing_spark, source, f"{tmp_path}/out", excluded_pages, files=10
    )

    files = [
        path.read_bytes().splitlines() for path in sorted(tmp_path.glob("out/part-*"))
    ]
    assert len(files) == 10 and max(map(len, files)) < 90
    records = [
        line.rsplit(b",", 3)[0].split(b"\x01") for file in files for line in file
    ]
    sort_keys = [(record[9], record[3]) for record in records]
    assert sort_keys == sorted(sort_keys)

    views = read_pageview_text(slicing_spark, f"{tmp_path}/out")
    robot_views = views.where(
        views.record.startswith("true\x01") & views.record.endswith("\x01robot")
    )
    expected_dwell_times = [(step, 0 if step % 4 else 60_000) for step in range(1, 601)]
    assert values(robot_views, "visit_step", "page_staylong") == expected_dwell_times
    assert len(set(values(views, "session"))) == 5


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_clustered_files_are_sorted_and_balanced(request, tables):
    dataset = request.getfixturevalue(tables)
    sort_columns = ("guid", "time_local", "seq")
    rows = values(
        dataset.result("cluster_weblog_by_visitor"),
        "row_position",
        "file_no",
        *sort_columns,
    )
    assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
    assert [row[2:] for row in rows] == values(
        dataset.expected("clean_weblog"), *sort_columns
    )
    file_ids = [row[1] for row in rows]
    assert (
        file_ids == sorted(file_ids)
        and set(file_ids) == set(range(file_ids[-1] + 1))
        and file_ids[-1] < 100
    )
    assert max(Counter(file_ids).values()) <= 0.03 * len(file_ids) + 10


def test_malformed_lines_are_quarantined_unchanged(spark, excluded, tmp_path):
    # Synthetic malformed lines, keyed by quarantine reason.
    malformed_lines = {
        "short": "cut ",
        "bad_status": make_log_line(status="-"),
        "bad_time": make_log_line(at="x y"),
    }
    other_lines = [
        make_log_line(),
        make_log_line(status="404"),
        make_log_line(at="x y", request="/about"),
    ]
    audit_lines(
        make_access_log_df(spark, [*malformed_lines.values(), *other_lines]),
        excluded,
        f"{tmp_path}/q",
    )
    assert (
        dict(values(spark.read.parquet(f"{tmp_path}/q"), "reason", "line"))
        == malformed_lines
    )
