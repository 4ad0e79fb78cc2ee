import pytest

from clickhub.operators.fragments import (
    sessionize_chunks,
    repair_boundary_sessions,
    aggregate_session_fragments,
    stitch_fragments,
)
from clickhub.operators.sessions import VisitRule, build_visitor_timeline, sessionize
from clickhub.operators.visits import aggregate_visits, build_visits_from_page_views
from clickhub.plans.weblog.requests import read_timed_requests
from clickhub.plans.weblog.sessions import page_views, stitch_chunks
from clickhub.sources.scratch import materialize
from tests.support import assert_same_rows, values

VISIT_STEP_COLUMNS = ("seq", "visit_start", "visit_step", "page_staylong")


@pytest.fixture(scope="module")
def requests(spark, odd):
    return materialize(read_timed_requests(spark, odd.path).select("guid", "ts", "seq"))


@pytest.mark.parametrize(
    "inclusive, expected",
    [
        (
            True,
            [
                (1, 0, 1, 0),
                (2, 0, 2, 1_800_000),
                (3, 0, 3, 60_000),
                (4, 3601, 1, 60_000),
            ],
        ),
        (
            False,
            [
                (1, 0, 1, 0),
                (2, 0, 2, 60_000),
                (3, 1800, 1, 60_000),
                (4, 3601, 1, 60_000),
            ],
        ),
    ],
)
def test_sessionize_handles_timestamp_ties_and_timeout_boundary(
    spark, inclusive, expected
):
    rows = [("a", 0, 2), ("a", 0, 1), ("a", 1800, 3), ("a", 3601, 4)]
    timeline = build_visitor_timeline(
        spark.createDataFrame(rows, "guid string, ts long, seq long")
    )
    assert (
        values(
            sessionize(timeline, VisitRule(inclusive=inclusive)).rows,
            *VISIT_STEP_COLUMNS,
        )
        == expected
    )


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("chunk_seconds", [1, 600, 86_400])
def test_chunked_sessionization_matches_single_pass(requests, chunk_seconds, inclusive):
    rule = VisitRule(inclusive=inclusive)
    provisional_df = sessionize_chunks(requests, chunk_seconds, rule)
    corrections_df = stitch_fragments(aggregate_session_fragments(provisional_df), rule)
    single_pass_df = sessionize(build_visitor_timeline(requests), rule).rows
    repaired_df = repair_boundary_sessions(provisional_df, corrections_df)
    assert values(repaired_df, *VISIT_STEP_COLUMNS) == values(
        single_pass_df, *VISIT_STEP_COLUMNS
    )


def test_stitching_writes_provisional_and_repaired_page_views(
    spark, requests, tmp_path
):
    stitch_chunks(requests, str(tmp_path))
    expected = values(
        sessionize(build_visitor_timeline(requests)).rows, *VISIT_STEP_COLUMNS
    )
    assert (
        values(spark.read.parquet(f"{tmp_path}/repaired"), *VISIT_STEP_COLUMNS)
        == expected
    )
    provisional_rows = values(
        spark.read.parquet(f"{tmp_path}/provisional"), *VISIT_STEP_COLUMNS
    )
    assert len(provisional_rows) == len(expected) and provisional_rows != expected


@pytest.mark.parametrize("rule", [VisitRule(60), VisitRule(900, inclusive=False)])
def test_aggregate_visits_matches_row_level_sessionization(requests, rule):
    expected_df = (
        sessionize(build_visitor_timeline(requests), rule)
        .rows.groupBy("guid", "visit_start")
        .count()
    )
    assert values(
        aggregate_visits(requests, rule=rule), "guid", "first_ts", "views"
    ) == values(expected_df)


def test_visits_built_from_page_views_match_visit_summaries(spark, odd):
    visits_df = build_visits_from_page_views(page_views(spark, odd.path))
    assert_same_rows(visits_df, odd.expected("visit_summaries"))
