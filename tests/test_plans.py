"""Test the physical plans of the core queries that downstream reports depend on."""

import re
from concurrent.futures import wait

import pytest

from clickhub.operators import weblog
from tests.support import REPORTS


def explain_plan(dataset, report_name: str) -> str:
    report_df = REPORTS[report_name](dataset.spark, dataset.path)
    query_execution = report_df._jdf.queryExecution()
    return dataset.spark._jvm.PythonSQLUtils.explainString(query_execution, "formatted")


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_cleaning_splits_each_line_once_and_never_shuffles(sample):
    plan = explain_plan(sample, "clean_weblog")
    assert plan.count("split(") == 1 and count_shuffles(plan) == 0
    assert "ReadSchema: struct<seq:bigint,line:string>" in plan


def test_page_views_need_one_shuffle_with_or_without_hot_keys(sample, odd):
    for dataset in (sample, odd):
        plan = explain_plan(dataset, "page_views")
        assert count_shuffles(plan) == 1 and "Python" not in plan
    assert "_slice" in plan


def test_visits_are_partially_aggregated_before_first_shuffle(sample):
    plan = explain_plan(sample, "visit_summaries")
    assert count_shuffles(plan) == 2 and plan.index("partial_count") < plan.index(
        "hashpartitioning"
    )


@pytest.mark.parametrize(
    "name",
    [
        "cluster_weblog_by_visitor",
        "visitor_profiles",
        "daily_traffic_summary",
        "request_bursts_by_address",
        "log_quality_report",
        "checkout_funnel",
    ],
)
def test_access_log_is_parsed_once(sample, monkeypatch, name):
    parsed_row_count = sample.spark.sparkContext.accumulator(0)
    tokenize = weblog._tokenize

    def count_rows(batches):
        for batch in batches:
            parsed_row_count.add(len(batch))
            yield batch

    wait(sample.started)
    monkeypatch.setattr(
        weblog, "_tokenize", lambda df: tokenize(df.mapInArrow(count_rows, df.schema))
    )
    REPORTS[name](sample.spark, sample.path).toArrow()
    assert parsed_row_count.value == len(sample.rows("access_log"))


def test_relative_day_selection_reads_only_matching_partitions(sample):
    files = REPORTS["select_relative_day"](sample.spark, sample.path).inputFiles()
    assert {path.split("/")[-2] for path in files} == {
        "dt=20240223",
        "dt=20240229",
        "dt=20240301",
    }


def test_table_filter_is_pushed_down_to_change_feed_scan(sample):
    plan = explain_plan(sample, "orders_as_of")
    assert re.search(r"PushedFilters: .*EqualTo\(table_name,orders\)", plan)
