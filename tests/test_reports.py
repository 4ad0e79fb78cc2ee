"""Validate each report against its reference SQL definition, where one exists."""

import pytest

from clickhub.definitions import has_definition
from tests.support import REPORTS, assert_same_rows

REPORTS_WITH_DEFINITION = [name for name in REPORTS if has_definition(name)]
REPORTS_WITHOUT_DEFINITION = [
    name for name in REPORTS if name not in REPORTS_WITH_DEFINITION
]


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def dataset(request):
    selected_dataset = request.getfixturevalue(request.param)
    selected_tests = [
        item for item in request.session.items if item.path == request.path
    ]
    selected_dataset.start(
        *[
            name
            for name in REPORTS_WITH_DEFINITION
            if any(f"{name}]" in item.name for item in selected_tests)
        ]
    )
    return selected_dataset


@pytest.mark.parametrize("name", REPORTS_WITH_DEFINITION)
def test_report_matches_sql_definition(dataset, name):
    assert_same_rows(dataset.result(name), dataset.expected(name))


@pytest.mark.parametrize("name", REPORTS_WITH_DEFINITION)
def test_report_is_non_empty_on_edge_case_data(odd, name):
    assert odd.result(name)


@pytest.mark.parametrize("name", REPORTS_WITHOUT_DEFINITION)
def test_report_without_sql_definition_handles_empty_tables(empty, name):
    assert len(empty.result(name)) == (
        7 * 24 if name == "hourly_visits_forecast" else 0
    )
