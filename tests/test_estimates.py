"""Compare sketch-based estimates with exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.support import values


@pytest.fixture(scope="module", params=["large_sample", "odd"])
def dataset(request):
    return request.getfixturevalue(request.param)


def test_unique_visitor_estimates_are_within_tolerance(dataset):
    views_by_period = defaultdict(list)
    for view in dataset.expected("timed_requests", "ts, guid, remote_addr"):
        day = view["ts"].date()
        week_start = day - timedelta(day.weekday())
        for key in [("day", str(day)), ("week", str(week_start)), ("all", "all")]:
            views_by_period[key].append(view)

    estimates = dataset.result("approx_unique_visitors")
    assert values(estimates, "grain", "period") == sorted(views_by_period)
    for row in estimates:
        views = views_by_period[row["grain"], row["period"]]
        assert row["pageviews"] == len(views)
        for metric, field in (("visitors", "guid"), ("addresses", "remote_addr")):
            exact_count = len({view[field] for view in views})
            assert row[metric] == pytest.approx(exact_count, rel=0.05, abs=2)


def test_dwell_percentiles_are_within_rank_tolerance(dataset):
    dwell_times_by_section = defaultdict(list)
    for view in dataset.expected("sessionized_views", "page, dwell_ms"):
        if view["dwell_ms"] is not None:
            dwell_times_by_section["/".join(view["page"].split("/")[:2])].append(
                view["dwell_ms"]
            )

    estimates = dataset.result("approx_dwell_percentiles")
    assert sorted(row["section"] for row in estimates) == sorted(dwell_times_by_section)
    for row in estimates:
        dwell_times = sorted(dwell_times_by_section[row["section"]])
        assert (row["pageviews"], row["max_ms"]) == (len(dwell_times), dwell_times[-1])
        for name, quantile in (("p50_ms", 0.5), ("p90_ms", 0.9), ("p99_ms", 0.99)):
            min_rank = max(math.floor((quantile - 0.005) * len(dwell_times)), 1)
            assert (
                row[name]
                in dwell_times[
                    min_rank - 1 : math.ceil((quantile + 0.005) * len(dwell_times))
                ]
            )


def test_heavy_hitters_match_exact_counts(dataset):
    lines = dataset.expected("parsed_lines", "guid, remote_addr, request, status_code")
    requests = [row for row in lines if row.pop("status_code") is not None]
    counts = Counter(item for row in requests for item in row.items())
    heavy_hitters = [
        (*item, n, len(requests))
        for item, n in counts.items()
        if 200 * n >= len(requests)
    ]
    assert values(dataset.result("approx_heavy_hitters")) == sorted(heavy_hitters)
