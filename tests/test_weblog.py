"""Test log, timestamp and user agent parsing on synthetic lines against hand-computed results."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col, explode, lit

from clickhub.functions.agents import browser_family, device_class, operating_system
from clickhub.operators.timekeys import convert_log_times, select_days
from clickhub.operators.weblog import clean_lines, parse_lines
from clickhub.sources.day_table import DayPartitionedTable
from clickhub.sources.schemas import WEBLOG_COLUMNS
from clickhub.sources.text import delimited_record
from tests.support import to_access_log_rows, frame, make_log_line, values

SAMPLE_LINE = make_log_line(
    "u1", 0, "/a?b=1", user="ann", referer='"http://example.com/"'
)
SAMPLE_TOKENS = SAMPLE_LINE.split(" ")


def parse_single_line(spark, line):
    return parse_lines(frame(spark, "access_log", to_access_log_rows([line])))


def test_parses_log_line_fields(spark):
    row = parse_single_line(spark, SAMPLE_LINE).first()
    assert [row[name] for name in WEBLOG_COLUMNS] == [
        *[True, "192.0.2.1", "ann", "2024-03-01 12:00:00", "/a?b=1", "200", "10"],
        *['"http://example.com/"', '"http://example.com/""Agent/1.0(X11;Linux)"', "u1"],
    ]
    assert row.user_agent == '"Agent/1.0 (X11; Linux)"'


@pytest.mark.parametrize(
    "line, reason, event_time",
    [
        (make_log_line(status="399"), None, "2024-03-01"),
        (make_log_line(status="400"), "http_error", "2024-03-01"),
        (make_log_line(status="200.0"), "bad_status", "2024-03-01"),
        (make_log_line(status="2147483648"), "bad_status", "2024-03-01"),
        (make_log_line(at="bad time"), None, "bad"),
        (" ".join(SAMPLE_TOKENS[:12]), None, "2024-03-01"),
        (" ".join(SAMPLE_TOKENS[:11]) + "   ", "short", "unknown"),
        (None, "short", "unknown"),
        (SAMPLE_LINE.replace(" 2024", "  2024"), "bad_status", "unknown"),
        # Parsing is positional, so a two-token request has its byte count read as the status.
        (" ".join(SAMPLE_TOKENS[:6]) + ' "x y" 400 150 "-" "-"', None, "2024-03-01"),
    ],
)
def test_sets_validity_reject_reason_and_event_time(spark, line, reason, event_time):
    row = parse_single_line(spark, line).first()
    assert (row.valid, row.reject_reason, row.event_time) == (
        reason is None,
        reason,
        event_time,
    )


def test_exclusion_requires_exact_request_match(spark):
    retained_requests = ["/About", "/about/", "/about?x=1"]
    lines = frame(
        spark,
        "access_log",
        to_access_log_rows(
            [make_log_line(request=x) for x in ["/about", *retained_requests]]
        ),
    )
    excluded_pages = frame(
        spark, "excluded_pages", [{"request": "/about"}, {"request": None}]
    )
    assert values(clean_lines(lines, excluded_pages), "request") == [
        (request,) for request in retained_requests
    ]


def test_delimited_record_serializes_nulls_as_literal_null(spark):
    record = parse_single_line(spark, "short").select(delimited_record()).first()[0]
    assert record.split("\x01") == ["false"] + ["null"] * 9


@pytest.mark.parametrize(
    "text, source, target, expected",
    [
        ("05/Mar/2024:06:07:08", "log", "iso", "2024-03-05 06:07:08"),
        ("05/Mar/2024:06:07:08 +0800", "gmt", "iso", "2024-03-04 22:07:08"),
        ("05/Mar/2024:06:07:08 +0800", "log", "iso", None),
        ("2024-03-10 02:30:00", "iso", "gmt", "10/Mar/2024:02:30:00 +0000"),
        ("2024-11-31 00:00:00", "iso", "log", None),
    ],
)
def test_converts_timestamp_formats(spark, text, source, target, expected):
    df = spark.range(1).select(lit(text).alias("time"))
    assert convert_log_times(df, "time", source, target).first().time == expected


def test_relative_days_default_to_today(spark, tmp_path):
    days = ["20240229", "20240301", f"{datetime.now(timezone.utc):%Y%m%d}"]
    table = DayPartitionedTable(spark, str(tmp_path), "id bigint")
    table.replace_days(spark.range(1).withColumn("dt", explode(lit(days))))
    assert values(select_days(table, [-1], date(2024, 3, 1))) == [(0, "20240229", -1)]
    assert values(select_days(table, [0, -1]), "dt") == [(days[-1],)]


USER_AGENT_CASES = {
    '"Tidepane/34.2 (Slatewick 4; Tablet) Loomkit/534"': (
        "tablet",
        "Slatewick",
        "Tidepane",
    ),
    '"Quillview/9.9  (Deskline 9, rev 9)"': ("desktop", "Deskline", "Quillview"),
    '"ShopApp/2.0 (青岚 S9; Mobile)"': ("mobile", "青岚", "Shopapp"),
    '"Linkwisp/1.3 (robot; https://links.example/)"': ("robot", "unknown", "Linkwisp"),
    '"fetchlet/1.0"': ("script", "unknown", "Fetchlet"),
    '"-"': ("unknown", "unknown", "unknown"),
    "Mozilla/5.0 (Linux; Android 14) Chrome/120 Mobile Safari/537": (
        "mobile",
        "Android",
        "Chrome",
    ),
    "Mozilla/5.0 (iPad; CPU OS 17 like Mac OS X) Mobile/15 Safari/604": (
        "tablet",
        "iOS",
        "Safari",
    ),
    "Mozilla/5.0 (Windows NT 10.0) Chrome/120 Safari/537 Edg/120": (
        "desktop",
        "Windows",
        "Edge",
    ),
}


def test_classifies_user_agents(spark):
    agent = col("agent")
    df = spark.range(1).select(explode(lit(list(USER_AGENT_CASES))).alias("agent"))
    classified_df = df.select(
        agent, device_class(agent), operating_system(agent), browser_family(agent)
    )
    assert {row[0]: row[1:] for row in classified_df.collect()} == USER_AGENT_CASES


def test_device_breakdown_accounts_for_every_visit(sample):
    device_rows = sample.result("visits_by_device_and_browser")
    referrer_rows = sample.expected("referrer_sources")
    for metric in ("visits", "pageviews", "bounces", "conversions"):
        assert sum(row[metric] for row in device_rows) == sum(
            row[metric] for row in referrer_rows
        )
    assert {"desktop", "mobile", "tablet", "robot"} <= {
        row["device_class"] for row in device_rows
    }
