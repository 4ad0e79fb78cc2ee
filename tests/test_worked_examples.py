"""Test reports on small synthetic inputs against hand-computed results."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from clickhub.functions.agents import browser_family, device_class, operating_system
from clickhub.functions.times import DAY, to_epoch_seconds
from tests.support import (
    BASE_TIME,
    REPORTS,
    cells,
    to_access_log_rows,
    entry,
    make_log_line,
    values,
    write_tables,
)

FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: REPORTS[name](spark, write_tables(tmp_path, tables))


def make_visit_lines(
    guid: str, start_seconds: int, *requests: str, **fields: str
) -> list[str]:
    """Build one log line per request, spaced ten seconds apart."""
    return [
        make_log_line(guid, start_seconds + 10 * n, request, **fields)
        for n, request in enumerate(requests)
    ]


def change(
    offset_seconds: int,
    event_type: str,
    table: str,
    row: dict,
    before: dict | None = None,
) -> dict:
    """Build a single-row change entry, ``offset_seconds`` after ``BASE_TIME`` (noon)."""
    images = [{"before_cols": cells(before or row), "after_cols": cells(row)}]
    return entry(to_epoch_seconds(BASE_TIME) + offset_seconds, event_type, table) | {
        "row_images": images
    }


def test_daily_stock_levels_include_opening_balance(report):
    def make_stock_change(
        offset_seconds: int, event_type: str, stock_id: str, before: int, after: int
    ) -> dict:
        images = ({"id": stock_id, "quantity": str(level)} for level in (after, before))
        return change(offset_seconds, event_type, "shop.stock", *images)

    feed = [
        make_stock_change(0, "INSERT", "a", 0, 100),
        make_stock_change(DAY, "UPDATE", "a", 100, 40),
    ]
    feed += [
        make_stock_change(1, "UPDATE", "b", 7, 9),
        make_stock_change(2, "UPDATE", "b", 9, 8),
    ]
    # The update from 8 to 3 is missing from the change feed.
    feed += [
        make_stock_change(DAY + 1, "UPDATE", "b", 3, 5),
        make_stock_change(DAY + 2, "DELETE", "b", 5, 5),
    ]
    levels = report("daily_stock_levels", change_entries=feed)
    assert levels.columns[3:] == [
        "opening",
        "lowest",
        "highest",
        "closing",
        "units_in",
        "units_out",
    ]
    assert values(levels) == [
        ("a", FIRST, 1, None, 100, 100, 100, 0, 0),
        ("a", SECOND, 1, 100, 40, 100, 40, 0, 60),
        ("b", FIRST, 2, 7, 7, 9, 8, 2, 1),
        ("b", SECOND, 2, 8, 0, 8, 0, 0, 8),
    ]


def test_abandoned_carts(report):
    lines = make_visit_lines("bought", 0, "/item/1", "/cart", "/checkout/done")
    lines += make_visit_lines(
        "back", 0, "/item/1", "/item/2", "/cart"
    ) + make_visit_lines("back", DAY, "/checkout/done")
    lines += make_visit_lines("gone", 0, "/checkout/done", "/cart") + make_visit_lines(
        "gone", 8 * DAY, "/checkout/done"
    )
    assert values(report("abandoned_carts", access_log=to_access_log_rows(lines))) == [
        (
            "back",
            "2024-03-01 12:00:00",
            "2024-03-01 12:00:20",
            "/item/2",
            "2024-03-02 12:00:00",
        ),
        ("gone", "2024-03-01 12:00:00", "2024-03-01 12:00:10", None, None),
    ]


def test_search_terms(report):
    lines = make_visit_lines(
        "a", 0, "/search?q=Hat", "/static/a.js", "/search?q=cap", "/item/1"
    )
    lines += make_visit_lines("b", 0, "/search?page=2&q=hat") + make_visit_lines(
        "b", 7200, "/item/1", "/search?q=hat", "/"
    )
    terms = report("site_search_terms", access_log=to_access_log_rows(lines))
    assert values(terms) == [("cap", 1, 1, 1, 0, 0), ("hat", 3, 2, 0, 1, 1)]


def test_arrival_delays(report):
    lines = [make_log_line(at=-delay) for delay in (-5, 60, 61, 7201)] + [
        "short",
        make_log_line(at="no time"),
    ]
    delays = report("log_arrival_delays", access_log=to_access_log_rows(lines))
    assert values(delays, "wait_seconds", "arrived", "lines", "completeness")[:5] == [
        (60, 2, 4, 0.5),
        (600, 3, 4, 0.75),
        (3600, 3, 4, 0.75),
        (7200, 3, 4, 0.75),
        (21600, 4, 4, 1.0),
    ]


def test_legacy_visitors_are_identified_by_ip_and_user_agent(report):
    requests = [
        ("192.0.2.1", "12:00:00 +0000", "/", "Fox/1"),
        ("192.0.2.1", "12:01:00 +0000", "/help", "Owl/2"),
        ("192.0.2.2", "12:02:00 +0000", "/blog", "Fox/1"),
        ("192.0.2.2", "12:03:00 +0000", "/login", "Fox/1"),
        ("192.0.2.1", "20:05:00 +0800", "/item/1", "Fox/1"),
        ("192.0.2.1", "12:35:00 +0000", "/cart", "Fox/1"),
        ("192.0.2.1", "13:05:01 +0000", "/account", "Fox/1"),
    ]
    log_template = '{} - - [01/Mar/2024:{}] "GET {} HTTP/1.1" 200 5 "-" "{}"'
    lines = [
        {"seq": seq, "line": log_template.format(*fields)}
        for seq, fields in enumerate(requests)
    ]
    visits = report("legacy_log_visits", legacy_log=lines)
    assert values(
        visits, "intime", "remote_addr", "inpage", "outpage", "pagevisits"
    ) == [
        ("2024-03-01 12:00:00", "192.0.2.1", "/", "/cart", 3),
        ("2024-03-01 12:01:00", "192.0.2.1", "/help", "/help", 1),
        ("2024-03-01 12:02:00", "192.0.2.2", "/blog", "/login", 2),
        ("2024-03-01 13:05:01", "192.0.2.1", "/account", "/account", 1),
    ]
    assert len(set(values(visits, "guid"))) == 3


def test_item_views_and_sales(report):
    def make_order_item_change(
        offset_seconds: int, event_type: str, *fields: int
    ) -> dict:
        columns = ("id", "order_id", "item_id", "quantity", "price_cents")
        return change(
            offset_seconds,
            event_type,
            "shop.order_items",
            dict(zip(columns, map(str, fields))),
        )

    feed = [
        make_order_item_change(0, "INSERT", 1, 1, 7, 1, 500),
        make_order_item_change(1, "UPDATE", 1, 1, 7, 2, 500),
    ]
    feed += [
        make_order_item_change(2, "INSERT", 2, 2, 8, 1, 100),
        make_order_item_change(3, "DELETE", 2, 2, 8, 1, 100),
    ]
    feed += [make_order_item_change(4, "INSERT", 3, 1, 9, 3, 10)]
    lines = make_visit_lines(
        "a", 0, "/item/7", "/item/7?size=2", "/item/8"
    ) + make_visit_lines("b", 0, "/item/7", "/")
    items = report(
        "item_views_and_sales",
        access_log=to_access_log_rows(lines),
        change_entries=feed,
    )
    assert values(items) == [
        ("/item/7", 3, 2, 1, 2, 1000, 0.5),
        ("/item/8", 1, 1, 0, 0, 0, 0.0),
        ("/item/9", 0, 0, 1, 3, 30, None),
    ]


def test_column_update_rates(report):
    rows = [{"id": "1", "note": note} for note in ("a", "b", "b", None)]
    feed = [change(n, "UPDATE", "shop.t", rows[n], rows[n - 1]) for n in (1, 2, 3)]
    feed += [change(0, "INSERT", "shop.t", rows[0]), feed[0] | {"batch_id": 2}]
    rates = report("column_update_rates", change_entries=feed)
    assert values(
        rates, "col_name", "updates", "changes", "cleared", "change_rate"
    ) == [
        ("id", 3, 0, 0, 0.0),
        ("note", 3, 2, 1, 2 / 3),
    ]


def test_topic_offset_audit(report):
    consumed_offsets = [(0, 3), (0, 4), (0, 4), (0, 8), (0, 10), (1, 5)]
    messages = [
        {"topic": "t", "topic_partition": partition, "topic_offset": offset}
        for partition, offset in consumed_offsets
    ]
    assert values(report("topic_offset_audit", topic_messages=messages)) == [
        ("t", 0, 3, 10, 4, 1, 4, 2, 3),
        ("t", 1, 5, 5, 1, 0, 0, 0, 0),
    ]


def test_funnel_stages_count_only_in_order_and_within_a_visit(report):
    lines = make_visit_lines(
        "a", 0, "/item/1", "/", "/cart", "/item/2", "/checkout", "/checkout/done"
    )
    lines += make_visit_lines(
        "b", 0, "/cart", "/item/1", "/checkout", "/cart", "/checkout/done"
    )
    lines += make_visit_lines("c", 0, "/item/1") + make_visit_lines(
        "c", 1801, "/cart", "/checkout"
    )
    lines += make_visit_lines(
        "d", DAY // 2 - 5, "/item/1", "/cart", "/checkout"
    ) + make_visit_lines("e", DAY, "/")
    funnel = report("checkout_funnel", access_log=to_access_log_rows(lines))
    assert values(funnel) == [
        (FIRST, 5, 4, 3, 2, 1, 50.0),
        (SECOND, 1, 0, 0, 0, 0, None),
    ]


def test_revenue_attribution(report):
    def make_order_insert(
        offset_seconds: int, order_id: str, guid: str | None, amount_cents: str
    ) -> dict:
        return change(
            offset_seconds,
            "INSERT",
            "shop.orders",
            {"id": order_id, "guid": guid, "amount_cents": amount_cents},
        )

    lines = make_visit_lines("a", -7 * DAY - 1, "/", referer='"https://old.example/"')
    lines += make_visit_lines(
        "a", -DAY, "/", "/cart", referer='"https://ads.example/x"'
    ) + make_visit_lines("a", -9, "/")
    lines += make_visit_lines("a", 7200, "/", referer='"https://mail.example"')
    feed = [
        make_order_insert(0, "1", "a", "600"),
        make_order_insert(1, "2", None, "50"),
        make_order_insert(9000, "3", "a", "90"),
    ]
    attribution = report(
        "order_revenue_attribution",
        access_log=to_access_log_rows(lines),
        change_entries=feed,
    )
    assert values(attribution) == [
        ("ads.example", 2, 690, 0, 0, 330.0),
        ("direct", 0, 0, 1, 600, 330.0),
        ("mail.example", 0, 0, 1, 90, 30.0),
        ("unattributed", 1, 50, 1, 50, 50.0),
    ]


def test_transactions(report):
    row = {"id": "1"}
    feed = [
        entry(1, "INSERT", "shop.a", row),
        entry(2, "TRANSACTIONBEGIN", ""),
        entry(3, "INSERT", "shop.a", row, row),
        entry(3, "INSERT", "shop.a", row, row, batch=3),
        entry(4, "UPDATE", "shop.b", row, batch=2),
        entry(5, "TRANSACTIONEND", "", batch=2),
        entry(6, "TRANSACTIONBEGIN", "", batch=2),
        entry(7, "ALTER", "shop.a", batch=2),
        entry(8, "TRANSACTIONBEGIN", "", batch=2),
    ]
    assert values(report("change_transactions", change_entries=feed)) == [
        ("bin.1", 2, 5, 2000, True, 2, 3, 2, 2),
        ("bin.1", 6, None, 6000, False, 1, 0, 1, 1),
        ("bin.1", 8, None, 8000, False, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    "agent, expected",
    [
        (
            "Mozilla/5.0 (Linux; Android 9; CUBOT X19) Chrome/99 Mobile",
            ("Chrome", "Android", "mobile"),
        ),
        (
            "Mozilla/5.0 (X11; CrOS x86_64 14541.0.0) Chrome/120.0",
            ("Chrome", "ChromeOS", "desktop"),
        ),
        ("Pricebot/2.1", ("Pricebot", "unknown", "robot")),
    ],
)
def test_classifies_user_agents(spark, agent, expected):
    columns = [
        classifier(lit(agent))
        for classifier in (browser_family, operating_system, device_class)
    ]
    assert tuple(spark.range(1).select(*columns).first()) == expected
