"""Small input tables in which nearly every row is an edge case.

All data is synthetic, including the credentials and corrupted text. Values are sampled from
short lists so that ties, duplicates and exact boundary values are common.
"""

import json
import random
from datetime import datetime, timedelta

from clickhub.functions.times import to_epoch_seconds
from tests import wire
from tests.support import BASE_TIME, cells, make_log_line

# Timestamps just before midnight, the load and training cutoffs, and a DST transition.
START_TIMES = [
    datetime(2024, 2, 22, 23, 30),
    datetime(2024, 2, 25, 23, 45),
    datetime(2024, 2, 29, 23, 30),
    datetime(2024, 3, 3, 23, 30),
    datetime(2024, 3, 10, 1, 50),
]
GUIDS = ["-", "", "a", "A", "a&b", "é1", "😀", "～", "ann", "b2", "c7"]
FUNNEL_REQUESTS = ["/", "/item/1", "/cart", "/checkout", "/checkout/done?order=1"]
REQUESTS = [
    *FUNNEL_REQUESTS,
    *(f"/item/{item_id}" for item_id in range(2, 15)),
    *["/item/", "/item/2?x", "/item/x", "/static/a.js", "/static/b.css?v=1", "/static"],
    *["/search?q=Red+shoes", "/search?p=2&q=red%20shoes+", "/search?q=100%", "/search"],
    *[
        "/about",
        "/about/",
        "/About",
        "/about?x=1",
        "",
        "?q",
        "no/slash/here",
        "/a,(b)\t ",
    ],
]
REFERERS = [
    *[
        '"-"',
        '""',
        '"https://shop.example/"',
        '"HTTP://WWW.Seek.example:80/x"',
        '"http://"',
    ],
    *['"https://É.example?x"', '"app://x"', '"http://unattributed#"'],
]
BAD_TIMES = [
    *[
        "bad time",
        "2024-02-30 10:00:00",
        "2024-03-01 24:00:00",
        "2024-3-1 10:00:00",
        "\t x",
    ],
    *["2024/03/01 10:00:00", "2024-03-07 10:00:60", "0000-00-00 00:00:00"],
    *["日付 x", "x" * 300 + " y"],
]
BAD_STATUSES = [
    "404",
    "500",
    "400",
    "399",
    "+200",
    "-1",
    "-",
    "200.0",
    "200\t",
    "٢٠٠",
    "9" * 11,
]
DELAYS_MS = [0, 300_000, 300_001, 900_000, 900_001, 1_800_000]
TEXTS = ["", " ", "null", "zoë", 'say "hi"\\', "two\nlines", "😀", None]
AMOUNTS = ["100", "200", "300", "0100", "1.5", "-3", "9" * 13, "100\n", "", None]


def build(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "access_log": _generate_access_log(rng),
        "excluded_pages": [
            {"request": x} for x in ("/about", "/about", None, "/cart ")
        ],
        "legacy_log": _generate_legacy_log(),
        "visitor_labels": [
            {"guid": x, "is_robot": x in "robot"} for x in [*GUIDS[:-1], "robot"]
        ],
        "change_entries": _generate_change_entries(rng),
        "topic_messages": _generate_topic_messages(rng),
        "change_records": _generate_change_records(),
        "user_accounts": [
            {"id": user_id, **_generate_account(rng)} for user_id in (1, 2, 3, 5, 8, 13)
        ],
        "user_saves": [
            {
                "save_id": 3 * n,
                "id": rng.choice([None, 1, 2, 4, 14]),
                **_generate_account(rng),
            }
            for n in rng.sample(range(40), 40)
        ],
        "user_lookups": _generate_user_lookups(rng),
    }


def _generate_access_log(rng: random.Random) -> list[dict]:
    records = [(BASE_TIME, line) for line in (None, None, "", "cut short", " " * 20)]
    records += [
        (BASE_TIME, make_log_line("a", time))
        for time in [*BAD_TIMES, "1969-12-31 23:59:59"]
    ]
    records += [(BASE_TIME, make_log_line("a", "2024-03-20 10:00:00", status="500"))]
    for start in START_TIMES:
        # Place confirmations at, just inside and just outside five minutes from each order time.
        for seconds in rng.choices([-301, -300, -10, 10, 10, 300, 600, 601], k=5):
            event_time = start + timedelta(seconds=seconds)
            records.append(
                (event_time, make_log_line("robot", str(event_time), "/checkout/done"))
            )
        for guid in ["robot"] * 3 + rng.sample(GUIDS, 7):
            event_time = start
            funnel_steps = FUNNEL_REQUESTS * rng.randrange(2)
            for _ in range(rng.choice([1, 8, 20, 30])):
                event_time += timedelta(
                    seconds=rng.choice([0, 0, 1, 1, 59, 60, 300, 900, 1800, 1801])
                )
                request = (
                    funnel_steps.pop(0)
                    if funnel_steps and rng.random() < 0.8
                    else rng.choice(REQUESTS)
                )
                line = _generate_edge_case_line(rng, guid, event_time, request)
                for _ in range(rng.choice([1] * 12 + [2, 5])):
                    delay = rng.choice(
                        [1] * 15 + [7200, -7200, 7200.000001, -7201, 4000, 250_000]
                    )
                    records.append((event_time + timedelta(seconds=delay), line))
    rng.shuffle(records)
    return [
        {"seq": seq, "received_at": ts, "line": line}
        for seq, (ts, line) in enumerate(records)
    ]


def _generate_edge_case_line(
    rng: random.Random, guid: str, event_time: datetime, request: str
) -> str:
    status = rng.choice(BAD_STATUSES) if rng.random() < 0.12 else "200"
    user = (
        rng.choice(["ann", "bob", "Ann", "cy", "di", ""])
        if rng.random() < 0.015
        else "-"
    )
    line = make_log_line(
        guid, str(event_time), request, status, user, rng.choice(REFERERS)
    )
    line = line.replace("192.0.2.1", rng.choice(["192.0.2.1", "192.0.2.2", ""]))
    line = line.replace(" 10 ", rng.choice([" 10 ", " 7 ", " - ", f" {'9' * 13} "]))
    tokens = line.split(" ")
    malformed = [
        line + "  ",
        " ".join(tokens[:12]),
        " ".join(tokens[:11]),
        line.replace("; ", ";  "),
    ]
    return (
        rng.choice([*malformed, line.replace(" - ", " -  ")])
        if rng.random() < 0.08
        else line
    )


def _generate_legacy_log() -> list[dict]:
    utc_offsets = [
        "",
        " +0800",
        " -0330",
        " -0030",
        " +1800",
        " +1801",
        " +0060",
        " 0800",
        "  +0800",
    ]
    dates = ["29/Feb/2024", "05/MAR/2024", "31/dec/1969"]
    dates += ["30/Feb/2024", "5/Mar/2024", "05/Mai/2024"]
    timestamps = [
        f"{date}:06:07:08{offset}" for date in dates for offset in utc_offsets
    ]
    suffix = '"GET /a[1] HTTP/1.1" 200 5 "-" "Agent/1.0"'
    lines = [
        f"192.0.2.1 - - [{ts}] {suffix}" for ts in [*timestamps, "05/Mar/2024:24:00:00"]
    ]
    lines += [
        None,
        "",
        "[]",
        "[] [x]",
        "] [",
        "[[05/Mar/2024:06:07:08]]",
        "[10/Mar/2024:02:30:00]",
    ]
    return [{"seq": seq, "line": line} for seq, line in enumerate(lines)]


def _generate_account(rng: random.Random) -> dict:
    return {
        "username": rng.choice(["ann", "ann", "Ann", "ann ", "", None]),
        "password_hash": rng.choice(["aa", "aa", "bb", None]),
        "nickname": rng.choice(TEXTS),
    }


def _generate_user_lookups(rng: random.Random) -> list[dict]:
    lookups, requested_at = [], BASE_TIME
    for lookup_id in rng.sample(range(300), 300):
        requested_at += timedelta(seconds=rng.choice([0, 0, 10, 10, 20, 30, 0.000001]))
        account = _generate_account(rng) | rng.choice([{}, {"username": "admin"}])
        kind = rng.choice(["credentials"] * 5 + ["id", "id", "ID"])
        lookup = {
            "lookup_id": lookup_id,
            "requested_at": requested_at,
            "lookup_kind": kind,
            **account,
        }
        lookups += [lookup | {"id": rng.choice([None, 1, 2, 4])}] * rng.choice(
            [1, 1, 1, 2]
        )
    return rng.sample(lookups, len(lookups))


def _generate_row_image(
    rng: random.Random, table: str | None, row_id: str | None
) -> list | None:
    order_id = str(rng.randrange(25))
    amount = rng.choice(AMOUNTS[:2] * 6 + AMOUNTS)
    row = {
        "orders": {
            "user_id": rng.choice(["1", "2", "3", "4", "01", "77", "x", None]),
            "guid": rng.choice([*GUIDS, "robot", "robot", "robot", None]),
            "status": rng.choice(
                ["created", "paid", "Paid", "deleted", "unknown", None]
            ),
            "amount_cents": amount,
        },
        "order_items": {
            "order_id": order_id,
            "item_id": rng.choice(["1", "2", "99", None]),
            "quantity": rng.choice("112x"),
            "price_cents": amount,
        },
        "stock": {"quantity": amount},
        "payments": {"order_id": order_id, "amount_cents": amount},
        "user": _generate_account(rng) if rng.random() < 0.5 else {"username": "ann"},
    }.get(table, {"Note": rng.choice(TEXTS), "note": "1", "a b.c": "2024-01-01"})
    image = cells({"id": row_id, **row})
    extra_columns = [
        None,
        *cells({None: "x", "": "x", "coupon": "SALE", "id": "1", "status": None}),
    ]
    image += rng.sample(extra_columns, rng.choice([0] * 8 + [1, 3]))
    return rng.choice([rng.sample(image, len(image))] * 20 + [image[1:], [], None])


def _generate_change_entries(rng: random.Random) -> list[dict]:
    tables = [
        ("shop", name)
        for name in ["orders"] * 6 + ["order_items", "payments", "stock"] * 2
    ]
    tables += [("test", "user")] * 4 + [
        ("SHOP", "Promo"),
        ("Test", "User"),
        ("test", "user_log"),
    ]
    tables += [
        ("shop_archive", "orders"),
        (None, None),
        ("shop", ""),
        ("shop", "é/ 1" * 30),
    ]
    entry_types = (
        ["ROWDATA"] * 9 + ["TRANSACTIONBEGIN", "TRANSACTIONEND"] * 2 + ["GTIDLOG"]
    )
    event_types = ["INSERT"] * 4 + ["UPDATE"] * 4 + ["DELETE", "Update", "ALTER", None]
    binlog = []
    for index in range(700):
        schema_name, table_name = rng.choice(tables)
        ids = [str(rng.randrange(6 if table_name == "user" else 25))] * 6
        ids += ["1", "1", "01", "x", None]
        images = [
            {
                field: _generate_row_image(rng, table_name, row_id)
                for field in ("before_cols", "after_cols")
            }
            for row_id in rng.sample(ids, rng.choice([1, 1, 1, 1, 3]))
        ]
        start_ms = to_epoch_seconds(rng.choice(START_TIMES)) * 1000
        binlog.append(
            {
                "entry_type": rng.choice(entry_types),
                "logfile_name": f"bin.{index // 250}",
                "logfile_offset": (index % 250) * 20_000_000,
                "execute_time": start_ms + rng.choice(DELAYS_MS),
                "schema_name": schema_name,
                "table_name": table_name,
                "event_type": rng.choice(event_types),
                "row_images": rng.choice([images] * 20 + [[None, *images], [], None]),
            }
        )
        # Add duplicate binlog positions (some with different content) and out-of-order entries.
        if rng.random() < 0.1:
            replayed_entry = rng.choice(binlog)
            position = {
                name: replayed_entry[name]
                for name in ("logfile_name", "logfile_offset")
            }
            binlog.append(rng.choice([replayed_entry, binlog[-1]]) | position)
        if rng.random() < 0.05:
            binlog.insert(rng.randrange(len(binlog)), binlog.pop())
    polled_at = BASE_TIME + timedelta(microseconds=999)
    return [
        dict(
            row,
            batch_id=n // 5,
            entry_index=n % 5,
            polled_at=polled_at + timedelta(n // 300),
        )
        for n, row in enumerate(binlog)
    ]


def _generate_topic_messages(rng: random.Random) -> list[dict]:
    messages = []
    for _ in range(150):
        event_type = rng.choice(
            ["insert", "update", "update", "delete", "INSERT", "alter"]
        )
        offset = rng.choice([-1, 1 << 40, *range(12)])
        header = (
            rng.choice(["bin.1", "bin.2"]),
            offset,
            5,
            "depot",
            rng.choice("pP"),
            event_type,
        )
        columns = [
            ("id", rng.choice(["", *"12345678"])),
            ("note", rng.choice(TEXTS[:-1])),
        ]
        columns = rng.choice(
            [columns] * 5 + [columns[1:], [*columns, ("note", "again")]]
        )
        topics = ["changes_legacy", "changes_standard"] * 2 + ["other"]
        for topic in rng.choices(topics, k=rng.choice([1, 1, 2, 3])):
            layout = "legacy" if topic == "changes_legacy" else "standard"
            payload = wire.encode(layout, header, columns)
            map_field_number = wire.FIELD_NUMBERS[layout][-1]
            variants = [
                *[
                    None,
                    b"",
                    payload[:-1],
                    b"\xff\xff",
                    payload + wire.field(4, b"\xc3"),
                ],
                *[payload + wire.field(99, "unknown"), payload + wire.field(4, 7)],
                payload
                + wire.field(
                    map_field_number, wire.field(1, "bare") + wire.field(9, 1)
                ),
            ]
            message = {
                "topic": topic,
                "topic_partition": rng.randrange(2),
                "topic_offset": len(messages),
                "published_at": BASE_TIME,
                "msg_value": rng.choice([payload] * 20 + variants),
            }
            messages += [message] * rng.choice([1, 1, 1, 2])
    return messages


def _generate_change_records() -> list[dict]:
    header = {
        "logfileName": "bin.1",
        "logfileOffset": 4,
        "executeTime": "5",
        "schemaName": "",
    }
    record = {
        **header,
        "tableName": "t",
        "eventType": "INSERT",
        "columns": {"b": None, "a": "é\n"},
    }
    offsets = [
        "+7",
        "007",
        "-7",
        " 77",
        "7\n",
        "",
        12.0,
        True,
        None,
        [1],
        (1 << 63) - 1,
        1 << 63,
    ]
    columns = [
        None,
        {},
        [],
        "text",
        '{"a":"b"}',
        {"n": 1, "t": True, "o": {"x": [1, None]}},
    ]
    records = [record | {"logfileOffset": offset} for offset in offsets]
    records += [record | {"columns": value} for value in columns]
    records += [
        {key: value for key, value in record.items() if key != missing_key}
        for missing_key in record
    ]
    records += [
        record | {"tableName": 5, "extra": {}},
        {k.lower(): v for k, v in record.items()},
    ]
    payload = json.dumps(record)
    bodies = [json.dumps(record, separators=(",", ":")) for record in records]
    bodies += [
        None,
        "",
        "null",
        "{}",
        "text",
        payload[:-1],
        f" {payload}\n",
        f"[{payload}]",
        payload * 2,
    ]
    bodies += [payload + suffix for suffix in ("x", "]", ",{}", ',{"digest":""}]')]
    duplicate_keys = (',"tableName":"u"}', ',"columns":1}', ',"eventType":null}')
    bodies += [payload[:-1] + suffix for suffix in duplicate_keys]
    bodies += [
        payload.replace('"', "'"),
        payload.replace('"b"', '"a"'),
        payload.replace("4", "NaN"),
    ]
    return [
        {"record_id": record_id, "body": body} for record_id, body in enumerate(bodies)
    ]
