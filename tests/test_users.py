"""Tests for the user table and typed replicas. All accounts are synthetic."""

import json
import random
from datetime import date
from decimal import Decimal

import pytest
from clickhub.plans.changes.replicas import ReplicaStore
from clickhub.plans.users.history import UserReplica
from clickhub.sources.inputs import read_table
from tests.support import assert_same_rows, entry, frame, values


def test_incremental_user_merge_is_idempotent(spark, odd, tmp_path):
    entries = read_table(spark, odd.path, "change_entries")
    users = UserReplica(read_table(spark, odd.path, "user_accounts"), str(tmp_path))
    initial_entries = entries.where("logfile_name = 'bin.0'")
    for feed in (initial_entries, entries, initial_entries, entries):
        users.apply(feed)
    assert (
        users.table.versions() == [0, 1, 2]
        and users.table.note()["position"][0] == "bin.2"
    )
    assert_same_rows(users.read(), odd.expected("merge_user_changes"))


def test_user_merge_is_independent_of_batch_order(spark, odd, tmp_path):
    entries = read_table(spark, odd.path, "change_entries")
    users = UserReplica(read_table(spark, odd.path, "user_accounts"), str(tmp_path))
    for batch_id in range(3):
        users.apply(
            entries.where(f"pmod(hash(logfile_name, logfile_offset), 3) = {batch_id}")
        )
    assert_same_rows(users.read(), odd.expected("merge_user_changes"))


@pytest.mark.parametrize("seed", [0, 1])
def test_replicas_are_independent_of_batch_boundaries_and_order(spark, tmp_path, seed):
    feed = [
        entry(
            1,
            "INSERT",
            "shop.a",
            {"id": "1", "price": "1.10"},
            {"id": "2", "price": "2.0"},
        ),
        entry(2, "INSERT", "shop.a", {"id": "9", "price": "5"}),
        entry(3, "INSERT", "shop.a", {"id": "3", "Price": "7"}),
        entry(4, "UPDATE", "shop.a", {"id": "4", "price": "0"}),
        entry(5, "DELETE", "shop.a", {"id": "9"}),
        entry(6, "UPDATE", "shop.a", {"id": "4", "price": "n/a"}),
    ]
    reordered = (
        random.Random(seed).sample(feed, 6)
        if seed
        else [feed[n] for n in (0, 4, 5, 2, 1, 3)]
    )
    replicas = ReplicaStore(spark, str(tmp_path))
    for batch in (reordered[:2], reordered[2:4], reordered[4:]):
        replicas.apply(frame(spark, "change_entries", batch))
    assert values(replicas.read("shop", "a")) == [
        ("1", None, 1, "1.10"),
        ("2", None, 2, "2.0"),
        ("3", 7, 3, None),
        ("4", None, 4, "n/a"),
    ]
    table = replicas.table("shop", "a")
    versions = table.versions()
    replicas.apply(frame(spark, "change_entries", feed))
    assert table.versions() == versions and table.note()["position"] == ["bin.1", 6]


def test_replicas_support_schema_evolution_and_type_widening(spark, tmp_path):
    feed = [
        entry(
            1, "INSERT", "shop.a", {"id": "1", "price": "10", "fax": "007"}, {"id": "2"}
        ),
        entry(2, "INSERT", "crm.other", {"id": "1"}),
        entry(3, "INSERT", "shop.a", {"id": "3", "since": "2024-02-29"}),
        entry(4, "DELETE", "shop.a", {"id": "2"}),
        entry(5, "INSERT", "shop.a", {"id": "4", "price": "2.5"}),
        entry(6, "UPDATE", "shop.a", {"id": "3", "price": "free"}),
    ]
    replicas = ReplicaStore(spark, str(tmp_path))

    def apply_and_read(num_entries):
        replicas.apply(frame(spark, "change_entries", feed[:num_entries]))
        return replicas.read("shop", "a").drop("_row_id")

    assert dict(apply_and_read(2).dtypes) == {
        "fax": "string",
        "id": "bigint",
        "price": "bigint",
    }
    leap_day = date(2024, 2, 29)
    assert values(apply_and_read(4), "id", "fax", "since") == [
        (1, "007", None),
        (3, None, leap_day),
    ]
    assert values(apply_and_read(5), "id", "price") == [
        (1, 10),
        (3, None),
        (4, Decimal("2.5")),
    ]
    for num_entries in (6, 3):
        assert values(apply_and_read(num_entries), "id", "price") == [
            (1, "10"),
            (3, "free"),
            (4, "2.5"),
        ]
    assert [path.name for path in tmp_path.iterdir()] == ["replica-shop.a"]


def without_padding(decimal: str) -> str:
    """Strip trailing zeros, since decimal columns are serialized with all 12 decimal places."""
    return f"{Decimal(decimal).normalize():f}"


def test_replicas_match_live_rows_of_subscribed_tables(sample, odd):
    key_columns = ("schema_name", "table_name", "row_id")
    for dataset in (sample, odd):
        replica_rows = dataset.result("typed_table_replicas")
        live_rows = [
            row for row in dataset.expected("live_rows") if row["is_subscribed"]
        ]
        for row in replica_rows:
            typed_values = json.loads(
                row["row_json"], parse_float=without_padding
            ).values()
            row["texts"] = sorted(
                str(value) for value in typed_values if value is not None
            )
        for row in live_rows:
            row["texts"] = sorted(
                text for text in row["cell"].values() if text is not None
            )
        assert values(replica_rows, *key_columns, "texts") == values(
            live_rows, *key_columns, "texts"
        )
