"""Bulk lookups and upserts for a dimension table with a numeric surrogate key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, zeroifnull

from clickhub.operators.frames import join_aggregate, union_by_name
from clickhub.sources.ordered import add_global_row_number


def lookup_by_columns(
    dimension: DataFrame, probes: DataFrame, on: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each row matching a probe on all ``on`` columns, once. Null join keys never match.

    ``aggregates`` are computed over each row's probes and default to a count named ``probes``.
    Probes are aggregated before the join, so heavily duplicated keys are cheap.
    """
    probe_stats = probes.groupBy(*on).agg(*(aggregates or [count("*").alias("probes")]))
    matched = join_aggregate(dimension, probe_stats, on)
    return matched.select(*dimension.columns, *probe_stats.columns[len(on) :])


def lookup_by_id(
    dimension: DataFrame, ids: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return each row whose ``id`` is in ``ids``, once. Unknown ids are ignored."""
    return lookup_by_columns(dimension, ids, ["id"], *aggregates)


def resolve_upserts(
    dimension: DataFrame, upserts: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Return the rows to write for a batch of upserts, with ``outcome`` replaced or inserted.

    For an existing key, the upsert with the highest ``order_by`` is kept. Every unmatched upsert
    gets a new key: the maximum existing key plus its rank by ``order_by``, which must be unique.
    """
    existing_keys = dimension.select(key)
    keyed = upserts.where(col(key).isNotNull())
    replaced = (
        keyed.groupBy(key)
        .agg(max_by(struct("*"), order_by).alias("_save"))
        .join(existing_keys, key, "left_semi")
        .select("_save.*", lit("replaced").alias("outcome"))
    )
    unmatched = union_by_name(
        upserts.where(col(key).isNull()), keyed.join(existing_keys, key, "left_anti")
    )
    max_key = existing_keys.select(zeroifnull(F.max(key))).scalar()
    inserted = add_global_row_number(unmatched.drop(key), [order_by], key).withColumns(
        {key: max_key + col(key), "outcome": lit("inserted")}
    )
    return union_by_name(replaced, inserted)


def upsert_dimension(
    dimension: DataFrame, upserts: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Return the full dimension after applying the upserts; see :func:`resolve_upserts`."""
    upserted = resolve_upserts(dimension, upserts, key, order_by).select(
        *dimension.columns
    )
    return union_by_name(
        upserted, dimension.join(upserts.select(key).distinct(), key, "left_anti")
    )
