"""Resample sources to target mixture weights by entropy balancing (Hainmueller, 2012).

A document's sampling rate is the number of times it should appear in the mix. Among all rates that
meet each source's target word count, entropy balancing picks those with minimum relative entropy
to the original corpus. These are exponential tilts, ``min(cap, exp(source_dual + band_dual))``.
The second term preserves the document length distribution, which would otherwise shift with the
source weights. It is a soft constraint, so it never makes the targets infeasible.

The dual variables minimize a convex function, solved by Newton's method. A source's dual affects
only that source, so tasks solve for it and eliminate it locally, and only a gradient and a Hessian
over the length bands are aggregated. There is therefore no limit on the number of sources.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    get,
    least,
    length,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_divide,
    try_element_at,
    when,
)

from clickhub.llm.tables import Keyed
from clickhub.llm.words import word_count
from clickhub.sources.ordered import add_global_row_number
from clickhub.sources.scratch import materialize

WeightFunction = Callable[[DataFrame], DataFrame]

# Documents are in the same length band if their word counts have the same bit length.
_BANDS = 32
# Number of hash buckets per source and band. All documents in a bucket are rounded together.
_BUCKETS_PER_BAND = 1024
# L2 penalty on a band's dual, which makes its constraint soft.
_SLACK = 0.05
_TOLERANCE = 1e-4
_MAX_STEPS = 50


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = add_global_row_number(
            sources, [col("source").asc_nulls_last()], "place"
        )
        index = ((col("place") - 1) % len(cycle)).cast("int")
        return numbered.withColumn("weight", get(lit([float(w) for w in cycle]), index))

    return add_weights


def named_weights(weights: dict[str, float], default: float = 0.0) -> WeightFunction:
    """Look up weights by source name, using ``default`` for unlisted sources."""
    lookup = map_from_arrays(
        lit(list(weights)), lit([float(w) for w in weights.values()])
    )
    weight = coalesce(try_element_at(lookup, col("source")), lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    fraction: float = 1.0,
    max_copies: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of ``fraction`` of the corpus's words is split in proportion to the ``weight`` that
    ``weight_fn`` adds to a DataFrame of ``source`` and ``source_size``. Each target is capped at
    ``max_copies`` times its source's size, and the excess is redistributed to the other sources.

    Returns every row and adds ``size`` (words), ``source_size``, ``target``, ``rate``, ``copies``
    (the rate rounded down or up) and ``taken`` (words across all copies), overwriting existing
    columns with these names. Null is treated as a regular source. A null or empty text has size 0
    and gets no copies. Rows with a null or duplicate id each count as a document. The result is
    deterministic.
    """
    keyed = Keyed.by(docs, id_column, text_column)
    source = keyed.name_of(source_column)
    rows = keyed.rows.withColumns(
        {"source": col(source), "size": word_count(col("value"))}
    )
    rows = rows.withColumns(
        {
            "band": length(F.bin("size")) - 1,
            "lot": pmod(F.hash("key"), lit(_BUCKETS_PER_BAND)),
        }
    )
    buckets = materialize(
        rows.groupBy("source", "band", "lot").agg(F.sum("size").alias("words"))
    )
    sources = materialize(weight_fn(_summarize_sources(buckets)))
    sources = _with_targets(sources, fraction, max_copies)
    plan = materialize(_allocate_copies(buckets, _with_rates(sources, max_copies)))
    join_condition = col("source").eqNullSafe(col("plan_source")) & (
        col("band") == col("plan_band")
    )
    copies = when(col("size") > 0, get("lot_copies", col("lot"))).otherwise(0)
    return keyed.restore(
        rows.join(plan, join_condition),
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        rate=col("rate"),
        copies=copies,
        taken=copies * col("size"),
    )


def expand_copies(mixed: DataFrame) -> DataFrame:
    """Explode :func:`mix_sources` output into one row per copy, numbered from 1 in ``copy``."""
    return mixed.where("copies > 0").withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )


def _summarize_sources(buckets: DataFrame) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and an array of ``words`` per band."""
    band_totals = [
        F.sum(when(col("band") == n, col("words")).otherwise(0)) for n in range(_BANDS)
    ]
    aggregates = F.sum("words").alias("source_size"), array(*band_totals).alias("words")
    return materialize(buckets.groupBy("source").agg(*aggregates))


def _with_targets(sources: DataFrame, fraction: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` by water-filling, redistributing the excess over the caps."""
    cap = max_copies * col("source_size")
    weight = col("weight")
    scale = 0.0
    while True:
        capped = weight * scale > cap
        remaining = fraction * F.sum("source_size") - F.sum(
            when(capped, cap).otherwise(0)
        )
        new_scale = sources.agg(
            try_divide(remaining, F.sum(when(~capped, weight)))
        ).first()[0]
        if new_scale is None or new_scale <= scale * (1 + 1e-15):
            return sources.withColumn(
                "target", least(weight * scale, cap.cast("double"))
            )
        scale = new_scale


def _with_rates(sources: DataFrame, cap: int) -> DataFrame:
    """Add each source's sampling ``rates`` by band."""
    duals = _solve_band_duals(
        sources.where("target > 0").select("words", "target"), cap
    )

    @arrow_udf("array<double>")
    def tilted_rates(words: pa.Array, targets: pa.Array) -> pa.Array:
        log_rates = _solve_log_rates(_as_matrix(words), targets.to_numpy(), duals, cap)
        rates = np.minimum(np.exp(log_rates), cap) * (targets.to_numpy() > 0)[:, None]
        return pa.array(list(rates.round(9)), pa.list_(pa.float64()))

    return sources.withColumn("rates", tilted_rates("words", "target"))


def _solve_band_duals(sources: DataFrame, cap: int) -> np.ndarray:
    """Solve for the band duals by damped Newton steps, with one pass over the sources per step."""
    totals = sources.agg(
        F.sum("target"), *(F.sum(col("words")[n]) for n in range(_BANDS))
    ).first()
    duals = np.zeros(_BANDS)
    if totals[0] is None:
        return duals
    band_targets = totals[0] * np.array(totals[1:], float) / sum(totals[1:])
    penalty = _SLACK * band_targets + (band_targets == 0)
    best_objective, step = np.inf, np.zeros(_BANDS)
    for _ in range(_MAX_STEPS):
        trial = duals + step
        objective, sampled, hessian = _sum_dual_terms(sources, trial, cap)
        objective += penalty @ trial**2 / 2 - band_targets @ trial
        if objective > best_objective + 1e-9 * totals[0]:
            step /= 2
            continue
        duals, best_objective = trial, objective
        gradient = sampled - band_targets + penalty * duals
        if np.abs(gradient).sum() <= _TOLERANCE * totals[0]:
            break
        step = -np.linalg.solve(hessian + np.diag(penalty), gradient)
        step /= max(1.0, np.abs(step).max())
    # Round for reproducibility: the last digits of floating-point sums depend on their order.
    return duals.round(6)


def _sum_dual_terms(sources: DataFrame, duals: np.ndarray, cap: int) -> tuple:
    """Sum the sources' objective, gradient and Hessian terms after solving their own duals."""

    def emit_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _as_matrix(batch["words"])
            targets = batch["target"].to_numpy()
            log_rates = _solve_log_rates(words, targets, duals, cap)
            excess = np.maximum(log_rates - np.log(cap), 0)
            sampled = words * np.exp(log_rates - excess)
            objective = (sampled * (1 + excess)).sum() - targets @ (
                log_rates[:, 0] - duals[0]
            )
            uncapped = sampled * (excess == 0)
            shares = uncapped / np.maximum(uncapped.sum(axis=1, keepdims=True), 1e-12)
            hessian = np.diag(uncapped.sum(axis=0)) - shares.T @ uncapped
            flat = np.concatenate([[objective], sampled.sum(axis=0), hessian.ravel()])
            yield pa.record_batch([np.arange(len(flat)), flat], ["term", "amount"])

    sums = (
        sources.mapInArrow(emit_terms, "term long, amount double")
        .groupBy("term")
        .sum("amount")
    )
    flat = np.array([amount for _, amount in sorted(sums.collect())])
    return flat[0], flat[1 : 1 + _BANDS], flat[1 + _BANDS :].reshape(_BANDS, _BANDS)


def _as_matrix(words: pa.Array) -> np.ndarray:
    return words.flatten().to_numpy().reshape(-1, _BANDS).astype(float)


def _solve_log_rates(
    words: np.ndarray, targets: np.ndarray, duals: np.ndarray, cap: int
) -> np.ndarray:
    """Return the uncapped log rates, per source and band, at which each source meets its target.

    The sampled word count is concave and piecewise linear in the exponential of the source's dual,
    so Newton steps from zero reach the root exactly, each passing at least one breakpoint.
    """
    tilts, scale = np.exp(duals), np.zeros(len(words))
    for _ in range(_BANDS + 1):
        rates = scale[:, None] * tilts
        residual = targets - (words * np.minimum(rates, cap)).sum(axis=1)
        slope = (words * tilts * (rates < cap)).sum(axis=1)
        scale += np.divide(residual, slope, out=np.zeros(len(words)), where=slope > 0)
    return np.log(np.maximum(scale, 1e-300))[:, None] + duals


def _allocate_copies(buckets: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the copy count of each bucket, per source and band.

    Each source has at most ``_BANDS * _BUCKETS_PER_BAND`` input rows.
    """
    rates_df = sources.select(
        col("source").alias("plan_source"), "source_size", "target", "rates"
    )
    schema = (
        rates_df.drop("rates").schema.toDDL()
        + ", plan_band int, rate double, lot_copies array<int>"
    )

    def round_source_rates(group: pa.Table, source: pa.Table) -> pa.Table:
        group = group.sort_by([("band", "descending"), ("lot", "ascending")])
        band, bucket, words = (
            group[name].to_numpy() for name in ("band", "lot", "words")
        )
        rates = np.array(source["rates"][0].as_py())
        copies = np.zeros((_BANDS, _BUCKETS_PER_BAND), np.int32)
        copies[band, bucket] = round_rates(rates[band], words)
        bands = np.unique(band)
        plan = source.drop_columns("rates").take(np.zeros_like(bands))
        plan = plan.append_column("plan_band", [bands]).append_column(
            "rate", [rates[bands]]
        )
        return plan.append_column("lot_copies", pa.array(list(copies[bands])))

    grouped = buckets.groupBy("source").cogroup(rates_df.groupBy("plan_source"))
    return grouped.applyInArrow(round_source_rates, schema).hint("rebalance")


def round_rates(rates: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Round each rate down or up, keeping the sampled word count close to its unrounded total.

    Each rounding error is carried forward to the next item, so long items should come first. A
    second pass flips rounding decisions wherever that further reduces the total error.
    """
    floors = np.floor(rates)
    remainders = ((rates - floors) * words).tolist()
    sizes = words.tolist()
    round_up, error = [], 0.0
    for remainder, size in zip(remainders, sizes):
        error += remainder
        round_up.append(remainder > 0 and 2 * error >= size)
        error -= size * round_up[-1]
    for i in np.argsort(-words, kind="stable").tolist():
        delta = sizes[i] if round_up[i] else -sizes[i]
        if remainders[i] > 0 and abs(error + delta) < abs(error):
            round_up[i], error = not round_up[i], error + delta
    return (floors + round_up).astype(np.int32)
