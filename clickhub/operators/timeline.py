"""Skew-resistant ordered window functions that distribute hot keys across tasks.

``Window.partitionBy(key)`` sends every row of a key to the same task, and adaptive query execution
can't split it. A bot producing a third of the log would create a straggler that stalls the whole
cluster. A :class:`Timeline` computes the same results in three steps:

1. Hot keys are split into contiguous slices, and the window is partitioned by key and slice.
2. Each slice is aggregated to one summary row. A window over these few rows yields the *carry*:
   the state a slice needs from other slices, such as the running total.
3. The carries are joined back and combined with the window function results.

All other keys form a single slice with no carry. Without hot keys, the plan is a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    call_function,
    coalesce,
    col,
    flatten,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from clickhub.operators.slicing import (
    IS_HOT_COLUMN,
    SLICE_COLUMN,
    slice_hot_keys,
    slice_into_ranges,
)
from clickhub.sources.scratch import materialize

_CARRY_PREFIX = "_carry_"


@dataclass(frozen=True)
class WindowScan:
    """A window function and the logic for carrying its state across slices."""

    evaluate: Callable[[WindowSpec, Column], Column]
    """(window over one slice, carry) -> the row's result. The carry is null for an unsplit key."""

    summarize: Callable[[Column, Column], Column]
    """(result without a carry, the row's sort key) -> an aggregate that summarizes the slice."""

    carry: Callable[[WindowSpec, Column], Column]
    """(window over a key's slices, summary) -> the slice's carry."""


def so_far(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows and the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def earlier(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def lag_value(value: Column) -> WindowScan:
    """Build a scan for the value in the key's previous row, or null for its first row."""
    return WindowScan(
        evaluate=lambda window, carry: call_function("lag", value, lit(1), carry).over(
            window
        ),
        summarize=lambda _, sort_key: max_by(value, sort_key),
        carry=lambda summary_window, summary: lag(summary).over(summary_window),
    )


def lead_value(value: Column) -> WindowScan:
    """Build a scan for the value in the key's next row, or null for its last row."""
    return WindowScan(
        evaluate=lambda window, carry: call_function("lead", value, lit(1), carry).over(
            window
        ),
        summarize=lambda _, sort_key: min_by(value, sort_key),
        carry=lambda summary_window, summary: lead(summary).over(summary_window),
    )


def running_total(value: Column) -> WindowScan:
    """Build a scan for the cumulative sum of a non-null column, including the current row."""
    return WindowScan(
        evaluate=lambda window, carry: F.sum(value).over(so_far(window))
        + zeroifnull(carry),
        summarize=lambda _, sort_key: F.sum(value),
        carry=lambda summary_window, summary: F.sum(summary).over(
            earlier(summary_window)
        ),
    )


def last_non_null(
    value: Column, frame: Callable[[WindowSpec], WindowSpec] = so_far
) -> WindowScan:
    """Build a scan for the last non-null value in ``frame`` (:func:`so_far` or :func:`earlier`)."""
    return WindowScan(
        evaluate=lambda window, carry: coalesce(
            last(value, True).over(frame(window)), carry
        ),
        summarize=lambda _, sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        carry=lambda summary_window, summary: last(summary, True).over(
            earlier(summary_window)
        ),
    )


def trailing_values(value: Column, n: int) -> WindowScan:
    """Build a scan for a non-null column's last ``n`` values, current first, padded with nulls."""
    offsets = range(1, n)

    def evaluate(window: WindowSpec, carry: Column) -> Column:
        carried_values = coalesce(carry, array())
        row_number = F.row_number().over(window)
        previous_values = [
            coalesce(
                lag(value, offset).over(window),
                get(carried_values, offset - row_number),
            )
            for offset in offsets
        ]
        return array(value, *previous_values)

    def compute_carry(summary_window: WindowSpec, summary: Column) -> Column:
        previous_summaries = array(
            *[lag(summary, offset).over(summary_window) for offset in offsets]
        )
        return flatten(array_compact(previous_summaries))

    return WindowScan(
        evaluate,
        lambda result, sort_key: array_compact(max_by(result, sort_key)),
        compute_carry,
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. All scans on a timeline share a single shuffle and sort."""

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    # If set, the first scan repartitions the slices into this many partitions, then clears it.
    _ranges: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        stored: bool = False,
    ) -> "Timeline":
        """Create a timeline sorted by ``order_by``, which must uniquely identify rows within a key.

        The input is materialized to scratch first, so select only the required columns. Pass
        ``stored=True`` if it comes directly from a table and is cheap to reread.
        """
        sliced = slice_hot_keys(df if stored else materialize(df), keys, order_by)
        return cls(sliced, tuple(keys), tuple(order_by))

    @classmethod
    def in_ranges(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        num_ranges: int,
    ) -> "Timeline":
        """Like :meth:`of`, but the output is globally sorted in similarly sized range partitions.

        Each slice is one partition, so the sort needs no additional shuffle.
        """
        sliced = slice_into_ranges(materialize(df), keys, order_by, num_ranges)
        return cls(sliced, tuple(keys), tuple(order_by), num_ranges)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(IS_HOT_COLUMN, SLICE_COLUMN)

    def where(self, condition: Column) -> "Timeline":
        """Filter the timeline. Subsequent scans see only the matching rows."""
        return replace(self, _rows=self._rows.where(condition))

    def with_columns(self, **columns: Column) -> "Timeline":
        return replace(self, _rows=self._rows.withColumns(columns))

    def scan(self, **scans: WindowScan) -> "Timeline":
        """Add one column for each scan."""
        if SLICE_COLUMN not in self._rows.columns:
            return self.with_columns(**_evaluate_without_carry(scans, self._window()))

        carry_cols = {name: f"{_CARRY_PREFIX}{name}" for name in scans}
        scans_without_carry = {
            name: scans[name]
            for name in scans
            if carry_cols[name] not in self._rows.columns
        }
        df = (
            self.with_carries(partial(self._summed_up, scans_without_carry))
            if scans_without_carry
            else self
        )._rows
        if self._ranges:
            df = df.repartitionById(self._ranges, SLICE_COLUMN)
        window = self._window(SLICE_COLUMN, IS_HOT_COLUMN)
        results = {
            name: scans[name].evaluate(window, col(carry_cols[name])) for name in scans
        }
        return replace(
            self, _rows=df.withColumns(results).drop(*carry_cols.values()), _ranges=None
        )

    def with_carries(
        self, compute_carries: Callable[[DataFrame, Sequence[str]], DataFrame]
    ) -> "Timeline":
        """Precompute the carries for subsequent scans, avoiding a separate pass for each.

        ``compute_carries`` receives the hot-key rows and the key columns. It must return one row
        per key and ``SLICE_COLUMN``, with each carry column named after its scan.
        """
        if SLICE_COLUMN not in self._rows.columns:
            return self
        carries_df = compute_carries(self._rows.where(col(IS_HOT_COLUMN)), self._keys)
        slice_id = struct(SLICE_COLUMN, *self._keys)
        scan_names = carries_df.drop(SLICE_COLUMN, *self._keys).columns
        carry_cols = [col(name).alias(f"{_CARRY_PREFIX}{name}") for name in scan_names]
        # Safe to broadcast: one row per slice, and slicing.MAX_SPLIT_POINTS bounds the slice count.
        broadcast_carries = broadcast(
            materialize(carries_df.select(slice_id.alias("_slice_id"), *carry_cols))
        )
        joined = self._rows.join(
            broadcast_carries,
            when(col(IS_HOT_COLUMN), slice_id) == col("_slice_id"),
            "left",
        )
        return replace(self, _rows=joined.drop("_slice_id"))

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self._keys, *extra_keys).orderBy(*self._order)

    def _summed_up(
        self, scans: dict[str, WindowScan], hot_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Summarize each hot-key slice and compute its carries.

        Only hot-key rows are shuffled: windows are partitioned by the hot flag, so the filter on
        it is pushed down through them.
        """
        sort_key = struct(*self._order)
        summaries = (
            hot_df.withColumns(
                _evaluate_without_carry(
                    scans, self._window(SLICE_COLUMN, IS_HOT_COLUMN), prefix="_lone_"
                )
            )
            .groupBy(SLICE_COLUMN, IS_HOT_COLUMN, *keys)
            .agg(
                *[
                    scan.summarize(col(f"_lone_{name}"), sort_key).alias(name)
                    for name, scan in scans.items()
                ]
            )
        )
        summary_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
        carry_cols = [
            scan.carry(summary_window, col(name)).alias(name)
            for name, scan in scans.items()
        ]
        return summaries.select(SLICE_COLUMN, *keys, *carry_cols)


def _evaluate_without_carry(
    scans: dict[str, WindowScan], window: WindowSpec, prefix: str = ""
) -> dict[str, Column]:
    return {
        prefix + name: scan.evaluate(window, lit(None)) for name, scan in scans.items()
    }
