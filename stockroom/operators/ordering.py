"""Skew-tolerant window functions: running totals, row numbers, lags and consecutive runs.

A plain window sorts all rows of a key in one task, and one record, cart or product may account for
a third of a table. ``Ordering`` samples the data to detect such hot keys and range-partitions each
into consecutive slices. Windows run per slice. The state a slice needs from preceding slices, such
as their total, fits in one small row, so those rows are broadcast. Other keys form a single slice
and incur no overhead, and without hot keys the plan is a plain window.

Sampling only affects partitioning. Results are exact for any slice boundaries, and since the
boundaries are literals in the plan, task retries are deterministic.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockroom.functions.planning import sort_prefix_hash
from stockroom.operators.ranking import latest_per_key

# Session config key for the target number of rows per slice.
SLICE_ROWS_SETTING = "spark.stockroom.sliceRows"
DEFAULT_SLICE_ROWS = 50_000
# Above this slice count the slice size grows instead, which bounds the sample, boundaries and broadcast.
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 16

# Helper columns that assign a row to its window partition.
_SLICE_COLUMNS = ("_hash", "_slice")
_BOUNDARY_FORMAT_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class WindowMeasure(Protocol):
    """A window function that can be computed slice by slice."""

    def summarize(self, sort_key: Column) -> Column:
        """Return the partial aggregate for one slice."""

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Compute a slice's carry-over value from the partial aggregates of its key's slices."""

    def finish(self, carry_over: Column, row_window: WindowSpec) -> Column:
        """Compute a row's final value from its slice and ``carry_over``, which is null if there is none."""


@dataclass(frozen=True)
class RunningSum:
    """Cumulative sum up to and including the current row. Nulls count as zero."""

    value: Column

    def summarize(self, sort_key):
        return F.sum(self.value)

    def carry(self, summary, slice_window):
        return F.sum(summary).over(_preceding_frame(slice_window))

    def finish(self, carry_over, row_window):
        local_sum = F.sum(self.value).over(_cumulative_frame(row_window))
        return F.coalesce(carry_over, F.lit(0)) + F.coalesce(local_sum, F.lit(0))


@dataclass(frozen=True)
class RowNumber:
    """1-based row number within the key, as a 64-bit integer."""

    def summarize(self, sort_key):
        return F.count("*")

    def carry(self, summary, slice_window):
        return F.sum(summary).over(_preceding_frame(slice_window))

    def finish(self, carry_over, row_window):
        return F.coalesce(carry_over, F.lit(0)).cast("bigint") + F.row_number().over(
            row_window
        )


@dataclass(frozen=True)
class Total:
    """Sum over all rows of the key."""

    value: Column

    def summarize(self, sort_key):
        return F.sum(self.value)

    def carry(self, summary, slice_window):
        return F.sum(summary).over(_unbounded_frame(slice_window))

    def finish(self, carry_over, row_window):
        return F.coalesce(
            carry_over, F.sum(self.value).over(_unbounded_frame(row_window))
        )


@dataclass(frozen=True)
class RunningMax:
    """Cumulative maximum up to and including the current row. Nulls are ignored."""

    value: Column

    def summarize(self, sort_key):
        return F.max(self.value)

    def carry(self, summary, slice_window):
        return F.max(summary).over(_preceding_frame(slice_window))

    def finish(self, carry_over, row_window):
        return F.greatest(
            carry_over, F.max(self.value).over(_cumulative_frame(row_window))
        )


@dataclass(frozen=True)
class Lag:
    """Value from the previous row, or null for the first row of a key."""

    value: Column

    def summarize(self, sort_key):
        return F.max_by(self.value, sort_key)

    def carry(self, summary, slice_window):
        return F.lag(summary).over(slice_window)

    def finish(self, carry_over, row_window):
        is_first = F.row_number().over(row_window) == 1
        return F.when(is_first, carry_over).otherwise(
            F.lag(self.value).over(row_window)
        )


@dataclass(frozen=True)
class Ordering:
    """A window definition with an optional partition key and ascending sort columns.

    The first sort column must be non-null, and the sort columns together must be unique within a
    key. If ties are possible, deduplicate with ``break_ties`` first.
    """

    key: str | None
    order: tuple[str, ...]
    #: Sorted slice boundaries: the (key, order) values that start each new slice, as JSON objects.
    cuts: tuple[str, ...] = ()
    #: Whether more rows share one (key, order) value than fit in a slice, so no boundary can split them.
    has_crowded_ties: bool = False

    @classmethod
    def sample(
        cls, df: DataFrame, key: str | None, order_cols: Sequence[str]
    ) -> "Ordering":
        """Choose slice boundaries by counting and sampling ``df``.

        ``df`` only needs the same distribution as the data to be ordered. It is scanned twice, so
        pass something cheap to compute, such as the source table.
        """
        unsliced = cls(key, tuple(order_cols))
        slice_rows = int(
            df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
        )
        row_count = df.count()
        if row_count <= slice_rows:
            return unsliced
        slice_rows = max(slice_rows, row_count // MAX_SLICES)
        step = min(SAMPLES_PER_SLICE, slice_rows)
        sample_df = (
            df.select(*unsliced._keys, *order_cols)
            .sample(step / slice_rows, seed=0)
            .dropna(subset=order_cols[0])
        )
        rank = F.row_number().over(
            Window.partitionBy(*unsliced._keys).orderBy(*order_cols)
        )
        boundaries_df = sample_df.withColumn("_rank", rank).filter(
            F.col("_rank") % step == 0
        )
        as_json = F.transform(
            F.sort_array(F.collect_list(unsliced._point)),
            lambda p: F.to_json(p, _BOUNDARY_FORMAT_OPTIONS),
        )
        sampled_boundaries = boundaries_df.agg(as_json).first()[0]
        boundaries = tuple(dict.fromkeys(sampled_boundaries))
        return cls(
            key,
            tuple(order_cols),
            boundaries,
            has_crowded_ties=len(boundaries) < len(sampled_boundaries),
        )

    def break_ties(self, df: DataFrame, precedence_cols: Sequence[str]) -> DataFrame:
        """Deduplicate on (key, order), keeping the greatest row by ``precedence_cols``; nulls sort lowest.

        The result is partitioned so that ``with_columns`` and ``runs`` need no further shuffle.
        An extra shuffle only pays off for heavily skewed ties, which are pre-aggregated so that they
        don't all land in one task.
        """
        if self.has_crowded_ties:
            return latest_per_key(df, [*self._keys, *self.order], precedence_cols)
        window = Window.partitionBy(*self._slice_keys).orderBy(
            *self.order, *precedence_cols
        )
        sort_key = F.struct(*self.order)
        is_last = ~F.lead(sort_key).over(window).eqNullSafe(sort_key)
        return (
            self.sliced(df)
            .withColumn("_is_last", is_last)
            .filter("_is_last")
            .drop("_is_last")
        )

    def with_columns(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure, shuffling the rows once.

        Rows with hot keys are scanned a second time to aggregate their slices, so ``df`` must be
        deterministic.
        """
        sliced_df = self.sliced(df)
        carry_overs = dict.fromkeys(measures, F.lit(None))
        if self.cuts:
            # Safe to broadcast: at most one row per boundary plus one per hot key, about 2 * MAX_SLICES.
            carry_over_df = F.broadcast(self._to_carry(sliced_df, measures))
            sliced_df = sliced_df.join(
                carry_over_df, self._place == F.col("_place"), "left"
            ).drop("_place")
            carry_overs = {name: F.col("_carried")[name] for name in measures}
        measure_cols = {
            name: measure.finish(carry_overs[name], self._window)
            for name, measure in measures.items()
        }
        return sliced_df.withColumns(measure_cols).drop(*_SLICE_COLUMNS, "_carried")

    def runs(self, df: DataFrame, state: Column, *lead_cols: str) -> DataFrame:
        """Collapse consecutive rows with the same ``state`` into one row per run (gaps and islands).

        Each run has the columns of its first row, its row count in ``length``, and a ``next`` struct
        with the ``lead_cols`` of the row after the run. ``next`` is null for the last run of a key.
        """
        lead_struct = F.struct(*lead_cols)
        null_next = F.lit(None).cast(df.select(lead_struct).schema[0].dataType)
        initial_cols = {
            "_state": state,
            "length": F.lit(1).cast("bigint"),
            "next": null_next,
        }
        output_cols = [*df.drop(*_SLICE_COLUMNS).columns, "length", "next"]
        local_runs_df = _merge_runs(
            self.sliced(df).withColumns(initial_cols), self._window, lead_struct
        )
        if not self.cuts:
            return local_runs_df.select(output_cols)

        # Only a slice's first and last runs can cross a boundary, so this merges at most two rows per slice.
        is_boundary_run = F.col("_is_first") | F.col("next").isNull()
        key_window = Window.partitionBy(*self._keys).orderBy(*self.order)
        merged_df = _merge_runs(
            local_runs_df.filter(self._is_hot).filter(is_boundary_run),
            key_window,
            lead_struct,
        )
        return (
            local_runs_df.filter(~(self._is_hot & is_boundary_run))
            .select(output_cols)
            .union(merged_df.select(output_cols))
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``: the number of boundaries at or before the row for hot keys, otherwise 0."""
        if "_slice" in df.columns:
            return df
        slice_index = (
            F.when(self._is_hot, self._cuts_passed(df)).otherwise(0)
            if self.cuts
            else F.lit(0)
        )
        return df.withColumn("_slice", slice_index).withColumn(
            "_hash", sort_prefix_hash([*self._keys, "_slice"])
        )

    @property
    def _keys(self) -> list[str]:
        return [self.key] if self.key else []

    @property
    def _slice_keys(self) -> list[str]:
        return ["_hash", *self._keys, "_slice"]

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._slice_keys).orderBy(*self.order)

    @property
    def _point(self) -> Column:
        return F.struct(*self._keys, *self.order)

    @property
    def _place(self) -> Column:
        return F.struct(*self._keys, "_slice")

    @cached_property
    def _is_hot(self) -> Column:
        if not self.key:
            return F.lit(True)
        key = F.col(self.key)
        hot_keys = {json.loads(boundary).get(self.key) for boundary in self.cuts}
        is_non_null_hot_key = key.isNotNull() & key.isin(sorted(hot_keys - {None}))
        return (
            key.isNull() | is_non_null_hot_key
            if None in hot_keys
            else is_non_null_hot_key
        )

    def _cuts_passed(self, df: DataFrame) -> Column:
        """Count the slice boundaries at or before each row using binary search."""
        boundary_type = df.select(self._point).schema[0].dataType.simpleString()
        boundaries = F.from_json(
            F.lit(f"[{','.join(self.cuts)}]"),
            f"array<{boundary_type}>",
            _BOUNDARY_FORMAT_OPTIONS,
        )
        steps = [2**power for power in reversed(range(len(self.cuts).bit_length()))]

        def advance(index: Column, step: Column) -> Column:
            can_advance = F.try_element_at(boundaries, index + step) <= self._point
            return F.when(can_advance, index + step).otherwise(index)

        return F.aggregate(F.lit(steps), F.lit(0), advance)

    def _to_carry(
        self, sliced_df: DataFrame, measures: Mapping[str, WindowMeasure]
    ) -> DataFrame:
        """Compute the carry-over values that each slice of a hot key needs from the key's other slices."""
        summaries_df = (
            sliced_df.filter(self._is_hot)
            .groupBy(*self._slice_keys)
            .agg(
                *(
                    measure.summarize(F.struct(*self.order)).alias(name)
                    for name, measure in measures.items()
                )
            )
        )
        slice_window = Window.partitionBy(*self._keys).orderBy("_slice")
        carry_overs = (
            measure.carry(F.col(name), slice_window).alias(name)
            for name, measure in measures.items()
        )
        return summaries_df.select(
            self._place.alias("_place"), F.struct(*carry_overs).alias("_carried")
        )


def _merge_runs(
    runs_df: DataFrame, window: WindowSpec, lead_struct: Column
) -> DataFrame:
    """Merge each open run (null ``next``) with the consecutive runs that have the same state."""
    is_first = F.row_number().over(window) == 1
    prev_run_next = F.lag("next").over(window)
    is_continuation = (
        ~is_first
        & prev_run_next.isNull()
        & F.lag("_state").over(window).eqNullSafe(F.col("_state"))
    )
    run_starts_df = runs_df.withColumns(
        {
            "_is_first": is_first,
            "_continues": is_continuation,
            "_follows_earlier": F.coalesce(prev_run_next, lead_struct),
            "_follows_all": F.last("next").over(_unbounded_frame(window)),
            "_rows_before": F.sum("length").over(_cumulative_frame(window))
            - F.col("length"),
            "_rows_in_all": F.sum("length").over(_unbounded_frame(window)),
        }
    ).filter(~F.col("_continues"))
    end_offset = F.coalesce(F.lead("_rows_before").over(window), F.col("_rows_in_all"))
    return run_starts_df.withColumns(
        {
            "length": end_offset - F.col("_rows_before"),
            "next": F.coalesce(
                F.lead("_follows_earlier").over(window), F.col("_follows_all")
            ),
        }
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
