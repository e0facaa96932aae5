"""Skew-tolerant window operations: row numbers, running totals and lag/lead over groups of any size.

A regular window sends a whole group to one task. Here, disproportionately large groups are
range-partitioned into slices using sampled boundaries. The window runs within each slice, and
values needed from other slices come from a summary table with one row per slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

# Session config: tables with at most this many rows are never sliced.
MAX_UNSLICED_ROWS_CONF = "spark.planwright.window.uncutRows"
DEFAULT_MAX_UNSLICED_ROWS = 50_000

MAX_SLICES = 8192
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 16


class OrderedGroups:
    """Window operations over rows grouped by `keys` and sorted by `order`, ascending with nulls first.

    With no keys, the whole table is one group. `order` must be unique within a group. Construction counts
    and samples `df`, so it should be cheap to recompute. The sample affects only load balancing, never
    the result, and the methods accept any DataFrame that has the key and order columns.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        size: int | None = None,
    ):
        self._keys, self._order = list(keys), list(order)
        self._group = struct(*keys) if keys else struct(lit(0).alias("all"))
        self._position = struct(*keys, *order)
        boundaries = self._choose_cuts(df, df.count() if size is None else size)
        self._cut_count = len(boundaries)
        self._cuts = from_json(
            lit(f"[{','.join(boundaries)}]"), ArrayType(df.select(*keys, *order).schema)
        )

    def with_totals_before(self, df: DataFrame, **amounts: Column) -> DataFrame:
        """Add a running total for each named amount, excluding the current row. A group's first row gets 0."""

        def sum_preceding(amount: Column | str, window: WindowSpec) -> Column:
            return coalesce(
                F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)),
                lit(0),
            )

        if not self._cut_count:
            window = _window_spec(self._keys, self._order)
            return df.withColumns(
                {
                    name: sum_preceding(amount, window)
                    for name, amount in amounts.items()
                }
            )

        across_slices, within_slice = self._slice_windows()
        sliced = self._with_other_slices(
            df,
            summary={name: F.sum(amount) for name, amount in amounts.items()},
            carried={
                f"_{name}": sum_preceding(name, across_slices) for name in amounts
            },
        )
        totals = [
            (coalesce(f"_{name}", lit(0)) + sum_preceding(amount, within_slice)).alias(
                name
            )
            for name, amount in amounts.items()
        ]
        return sliced.select(*df.columns, *totals)

    def with_numbers(self, df: DataFrame, name: str, start: int = 1) -> DataFrame:
        """Add consecutive row numbers within each group, beginning at `start`."""
        return self.with_totals_before(df, **{name: lit(1)}).withColumn(
            name, col(name) + start
        )

    def with_neighbours(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add the structs `previous` and `next` with the lag and lead of `columns`, or null at group boundaries."""
        values = struct(*columns)
        if not self._cut_count:
            window = _window_spec(self._keys, self._order)
            return df.withColumns(
                {
                    "previous": lag(values).over(window),
                    "next": lead(values).over(window),
                }
            )

        across_slices, within_slice = self._slice_windows()
        sliced = self._with_other_slices(
            df,
            summary={
                "_first": min_by(values, self._position),
                "_last": max_by(values, self._position),
            },
            carried={
                "_previous": lag("_last").over(across_slices),
                "_next": lead("_first").over(across_slices),
            },
        )
        return sliced.select(
            *df.columns,
            coalesce(lag(values).over(within_slice), "_previous").alias("previous"),
            coalesce(lead(values).over(within_slice), "_next").alias("next"),
        )

    def _choose_cuts(self, df: DataFrame, size: int) -> list[str]:
        """Return up to `MAX_SLICES` ascending slice boundaries as JSON, each in a group that spans a full slice."""
        conf = df.sparkSession.conf
        if size <= int(
            conf.get(MAX_UNSLICED_ROWS_CONF, str(DEFAULT_MAX_UNSLICED_ROWS))
        ):
            return []
        slice_count = min(
            MAX_SLICES,
            SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")),
        )
        target_sample_size = slice_count * SAMPLES_PER_SLICE
        sample = (
            df.select(*self._keys, *self._order)
            .sample(fraction=min(1.0, target_sample_size / size), seed=0)
            .orderBy(*self._keys, *self._order)
            .select(
                to_json(self._group).alias("group"),
                to_json(self._position).alias("position"),
            )
            .take(2 * target_sample_size)
        )
        step = len(sample) // slice_count + 1
        boundaries = sample[::step]
        return [
            end.position
            for start, end in zip(boundaries, boundaries[1:])
            if start.group == end.group
        ]

    def _slice_windows(self) -> tuple[WindowSpec, WindowSpec]:
        """Return one window across the slices of a group and another over the rows within a slice."""
        return _window_spec(self._keys, ["_slice"]), _window_spec(
            [*self._keys, "_slice"], self._order
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add `_slice`, the number of boundaries at or before each row, using binary search."""
        sliced = df.withColumns({"_position": self._position, "_passed": lit(0)})
        for bit in reversed(range(self._cut_count.bit_length())):
            slice_index, step = col("_passed"), 1 << bit
            reached_boundary = try_element_at(self._cuts, slice_index + step) <= col(
                "_position"
            )
            sliced = sliced.withColumn(
                "_passed", slice_index + when(reached_boundary, step).otherwise(0)
            )
        # The explode is an optimizer barrier: tracing a join key back through these projections takes exponential time.
        return sliced.select(*df.columns, explode(array("_passed")).alias("_slice"))

    def _with_other_slices(
        self,
        df: DataFrame,
        summary: Mapping[str, Column],
        carried: Mapping[str, Column],
    ) -> DataFrame:
        """Compute `summary` for each slice of the sliced groups, and join the derived `carried` columns to its rows.

        Both broadcast tables are bounded by the number of slice boundaries, regardless of data size.
        """
        df = df.withColumn("_group", self._group)
        sliced_groups = (
            df.sparkSession.range(1)
            .select(inline(self._cuts))
            .select(self._group.alias("_group"))
        )
        sliced_group_rows = (
            df.join(broadcast(sliced_groups), "_group", "left_semi")
            if self._keys
            else df
        )
        per_slice = (
            self._with_slice(sliced_group_rows)
            .groupBy(*self._keys, "_slice")
            .agg(*[expr.alias(name) for name, expr in summary.items()])
            .select(
                self._group.alias("_group"),
                "_slice",
                *[expr.alias(name) for name, expr in carried.items()],
            )
        )
        return self._with_slice(df).join(
            broadcast(per_slice), ["_group", "_slice"], "left"
        )


def _window_spec(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """Build an ordered window. Empty `keys` give a single partition, so are used only for tables known to be small."""
    return Window.partitionBy(*keys).orderBy(*order)


def assign_ids(
    df: DataFrame, order: Sequence[str], start_after: int, size: int | None = None
) -> DataFrame:
    """Add a consecutive `id` in the given order, deterministic regardless of partitioning."""
    return OrderedGroups(df, [], order, size).with_numbers(df, "id", start_after + 1)


def is_run_start(*columns: str) -> Column:
    """Check whether a row starts its group or differs from the previous in `columns`. Requires `with_neighbours`."""
    previous = struct(*[col(f"previous.{name}").alias(name) for name in columns])
    return isnull("previous") | (previous != struct(*columns))
