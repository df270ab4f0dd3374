"""Running sums, minima and maxima over arbitrarily large groups.

A standard window function processes an entire group in one task. Here, large groups are first split into
slices. Each slice is reduced to a partial aggregate, a window over those aggregates gives each slice its seed
value, and the slices are then processed independently. Both approaches shuffle the rows once.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from zonemetrics.functions import ColumnOrName, as_column
from zonemetrics.operators.slices import SliceBoundaries


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate: ``combine`` (``F.sum``, ``F.min`` or ``F.max``) of ``value`` up to the current row.

    ``descending`` reverses the sort order, and ``strict`` excludes the current row. ``sparse`` indicates that
    ``value`` is null for entire inputs, which can then be skipped when computing per-slice aggregates.
    """

    combine: Callable[[ColumnOrName], Column]
    value: ColumnOrName
    descending: bool = False
    strict: bool = False
    sparse: bool = False

    def over(
        self, keys: list[str], order_cols: list[str], first: tuple[str, ...] = ()
    ) -> Column:
        """Build a standard window expression for small groups. ``first`` lists leading sort keys, always ascending."""
        direction = desc if self.descending else asc
        window = Window.partitionBy(*keys).orderBy(*first, *map(direction, order_cols))
        return self.combine(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, -1 if self.strict else 0)
        )


def with_running_aggregates(
    df: DataFrame, keys: list[str], order_cols: list[str], **aggs: RunningAggregate
) -> DataFrame:
    """Add one running aggregate column per keyword argument, partitioned by ``keys`` (global if empty).

    Rows that tie on ``order_cols`` are processed in a nondeterministic order.
    """
    boundaries = SliceBoundaries(df, keys, order_cols)
    if boundaries.count == 1:
        return boundaries.spread(df).withColumns(
            {name: agg.over(keys, order_cols) for name, agg in aggs.items()}
        )

    input_cols = {name: as_column(agg.value) for name, agg in aggs.items()}
    sliced = boundaries.assign(df).withColumns({"_own": lit(True), **input_cols})
    slice_aggs = {name: replace(agg, value=name) for name, agg in aggs.items()}
    seeded = sliced.unionByName(
        _aggregate_preceding_slices(sliced, keys, slice_aggs), allowMissingColumns=True
    )
    exprs = {
        name: agg.over(["_lane", *keys, "_slice"], order_cols, first=("_own",))
        for name, agg in slice_aggs.items()
    }
    return (
        boundaries.gather(seeded)
        .withColumns(exprs)
        .filter("_own")
        .drop("_lane", "_slice", "_last_slice", "_own")
    )


def _aggregate_preceding_slices(
    sliced: DataFrame, keys: list[str], aggs: dict[str, RunningAggregate]
) -> DataFrame:
    """Return a seed row per slice of each split group, combining the preceding slices in each aggregate's order."""
    slice_id = col("_slice")
    if all(agg.sparse for agg in aggs.values()):
        sliced = sliced.filter(reduce(or_, (col(name).isNotNull() for name in aggs)))
    slice_totals = (
        sliced.filter(col("_last_slice").isNotNull())
        .groupBy(*keys, "_last_slice", slice_id)
        .agg(*[agg.combine(name).alias(name) for name, agg in aggs.items()])
    )
    # Slices without values have no total but still need a seed row, so fill in the missing ids next to each total.
    slice_window = Window.partitionBy(*keys).orderBy(slice_id)
    start_id = when(lag(slice_id).over(slice_window).isNull(), 0).otherwise(slice_id)
    end_id = coalesce(lead(slice_id).over(slice_window) - 1, "_last_slice")
    filled = slice_totals.withColumn("_span", sequence(start_id, end_id)).withColumn(
        "_filled", explode("_span")
    )
    total_cols = [
        when(col("_filled") == slice_id, col(name)).alias(name) for name in aggs
    ]
    seed_cols = {
        name: replace(agg, strict=True).over(keys, ["_slice"])
        for name, agg in aggs.items()
    }
    return filled.select(
        *keys, col("_filled").alias("_slice"), *total_cols
    ).withColumns(seed_cols)
