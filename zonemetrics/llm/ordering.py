"""Global ranks and running aggregates, without moving all rows to a single partition."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

# monotonically_increasing_id() stores the partition id above this many low bits.
_PARTITION_SHIFT = 33


def with_global_rank(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a unique ``rank`` that increases in sort order, with gaps. Materialize the result before reusing it."""
    return df.orderBy(*order_by).withColumn("rank", monotonically_increasing_id())


def with_preceding_aggregates(
    df: DataFrame, agg_func: Callable[[Column], Column], **values: Column
) -> DataFrame:
    """Add each of ``values``, aggregated over all rows of lower ``rank``; null for the first row.

    ``df`` must come from :func:`with_global_rank`, and ``agg_func`` is ``sum``, ``min`` or ``max``. Each range
    partition is scanned by its own task, and only the per-partition totals pass through a single task.
    """
    ranges = df.withColumn("_range", shiftright("rank", _PARTITION_SHIFT))
    preceding_rows = (
        Window.partitionBy("_range")
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_ranges = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = ranges.groupBy("_range").agg(
        *[agg_func(value).alias(name) for name, value in values.items()]
    )
    carry = struct(
        *[agg_func(col(name)).over(preceding_ranges).alias(name) for name in values]
    )
    # Seed each range with an extra row holding the aggregate of the preceding ranges. Its null rank sorts first.
    seeded = ranges.unionByName(
        totals.select("_range", carry.alias("_carried")), allowMissingColumns=True
    )
    running_aggs = {
        name: agg_func(
            when(col("rank").isNull(), col("_carried")[name]).otherwise(value)
        ).over(preceding_rows)
        for name, value in values.items()
    }
    return (
        seeded.withColumns(running_aggs)
        .filter(col("rank").isNotNull())
        .drop("_range", "_carried")
    )
