"""Greedy interval cover: cover each group's timestamps with the fewest fixed-length intervals.

The first timestamp starts an interval, and the first timestamp at or after its end starts the next. This models
timer restarts and refreshes of expired results. Each start depends on the previous one, so the starts cannot be
computed with a window function.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    floor,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType

from zonemetrics.functions.times import MICROS, floor_to
from zonemetrics.operators.lookup import broadcast_if_small, lookup_join
from zonemetrics.operators.passes import repeat_until
from zonemetrics.operators.running import RunningAggregate, with_running_aggregates
from zonemetrics.operators.slices import get_target_slice_rows
from zonemetrics.session import materialize

# A group is scanned as a single array if its rows fit in one slice and it has at most this many intervals.
_MAX_SEQUENTIAL_INTERVALS = 3_000


def find_interval_starts(
    df: DataFrame, keys: list[str], time_col: str, length: int
) -> DataFrame:
    """Return the ``keys`` and start time of each interval. ``time_col`` is numeric, in the same unit as ``length``.

    The strategy depends on group size. Groups that fit in a slice are sorted and scanned in one pass. Larger
    groups use distributed pointer doubling, so they are never collected into a single task.
    """
    times = df.select(*keys, time_col)
    estimated_intervals = least(
        count("*"), (F.max(time_col) - F.min(time_col)) / length
    )
    is_large = (count("*") > get_target_slice_rows(df)) | (
        estimated_intervals > _MAX_SEQUENTIAL_INTERVALS
    )
    hot_keys = materialize(
        times.groupBy(*keys)
        .agg(is_large.alias("_large"))
        .filter("_large")
        .select(*keys)
    )
    if hot_keys.isEmpty():
        return _find_starts_sequentially(times, keys, time_col, length)
    hot_keys = broadcast_if_small(hot_keys)
    regular_starts = _find_starts_sequentially(
        lookup_join(times, hot_keys, keys, "anti"), keys, time_col, length
    )
    hot_starts = _find_starts_by_pointer_doubling(
        lookup_join(times, hot_keys, keys, "semi").distinct(), keys, time_col, length
    )
    return regular_starts.unionByName(hot_starts)


def with_interval_start(
    df: DataFrame, keys: list[str], time_col: str, length_s: int, name: str
) -> DataFrame:
    """Add column ``name`` with the start of the interval containing each row's timestamp ``time_col``.

    Starts are at least ``length_s`` apart, so a period of that length contains at most one. A row's interval
    therefore starts in its own period or the previous one.
    """
    length_us = length_s * MICROS
    time_us, period = col("_at"), col("_period")
    bucketed = df.withColumn("_at", unix_micros(time_col)).withColumn(
        "_period", floor_to(time_us, length_us)
    )
    covered_periods = explode(
        array(floor_to(time_us, length_us), floor_to(time_us, length_us) + length_us)
    )
    candidates = (
        find_interval_starts(bucketed, keys, "_at", length_us)
        .withColumn("_period", covered_periods)
        .groupBy(*keys, period)
        .agg(F.min(time_us).alias("_earlier"), F.max(time_us).alias("_later"))
    )
    start = when(col("_later") <= time_us, col("_later")).otherwise(col("_earlier"))
    return lookup_join(bucketed, candidates, [*keys, "_period"]).select(
        *df.columns, timestamp_micros(start).alias(name)
    )


def _find_starts_sequentially(
    times: DataFrame, keys: list[str], time_col: str, length: int
) -> DataFrame:
    """Bucket the timestamps by period in parallel, then fold over each group's periods in order."""

    def append_next_start(starts: Column, bucket: Column) -> Column:
        covered_until = try_element_at(starts, lit(-1)) + length
        uncovered = F.filter(
            bucket["_instants"], lambda ts: coalesce(ts >= covered_until, lit(True))
        )
        return concat(starts, array_compact(array(array_min(uncovered))))

    period = floor_to(floor(time_col), length).alias("_period")
    buckets = times.groupBy(*keys, period).agg(collect_set(time_col).alias("_instants"))
    ordered = buckets.groupBy(*keys).agg(
        sort_array(collect_list(struct("_period", "_instants"))).alias("_all")
    )
    initial_starts = array().cast(ArrayType(times.schema[time_col].dataType))
    return ordered.select(
        *keys,
        explode(aggregate("_all", initial_starts, append_next_start)).alias(time_col),
    )


def _find_starts_by_pointer_doubling(
    times: DataFrame, keys: list[str], time_col: str, length: int
) -> DataFrame:
    """Find starts iteratively: after k passes, ``_next`` is 2**k intervals ahead and the first 2**k starts are marked.

    Every remaining start is the target of a pointer, so unmarked timestamps with no incoming pointer are pruned.
    """

    def double_pointers(pointers: DataFrame) -> DataFrame:
        targets = pointers.filter(col("_next").isNotNull()).select(
            *keys, col("_next").alias(time_col), "_start"
        )
        candidates = (
            pointers.withColumn("_kept", col("_start"))
            .unionByName(
                targets.withColumn("_kept", lit(True)), allowMissingColumns=True
            )
            .groupBy(*keys, time_col)
            .agg(*[F.max(name).alias(name) for name in ("_next", "_start", "_kept")])
            .filter("_kept")
        )
        successors = pointers.select(
            *keys, col(time_col).alias("_next"), col("_next").alias("_beyond")
        )
        doubled = lookup_join(candidates, successors, [*keys, "_next"])
        return doubled.select(*keys, time_col, col("_beyond").alias("_next"), "_start")

    def has_converged(pointers: DataFrame) -> bool:
        return pointers.filter(col("_start") & col("_next").isNotNull()).isEmpty()

    initial_pointers = _init_pointers(materialize(times), keys, time_col, length)
    return (
        repeat_until(initial_pointers, double_pointers, has_converged)
        .filter("_start")
        .select(*keys, time_col)
    )


def _init_pointers(
    times: DataFrame, keys: list[str], time_col: str, length: int
) -> DataFrame:
    """Point each timestamp to the first one at or after its interval's end, and mark each group's first as a start."""
    bound = col("_mark")
    is_end = col("_kind") == 0
    # Intervals are end-exclusive, so an interval's end sorts before an equal timestamp.
    bounds = times.select(
        *keys,
        time_col,
        posexplode(array(col(time_col) + length, time_col)).alias("_kind", "_mark"),
    )
    pointers = with_running_aggregates(
        bounds,
        keys,
        ["_mark", "_kind"],
        _next=RunningAggregate(F.min, when(~is_end, bound), descending=True),
        _first=RunningAggregate(F.min, bound),
    )
    return pointers.filter(is_end).select(
        *keys, time_col, "_next", (col(time_col) == col("_first")).alias("_start")
    )
